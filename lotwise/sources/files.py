"""Small files and folder listings on whatever file system a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in `folder`, in order; nothing if there is no such folder."""
    files, place = _at(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(place)) if files.exists(place) else []


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file, or of all files below a folder."""
    files, place = _at(spark, path)
    return files.getContentSummary(place).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    files, place = _at(spark, path)
    stream = files.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; readers see all of it or nothing."""
    files, place = _at(spark, path)
    if files.exists(place):
        raise FileExistsError(path)
    _, draft = _at(spark, path[:path.rindex("/") + 1] + "_draft-" + path[path.rindex("/") + 1:])
    stream = files.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not files.rename(draft, place):
        raise OSError(f"could not write {path}")
