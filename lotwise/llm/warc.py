"""Web archives: WARC files with an index, read back by byte ranges.

Every task writes archive files of its own and returns where each record lies.
The index is a table; a file that it does not name, left by a task that was
lost and run again, is never read.  To read records, their ranges are sorted
and neighbouring ones fetched in one request.

Archives are ordinary `.warc.gz` files, one gzip member for each record.  They
are opened through pyarrow's file systems, so their folder may be any location
that pyarrow and all executors can reach.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.tables import kept, read
from lotwise.session import ship_package, work_path

#: Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 1000
#: Bytes after which a task begins its next archive file.
ARCHIVE_BYTES = 1 << 28
#: A request fetches at most this much, and skips at most that much between records.
MOST_FETCHED = 8 << 20
MOST_SKIPPED = 64 << 10

INDEX = (
    "page_id long, url string, digest string, payload_bytes long, record_type string, refers_to long, "
    "archive string, offset long, length long"
)
RECORD = "page_id long, url string, digest string, payload_bytes long, record_type string, refers_to long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """(page_id, url, payload, digest, payload_bytes, refers_to) of pages (page_id, url, html).

    Of equal payloads of at least `least` bytes, the one with the largest
    page_id is stored and the others refer to it.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    shared = (
        rows.filter(F.col("payload_bytes") >= least).groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    )
    refers = F.when(F.col("last") != F.col("page_id"), F.col("last"))
    return rows.join(shared, "digest", "left").withColumn("refers_to", refers).drop("last")


def record(page: dict, date: str) -> bytes:
    """One WARC record.  A revisit has no payload of its own."""
    revisit = page["refers_to"] is not None
    body = b"" if revisit else page["payload"].encode("utf-8", "surrogatepass")
    block = b"" if revisit else (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    ).encode() + body
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url or 'about:blank'}",
        f"WARC-Payload-Digest: sha1:{page['digest']}",
        f"Payload-Length: {page['payload_bytes']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields and the payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]

    def number(name: str) -> int | None:
        found = re.search(r"-?[0-9]+(?=>$)", fields.get(name, ""))
        return int(found[0]) if found else None

    url = fields["WARC-Target-URI"]
    return {
        "page_id": number("WARC-Record-ID"),
        "url": None if url == "about:blank" else url,
        "digest": fields["WARC-Payload-Digest"].partition(":")[2],
        "payload_bytes": int(fields["Payload-Length"]),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if fields["WARC-Type"] == "revisit" else block.partition(b"\r\n\r\n")[2],
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of `mark_revisits` and return the index, a stored table."""
    spark = pages.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        file, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for k in range(batch.num_rows):
                    page = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                    if file is None or offset >= ARCHIVE_BYTES:
                        if file is not None:
                            file.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        file = system.open_output_stream(f"{root}/{name}", compression=None)
                    data = gzip.compress(record(page, date), 5)
                    file.write(data)
                    page |= {"record_type": "response" if page["refers_to"] is None else "revisit"}
                    index.append({**page, "archive": name, "offset": offset, "length": len(data)})
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(index, schema)
        finally:
            if file is not None:
                file.close()

    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in INDEX.split(", "))])
    return kept(pages.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that `index` selects (archive, offset, length), with their payloads."""
    spark = index.sparkSession
    ship_package(spark)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive, ranges in coalesced(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")))):
                begin, end = ranges[0][0], ranges[-1][0] + ranges[-1][1]
                with system.open_input_file(f"{root}/{archive}") as file:
                    data = file.read_at(end - begin, begin)
                found = [parse(gzip.decompress(data[at - begin:at - begin + size])) for at, size in ranges]
                yield pa.RecordBatch.from_pylist(found, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])
    part = F.floor(F.col("offset") / MOST_FETCHED)
    # The index is small, what it points at is not: the number of tasks follows the bytes to fetch.
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, 2 * ceil(size / MOST_FETCHED))
    ranges = index.select("archive", "offset", "length").repartition(tasks, "archive", part).sortWithinPartitions("archive", "offset")
    return ranges.mapInArrow(fetch, RECORD)


def coalesced(ranges) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted (archive, offset, length) put together where one request can fetch them."""
    name, group = None, []
    for archive, offset, length in ranges:
        if group and (
            archive != name or offset - sum(group[-1]) > MOST_SKIPPED or offset + length - group[0][0] > MOST_FETCHED
        ):
            yield name, group
            group = []
        name = archive
        group.append((offset, length))
    if group:
        yield name, group


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record holds.

    A NULL page has an empty payload.  Rows that repeat a page_id are records
    of their own; if such a page is the last of its copies, all are responses.
    """
    folder = work_path(spark, "warc")
    index = write_archives(mark_revisits(read(spark, data_dir, "pages").select("page_id", "url", "html")), folder)
    found = read_records(index, folder)
    whole = F.col("record_type") == "response"
    return found.select(
        "page_id",
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", "refers_to",
    )
