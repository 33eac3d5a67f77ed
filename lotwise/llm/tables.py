"""Reading corpus tables and keeping results that several steps use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import work_path
from lotwise.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def kept(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared work folder and read back.

    What follows reads the files: nothing is computed twice, and the loss of
    an executor costs no earlier step.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of the map that `likely_in` sends to all executors: 8 MB.
MAP_BITS = 1 << 26


def likely_in(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose `id` is in `ids`, and a few others.

    Meant before a join on `id`, so that large columns of rows without a
    partner need not be shuffled.  The ids are marked in a bit map of fixed
    size; the more there are, the more other rows get through.
    """
    def place(id):
        return F.pmod(F.xxhash64(id), F.lit(MAP_BITS))

    part, bit = F.bitmap_bucket_number(place("id")), F.bitmap_bit_position(place("id"))
    marked = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    columns = rows.columns
    found = rows.join(F.broadcast(marked), part == F.col("part"))
    return found.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(columns)
