"""Which draws a load must fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.text import draw_key
from lotwise.games import FAMILY_TABLES

#: Bytes of one bitmap that Spark builds.
BITMAP_BYTES = 4096


def draw_id_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """IDs start..end inclusive with their five-digit keys; empty when start > end."""
    ids = spark.range(start, max(start, end + 1)).withColumnRenamed("id", "draw_id")
    return ids.withColumn("draw_key", draw_key(F.col("draw_id")))


def _bitmaps(table: DataFrame) -> DataFrame:
    """The positive IDs in `table` as bits: (bucket, bits) for every 32,768 IDs."""
    ids = table.filter(F.col("draw_id") >= 1)
    bucket, bit = F.bitmap_bucket_number("draw_id"), F.bitmap_bit_position("draw_id")
    return ids.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))


def missing_draw_ids(
    spark: SparkSession, latest: DataFrame, stored: dict[str, DataFrame]
) -> DataFrame:
    """(family, draw_id, draw_key) for every ID in 1..latest that some table of
    its family lacks.

    Stored IDs are marked in bitmaps where they are read.  Only bitmaps are
    shuffled; those of a family's tables are combined with AND, and the zeros
    up to the latest ID are listed.
    """
    marked = None
    for family, tables in FAMILY_TABLES.items():
        for table in tables if all(t in stored for t in tables) else ():
            bits = _bitmaps(stored[table]).select(F.lit(family).alias("family"), "bucket", "bits")
            marked = bits if marked is None else marked.unionByName(bits)
    needed = F.create_map(*[F.lit(v) for family, tables in FAMILY_TABLES.items() for v in (family, len(tables))])
    both = marked.groupBy("family", "bucket").agg(F.bitmap_and_agg("bits").alias("bits"), F.count("*").alias("tables"))
    both = both.filter(F.col("tables") == needed[F.col("family")])
    size = 8 * BITMAP_BYTES
    buckets = latest.filter(F.col("family").isin(*FAMILY_TABLES) & (F.col("latest_draw_id") >= 1)).select(
        "family", "latest_draw_id", F.explode(F.sequence(F.lit(1), F.floor((F.col("latest_draw_id") - 1) / size) + 1)).alias("bucket"))
    bytes = buckets.join(both.select("family", "bucket", "bits"), ["family", "bucket"], "left").select(
        "family", "latest_draw_id", "bucket", F.posexplode(F.transform(
            F.sequence(F.lit(1), F.lit(BITMAP_BYTES)),
            lambda k: F.coalesce(F.conv(F.hex(F.substring("bits", k, F.lit(1))), 16, 10).cast("int"), F.lit(0)))).alias("byte", "value"))
    first = (F.col("bucket") - 1) * size + F.col("byte") * 8 + 1
    free = bytes.filter((F.col("value") < 255) & (first <= F.col("latest_draw_id"))).select(
        "family", "latest_draw_id", "value", first.alias("first"), F.explode(F.sequence(F.lit(0), F.lit(7))).alias("bit"))
    missing = free.filter(F.getbit("value", F.col("bit")) == 0).withColumn("draw_id", F.col("first") + F.col("bit"))
    return missing.filter("draw_id <= latest_draw_id").select("family", "draw_id", draw_key(F.col("draw_id")).alias("draw_key"))
