"""Global order without a single-task window.

A window with `orderBy` but no `partitionBy` sends every row to one task.
These helpers number rows in a global order by cutting the ordering key
into ranges ("buckets") of about `bucket_rows` rows, numbering rows inside
each bucket with a partitioned window, and adding the running total of the
bucket sizes.  The bucket table has at most count / bucket_rows + 2 rows, so
broadcasting it back is safe at any scale.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20


def _bucketed(df: DataFrame, key: str, bucket_rows: int) -> DataFrame:
    """Add `_bucket`: ranges of the numeric column `key` with about equally many rows (NULL keys: -1).

    The ranges are cut at approximate quantiles, so a few outlying keys do not
    push all others into one bucket.
    """
    buckets = math.ceil(df.count() / bucket_rows)
    cuts = sorted(set(df.approxQuantile(key, [k / buckets for k in range(1, buckets)], 0.1 / buckets))) if buckets > 1 else []
    if not cuts:
        return df.withColumn("_bucket", F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    split = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol=key, outputCol="_range", handleInvalid="keep")
    return split.transform(df).withColumn("_bucket", F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.col("_range")).cast("long")).drop("_range")


def numbered(
    df: DataFrame,
    key: str,
    order: list[Column],
    out: str = "row_no",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add a dense 1-based row number `out` in the global `order`.

    `order` must start with the integer column `key` (ascending, NULLs
    first), which decides the buckets.
    """
    b = _bucketed(df, key, bucket_rows)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    inner = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + inner).cast("long"))
        .drop("_offset")
    )


def with_previous(numbered_df: DataFrame, value: str, out: str, row_no: str = "row_no") -> DataFrame:
    """Add `out`, the `value` of the row numbered one less (NULL on the first row).

    Inside a bucket this is `lag`; the first row of a bucket takes the last
    value of the nearest earlier bucket from the small per-bucket table.
    """
    w = Window.partitionBy("_bucket").orderBy(row_no)
    lasts = numbered_df.groupBy("_bucket").agg(F.max_by(value, row_no).alias("_last"))
    carried = lasts.select(
        "_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry"),
    )
    return (
        numbered_df.join(F.broadcast(carried), "_bucket")
        .withColumn(
            out,
            F.when(F.row_number().over(w) == 1, F.col("_carry")).otherwise(F.lag(value).over(w)),
        )
        .drop("_carry")
    )


def running_total(df: DataFrame, key: str, amount: str, out: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add `out`, the sum of `amount` over rows with a smaller `key` (keys unique)."""
    b = _bucketed(df, key, bucket_rows)
    totals = b.groupBy("_bucket").agg(F.sum(amount).alias("_t"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inner = F.coalesce(
        F.sum(amount).over(
            Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + inner)
        .drop("_offset", "_bucket")
    )
