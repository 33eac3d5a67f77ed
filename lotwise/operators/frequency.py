"""How often numbers are drawn, overall and per ball position.

All counts unpivot the ball columns into (position, number) rows and count
them in one aggregation, so every position is counted in a single scan with
map-side partial counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import int_or_null


def _numbers(draws: DataFrame, columns: list[str]) -> DataFrame:
    """(position, number) for every non-NULL integer ball in `columns`."""
    stacked = draws.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("position"), int_or_null(F.col(c)).alias("number")) for c in columns
        ])).alias("b")
    ).select("b.position", "b.number")
    return stacked.filter(F.col("number").isNotNull())


def number_frequency(draws: DataFrame, columns: list[str]) -> DataFrame:
    """Occurrences of each number over the given ball columns; unseen numbers have no row."""
    return (
        _numbers(draws, columns)
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def position_frequency(draws: DataFrame, columns: list[str]) -> DataFrame:
    """Occurrences of each number at each ball position."""
    return (
        _numbers(draws, columns)
        .groupBy("position", "number")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def position_ranking(freq: DataFrame) -> DataFrame:
    """Rank numbers within each position by frequency (ties by number) and tag
    the position's smallest and largest number seen.

    The window is partitioned by position, and a position holds at most one
    row per distinct number, so no task sees more than that.
    """
    by_pos = Window.partitionBy("position")
    ranked = freq.withColumn(
        "rank",
        F.row_number().over(by_pos.orderBy(F.col("frequency").desc(), F.col("number").asc())).cast("int"),
    )
    return ranked.withColumn(
        "extreme",
        F.when(F.col("number") == F.max("number").over(by_pos), F.lit("max"))
        .when(F.col("number") == F.min("number").over(by_pos), F.lit("min")),
    )


def frequency_spiral(freq: DataFrame) -> DataFrame:
    """Numbers on an Archimedean spiral from least to most frequent.

    Rank i (0-based, frequency then number ascending) of n gives
    theta = 4*pi*i/(n-1) (0 when n = 1), r = 0.5 + 0.2*theta,
    x = r cos(theta), y = r sin(theta), size = (frequency - min)*100 + 100.
    """
    whole = Window.partitionBy(F.lit(0))
    ranked = freq.select(
        "number", "frequency",
        (F.row_number().over(whole.orderBy("frequency", "number")) - 1).cast("int").alias("rank"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.min("frequency").over(whole).alias("_min"),
    )
    theta = F.when(F.col("_n") > 1, F.lit(4 * math.pi) * F.col("rank") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    r = F.lit(0.5) + F.lit(0.2) * theta
    return ranked.select(
        "number", "frequency", "rank",
        (r * F.cos(theta)).alias("x"),
        (r * F.sin(theta)).alias("y"),
        ((F.col("frequency") - F.col("_min")) * 100 + 100).cast("bigint").alias("size"),
    )


def hot_cold(freq: DataFrame, k: int = 3) -> DataFrame:
    """The k most and k least frequent numbers, ties by number ascending."""
    hot = freq.orderBy(F.col("frequency").desc(), F.col("number").asc()).limit(k)
    cold = freq.orderBy(F.col("frequency").asc(), F.col("number").asc()).limit(k)
    whole = Window.partitionBy(F.lit(0))
    hot = hot.select(
        F.lit("hot").alias("kind"),
        F.row_number().over(whole.orderBy(F.col("frequency").desc(), F.col("number").asc())).cast("int").alias("rank"),
        "number", "frequency",
    )
    cold = cold.select(
        F.lit("cold").alias("kind"),
        F.row_number().over(whole.orderBy(F.col("frequency").asc(), F.col("number").asc())).cast("int").alias("rank"),
        "number", "frequency",
    )
    return hot.unionByName(cold)


def table_profile(df: DataFrame) -> DataFrame:
    """Type, non-NULL count and row count of every column, from one aggregation."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"_nn_{i}").alias("non_null"),
        )
        for i, f in enumerate(df.schema.fields)
    ])).alias("c")
    return counts.select(rows, "_n_rows").select("c.column", "c.type", "c.non_null", F.col("_n_rows").alias("n_rows"))
