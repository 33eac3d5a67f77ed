"""Per-draw features and prize series used by the statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import int_or_null
from lotwise.games import BALLS

GAPS = ("delta_1_2", "delta_2_3", "delta_3_4", "delta_4_5", "delta_5_6")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def enriched_draws(draws: DataFrame) -> DataFrame:
    """Draws with integer balls, the five neighbour gaps, the ball sum and weekday.

    Gaps follow the stored order of the balls (they are not re-sorted), and
    any NULL input makes the derived value NULL.
    """
    balls = [int_or_null(F.col(b)).alias(b) for b in BALLS]
    out = draws.select("draw_id", "draw_date", *balls)
    gaps = [
        (F.col(f"ball_{i + 1}") - F.col(f"ball_{i}")).alias(f"delta_{i}_{i + 1}") for i in range(1, 6)
    ]
    total = F.col("ball_1")
    for b in BALLS[1:]:
        total = total + F.col(b)
    return out.select(
        "*", *gaps, total.alias("total_number"), F.date_format("draw_date", "EEE").alias("weekday")
    )


def ball_sums(draws: DataFrame) -> DataFrame:
    """Sum of the six main balls of every draw whose balls are all integers."""
    total = int_or_null(F.col(BALLS[0]))
    for b in BALLS[1:]:
        total = total + int_or_null(F.col(b))
    return draws.select(total.alias("total_number")).filter(F.col("total_number").isNotNull())


def top_tier(prizes: DataFrame, tier: str) -> DataFrame:
    """Rows of one tier, label compared exactly (case and spaces matter)."""
    return prizes.filter(F.col("prize") == F.lit(tier))


def jackpot_series(prizes: DataFrame, tier: str) -> DataFrame:
    """The tier's value at every draw, won or not."""
    return top_tier(prizes, tier).select("draw_id", "draw_date", "prize_value")


def jackpot_wins(prizes: DataFrame, tier: str) -> DataFrame:
    """Draws in which the tier was won (at least one winner), with its value."""
    return (
        top_tier(prizes, tier)
        .filter(F.col("number_of_prizes") >= 1)
        .select("draw_id", "draw_date", "prize_value")
    )


def jackpot_draws(draws: DataFrame, prizes: DataFrame, tier: str) -> DataFrame:
    """Enriched draws whose ID has a win of the tier (matched on ID only).

    A semi join: each draw appears once however many wins match it.
    """
    wins = jackpot_wins(prizes, tier).select("draw_id").filter(F.col("draw_id").isNotNull())
    return enriched_draws(draws).join(wins, "draw_id", "left_semi")


def weekday_counts(draws: DataFrame) -> DataFrame:
    """Rows per weekday of draw_date; always seven rows, Monday first, zero-filled."""
    days = draws.sparkSession.createDataFrame(
        list(enumerate(WEEKDAYS)), "weekday_no int, weekday string"
    )
    counts = (
        draws.filter(F.col("draw_date").isNotNull())
        .groupBy(F.weekday("draw_date").alias("weekday_no"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    return days.join(counts, "weekday_no", "left").select(
        "weekday_no", "weekday", F.coalesce("wins", F.lit(0).cast("bigint")).alias("wins")
    )


def total_payout(prizes: DataFrame) -> DataFrame:
    """Winners times value summed over a draw's tiers, in đồng and in billions.

    Rows with equal draw_id and different dates are separate draws here.
    """
    paid = F.when(
        F.col("number_of_prizes").isNotNull() & F.col("prize_value").isNotNull(),
        F.col("number_of_prizes").cast("bigint") * F.col("prize_value"),
    )
    return (
        prizes.filter(F.col("draw_id").isNotNull())
        .groupBy("draw_id", "draw_date")
        .agg(F.coalesce(F.sum(paid), F.lit(0).cast("bigint")).alias("total_prize"))
        .withColumn("total_billions", F.col("total_prize") / F.lit(1e9))
    )
