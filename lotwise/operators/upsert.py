"""Set-based upserts of loaded rows into stored tables.

An upsert replaces the values of stored rows whose key matches a loaded row
and inserts the loaded rows that match nothing; stored rows that were not
loaded stay as they are.  It is one left join of the stored table to the
batch plus one anti join of the batch to the stored keys, so the stored
table is read once and, when the batch is small, adaptive execution
broadcasts the batch and the stored rows never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.rules import winning_condition
from lotwise.games import Game
from lotwise.sources.tables import conform


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])


def upsert_draws(target: DataFrame, batch: DataFrame, game: Game) -> DataFrame:
    """Upsert draw rows on (draw_id, draw_date).

    `batch` holds at most one row per draw_id.  A loaded draw whose ID is
    stored under another date breaks the table's key: evaluating the result
    then fails with an error, so nothing built from it can be written.
    """
    table = game.draws_table
    value_cols = [c for c in conform(batch, table).columns if c not in ("draw_id", "draw_date")]
    b = _prefixed(batch, "_b_")
    joined = target.join(b, target["draw_id"] == b["_b_draw_id"], "left")
    matched = F.col("_b_draw_id").isNotNull()
    conflict = matched & ~target["draw_date"].eqNullSafe(F.col("_b_draw_date"))
    guarded_id = F.when(
        conflict,
        F.raise_error(F.concat(
            F.lit(f"{table}: draw_id "), F.col("_b_draw_id").cast("string"),
            F.lit(" is stored under another draw_date"),
        )),
    ).otherwise(target["draw_id"])
    updated = joined.select(
        guarded_id.cast("bigint").alias("draw_id"),
        target["draw_date"],
        *[F.when(matched, F.col("_b_" + c)).otherwise(target[c]).alias(c) for c in value_cols],
    )
    inserts = batch.join(target.select("draw_id"), "draw_id", "left_anti")
    return conform(updated.unionByName(conform(inserts, table)), table)


def date_conflicts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Loaded draws whose ID is stored under another date: draw_id, stored_date, draw_date."""
    stored = target.select("draw_id", F.col("draw_date").alias("stored_date"))
    return batch.select("draw_id", "draw_date").join(stored, "draw_id").filter(~F.col("draw_date").eqNullSafe(F.col("stored_date")))


def last_row_per_key(rows: DataFrame, keys: list[str], order_col: str = "row_pos") -> DataFrame:
    """Keep, for each key, the row with the greatest `order_col`."""
    values = [c for c in rows.columns if c not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col(order_col)).alias("_v"))
        .select(*keys, "_v.*")
    )


def upsert_prizes(target: DataFrame, batch: DataFrame, game: Game) -> DataFrame:
    """Upsert prize tiers on exact (draw_id, draw_date, prize).

    Within the batch the later row of a key wins.  Matched stored rows take
    the loaded count, value and results; every written row gets its rule
    text recomputed from the label.
    """
    table = game.prizes_table
    keys = ["draw_id", "draw_date", "prize"]
    latest = last_row_per_key(batch, keys).drop("row_pos")
    value_cols = [c for c in latest.columns if c not in keys]
    b = _prefixed(latest, "_b_")
    cond = [target[k] == b["_b_" + k] for k in keys]
    joined = target.join(b, cond[0] & cond[1] & cond[2], "left")
    matched = F.col("_b_draw_id").isNotNull()
    updated = joined.select(
        *[target[k] for k in keys],
        *[F.when(matched, F.col("_b_" + c)).otherwise(target[c]).alias(c) for c in value_cols],
        F.when(matched, winning_condition(target["prize"], game))
        .otherwise(target["winning_condition"]).alias("winning_condition"),
    )
    inserts = latest.join(target.select(*keys), keys, "left_anti").withColumn(
        "winning_condition", winning_condition(F.col("prize"), game)
    )
    return conform(conform(updated, table).unionByName(conform(inserts, table)), table)


def key_violations(draws: DataFrame) -> DataFrame:
    """Draw IDs that are NULL or stored more than once: draw_id, n_rows."""
    return draws.groupBy("draw_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(
        F.col("draw_id").isNull() | (F.col("n_rows") > 1)
    )


def rewrite_conditions(prizes: DataFrame, game: Game) -> DataFrame:
    """Every stored tier with its rule text recomputed from the label."""
    return prizes.withColumn("winning_condition", winning_condition(F.col("prize"), game))

