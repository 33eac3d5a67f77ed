"""Do numbers keep company, or come back, more often than chance has it?"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.normal import normal_upper_tail
from lotwise.functions.text import int_or_null
from lotwise.games import BALLS, MEGA, POWER, Game
from lotwise.operators.ordering import numbered
from lotwise.sources.tables import read_table

#: Earlier draws that each draw is compared with.
LAGS = 30
#: Draws whose predecessors are looked up in one task.
STRETCH = 1 << 16


def _sets_of_six(draws: DataFrame, game: Game) -> DataFrame:
    """(draw_id, balls, bits) of draws with six different numbers in range; bit n - 1 stands for n."""
    balls = draws.select("draw_id", F.array(*[int_or_null(F.col(b)) for b in BALLS]).alias("balls"))
    inside = F.forall("balls", lambda b: F.coalesce(b.between(1, game.top_ball), F.lit(False)))
    good = balls.filter(inside & (F.size(F.array_distinct("balls")) == len(BALLS)))
    return good.select("draw_id", F.array_sort("balls").alias("balls"), _bits(F.col("balls")).alias("bits"))


def _bits(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda all, n: all.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), n - 1)))


def _combinations(draws: DataFrame, game: Game) -> DataFrame:
    good = _sets_of_six(draws, game)
    choices = F.array(*[F.lit(c) for c in range(1, 1 << len(BALLS)) if c.bit_count() >= 2])
    subsets = F.transform(choices, lambda c: _bits(F.filter("balls", lambda _, at: F.call_function("shiftright", c, at).bitwiseAND(1) == 1)))
    together = good.select(F.explode(subsets).alias("set")).groupBy("set").agg(F.count("*").alias("draws")).filter("draws > 1")
    size = F.bit_count("set")
    chance = F.create_map(*[F.lit(v) for s in range(2, 7) for v in (s, comb(game.top_ball - s, 6 - s) / comb(game.top_ball, 6))])
    numbers = F.filter(F.sequence(F.lit(1), F.lit(game.top_ball)), lambda n: F.call_function("shiftright", F.col("set"), n - 1).bitwiseAND(1) == 1)
    found = together.join(F.broadcast(good.select(F.count("*").alias("n")))).withColumn("expected", F.col("n") * chance[size])
    return found.select(F.lit(game.name).alias("game"), numbers.alias("numbers"), "draws", "expected", (F.col("draws") / F.col("expected")).alias("ratio"))


def number_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of two to six numbers that came up together in at least two draws, next to what chance gives."""
    power, mega = (_combinations(read_table(spark, data_dir, g.draws_table), g) for g in (POWER, MEGA))
    return power.unionByName(mega)


def _returns(draws: DataFrame, game: Game, stretch: int = STRETCH) -> DataFrame:
    n = game.top_ball
    rows = numbered(_sets_of_six(draws, game).select("draw_id", "bits"), "draw_id", [F.col("draw_id")]).select("row_no", "bits")
    rows = rows.withColumn("stretch", F.floor((F.col("row_no") - 1) / stretch))
    # The last draws of a stretch are also the predecessors of the next one's first draws.
    tail = rows.filter((F.col("row_no") - 1) % stretch >= stretch - LAGS).withColumn("stretch", F.col("stretch") + 1)
    both = rows.withColumn("own", F.lit(True)).unionByName(tail.withColumn("own", F.lit(False)))
    before = Window.partitionBy("stretch").orderBy("row_no").rowsBetween(-LAGS, -1)
    pairs = both.withColumn("earlier", F.reverse(F.collect_list("bits").over(before))).filter("own")
    pairs = pairs.select("bits", F.posexplode("earlier").alias("at", "other"))
    sums = pairs.groupBy((F.col("at") + 1).alias("lag")).agg(
        F.count("*").alias("n_pairs"), F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("other")))).alias("repeats"))
    variance = 36 * (n - 6) ** 2 / (n * n * (n - 1))
    found = sums.withColumn("expected", F.col("n_pairs") * 36 / n)
    found = found.withColumn("z", (F.col("repeats") - F.col("expected")) / F.sqrt(F.col("n_pairs") * variance))
    p = 2 * normal_upper_tail(F.abs("z"))
    return found.select(
        F.lit(game.name).alias("game"), "lag", "n_pairs", "repeats", "expected", "z", F.when(p < 1e-9, F.lit(0.0)).otherwise(p).alias("p_value"))


def draw_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether numbers return from each of the 30 draws before more or less often than chance."""
    power, mega = (_returns(read_table(spark, data_dir, g.draws_table), g) for g in (POWER, MEGA))
    return power.unionByName(mega)


# ---- the same results in plain SQL, as independent checks ---------------------

_GOOD_DRAWS = " UNION ALL ".join(
    f"""SELECT '{g.name}' AS game, {g.top_ball} AS top, draw_id, list_sort(balls) AS balls FROM (
      SELECT draw_id, [{', '.join(f'TRY_CAST({b} AS INTEGER)' for b in BALLS)}] AS balls FROM {g.draws_table})
    WHERE len(list_distinct(balls)) = 6 AND list_min(balls) >= 1 AND list_max(balls) <= {g.top_ball}"""
    for g in (POWER, MEGA)
)

_CHANCES = ", ".join(f"('{g.name}', {s}, {comb(g.top_ball - s, 6 - s) / comb(g.top_ball, 6)!r})" for g in (POWER, MEGA) for s in range(2, 7))

NUMBER_COMBINATIONS_SQL = f"""
WITH d AS ({_GOOD_DRAWS}),
s AS (SELECT game, [balls[k] FOR k IN [1, 2, 3, 4, 5, 6] IF (c >> (k - 1)) & 1 = 1] AS numbers FROM d, range(1, 64) r(c)),
t AS (SELECT game, numbers, COUNT(*) AS draws FROM s WHERE len(numbers) > 1 GROUP BY ALL HAVING COUNT(*) > 1),
n AS (SELECT game, COUNT(*) AS n FROM d GROUP BY game)
SELECT t.game, numbers, draws, n * chance AS expected, draws / (n * chance) AS ratio
FROM t JOIN n USING (game) JOIN (VALUES {_CHANCES}) c(game, size, chance) ON t.game = c.game AND len(numbers) = size
"""
