"""Questions that players ask of the draw history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions.text import int_or_null
from lotwise.games import BALLS, MAX3D, MAX3DPLUS, MAX3DPRO, MEGA, POWER, Game
from lotwise.operators.ordering import numbered, running_total
from lotwise.session import ship_package
from lotwise.sources.tables import read_table

#: Draws that one task replays.
REPLAYED = 20_000


def _balls() -> Column:
    """The main balls of a draw as numbers; NULL where the text is none."""
    return F.array(*[int_or_null(F.col(b)) for b in BALLS])


def number_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many Power draws have passed since each number was last drawn.

    Every stored draw counts, whether or not its balls are known.
    """
    draws = read_table(spark, data_dir, "power_draws").select("draw_id", "draw_date", _balls().alias("balls"))
    total = draws.select(F.count("*").alias("total"))
    upto = running_total(draws.select("draw_id", F.lit(1).alias("one")), "draw_id", "one", "before")
    last = (
        draws.select("draw_id", "draw_date", F.explode("balls").alias("number")).filter("number IS NOT NULL")
        .groupBy("number").agg(F.max(F.struct("draw_id", "draw_date")).alias("last"))
    )
    placed = last.select("number", "last.*").join(upto.select("draw_id", "before"), "draw_id")
    return placed.join(F.broadcast(total)).select(
        "number", F.col("draw_id").alias("last_draw_id"), F.col("draw_date").alias("last_draw_date"),
        (F.col("total") - F.col("before") - 1).cast("long").alias("draws_since"),
    )


def _uniformity(draws: DataFrame, game: Game, alpha: float) -> DataFrame:
    n = game.top_ball
    balls = draws.select(_balls().alias("balls"))
    good = (F.size(F.array_distinct("balls")) == 6) & F.forall("balls", lambda b: F.coalesce(b.between(1, n), F.lit(False)))
    counts = balls.filter(good).select(F.explode("balls").alias("number")).groupBy("number").agg(F.count("*").alias("f"))
    f = F.col("f").cast("double")
    sums = counts.agg(F.sum("f").alias("balls"), F.sum(f * f).alias("squares")).filter("balls > 0")
    mean = F.col("balls") / n
    chi = (F.col("squares") / mean - F.col("balls")) * (n - 1) / (n - 6)
    # With an even number of degrees of freedom the tail is a Poisson sum.
    half = F.col("chi_square") / 2
    terms = F.aggregate(
        F.sequence(F.lit(1), F.lit((n - 1) // 2 - 1)), F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda a, k: F.struct((a["term"] * half / k).alias("term"), (a["total"] + a["term"] * half / k).alias("total")),
        lambda a: a["total"],
    )
    p = F.exp(-half) * terms
    found = sums.select(F.lit(game.name).alias("game"), (F.col("balls") / 6).cast("long").alias("n_draws"), chi.alias("chi_square"))
    found = found.withColumn("p_value", F.when(p < 1e-9, F.lit(0.0)).otherwise(p))
    return found.withColumn("is_uniform", F.col("p_value") >= alpha)


def number_uniformity(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of whether all numbers of a game are equally likely.

    Counts draws with six different numbers in range.  Balls of one draw are
    not put back, which the factor (N - 1) / (N - 6) accounts for.
    """
    power, mega = (_uniformity(read_table(spark, data_dir, g.draws_table), g, alpha) for g in (POWER, MEGA))
    return power.unionByName(mega)


def jackpot_rollovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of Power draws that end with a jackpot win, and how the jackpot rose in each."""
    rows = read_table(spark, data_dir, "power_prizes").filter((F.col("prize") == POWER.top_tier) & F.col("draw_id").isNotNull())
    draws = rows.groupBy("draw_id").agg(
        F.coalesce(F.max(F.col("number_of_prizes") >= 1), F.lit(False)).alias("won"), F.max("prize_value").alias("value")
    )
    wins = running_total(draws.withColumn("win", F.col("won").cast("int")), "draw_id", "win", "wins")
    value = F.struct("value")
    return wins.groupBy((F.col("wins") + 1).cast("long").alias("run_no")).agg(
        F.min("draw_id").alias("first_draw_id"), F.max("draw_id").alias("last_draw_id"), F.count("*").alias("draws"),
        F.min_by(value, "draw_id")["value"].alias("first_value"), F.max_by(value, "draw_id")["value"].alias("last_value"),
        F.max("won").alias("won"),
    )


def three_digit_result_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each three-digit result came up in each prize tier.

    A result column of a draw counts once, however many times it is stored.
    """
    found = None
    for game in (MAX3D, MAX3DPLUS, MAX3DPRO):
        results = F.array(*[F.col(f"result_{k}") for k in range(1, game.result_width + 1)])
        rows = read_table(spark, data_dir, game.prizes_table).filter("draw_id IS NOT NULL AND prize IS NOT NULL")
        rows = rows.select(F.lit(game.name).alias("game"), "prize", "draw_id", F.posexplode(results).alias("place", "result"))
        found = rows if found is None else found.unionByName(rows)
    found = found.filter(F.col("result").rlike("^[0-9]{3}\\z")).distinct()
    return found.groupBy("game", "prize", "result").agg(F.count("*").alias("frequency"))


def _tickets(draws: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
    """Hot and cold tickets of six numbers for consecutive draws, given how often numbers came up before them."""
    draws = draws.sort_values("row_no")
    numbers = np.unique([*before.number, *(b for balls in draws.balls for b in balls if b is not None and b == b)]).astype(int)
    seen = np.zeros(len(numbers), np.int64)
    seen[np.searchsorted(numbers, before.number.astype(int))] = before.times
    rows = []
    for draw in draws.itertuples():
        balls = [int(b) for b in draw.balls if b is not None and b == b]
        if draw.row_no > 1:
            known = np.flatnonzero(seen)
            for kind, sign in (("hot", -1), ("cold", 1)):
                ticket = sorted(numbers[known[np.lexsort((numbers[known], sign * seen[known]))[:6]]].tolist())
                rows.append((draw.draw_id, kind, ticket, len(set(ticket) & set(balls)), draw.special in ticket))
        np.add.at(seen, np.searchsorted(numbers, balls), 1)
    return pd.DataFrame(rows, columns=["draw_id", "kind", "ticket", "matched", "special"])


def hot_cold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What tickets with the six hottest or coldest numbers so far would have won in each Power draw.

    The history is cut into stretches that are replayed side by side, each
    starting from the counts of all earlier ones.
    """
    ship_package(spark)
    draws = read_table(spark, data_dir, "power_draws").select("draw_id", _balls().alias("balls"), int_or_null("ball_special").alias("special"))
    rows = numbered(draws, "draw_id", [F.col("draw_id")], bucket_rows=REPLAYED)
    counts = rows.select("_bucket", F.explode("balls").alias("number")).filter("number IS NOT NULL").groupBy("_bucket", "number").agg(F.count("*").alias("n"))
    numbers, stretches = counts.select("number").distinct(), rows.select("_bucket").distinct()
    earlier = Window.partitionBy("number").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = numbers.join(F.broadcast(stretches.groupBy().agg(F.collect_set("_bucket").alias("all")))).select("number", F.explode("all").alias("_bucket"))
    before = every.join(counts, ["_bucket", "number"], "left").withColumn("times", F.sum("n").over(earlier)).filter("times > 0").select("_bucket", "number", "times")
    tickets = rows.groupBy("_bucket").cogroup(before.groupBy("_bucket")).applyInPandas(
        _tickets, "draw_id long, kind string, ticket array<int>, matched int, special boolean"
    )
    matched = F.col("matched")
    prize = (
        F.when(matched == 6, "Jackpot 1").when((matched == 5) & F.col("special"), "Jackpot 2").when(matched == 5, "First prize")
        .when(matched == 4, "Second prize").when(matched == 3, "Third prize")
    )
    label = F.lower(F.rtrim("prize"))
    values = read_table(spark, data_dir, "power_prizes").groupBy("draw_id", label.alias("label")).agg(F.max("prize_value").alias("value"))
    won = tickets.withColumn("prize", prize).withColumn("label", label)
    return won.join(values, ["draw_id", "label"], "left").select(
        "draw_id", "kind", "ticket", "matched", "prize",
        F.when(F.col("prize").isNull(), F.lit(0)).otherwise(F.col("value")).cast("long").alias("prize_value"),
    )


# ---- the same results in plain SQL, as independent checks ---------------------

_BALL_ROWS = " UNION ALL ".join(f"SELECT draw_id, draw_date, TRY_CAST(ball_{k} AS INTEGER) AS number FROM power_draws" for k in range(1, 7))

NUMBER_OVERDUE_SQL = f"""
WITH b AS ({_BALL_ROWS}),
l AS (SELECT number, MAX(draw_id) AS last_draw_id, (list(draw_date ORDER BY draw_id))[-1] AS last_draw_date FROM b WHERE number IS NOT NULL GROUP BY number)
SELECT l.*, (SELECT COUNT(*) FROM power_draws d WHERE d.draw_id > l.last_draw_id) AS draws_since FROM l
"""

JACKPOT_ROLLOVERS_SQL = """
WITH d AS (SELECT draw_id, COALESCE(bool_or(number_of_prizes >= 1), FALSE) AS won, MAX(prize_value) AS value
           FROM power_prizes WHERE prize = 'Jackpot 1' AND draw_id IS NOT NULL GROUP BY draw_id),
r AS (SELECT *, 1 + COALESCE(SUM(won::INT) OVER (ORDER BY draw_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run_no FROM d)
SELECT run_no, MIN(draw_id) AS first_draw_id, MAX(draw_id) AS last_draw_id, COUNT(*) AS draws,
       (list(value ORDER BY draw_id))[1] AS first_value, (list(value ORDER BY draw_id))[-1] AS last_value, bool_or(won) AS won
FROM r GROUP BY run_no
"""

_RESULT_ROWS = " UNION ALL ".join(
    f"SELECT '{game.name}' AS game, prize, draw_id, {k} AS place, result_{k} AS result FROM {game.prizes_table}"
    for game in (MAX3D, MAX3DPLUS, MAX3DPRO) for k in range(1, game.result_width + 1)
)

THREE_DIGIT_RESULT_FREQUENCY_SQL = f"""
SELECT game, prize, result, COUNT(DISTINCT (draw_id, place)) AS frequency FROM ({_RESULT_ROWS})
WHERE draw_id IS NOT NULL AND prize IS NOT NULL AND regexp_full_match(result, '[0-9]{{3}}') GROUP BY game, prize, result
"""
