"""Statistics of the stored draw and prize tables.

Each function reads the tables it needs from a folder of tables and returns
a lazy DataFrame; nothing is collected except the few scalars that size a
generated range (see `lotwise.operators.ordering` and `stats.shapiro_wilk`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.games import BALLS, GAMES, MEGA, POWER, Game
from lotwise.operators import features as FT
from lotwise.operators import frequency as FQ
from lotwise.operators import stats as ST
from lotwise.operators.ordering import numbered, with_previous
from lotwise.operators.upsert import rewrite_conditions
from lotwise.session import work_path
from lotwise.sources.store import TableStore
from lotwise.sources.tables import read_table

POSITIONS = list(BALLS) + ["ball_special"]


def _power_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_draws")


def enriched_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power draws with integer balls, gaps, ball sum and weekday."""
    return FT.enriched_draws(_power_draws(spark, data_dir))


def first_draws(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n enriched Power draws with the smallest IDs, numbered 1..n."""
    enriched = FT.enriched_draws(_power_draws(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in enriched.columns]
    # A top-n: each partition keeps its n smallest rows, so numbering the
    # at most n survivors in one task is cheap.
    top = enriched.orderBy(*order).limit(n)
    return top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _gaps_long(enriched: DataFrame) -> DataFrame:
    return enriched.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("gap"), F.col(g).alias("value")) for g in FT.GAPS
    ])).alias("g")).select("g.gap", "g.value").filter(F.col("value").isNotNull())


def gap_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each value of each of the five gaps occurs."""
    gaps = _gaps_long(FT.enriched_draws(_power_draws(spark, data_dir)))
    return gaps.groupBy("gap", "value").agg(F.count(F.lit(1)).alias("frequency"))


def gap_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of each gap."""
    return ST.box(_gaps_long(FT.enriched_draws(_power_draws(spark, data_dir))), "value", ["gap"])


def _sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.enriched_draws(_power_draws(spark, data_dir)).select("total_number")


def sum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the Power ball sum."""
    return ST.describe(_sums(spark, data_dir), "total_number")


def sum_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.box(_sums(spark, data_dir), "total_number")


def sum_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.histogram(_sums(spark, data_dir), "total_number")


def sum_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.kde(_sums(spark, data_dir), "total_number")


def sum_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of the Power ball sum."""
    return ST.shapiro_wilk(_sums(spark, data_dir).filter(F.col("total_number").isNotNull()), "total_number")


def mega_sum_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of the Mega ball sum (draws with six integer balls)."""
    return ST.shapiro_wilk(FT.ball_sums(read_table(spark, data_dir, "mega_draws")), "total_number")


# ---- frequencies ------------------------------------------------------------


def number_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each number among the six main Power balls."""
    return FQ.number_frequency(_power_draws(spark, data_dir), list(BALLS))


def mega_number_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.number_frequency(read_table(spark, data_dir, "mega_draws"), list(BALLS))


def position_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of each Power ball position, special ball included."""
    return FQ.position_frequency(_power_draws(spark, data_dir), POSITIONS)


def position_frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the per-position counts."""
    freq = position_frequency(spark, data_dir)
    return ST.describe(freq, "frequency", ["position"])


def frequency_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.box(number_frequency(spark, data_dir), "frequency")


def position_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.position_ranking(position_frequency(spark, data_dir))


def frequency_spiral(spark: SparkSession, data_dir: str) -> DataFrame:
    return FQ.frequency_spiral(number_frequency(spark, data_dir))


def hot_cold_numbers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return FQ.hot_cold(number_frequency(spark, data_dir), k)


def table_profile(spark: SparkSession, data_dir: str, table: str = "power_draws") -> DataFrame:
    """Type, non-NULL count and row count of each column of a stored table."""
    return FQ.table_profile(read_table(spark, data_dir, table))


# ---- prizes -----------------------------------------------------------------


def _prizes(spark: SparkSession, data_dir: str, game: Game) -> DataFrame:
    return read_table(spark, data_dir, game.prizes_table)


def total_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.total_payout(_prizes(spark, data_dir, POWER))


def mega_total_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.total_payout(_prizes(spark, data_dir, MEGA))


def jackpot_series(spark: SparkSession, data_dir: str, tier: str = "Jackpot 1") -> DataFrame:
    return FT.jackpot_series(_prizes(spark, data_dir, POWER), tier)


def _growth(prizes: DataFrame, tier: str) -> DataFrame:
    """Draw-to-draw growth of a tier's value in stored-row order, floored at 0."""
    series = FT.jackpot_series(prizes, tier)
    order = [F.col("draw_id").asc_nulls_first(), F.col("draw_date").asc_nulls_first(),
             F.col("prize_value").asc_nulls_first()]
    ranked = with_previous(numbered(series, "draw_id", order), "prize_value", "_prev")
    delta = F.coalesce(F.greatest(F.lit(0), F.col("prize_value") - F.col("_prev")), F.lit(0)).cast("bigint")
    return ranked.select(
        "row_no", "draw_id", "draw_date", "prize_value",
        delta.alias("delta_value"), (delta / F.lit(1e9)).alias("delta_billions"),
    )


def jackpot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _growth(_prizes(spark, data_dir, POWER), POWER.top_tier)


def mega_jackpot_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _growth(_prizes(spark, data_dir, MEGA), MEGA.top_tier)


def jackpot_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.jackpot_wins(_prizes(spark, data_dir, POWER), POWER.top_tier)


def _jackpot_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.jackpot_draws(_power_draws(spark, data_dir), _prizes(spark, data_dir, POWER), POWER.top_tier)


def jackpot_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return _jackpot_draws(spark, data_dir)


def jackpot_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.weekday_counts(_jackpot_draws(spark, data_dir))


def jackpot_number_frequency(spark: SparkSession, data_dir: str, positions: int = 5) -> DataFrame:
    """Numbers of the jackpot-winning draws over ball_1..ball_positions."""
    draws = _jackpot_draws(spark, data_dir)
    return FQ.number_frequency(draws, [f"ball_{i}" for i in range(1, positions + 1)])


def jackpot_gap_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.box(_gaps_long(_jackpot_draws(spark, data_dir)), "value", ["gap"])


def jackpot_sum_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.histogram(_jackpot_draws(spark, data_dir), "total_number")


def jackpot_sum_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.kde(_jackpot_draws(spark, data_dir), "total_number")


def _conditions(spark: SparkSession, data_dir: str, game_name: str) -> DataFrame:
    """Rewrite the rule texts of a stored prize table and return what is stored then."""
    game = GAMES[game_name]
    store = TableStore.create(spark, work_path(spark, "store"), data_dir, (game.prizes_table,))
    parts = store.map_rows(game.prizes_table, lambda stored: rewrite_conditions(stored, game))
    store.commit({game.prizes_table: parts})
    return store.read(game.prizes_table).select("draw_id", "draw_date", "prize", "winning_condition")


def winning_conditions_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conditions(spark, data_dir, "power")


def winning_conditions_mega(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conditions(spark, data_dir, "mega")


def winning_conditions_max3d(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conditions(spark, data_dir, "max3d")


def winning_conditions_max3dplus(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conditions(spark, data_dir, "max3dplus")


def winning_conditions_max3dpro(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conditions(spark, data_dir, "max3dpro")


def prize_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prize tiers stored for one draw under two or more dates, per game."""
    parts = []
    for name in ("power", "mega", "max3d", "max3dplus", "max3dpro"):
        parts.append(
            _prizes(spark, data_dir, GAMES[name])
            .select(F.lit(name).alias("game"), "draw_id", "prize", "draw_date")
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.filter(F.col("draw_id").isNotNull() & F.col("prize").isNotNull())
        .groupBy("game", "draw_id", "prize")
        .agg(F.countDistinct("draw_date").alias("n_dates"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_dates") >= 2)
    )


# ---- the same results in plain SQL, as independent checks ---------------------
# Each constant states one query's result over the stored tables registered as
# views under their own names; tests compare the DataFrame with it.

_INT_BALLS = ", ".join(f"TRY_CAST(ball_{i} AS INTEGER) AS ball_{i}" for i in range(1, 7))

ENRICHED_DRAWS_SQL = f"""
WITH b AS (SELECT draw_id, draw_date, {_INT_BALLS} FROM power_draws)
SELECT draw_id, draw_date, ball_1, ball_2, ball_3, ball_4, ball_5, ball_6,
       ball_2 - ball_1 AS delta_1_2, ball_3 - ball_2 AS delta_2_3, ball_4 - ball_3 AS delta_3_4,
       ball_5 - ball_4 AS delta_4_5, ball_6 - ball_5 AS delta_5_6,
       ball_1 + ball_2 + ball_3 + ball_4 + ball_5 + ball_6 AS total_number,
       strftime(draw_date, '%a') AS weekday
FROM b
"""

NUMBER_FREQUENCY_SQL = """
SELECT number, COUNT(*) AS frequency FROM (
  SELECT TRY_CAST(v AS INTEGER) AS number FROM power_draws
  UNPIVOT (v FOR position IN (ball_1, ball_2, ball_3, ball_4, ball_5, ball_6))
) WHERE number IS NOT NULL GROUP BY number
"""

MEGA_NUMBER_FREQUENCY_SQL = NUMBER_FREQUENCY_SQL.replace("power_draws", "mega_draws")

POSITION_FREQUENCY_SQL = """
SELECT position, number, COUNT(*) AS frequency FROM (
  SELECT position, TRY_CAST(v AS INTEGER) AS number FROM power_draws
  UNPIVOT (v FOR position IN (ball_1, ball_2, ball_3, ball_4, ball_5, ball_6, ball_special))
) WHERE number IS NOT NULL GROUP BY position, number
"""

POSITION_RANKING_SQL = f"""
WITH f AS ({POSITION_FREQUENCY_SQL})
SELECT position, number, frequency,
       CAST(row_number() OVER (PARTITION BY position ORDER BY frequency DESC, number) AS INTEGER) AS rank,
       CASE WHEN number = max(number) OVER (PARTITION BY position) THEN 'max'
            WHEN number = min(number) OVER (PARTITION BY position) THEN 'min' END AS extreme
FROM f
"""

POSITION_FREQUENCY_SUMMARY_SQL = f"""
WITH f AS ({POSITION_FREQUENCY_SQL})
SELECT position, COUNT(*) AS count, AVG(frequency) AS mean, STDDEV_SAMP(frequency) AS std,
       MIN(frequency) AS min, quantile_cont(frequency, 0.25) AS q1, quantile_cont(frequency, 0.5) AS median,
       quantile_cont(frequency, 0.75) AS q3, MAX(frequency) AS max
FROM f GROUP BY position
"""

HOT_COLD_NUMBERS_SQL = f"""
WITH f AS ({NUMBER_FREQUENCY_SQL})
SELECT * FROM (
  SELECT 'hot' AS kind, CAST(row_number() OVER (ORDER BY frequency DESC, number) AS INTEGER) AS rank, number, frequency FROM f
  UNION ALL
  SELECT 'cold', CAST(row_number() OVER (ORDER BY frequency, number) AS INTEGER), number, frequency FROM f
) WHERE rank <= 3
"""

FREQUENCY_SPIRAL_SQL = f"""
WITH f AS ({NUMBER_FREQUENCY_SQL}),
r AS (SELECT number, frequency, CAST(row_number() OVER (ORDER BY frequency, number) - 1 AS INTEGER) AS rank,
             COUNT(*) OVER () AS n, MIN(frequency) OVER () AS lo FROM f),
t AS (SELECT *, CASE WHEN n > 1 THEN 4 * pi() * rank / (n - 1) ELSE 0.0 END AS theta FROM r)
SELECT number, frequency, rank, (0.5 + 0.2 * theta) * cos(theta) AS x, (0.5 + 0.2 * theta) * sin(theta) AS y,
       CAST((frequency - lo) * 100 + 100 AS BIGINT) AS size
FROM t
"""

GAP_FREQUENCY_SQL = f"""
WITH e AS ({ENRICHED_DRAWS_SQL})
SELECT gap, value, COUNT(*) AS frequency FROM (
  SELECT gap, value FROM e UNPIVOT (value FOR gap IN (delta_1_2, delta_2_3, delta_3_4, delta_4_5, delta_5_6))
) WHERE value IS NOT NULL GROUP BY gap, value
"""

SUM_SUMMARY_SQL = f"""
WITH e AS ({ENRICHED_DRAWS_SQL})
SELECT COUNT(total_number) AS count, AVG(total_number) AS mean, STDDEV_SAMP(total_number) AS std,
       MIN(total_number) AS min, quantile_cont(total_number, 0.25) AS q1,
       quantile_cont(total_number, 0.5) AS median, quantile_cont(total_number, 0.75) AS q3,
       MAX(total_number) AS max
FROM e WHERE total_number IS NOT NULL
"""


def _box_sql(source: str, value: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    by = f"GROUP BY {group}" if group else ""
    on = f"USING ({group})" if group else "ON TRUE"
    return f"""
WITH src AS ({source}),
q AS (SELECT {g}quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
             quantile_cont({value}, 0.75) AS q3 FROM src WHERE {value} IS NOT NULL {by}),
j AS (SELECT src.*, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
      FROM src JOIN q {on} WHERE {value} IS NOT NULL)
SELECT {g}ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median, ANY_VALUE(q3) AS q3,
       CAST(MIN({value}) FILTER (WHERE {value} >= lo) AS DOUBLE) AS whisker_lo,
       CAST(MAX({value}) FILTER (WHERE {value} <= hi) AS DOUBLE) AS whisker_hi,
       COUNT(*) FILTER (WHERE {value} < lo OR {value} > hi) AS n_outliers,
       COALESCE(list_sort(list_distinct(list(CAST({value} AS DOUBLE)) FILTER (WHERE {value} < lo OR {value} > hi))),
                CAST([] AS DOUBLE[])) AS outliers
FROM j {by}
"""


SUM_BOX_SQL = _box_sql(ENRICHED_DRAWS_SQL, "total_number", None)
FREQUENCY_BOX_SQL = _box_sql(NUMBER_FREQUENCY_SQL, "frequency", None)
GAP_BOX_SQL = _box_sql(
    f"SELECT gap, value FROM ({ENRICHED_DRAWS_SQL}) "
    "UNPIVOT (value FOR gap IN (delta_1_2, delta_2_3, delta_3_4, delta_4_5, delta_5_6))",
    "value", "gap",
)

_PAYOUT = """
SELECT draw_id, draw_date,
       COALESCE(SUM(CAST(number_of_prizes AS BIGINT) * prize_value), 0) AS total_prize,
       COALESCE(SUM(CAST(number_of_prizes AS BIGINT) * prize_value), 0) / 1e9 AS total_billions
FROM {table} WHERE draw_id IS NOT NULL GROUP BY draw_id, draw_date
"""
TOTAL_PAYOUT_SQL = _PAYOUT.format(table="power_prizes")
MEGA_TOTAL_PAYOUT_SQL = _PAYOUT.format(table="mega_prizes")

JACKPOT_SERIES_SQL = "SELECT draw_id, draw_date, prize_value FROM power_prizes WHERE prize = 'Jackpot 1'"
JACKPOT_WINS_SQL = JACKPOT_SERIES_SQL + " AND number_of_prizes >= 1"
JACKPOT_DRAWS_SQL = f"""
SELECT * FROM ({ENRICHED_DRAWS_SQL}) e
WHERE draw_id IN (SELECT draw_id FROM ({JACKPOT_WINS_SQL}) WHERE draw_id IS NOT NULL)
"""
JACKPOT_WEEKDAY_COUNTS_SQL = f"""
WITH d AS (SELECT * FROM (VALUES (0, 'Mon'), (1, 'Tue'), (2, 'Wed'), (3, 'Thu'), (4, 'Fri'), (5, 'Sat'), (6, 'Sun'))
           AS t(weekday_no, weekday)),
w AS (SELECT (isodow(draw_date) - 1) AS weekday_no, COUNT(*) AS wins FROM ({JACKPOT_DRAWS_SQL})
      WHERE draw_date IS NOT NULL GROUP BY 1)
SELECT CAST(d.weekday_no AS INTEGER) AS weekday_no, d.weekday, COALESCE(w.wins, 0) AS wins
FROM d LEFT JOIN w USING (weekday_no)
"""
JACKPOT_NUMBER_FREQUENCY_SQL = f"""
SELECT number, COUNT(*) AS frequency FROM (
  SELECT v AS number FROM ({JACKPOT_DRAWS_SQL}) UNPIVOT (v FOR position IN (ball_1, ball_2, ball_3, ball_4, ball_5))
) WHERE number IS NOT NULL GROUP BY number
"""
JACKPOT_GAP_BOX_SQL = _box_sql(
    f"SELECT gap, value FROM ({JACKPOT_DRAWS_SQL}) "
    "UNPIVOT (value FOR gap IN (delta_1_2, delta_2_3, delta_3_4, delta_4_5, delta_5_6))",
    "value", "gap",
)

_GROWTH = """
WITH s AS (SELECT draw_id, draw_date, prize_value,
                  row_number() OVER (ORDER BY draw_id NULLS FIRST, draw_date NULLS FIRST, prize_value NULLS FIRST) AS row_no
           FROM {table} WHERE prize = '{tier}')
SELECT row_no, draw_id, draw_date, prize_value,
       COALESCE(GREATEST(0, prize_value - LAG(prize_value) OVER (ORDER BY row_no)), 0) AS delta_value,
       COALESCE(GREATEST(0, prize_value - LAG(prize_value) OVER (ORDER BY row_no)), 0) / 1e9 AS delta_billions
FROM s
"""
JACKPOT_GROWTH_SQL = _GROWTH.format(table="power_prizes", tier="Jackpot 1")
MEGA_JACKPOT_GROWTH_SQL = _GROWTH.format(table="mega_prizes", tier="Jackpot")


def _conditions_sql(table: str, game: Game) -> str:
    cases = " ".join(
        f"WHEN '{label}' THEN '{text}'" for label, text in game.rules.items()
    )
    return (
        f"SELECT draw_id, draw_date, prize, CASE lower(rtrim(prize)) {cases} "
        f"ELSE '{game.default_rule}' END AS winning_condition FROM {table}"
    )


WINNING_CONDITIONS_POWER_SQL = _conditions_sql("power_prizes", GAMES["power"])
WINNING_CONDITIONS_MEGA_SQL = _conditions_sql("mega_prizes", GAMES["mega"])
WINNING_CONDITIONS_MAX3D_SQL = _conditions_sql("max3d_prizes", GAMES["max3d"])
WINNING_CONDITIONS_MAX3DPLUS_SQL = _conditions_sql("max3dplus_prizes", GAMES["max3dplus"])
WINNING_CONDITIONS_MAX3DPRO_SQL = _conditions_sql("max3dpro_prizes", GAMES["max3dpro"])

PRIZE_DATE_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS game, draw_id, prize, COUNT(DISTINCT draw_date) AS n_dates, COUNT(*) AS n_rows "
    f"FROM {g}_prizes WHERE draw_id IS NOT NULL AND prize IS NOT NULL "
    f"GROUP BY draw_id, prize HAVING COUNT(DISTINCT draw_date) >= 2"
    for g in ("power", "mega", "max3d", "max3dplus", "max3dpro")
)
