"""The results of all games as one list, for people who open it in a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.games import BALLS, GAMES, Game
from lotwise.session import work_path
from lotwise.sources.tables import read_table

#: Rows of a spreadsheet, less the one with the column names.
SHEET_ROWS = 1_048_576 - 1


def _listed(values: list[str]) -> Column:
    """The texts that are there, separated by single spaces."""
    return F.array_join(F.filter(F.array(*[F.col(v) for v in values]), lambda v: v != ""), " ")


def _results(game: Game, prizes: DataFrame, draws: DataFrame | None) -> DataFrame:
    columns = ["draw_id", "draw_date", "prize", "results", "number_of_prizes", "prize_value"]
    if draws is None:
        rows = prizes.withColumn("results", _listed([f"result_{k}" for k in range(1, game.result_width + 1)]))
    else:
        balls = _listed(list(BALLS))
        if game.has_special:
            balls = F.concat(balls, F.when(F.col("ball_special") != "", F.concat(F.lit(" | "), "ball_special")).otherwise(""))
        drawn = draws.select(F.col("draw_id").alias("drawn_id"), F.col("draw_date").alias("drawn_on"), balls.alias("results"))
        both = prizes.withColumn("stored", F.lit(True)).join(drawn, F.col("draw_id") == F.col("drawn_id"), "full")
        rows = both.withColumn("draw_date", F.when(F.col("stored"), F.col("draw_date")).otherwise(F.col("drawn_on")))
        rows = rows.withColumn("draw_id", F.coalesce("draw_id", "drawn_id")).fillna("", ["results"])
    return rows.select(F.lit(game.name).alias("game"), *columns)


def all_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each stored prize tier of the five games, and for each draw without any."""
    found = None
    for game in GAMES.values():
        draws = read_table(spark, data_dir, game.draws_table) if game.is_ball_game else None
        rows = _results(game, read_table(spark, data_dir, game.prizes_table), draws)
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()


def write_sheets(results: DataFrame, path: str) -> None:
    """Write the list as CSV files with column names, in order of date and draw.

    No file has more rows than a sheet takes; file names are in the order of the list.
    """
    ordered = results.orderBy("draw_date", "draw_id", "game", "prize")
    ordered.write.option("header", True).option("maxRecordsPerFile", SHEET_ROWS).option("escape", '"').csv(path)


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of all results to spreadsheet files in the work folder, and return it."""
    results = all_results(spark, data_dir)
    write_sheets(results, work_path(spark, "published"))
    return results


# ---- the same results in plain SQL, as independent checks ---------------------


def _listed_sql(values) -> str:
    return f"array_to_string([v FOR v IN [{', '.join(values)}] IF v <> ''], ' ')"


def _results_sql(game: Game) -> str:
    if not game.is_ball_game:
        results = _listed_sql(f"result_{k}" for k in range(1, game.result_width + 1))
        return f"SELECT '{game.name}' AS game, draw_id, draw_date, prize, {results} AS results, number_of_prizes, prize_value FROM {game.prizes_table}"
    special = " || CASE WHEN ball_special <> '' THEN ' | ' || ball_special ELSE '' END" if game.has_special else ""
    balls = f"{_listed_sql(BALLS)}{special}"
    return f"""SELECT '{game.name}' AS game, p.draw_id, p.draw_date, prize, COALESCE(results, '') AS results, number_of_prizes, prize_value
      FROM {game.prizes_table} p LEFT JOIN (SELECT draw_id, {balls} AS results FROM {game.draws_table}) d ON p.draw_id = d.draw_id
    UNION ALL SELECT '{game.name}', draw_id, draw_date, NULL, {balls}, NULL, NULL FROM {game.draws_table}
      WHERE draw_id NOT IN (SELECT draw_id FROM {game.prizes_table} WHERE draw_id IS NOT NULL)"""


PUBLISH_RESULTS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(_results_sql(g) for g in GAMES.values()) + ")"
