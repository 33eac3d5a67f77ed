"""Where stored draws and their result pages disagree, and how to make them agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.games import FAMILIES, FAMILY_GAMES, Game
from lotwise.operators import pages as P
from lotwise.operators.upsert import key_violations, last_row_per_key, upsert_prizes
from lotwise.plans.load import LOG, chosen_pages, page_tables, record_pages, select_pages, valid_pages
from lotwise.session import work_path
from lotwise.sources.store import TableStore
from lotwise.sources.tables import SCHEMAS, conform, empty_table, read_table


def stored_draw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws whose stored rows differ from their newest valid page, for every stored table."""
    store = TableStore.create(spark, work_path(spark, "store"), data_dir)
    record_pages(store, read_table(spark, data_dir, "detail_pages"))
    return audit(store)


def audit(store: TableStore) -> DataFrame:
    """(table_name, draw_id, not_stored, not_on_page) of stored draws that differ from the parsed pages.

    Rows are compared as sets, without the rule text, which is derived.
    """
    found = None
    for family in FAMILIES:
        chosen = chosen_pages(select_pages(store.read(LOG), family))
        for table, rows in page_tables(chosen, family).items():
            stored = store.read(table).drop("winning_condition")
            differing = _differences(stored, rows.select(stored.columns), chosen).select(F.lit(table).alias("table_name"), "*")
            found = differing if found is None else found.unionByName(differing)
    return found


def _differences(stored: DataFrame, paged: DataFrame, draws: DataFrame) -> DataFrame:
    """(draw_id, not_stored, not_on_page) of those `draws` whose rows differ."""
    columns = stored.columns
    both = stored.withColumn("side", F.lit(1)).unionByName(paged.withColumn("side", F.lit(2)))
    sides = both.groupBy(*columns).agg(F.min("side").alias("first"), F.max("side").alias("last")).filter("first = last")
    counts = sides.groupBy("draw_id").agg(
        F.count_if(F.col("first") == 2).alias("not_stored"), F.count_if(F.col("first") == 1).alias("not_on_page")
    )
    return counts.join(draws.select("draw_id"), "draw_id", "left_semi")


# ---- repair ---------------------------------------------------------------------


def repair_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored tables of `data_dir` in a store of their own; one row per table says what changed."""
    store = TableStore.create(spark, work_path(spark, "store"), data_dir)
    record_pages(store, read_table(spark, data_dir, "detail_pages"))
    return repair(store)


def repair(store: TableStore) -> DataFrame:
    """Give every draw with a valid page exactly the rows of its newest one.

    Unlike a reload, this also removes rows: repeated ones, tiers that are not
    on the page and rows under another date.  Only the parts with a draw that
    differs are written, and the tables of a family change together.  Returns
    table_name, draws_changed, rows_removed, rows_added and stored_rows.
    """
    spark, report = store.spark, []
    for family in FAMILIES:
        chosen = chosen_pages(select_pages(store.read(LOG), family)).persist()
        changes, counts = {}, {}
        for table, rows in _right_rows(chosen, family).items():
            changed = _row_changes(store.read(table).join(chosen.select("draw_id"), "draw_id", "left_semi"), rows).persist()
            counts[table] = changed.agg(F.count("*"), F.coalesce(F.sum("removed"), F.lit(0)), F.coalesce(F.sum("added"), F.lit(0))).first()
            parts = store.rewrite(table, store.touched(changed), lambda stored: _replaced(stored, rows, changed))
            if table.endswith("_draws") and parts:
                bad = key_violations(store.read_parts(table, parts)).limit(5).collect()
                if bad:
                    raise ValueError(f"{table}: draw_id is not unique: {[r['draw_id'] for r in bad]}; nothing written")
            if parts:
                changes[table] = parts
            changed.unpersist()
        if changes:
            store.commit(changes)
        chosen.unpersist()
        report += [(table, *count, store.read(table).count()) for table, count in counts.items()]
    return spark.createDataFrame(report, "table_name string, draws_changed bigint, rows_removed bigint, rows_added bigint, stored_rows bigint")


def _right_rows(chosen: DataFrame, family: str) -> dict[str, DataFrame]:
    """The rows that a load of the chosen pages would leave in empty tables."""
    tables, spark = page_tables(chosen, family), chosen.sparkSession
    for game in FAMILY_GAMES[family]:
        tables[game.prizes_table] = upsert_prizes(empty_table(spark, game.prizes_table), tables[game.prizes_table], game)
    return {table: conform(rows, table) for table, rows in tables.items()}


def _row_changes(stored: DataFrame, right: DataFrame) -> DataFrame:
    """(draw_id, removed, added) for draws whose stored rows are not exactly the right ones; each row pairs with one other."""
    both = stored.select(*right.columns, F.lit(1).alias("surplus")).unionByName(right.withColumn("surplus", F.lit(-1)))
    rows = both.groupBy(*right.columns).agg(F.sum("surplus").alias("surplus")).filter("surplus != 0")
    removed, added = F.greatest("surplus", F.lit(0)), F.greatest(-F.col("surplus"), F.lit(0))
    return rows.groupBy("draw_id").agg(F.sum(removed).alias("removed"), F.sum(added).alias("added"))


def _replaced(stored: DataFrame, right: DataFrame, changed: DataFrame) -> DataFrame:
    draws = changed.select("draw_id")
    return stored.join(draws, "draw_id", "left_anti").unionByName(right.join(draws, "draw_id", "left_semi"))


# ---- corrections in the page log -------------------------------------------------


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What later valid pages of a draw changed, value by value, for every stored table."""
    store = TableStore.create(spark, work_path(spark, "store"), tables=())
    record_pages(store, read_table(spark, data_dir, "detail_pages"))
    return corrections(valid_pages(store.read(LOG)))


def with_earlier_page(pages: DataFrame) -> DataFrame:
    """Add `earlier`, what the valid page of the same draw fetched just before says (NULL for the first).

    Pages are compared day by day, and a day's first page with the last of the
    day before, so a draw that is fetched all the time does not end in one task.
    """
    draw, order = ["family", "draw_id"], F.struct("fetched_at", "fetch_id")
    page = F.struct("draw_date", "balls", "ball_special", "prizes")
    days = pages.withColumn("day", F.to_date("fetched_at")).withColumn("page", page)
    last = days.groupBy(*draw, "day").agg(F.max_by("page", order).alias("last"))
    before = last.select(*draw, "day", F.lag("last").over(Window.partitionBy(*draw).orderBy("day")).alias("before"))
    in_day = Window.partitionBy(*draw, "day").orderBy("fetched_at", "fetch_id")
    found = days.withColumn("in_day", F.lag("page").over(in_day)).join(before, [*draw, "day"])
    return found.withColumn("earlier", F.coalesce("in_day", "before")).drop("day", "in_day", "before")


def corrections(pages: DataFrame) -> DataFrame:
    """Every value that differs between a valid page of a draw and the one fetched before it.

    Tiers match by their exact name; the last row of a repeated one counts.  A
    tier that one of the pages lacks has NULL there.  Returns table_name,
    draw_id, fetch_id and fetched_at of the later page, prize ('' for draws),
    column_name, old_value, new_value, change (of counts and amounts).
    """
    changed = with_earlier_page(pages).filter(F.col("earlier").isNotNull() & ~F.col("earlier").eqNullSafe(F.col("page")))
    kept = ["family", "draw_id", "fetch_id", "fetched_at"]
    sides = changed.select(*kept, F.explode(F.array(
        F.struct(F.lit("old").alias("side"), F.col("earlier").alias("page")), F.struct(F.lit("new").alias("side"), "page"),
    )).alias("s")).select(*kept, "s.side", "s.page.*")
    found = None
    for family in FAMILIES:
        for game in FAMILY_GAMES[family]:
            for table in filter(None, (game.draws_table, game.prizes_table)):
                rows = _changed_values(sides.filter(F.col("family") == family), table, game)
                found = rows if found is None else found.unionByName(rows)
    return found


def _changed_values(sides: DataFrame, table: str, game: Game) -> DataFrame:
    more = ["fetch_id", "fetched_at", "side"]
    if table == game.draws_table:
        rows = P.draw_rows(sides, game, *more).withColumn("prize", F.lit(""))
    else:
        rows = last_row_per_key(P.prize_rows(sides, game, *more), ["draw_id", *more, "prize"])
    columns = [f.name for f in SCHEMAS[table].fields if f.name not in ("draw_id", "prize", "winning_condition")]

    def of(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.array(*[F.col(c).cast("string") for c in columns]))).alias(side)

    values = rows.groupBy("draw_id", "fetch_id", "fetched_at", "prize").agg(of("old"), of("new"))
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.get("old", F.lit(k)).alias("old_value"), F.get("new", F.lit(k)).alias("new_value"))
        for k, c in enumerate(columns)
    ])
    found = values.select("draw_id", "fetch_id", "fetched_at", "prize", F.inline(pairs)).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    number = F.col("column_name").isin("number_of_prizes", "prize_value")
    change = F.when(number, F.col("new_value").try_cast("bigint") - F.col("old_value").try_cast("bigint"))
    return found.select(
        F.lit(table).alias("table_name"), "draw_id", "fetch_id", "fetched_at", "prize", "column_name", "old_value", "new_value", change.alias("change"))
