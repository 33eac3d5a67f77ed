"""Loads of result pages into a table store.

Every fetched page is parsed once in the life of a store.  What it says is kept
as a compact row of the log `parsed_pages`, with the page itself only if it
can't be loaded, so this log is also the quarantine.  A load reads the log,
takes the newest valid page of each draw, writes the family's tables and makes
them current together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.games import FAMILY_GAMES, FAMILY_TABLES, Game
from lotwise.operators import pages as P
from lotwise.operators.upsert import date_conflicts, key_violations, upsert_draws, upsert_prizes
from lotwise.sources.store import TableStore

LOG = "parsed_pages"


def classified_pages(pages: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """Parsed and classified detail pages (see `lotwise.operators.pages`).

    `log` is the table that `pages` were selected from.  If it is read in fewer
    tasks than there are cores, pages are dealt out evenly first, as parsing
    costs far more than moving them; a large log is parsed where it is read.
    """
    if (pages if log is None else log).rdd.getNumPartitions() < pages.sparkSession.sparkContext.defaultParallelism:
        pages = pages.repartition("fetch_id")
    return P.classify_pages(P.parse_pages(pages))


def select_pages(
    pages: DataFrame, family: str | None = None, work: DataFrame | None = None, start: int | None = None, end: int | None = None
) -> DataFrame:
    """Pages of one family, of the IDs start..end, or of the draws in `work` (family, draw_id).

    Range bounds become Parquet filters; a work list is a semi join, which
    adaptive execution broadcasts when the list is small.
    """
    if family is not None:
        pages = pages.filter(F.col("family") == family)
    if start is not None:
        pages = pages.filter(F.col("draw_id") >= start)
    if end is not None:
        pages = pages.filter(F.col("draw_id") <= end)
    return pages if work is None else pages.join(work, ["family", "draw_id"], "left_semi")


def parsed_rows(pages: DataFrame, log: DataFrame | None = None) -> DataFrame:
    """A row of `parsed_pages` for every row of `pages`; copies of a fetch stay copies."""
    valid = F.col("reason").isNull()
    return classified_pages(pages, log).select(
        "fetch_id", "family", "draw_id", "url", "fetched_at", "http_status", "reason",
        F.when(~valid, F.col("html")).alias("html"), F.when(valid, P.any_content()).alias("content"),
    )


def new_parts(store: TableStore, detail_pages: DataFrame, **selection) -> dict:
    """Parse the selected pages that the store's log does not have yet; returns its new part, not yet visible."""
    pages = select_pages(detail_pages, **selection)
    if store.parts(LOG):
        pages = pages.join(store.read(LOG).select("fetch_id"), "fetch_id", "left_anti")
    return store.append(LOG, parsed_rows(pages, detail_pages))


def record_pages(store: TableStore, detail_pages: DataFrame, **selection) -> None:
    """Parse the selected pages that the store's log does not have yet, and add them to it."""
    store.commit({LOG: new_parts(store, detail_pages, **selection)})
    folded = store.fold(LOG)
    if folded:
        store.commit({LOG: folded})


def rejects(store: TableStore) -> DataFrame:
    """The quarantine: every parsed fetch that can't be loaded, with the reason and the whole page."""
    return store.read(LOG).filter(F.col("reason").isNotNull()).drop("content").dropDuplicates(["fetch_id"])


def valid_pages(parsed: DataFrame) -> DataFrame:
    """What the valid pages among rows of the log say."""
    return parsed.filter(F.col("reason").isNull()).select("family", "draw_id", "fetch_id", "fetched_at", "content.*")


def chosen_pages(parsed: DataFrame) -> DataFrame:
    """Content of the newest valid page of each draw."""
    return P.newest_valid(valid_pages(parsed))


def page_tables(chosen: DataFrame, family: str) -> dict[str, DataFrame]:
    """Rows that pages of `family` give for each of its stored tables; prize rows have a `row_pos`."""
    rows = {}
    for game in FAMILY_GAMES[family]:
        if game.is_ball_game:
            rows[game.draws_table] = P.draw_rows(chosen, game)
        rows[game.prizes_table] = P.prize_rows(chosen, game)
    return {table: rows[table] for table in FAMILY_TABLES[family]}


def load_family(store: TableStore, family: str, **selection) -> int:
    """Upsert what the log says about the selected draws into the family's tables, all at once.

    Returns how many draws were loaded.  Raises and leaves every table as it
    was if a draw is stored under another date or a draw_id would not stay unique.
    """
    chosen = chosen_pages(select_pages(store.read(LOG), family, **selection)).persist()
    try:
        touched = store.touched(chosen)
        rows = page_tables(chosen, family)
        changes = {}
        for game in FAMILY_GAMES[family] if touched else ():
            if game.is_ball_game:
                changes[game.draws_table] = _draws(store, game, rows[game.draws_table], touched)
            changes[game.prizes_table] = store.rewrite(
                game.prizes_table, touched, lambda stored: upsert_prizes(stored, rows[game.prizes_table], game)
            )
        if changes:
            store.commit(changes)
        return sum(touched.values())
    finally:
        chosen.unpersist()


def _draws(store: TableStore, game: Game, rows: DataFrame, touched: dict[int, int]) -> dict:
    table = game.draws_table
    try:
        parts = store.rewrite(table, touched, lambda stored: upsert_draws(stored, rows, game))
    except Exception:   # the upsert stops at the first conflict; say which there are
        conflicts = date_conflicts(store.read(table), rows).limit(5).collect()
        if not conflicts:
            raise
        listed = ", ".join(f"{r['draw_id']} ({r['stored_date']}, now {r['draw_date']})" for r in conflicts)
        raise ValueError(f"{table}: draws stored under another date: {listed}; nothing written") from None
    bad = key_violations(store.read_parts(table, parts)).limit(5).collect()
    if bad:
        raise ValueError(f"{table}: draw_id would not stay unique: {[r['draw_id'] for r in bad]}; nothing written")
    return parts


def run_load(store: TableStore, detail_pages: DataFrame, family: str, **selection) -> int:
    """Load the selected draws of one family from a page log; returns how many were loaded."""
    record_pages(store, detail_pages, family=family, **selection)
    return load_family(store, family, **selection)
