"""Loads of result pages into the stored draw and prize tables.

Two kinds of load exist for every page family:

* a *sync* loads the draws missing from the stored tables, up to the latest
  ID the listing pages announce, and does nothing when none is missing;
* a *backfill* reloads an ID range whatever is stored, which is how a stale
  stored draw is corrected.

Both pick, for each draw, the newest valid fetch from the page log, cut it
into rows and upsert those rows (`lotwise.plans.load`).  The functions named
after a table run the load over a new store that takes over the tables in
`data_dir`, and return the table that the load committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.games import FAMILY_TABLES
from lotwise.operators import pages as P
from lotwise.operators.worklist import missing_draw_ids as _missing_ids
from lotwise.plans.load import classified_pages, record_pages, rejects, run_load
from lotwise.session import work_path
from lotwise.sources.store import TableStore
from lotwise.sources.tables import STORED_TABLES, read_table


def read_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in STORED_TABLES}


def latest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.listing_latest_ids(read_table(spark, data_dir, "listing_pages"))


def synced(spark: SparkSession, data_dir: str, family: str) -> TableStore:
    """A store after loading the draws that either of the family's tables lacks."""
    store = TableStore.create(spark, work_path(spark, "store"), data_dir, FAMILY_TABLES[family])
    latest = latest_ids(spark, data_dir).filter(F.col("family") == family)
    work = _missing_ids(spark, latest, {t: store.read(t) for t in FAMILY_TABLES[family]}).select("family", "draw_id").persist()
    run_load(store, read_table(spark, data_dir, "detail_pages"), family, work=work)
    work.unpersist()
    return store


def backfilled(spark: SparkSession, data_dir: str, family: str, start: int = 1, end: int | None = None) -> TableStore:
    """A store after reloading draws start..end (default: every fetched draw from start)."""
    store = TableStore.create(spark, work_path(spark, "store"), data_dir, FAMILY_TABLES[family])
    run_load(store, read_table(spark, data_dir, "detail_pages"), family, start=start, end=end)
    return store


# ---- page-log queries -------------------------------------------------------


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail-page fetches that cannot be loaded, with the first reason.

    Parses the log into a store and lists its quarantine, which has the whole pages too.
    """
    store = TableStore.create(spark, work_path(spark, "store"), tables=())
    record_pages(store, read_table(spark, data_dir, "detail_pages"))
    return rejects(store).select("fetch_id", "family", "draw_id", "reason")


def latest_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draw, the newest valid fetch that loads use."""
    classified = classified_pages(read_table(spark, data_dir, "detail_pages"))
    valid = classified.filter(F.col("reason").isNull()).select("family", "draw_id", "fetch_id", "fetched_at")
    return P.newest_valid(valid)


def latest_draw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published draw ID per family, from the listing pages."""
    return latest_ids(spark, data_dir)


def missing_draw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs up to each family's latest that some of its stored tables lack."""
    return _missing_ids(spark, latest_ids(spark, data_dir), read_stored(spark, data_dir))


# ---- per-table results of the loads -----------------------------------------


def sync_power_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "power").read("power_draws")


def sync_power_prizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "power").read("power_prizes")


def sync_mega_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "mega").read("mega_draws")


def sync_mega_prizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "mega").read("mega_prizes")


def sync_max3dpro(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "max3dpro").read("max3dpro_prizes")


def sync_max3d(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "max3d").read("max3d_prizes")


def sync_max3dplus(spark: SparkSession, data_dir: str) -> DataFrame:
    return synced(spark, data_dir, "max3d").read("max3dplus_prizes")


def backfill_power_draws(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "power", start, end).read("power_draws")


def backfill_power_prizes(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "power", start, end).read("power_prizes")


def backfill_mega_draws(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "mega", start, end).read("mega_draws")


def backfill_mega_prizes(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "mega", start, end).read("mega_prizes")


def backfill_max3dpro(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "max3dpro", start, end).read("max3dpro_prizes")


def backfill_max3d(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "max3d", start, end).read("max3d_prizes")


def backfill_max3dplus(spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None) -> DataFrame:
    return backfilled(spark, data_dir, "max3d", start, end).read("max3dplus_prizes")


# ---- the same results in plain SQL, as independent checks ---------------------
# Listing pages are regular enough that a pattern finds the first link of the
# first table body; the jobs themselves parse the markup.

LATEST_DRAW_IDS_SQL = r"""
WITH p AS (
  SELECT family,
         TRY_CAST(trim(regexp_extract(html, '(?s)<tbody[^>]*>.*?<a[^>]*>([^<]*)</a>', 1), E' \t\n\r') AS BIGINT) AS latest
  FROM listing_pages WHERE http_status = 200 AND html IS NOT NULL
)
SELECT family, MAX(latest) AS latest_draw_id FROM p WHERE latest IS NOT NULL GROUP BY family
"""

MISSING_DRAW_IDS_SQL = f"""
WITH l AS ({LATEST_DRAW_IDS_SQL}),
present AS (
  SELECT 'power' AS family, draw_id FROM power_draws WHERE draw_id IN (SELECT draw_id FROM power_prizes)
  UNION ALL SELECT 'mega', draw_id FROM mega_draws WHERE draw_id IN (SELECT draw_id FROM mega_prizes)
  UNION ALL SELECT 'max3dpro', draw_id FROM max3dpro_prizes
  UNION ALL SELECT 'max3d', draw_id FROM max3d_prizes WHERE draw_id IN (SELECT draw_id FROM max3dplus_prizes)
),
ids AS (SELECT l.family, r.range AS draw_id FROM l, range(1, l.latest_draw_id + 1) r)
SELECT family, draw_id, CASE WHEN length(CAST(draw_id AS VARCHAR)) >= 5 THEN CAST(draw_id AS VARCHAR)
                             ELSE lpad(CAST(draw_id AS VARCHAR), 5, '0') END AS draw_key
FROM ids WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.family = ids.family AND p.draw_id = ids.draw_id)
"""
