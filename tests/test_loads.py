"""Upserts, work lists, the table store and the daily sync."""

import os
import tempfile
import threading
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lotwise.games import POWER, POWER as G
from lotwise.operators import pages as P
from lotwise.operators.upsert import upsert_draws, upsert_prizes
from lotwise.operators.worklist import draw_id_range, missing_draw_ids
from lotwise.plans import corrections, ingest
from lotwise.plans.load import LOG, chosen_pages, parsed_rows, rejects, run_load, select_pages
from lotwise.session import side_by_side
from lotwise.sources.store import TableStore
from lotwise.sources.tables import SCHEMAS, read_table


def draws(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["power_draws"])


def test_upsert_draws_replaces_and_inserts(spark):
    d = date(2024, 1, 2)
    target = draws(spark, [(1, d, "01", "02", "03", "04", "05", "06", "07"),
                           (2, d, "11", "12", "13", "14", "15", "16", "17")])
    batch = draws(spark, [(2, d, "21", "22", "23", "24", "25", "26", "27"),
                          (3, d, "31", "32", "33", "34", "35", "36", "37")])
    out = {r["draw_id"]: r["ball_1"] for r in upsert_draws(target, batch, POWER).collect()}
    assert out == {1: "01", 2: "21", 3: "31"}
    again = upsert_draws(upsert_draws(target, batch, POWER), batch, POWER)
    assert again.count() == 3


def test_upsert_draws_date_conflict_fails(spark):
    target = draws(spark, [(1, date(2024, 1, 2), "01", "02", "03", "04", "05", "06", "07")])
    batch = draws(spark, [(1, date(2024, 1, 3), "01", "02", "03", "04", "05", "06", "07")])
    with pytest.raises(Exception):
        upsert_draws(target, batch, POWER).collect()


def test_upsert_prizes_later_row_wins_and_rule_text(spark):
    d = date(2024, 1, 2)
    target = spark.createDataFrame(
        [("First prize", 1, 10, 1, d, None), ("Jackpot 1 ", 0, 5, 1, d, "x")], SCHEMAS["power_prizes"]
    )
    batch = spark.createDataFrame(
        [(1, d, 0, "First prize", 7, 20), (1, d, 1, "First prize", 8, 30), (1, d, 2, "Second prize", 2, 3)],
        "draw_id bigint, draw_date date, row_pos int, prize string, number_of_prizes int, prize_value bigint",
    )
    out = {r["prize"]: r for r in upsert_prizes(target, batch, G).collect()}
    assert (out["First prize"]["number_of_prizes"], out["First prize"]["prize_value"]) == (8, 30)
    assert out["First prize"]["winning_condition"].startswith("Match 5 numbers among")
    assert out["Second prize"]["winning_condition"].startswith("Match 4 numbers among")
    assert out["Jackpot 1 "]["winning_condition"] == "x"


def test_draw_keys_and_empty_range(spark):
    assert draw_id_range(spark, 5, 3).count() == 0
    keys = {r["draw_id"]: r["draw_key"] for r in draw_id_range(spark, 7, 7).union(draw_id_range(spark, 150000, 150000)).collect()}
    assert keys == {7: "00007", 150000: "150000"}


def test_missing_ids_any_table(spark):
    latest = spark.createDataFrame([("power", 6)], "family string, latest_draw_id bigint")
    ids = lambda xs: spark.createDataFrame([(x,) for x in xs], "draw_id bigint")
    stored = {"power_draws": ids([1, 2, 4]), "power_prizes": ids([1, 4, 5])}
    got = sorted(r["draw_id"] for r in missing_draw_ids(spark, latest, stored).collect())
    assert got == [2, 3, 5, 6]


def test_backfill_empty_range_changes_nothing(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    before = read_table(spark, data_dir, "power_draws")
    after = ingest.backfill_power_draws(spark, data_dir, start=5, end=3)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_backfill_corrects_stale_draws(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    loaded = ingest.backfill_power_draws(spark, data_dir)
    # every draw with a valid page now carries that page's balls: reloading changes nothing
    pages = select_pages(read_table(spark, data_dir, "detail_pages"), "power")
    page_draws = P.draw_rows(chosen_pages(parsed_rows(pages)), POWER)
    assert page_draws.count() > 0 and page_draws.exceptAll(loaded).count() == 0


# ---- loads of hand-written pages (all values are made up for the tests) ----------

BALL_PAGE = """<div class="chitietketqua_title"><h5><b>#{id:05d}</b> <b>{date}</b></h5></div>
<div class="day_so_ket_qua_v2">{balls}</div>
<div class="table-responsive"><table><thead><tr><th>Giải thưởng</th><th>Kết quả</th><th>Số lượng giải</th><th>Giá trị giải (đồng)</th></tr></thead>
<tbody><tr><td>Jackpot 1</td><td>o</td><td>{winners}</td><td>30.000.000.000</td></tr>
<tr><td>Giải Nhất</td><td>o</td><td>12</td><td>40.000.000 đồng</td></tr></tbody></table></div>"""


def ball_page(id, day, balls="010203040506", special="|07", winners="1"):
    spans = "".join(f"<span>{balls[k:k + 2]}</span>" for k in range(0, 12, 2))
    if special:
        spans += f"<i>|</i><span>{special[1:]}</span>"
    return BALL_PAGE.format(id=id, date=day, balls=spans, winners=winners)


def digit_page(day, tiers):
    rows = "".join(
        f"<tr><td>{label}</td><td>{''.join(f'<span class=red>{r}</span>' for r in results)}</td><td>{count}</td><td>1.000</td></tr>"
        for label, results, count in tiers
    )
    return (f'<div class="chitietketqua_title"><h5><b>#1</b><b>{day}</b></h5></div>'
            f'<table class="chitietketqua_table"><tr><th>a</th></tr>{rows}</table>')


def fetches(spark, rows, first=0):
    """Page-log rows (family, draw_id, html); fetch IDs, from `first` on, and times rise in the given order."""
    log = [(k, family, id, "u", datetime(2024, 1, 1, 0, k), 200 if html else 503, html) for k, (family, id, html) in enumerate(rows, first)]
    return spark.createDataFrame(log, SCHEMAS["detail_pages"])


def listing(spark, latest):
    page = "<table><tbody><tr><td><a>{:05d}</a></td></tr></tbody></table>"
    rows = [(k, family, "u", datetime(2024, 1, 1), 200, page.format(id)) for k, (family, id) in enumerate(latest.items())]
    return spark.createDataFrame(rows, SCHEMAS["listing_pages"])


@pytest.fixture
def store(spark, tmp_path):
    return TableStore.create(spark, str(tmp_path / "store"), part_ids=10)


def stored_rows(store, table, *columns):
    return sorted(tuple(r) for r in store.read(table).select(*columns).collect())


def test_one_new_draw_leaves_other_files_alone(spark, store):
    page = lambda id: ("power", id, ball_page(id, "2/1/2024"))
    run_load(store, fetches(spark, [page(k) for k in (1, 2, 15, 27)]), "power", start=1)
    before = dict(store.parts("power_draws"))
    run_load(store, fetches(spark, [page(16)], first=10), "power", start=16, end=16)
    after = store.parts("power_draws")
    assert {n for n in after if after[n] != before[n]} == {1} and set(after) == {0, 1, 2}
    assert [r[0] for r in stored_rows(store, "power_draws", "draw_id")] == [1, 2, 15, 16, 27]
    assert TableStore(spark, store.root).parts("power_draws") == after


def test_rejects_of_all_loads_stay(spark, store):
    """Also when a load is repeated, or when pages of an earlier one come again."""
    first = fetches(spark, [("power", 1, None), ("power", 2, "<p>lost</p>"), ("power", 3, ball_page(3, "2/1/2024"))])
    later = fetches(spark, [("power", 5, "<p>gone</p>")], first=3)
    run_load(store, first, "power", end=4)
    run_load(store, first.unionByName(later), "power", start=2)
    run_load(store, first.unionByName(later), "power", start=2)
    found = sorted((r["fetch_id"], r["reason"], r["html"]) for r in rejects(store).collect())
    assert found == [(0, "fetch_failed", None), (1, "bad_date", "<p>lost</p>"), (3, "bad_date", "<p>gone</p>")]


def test_small_parts_of_a_log_are_put_together(spark, store):
    for k in range(9):
        run_load(store, fetches(spark, [("power", k + 1, None)], first=k), "power")
    assert len(store.parts(LOG)) < 6 and store.read(LOG).count() == 9


def test_a_part_may_have_several_files_in_order(spark, tmp_path):
    store = TableStore.create(spark, str(tmp_path / "s"), part_ids=1000, task_draws=50)
    log = fetches(spark, [("power", k, ball_page(k % 7 + 1, "2/1/2024")) for k in range(1, 60)])
    more = log.withColumn("draw_id", log["draw_id"] + 100).withColumn("fetch_id", log["fetch_id"] + 100)
    run_load(store, log.unionByName(more), "power")
    assert set(store.parts("power_draws")) == {0}
    rows = store.read("power_draws").selectExpr("_metadata.file_name AS file", "draw_id")
    spans = sorted((r[1], r[2]) for r in rows.groupBy("file").agg(F.min("draw_id"), F.max("draw_id")).collect())
    assert len(spans) > 1 and rows.count() == 118
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_one_draw_changes_one_range_of_a_table_taken_over(spark, tmp_path):
    d = date(2024, 1, 2)
    draws(spark, [(k, d, "01", "02", "03", "04", "05", "06", "07") for k in (1, 12, 13, 25)]).write.parquet(str(tmp_path / "power_draws.parquet"))
    spark.createDataFrame([("First prize", 1, 1, k, d, "x") for k in (1, 13, 25, None)], SCHEMAS["power_prizes"]).write.parquet(
        str(tmp_path / "power_prizes.parquet"))
    store = TableStore.create(spark, str(tmp_path / "s"), str(tmp_path), ("power_draws", "power_prizes"), part_ids=10)
    run_load(store, fetches(spark, [("power", 13, ball_page(13, "2/1/2024", balls="111213141516"))]), "power")
    parts = store.parts("power_draws")
    written = spark.read.parquet(parts[1])
    assert set(parts) == {-2, 1} and sorted(r["draw_id"] for r in written.collect()) == [12, 13]
    assert stored_rows(store, "power_draws", "draw_id", "ball_1") == [(1, "01"), (12, "01"), (13, "11"), (25, "01")]
    assert store.read("power_prizes").filter("draw_id IS NULL").count() == 1 and store.read("power_prizes").count() == 5


def test_families_load_side_by_side(spark):
    together = threading.Barrier(3, timeout=60)
    assert side_by_side(spark, lambda k: (together.wait() >= 0, spark.range(k).count()), (1, 2, 3)) == [(True, 1), (True, 2), (True, 3)]


def test_tables_committed_at_the_same_time_all_count(spark, store):
    names = ["power_draws", "mega_draws", "max3d_prizes", "max3dpro_prizes"]
    side_by_side(spark, lambda table: [store.commit({table: {k: f"{table}/{k}"}}) for k in range(5)], names)
    stored = TableStore.open(spark, store.root, ())
    assert all(set(stored.parts(table)) == set(range(5)) for table in names)


def test_repair_removes_what_no_reload_removes(spark, store):
    log = fetches(spark, [("power", k, ball_page(k, "2/1/2024")) for k in (1, 2)])
    run_load(store, log, "power")
    good = store.read("power_prizes")
    wrong = good.filter("draw_id = 1").limit(1)
    stale = good.withColumn("number_of_prizes", F.when(F.col("draw_id") == 2, 99).otherwise(F.col("number_of_prizes")))
    surplus = wrong.withColumn("draw_date", F.lit(date(2024, 1, 3))).unionByName(wrong).unionByName(wrong.withColumn("draw_id", F.lit(7).cast("long")))
    path = f"{store.root}/made-wrong"
    stale.unionByName(surplus).write.parquet(path)
    store.commit({"power_prizes": {0: path}})
    found = {r["table_name"]: tuple(r)[1:] for r in corrections.repair(store).collect()}
    assert len(found) == 7 and found["power_prizes"] == (2, 4, 2, 5) and found["power_draws"] == (0, 0, 0, 2)
    assert store.read("power_prizes").filter("draw_id < 7").exceptAll(good.filter("draw_id < 7")).count() == 0
    assert all(tuple(r)[1:4] == (0, 0, 0) for r in corrections.repair(store).collect())


def test_corrections_between_successive_pages(spark, tmp_path):
    """Against a plain loop over the valid pages of each draw in order of time."""
    tier = '<tr><td>Giải Nhất</td><td>o</td><td>12</td><td>40.000.000 đồng</td></tr>'
    pages = [ball_page(1, "2/1/2024"), None, ball_page(1, "2/1/2024"), ball_page(1, "3/1/2024", winners="4"),
             ball_page(1, "3/1/2024", winners="4").replace(tier, ""), ball_page(1, "3/1/2024", balls="110203040506", winners="4")]
    log = fetches(spark, [("power", 1, page) for page in pages])
    late = log.withColumn("fetched_at", F.expr("fetched_at + make_dt_interval(CAST(fetch_id / 4 AS INT))"))
    late.unionByName(late).write.parquet(str(tmp_path / "detail_pages.parquet"))
    found = {(r["table_name"], r["fetch_id"], r["prize"], r["column_name"]): (r["old_value"], r["new_value"], r["change"])
             for r in corrections.late_corrections(spark, str(tmp_path)).collect()}
    days = ("2024-01-02", "2024-01-03", None)
    assert found == {
        ("power_draws", 3, "", "draw_date"): days, ("power_prizes", 3, "Jackpot 1", "draw_date"): days,
        ("power_prizes", 3, "First prize", "draw_date"): days, ("power_prizes", 3, "Jackpot 1", "number_of_prizes"): ("1", "4", 3),
        ("power_prizes", 4, "First prize", "draw_date"): ("2024-01-03", None, None),
        ("power_prizes", 4, "First prize", "number_of_prizes"): ("12", None, None),
        ("power_prizes", 4, "First prize", "prize_value"): ("40000000", None, None),
        ("power_prizes", 5, "First prize", "draw_date"): (None, "2024-01-03", None),
        ("power_prizes", 5, "First prize", "number_of_prizes"): (None, "12", None),
        ("power_prizes", 5, "First prize", "prize_value"): (None, "40000000", None),
        ("power_draws", 5, "", "ball_1"): ("01", "11", None),
    }


def test_an_amount_too_large_for_its_column_stops_the_load(spark, store):
    pages = fetches(spark, [("power", 1, ball_page(1, "2/1/2024", winners="3.000.000.000"))])
    with pytest.raises(Exception, match="does not fit"):
        run_load(store, pages, "power", start=1)
    assert store.read("power_draws").count() == 0


def test_rejects_keep_the_page(spark, tmp_path):
    fetches(spark, [("power", 1, "<p>lost</p>"), ("power", 2, None)]).write.parquet(str(tmp_path / "detail_pages.parquet"))
    found = {r["draw_id"]: r["reason"] for r in ingest.page_rejects(spark, str(tmp_path)).collect()}
    assert found == {1: "bad_date", 2: "fetch_failed"}
