"""The continuous Power ingest agrees with the batch choice of pages, and the
forecast stages keep their counts and never cross the split."""

import os
from datetime import date, datetime

import numpy as np
from pyspark.sql import functions as F

from lotwise.games import POWER
from lotwise.operators import pages as P
from lotwise.plans import forecast, ingest, load
from lotwise.sources.store import TableStore
from lotwise.sources.tables import SCHEMAS, read_table
from lotwise.streaming import power_stream


def test_stream_matches_batch(spark, root, tmp_path):
    data_dir = os.path.join(root, "odd")
    power_stream.start(spark, os.path.join(data_dir, "detail_pages.parquet"), str(tmp_path / "s")).awaitTermination()
    store = TableStore.open(spark, str(tmp_path / "s"), power_stream.TABLES)
    got = store.read("newest_draws")
    classified = ingest.classified_pages(read_table(spark, data_dir, "detail_pages"))
    want = P.draw_rows(P.newest_valid(P.page_rows(classified, "power")), POWER, "fetch_id", "fetched_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = load.rejects(store)
    assert rejects.filter(F.col("family") != "power").count() == 0
    assert rejects.count() == P.page_rejects(classified).filter(F.col("family") == "power").count()


def test_stream_in_batches_with_late_fetches_and_a_restart(spark, tmp_path):
    from test_loads import ball_page

    log, root = str(tmp_path / "log"), str(tmp_path / "s")
    (tmp_path / "log_old.parquet").mkdir()   # a neighbour that is not part of the log

    def fetch(id, minute, balls, draw=1):
        html = ball_page(draw, "2/1/2024", balls=balls) if balls else None
        row = (id, "power", draw, "u", datetime(2024, 1, 3, 0, minute), 200 if html else 503, html)
        spark.createDataFrame([row], SCHEMAS["detail_pages"]).coalesce(1).write.mode("append").parquet(log)

    def run():
        power_stream.start(spark, log, root, max_files=1).awaitTermination()
        store = TableStore.open(spark, root, power_stream.TABLES)
        return {r["draw_id"]: (r["ball_1"], r["fetch_id"]) for r in store.read("newest_draws").collect()}, load.rejects(store).count()

    fetch(1, 10, "110203040506")
    fetch(2, 5, "220203040506")          # late and older: loses
    assert run() == ({1: ("11", 1)}, 0)
    fetch(3, 20, "330203040506")
    fetch(4, 30, None)
    fetch(5, 1, "440203040506", draw=2)
    assert run() == ({1: ("33", 3), 2: ("44", 5)}, 1)
    assert run() == ({1: ("33", 3), 2: ("44", 5)}, 1)

    # A batch that is run again after a stop changes nothing.
    store = TableStore.open(spark, root, power_stream.TABLES)
    power_stream.load_batch(store, read_log_rows(spark, log, 5))
    assert store.read("newest_draws").count() == 2 and load.rejects(store).count() == 1


def read_log_rows(spark, log, fetch_id):
    return spark.read.schema(SCHEMAS["detail_pages"]).parquet(log).filter(F.col("fetch_id") == fetch_id)


def test_training_lowers_the_loss_and_scores(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(k, date(2024, 1, 1), *(f"{b:02d}" for b in sorted(rng.choice(55, 6, replace=False) + 1)), "01") for k in range(1, 301)]
    spark.createDataFrame(rows, SCHEMAS["power_draws"]).write.parquet(str(tmp_path / "power_draws.parquet"))
    losses = forecast.lstm_fit(spark, str(tmp_path)).orderBy("epoch").collect()
    assert [r["epoch"] for r in losses] == list(range(1, 11))
    assert losses[-1]["loss"] < losses[0]["loss"] and losses[-1]["val_loss"] < losses[0]["val_loss"]
    kept = spark.read.parquet(f"{losses[0]['model_path']}/history").count()
    assert kept == 10 and set(forecast.load_model(spark, losses[0]["model_path"])) == {"kernel", "recurrent", "bias", "dense", "dense_bias"}
    windows = forecast.sequence_windows(spark, str(tmp_path)).filter("split = 'test'").count()
    predictions = forecast.lstm_predict(spark, str(tmp_path))
    assert predictions.count() == 6 * windows == 180


def test_forecast_of_the_coming_draw(spark, tmp_path):
    """One forecast per position, after the newest draw; none with too few draws to validate on."""
    rows = [(2 * k, date(2024, 1, 1), *(f"{b + k % 3:02d}" for b in (1, 9, 17, 25, 33, 41)), "01") for k in range(1, 61)]
    for name, part in (("all", rows), ("few", rows[:31])):
        spark.createDataFrame(part, SCHEMAS["power_draws"]).write.parquet(str(tmp_path / name / "power_draws.parquet"))
    found = sorted(forecast.next_draw_forecast(spark, str(tmp_path / "all")).collect(), key=lambda r: r["position"])
    assert [(r["after_draw_id"], r["position"]) for r in found] == [(120, p) for p in range(1, 7)]
    assert all(r["number"] == round(r["predicted"]) for r in found)
    assert forecast.next_draw_forecast(spark, str(tmp_path / "few")).collect() == []


def test_split_training_uses_as_many_jobs(spark):
    """Several tasks train apart and their weights are averaged."""
    rows = [(k, [[float(k % 7)] * 6] * 3, [float(k % 7)] * 6) for k in range(400)]
    windows = spark.createDataFrame(rows, "draw_id long, x array<array<double>>, y array<double>")
    model = forecast.fit(windows, None, epochs=4, batch_size=20, task_windows=100)
    assert len(model.history) == 4 and model.history[-1][1] < model.history[0][1]


def test_rmse_of_fixed_predictions(spark):
    rows = [(1, 1, 3.0, 1.0), (2, 1, 1.0, 1.0), (1, 2, 5.0, 5.0)]
    found = forecast.rmse(spark.createDataFrame(rows, "draw_id long, position int, predicted double, actual double"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 2 ** 0.5, 1.0), (2, 0.0, 0.0)]


def test_windows_per_split(spark):
    feats = spark.createDataFrame(
        [(i * 3, [i % 50 + 1, 2, 3, 4, 5, 6]) for i in range(1, 201)], "draw_id bigint, features array<int>"
    )
    rows = forecast.split(feats)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert counts == {"train": 160, "test": 40}
    for bucket_rows in (7, 1 << 16):
        wins = forecast.windows(rows, 30, bucket_rows=bucket_rows)
        c = {r["split"]: r["count"] for r in wins.groupBy("split").count().collect()}
        assert c == {"train": 130, "test": 10}
    wins = forecast.windows(rows, 30, bucket_rows=7)
    first_test = wins.filter(F.col("split") == "test").orderBy("row_no").first()
    assert first_test["row_no"] == 191 and first_test["x"][0][0] == float((161 % 50) + 1)
    roles = forecast.validation_roles(wins.filter(F.col("split") == "train"))
    r = {x["role"]: x["count"] for x in roles.groupBy("role").count().collect()}
    assert r == {"fit": 117, "validation": 13}
