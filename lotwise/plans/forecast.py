"""Sequence forecast of the next Power draw from the 30 draws before it.

The stages are DataFrames: feature vectors per draw, a chronological
train/test split, sliding windows built inside each part, a held-out
validation tail, data-parallel LSTM training, predictions and their RMSE.
Order always comes from draw_id, never from dates, and is computed with the
bucketed numbering of `lotwise.operators.ordering`, so no stage puts all
draws into one task.  The draws themselves are not predictable; the model
is kept because analysts compare its error with naive baselines.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.functions import lstm
from lotwise.functions.text import int_or_null
from lotwise.games import BALLS
from lotwise.operators.ordering import numbered
from lotwise.session import ship_package, work_path
from lotwise.sources.tables import read_table

N_PREV = 30
WINDOW_BUCKET_ROWS = 1 << 16
#: Windows that one training task goes through.
TASK_WINDOWS = 50_000
HISTORY = "epoch int, loss double, val_loss double"


def features(draws: DataFrame) -> DataFrame:
    """(draw_id, features): the six main balls as integers, in position order.

    Draws with a NULL or non-integer main ball are dropped.
    """
    balls = [int_or_null(F.col(b)) for b in BALLS]
    ok = balls[0].isNotNull()
    for b in balls[1:]:
        ok = ok & b.isNotNull()
    return draws.filter(ok).select("draw_id", F.array(*balls).alias("features"))


def split(feats: DataFrame, test_size: float = 0.2) -> DataFrame:
    """Number rows by draw_id and mark the first round(n (1 - test_size)) rows
    'train' (halves to even), the rest 'test'."""
    n = feats.count()
    n_train = round(n * (1 - test_size))
    ordered = numbered(feats, "draw_id", [F.col("draw_id")]).drop("_bucket")
    return ordered.withColumn(
        "split", F.when(F.col("row_no") <= n_train, F.lit("train")).otherwise(F.lit("test"))
    )


def windows(rows: DataFrame, n_prev: int = N_PREV, bucket_rows: int = WINDOW_BUCKET_ROWS) -> DataFrame:
    """(split, draw_id, row_no, x, y): each row preceded by n_prev rows of its
    own split, with those rows' features as x (oldest first) and its own as y.

    Rows are cut into buckets of `bucket_rows` consecutive row numbers and
    the last n_prev rows of each bucket are copied into the next one, so the
    window function runs per bucket and no window crosses a split.
    """
    size = max(bucket_rows, n_prev + 1)
    base = rows.select(
        "split", "draw_id", "row_no",
        F.transform("features", lambda v: v.cast("double")).alias("f"),
    ).withColumn("bucket", F.floor((F.col("row_no") - 1) / size))
    halo = base.filter((F.col("row_no") - 1) % size >= size - n_prev).withColumn(
        "bucket", F.col("bucket") + 1
    ).withColumn("halo", F.lit(True))
    both = base.withColumn("halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy("split", "bucket").orderBy("row_no")
    framed = both.withColumn("x", F.collect_list("f").over(w.rowsBetween(-n_prev, -1)))
    return framed.filter(~F.col("halo") & (F.size("x") == n_prev)).select(
        "split", "draw_id", "row_no", "x", F.col("f").alias("y")
    )


def validation_roles(train: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Mark the first floor(m (1 - fraction)) of m training rows 'fit' and the rest 'validation'.

    `train` holds consecutive `row_no`s, one for each training window.
    """
    first, m = train.agg(F.min("row_no"), F.count("*")).first()
    n_fit = math.floor(m * (1 - fraction))
    fits = F.col("row_no") < F.lit(first) + n_fit
    return train.withColumn("role", F.when(fits, F.lit("fit")).otherwise(F.lit("validation")))


# ---- registered stages --------------------------------------------------------


def _feats(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(read_table(spark, data_dir, "power_draws"))


def ball_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feats(spark, data_dir)


def chronological_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    return split(_feats(spark, data_dir), test_size).select("draw_id", "row_no", "split")


def _windows(spark: SparkSession, data_dir: str, n_prev: int = N_PREV) -> DataFrame:
    return windows(split(_feats(spark, data_dir)), n_prev)


def sequence_windows(spark: SparkSession, data_dir: str, n_prev: int = N_PREV) -> DataFrame:
    return _windows(spark, data_dir, n_prev).select("split", "draw_id", "x", "y")


def validation_split(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    rows = split(_feats(spark, data_dir))
    train = rows.filter((F.col("split") == "train") & (F.col("row_no") > N_PREV))
    return validation_roles(train, fraction).select("draw_id", "role")


# ---- data-parallel training -----------------------------------------------------


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = batch.column("x").flatten().flatten().to_numpy(zero_copy_only=False)
    y = batch.column("y").flatten().to_numpy(zero_copy_only=False)
    n = batch.num_rows
    ids = batch.column("draw_id").to_numpy(zero_copy_only=False)
    return ids, x.reshape(n, -1, 6), y.reshape(n, 6)


def _flat(grads: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([grads[k].ravel() for k in lstm.PARAMS])


def _unflat(vec: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for k in lstm.PARAMS:
        size = like[k].size
        out[k] = vec[pos:pos + size].reshape(like[k].shape)
        pos += size
    return out


def _epoch(df: DataFrame, optimiser: lstm.Adam, params: dict, batch_size: int, seed: int) -> tuple[dict, float]:
    """One pass over all windows; returns the new weights and the mean loss.

    Each task goes through its own windows in batches, starting from the same
    weights and optimiser state; both are then averaged by numbers of windows.
    Executors add up the averages, so the driver gets one row per weight.
    """
    def train(batches):
        own, local = optimiser.copy(), params
        order = np.random.default_rng((seed, TaskContext.get().partitionId()))
        sse, n = 0.0, 0
        for batch in batches:
            _, x, y = _arrays(batch)
            places = order.permutation(len(y))
            for at in range(0, len(y), batch_size):
                part = places[at:at + batch_size]
                error, grads = lstm.gradients(local, x[part], y[part])
                local = own.step(local, {k: g / (len(part) * 6) for k, g in grads.items()})
                sse, n = sse + error, n + len(part)
        if n:
            values = np.concatenate([_flat(local), _flat(own.m), _flat(own.v), [own.t, 1.0, sse / n]]) * n
            yield pa.RecordBatch.from_pydict({"k": np.arange(len(values)), "value": values})

    ship_package(df.sparkSession)
    sums = df.select("draw_id", "x", "y").mapInArrow(train, "k long, value double").groupBy("k").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(sums)])
    weights, m, v = (_unflat(part, params) for part in np.split(total[:-3] / total[-2], 3))
    optimiser.m, optimiser.v, optimiser.t = m, v, round(total[-3] / total[-2])
    return weights, float(total[-1] / total[-2] / 6)


def _loss_job(df: DataFrame, params: dict[str, np.ndarray]) -> float | None:
    def partial(batches):
        for b in batches:
            if b.num_rows:
                _, x, y = _arrays(b)
                err = lstm.predict(params, x) - y
                yield pa.RecordBatch.from_pydict({"sse": [float(np.sum(err * err))], "n": [b.num_rows]})

    ship_package(df.sparkSession)
    rows = df.select("draw_id", "x", "y").mapInArrow(partial, "sse double, n long").agg(
        F.sum("sse").alias("sse"), F.sum("n").alias("n")
    ).first()
    return rows["sse"] / (rows["n"] * 6) if rows and rows["n"] else None


@dataclass
class FittedModel:
    params: dict
    history: list          # (epoch, loss, val_loss)
    path: str | None = None


def fit(
    fit_windows: DataFrame,
    validation_windows: DataFrame | None,
    hidden: int = 16,
    epochs: int = 10,
    batch_size: int = 339,
    seed: int = 42,
    task_windows: int = TASK_WINDOWS,
) -> FittedModel:
    """Train with mini-batch Adam in two Spark jobs per epoch, whatever the number of windows."""
    tasks = max(1, math.ceil(fit_windows.count() / task_windows))
    dealt = fit_windows.select("draw_id", "x", "y").repartition(tasks, "draw_id")
    params = lstm.init_params(6, hidden, 6, seed)
    optimiser, history = lstm.Adam(params), []
    if fit_windows.isEmpty():
        return FittedModel(params, history)
    for epoch in range(1, epochs + 1):
        params, loss = _epoch(dealt, optimiser, params, batch_size, seed + epoch)
        val = _loss_job(validation_windows, params) if validation_windows is not None else None
        history.append((epoch, loss, val))
    return FittedModel(params, history)


def save_model(spark: SparkSession, model: FittedModel, path: str) -> str:
    """Write the weights (name, shape, values) and the losses (epoch, loss, val_loss) as small tables."""
    rows = [(k, list(model.params[k].shape), model.params[k].ravel().tolist()) for k in lstm.PARAMS]
    spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1).write.parquet(f"{path}/weights")
    spark.createDataFrame(model.history, HISTORY).coalesce(1).write.parquet(f"{path}/history")
    model.path = path
    return path


def load_model(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    return {
        r["name"]: np.asarray(r["values"]).reshape(r["shape"])
        for r in spark.read.parquet(f"{path}/weights").collect()
    }


def predict(windows_df: DataFrame, params: dict[str, np.ndarray]) -> DataFrame:
    """(draw_id, position, predicted, actual) for every window and position 1..6."""
    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            ids, x, y = _arrays(b)
            pred = lstm.predict(params, x)
            yield pa.RecordBatch.from_pydict({
                "draw_id": np.repeat(ids, 6).astype(np.int64),
                "position": np.tile(np.arange(1, 7, dtype=np.int32), len(ids)),
                "predicted": pred.ravel().astype(np.float64),
                "actual": y.ravel().astype(np.float64),
            })

    ship_package(windows_df.sparkSession)
    return windows_df.select("draw_id", "x", "y").mapInArrow(
        run, "draw_id bigint, position int, predicted double, actual double"
    )


def rmse(predictions: DataFrame) -> DataFrame:
    """RMSE per position and the same rounded half to even."""
    r = F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)))
    return predictions.groupBy("position").agg(r.alias("rmse")).withColumn(
        "rmse_rounded", F.bround("rmse", 0)
    )


def _train(spark: SparkSession, data_dir: str, **kw) -> tuple[FittedModel, DataFrame]:
    """Fit on the training windows, keep the model, and return it with the test windows."""
    path = work_path(spark, "windows")
    _windows(spark, data_dir).write.parquet(path)
    stored = spark.read.parquet(path)
    train = validation_roles(stored.filter(F.col("split") == "train"))
    model = fit(train.filter(F.col("role") == "fit"), train.filter(F.col("role") == "validation"), **kw)
    save_model(spark, model, work_path(spark, "lstm"))
    return model, stored.filter(F.col("split") == "test")


def lstm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the fit windows; one row per epoch with loss and validation loss."""
    model, _ = _train(spark, data_dir)
    return spark.createDataFrame(
        [(e, l, v, model.path) for e, l, v in model.history],
        "epoch int, loss double, val_loss double, model_path string",
    )


def lstm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the six balls of every test window next to the actual balls."""
    model, test = _train(spark, data_dir)
    return predict(test, model.params)


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return rmse(lstm_predict(spark, data_dir))


def next_draw_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the draw after the newest stored one, by a model trained on all draws.

    Nothing comes back if there are too few draws to train and to validate on.
    """
    schema = "after_draw_id bigint, position int, predicted double, number int"
    rows = split(_feats(spark, data_dir), test_size=0.0)
    path = work_path(spark, "windows")
    windows(rows).write.parquet(path)
    trained_on = spark.read.parquet(path)
    if trained_on.count() < 2:
        return spark.createDataFrame([], schema)
    train = validation_roles(trained_on)
    model = fit(train.filter(F.col("role") == "fit"), train.filter(F.col("role") == "validation"))
    save_model(spark, model, work_path(spark, "lstm"))
    newest = rows.orderBy(F.desc("row_no")).limit(N_PREV).agg(
        F.max("draw_id").alias("draw_id"),
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "features"))), lambda r: r["features"].cast("array<double>")).alias("x"))
    coming = predict(newest.withColumn("y", F.array_repeat(F.lit(0.0), len(BALLS))), model.params)
    return coming.select(F.col("draw_id").alias("after_draw_id"), "position", "predicted", F.bround("predicted", 0).cast("int").alias("number"))


# ---- the same results in plain SQL, as independent checks ---------------------

_INTS = [f"TRY_CAST(ball_{i} AS INTEGER)" for i in range(1, 7)]

BALL_FEATURES_SQL = (
    f"SELECT draw_id, [{', '.join(_INTS)}] AS features FROM power_draws WHERE "
    + " AND ".join(f"{b} IS NOT NULL" for b in _INTS)
)

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH f AS ({BALL_FEATURES_SQL}),
r AS (SELECT draw_id, row_number() OVER (ORDER BY draw_id) AS row_no, COUNT(*) OVER () AS n FROM f)
SELECT draw_id, row_no, CASE WHEN row_no <= round_even(n * 0.8, 0) THEN 'train' ELSE 'test' END AS split FROM r
"""

VALIDATION_SPLIT_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}),
t AS (SELECT draw_id, row_number() OVER (ORDER BY row_no) AS k FROM s WHERE split = 'train'),
w AS (SELECT draw_id, row_number() OVER (ORDER BY draw_id) AS j, COUNT(*) OVER () AS m FROM t WHERE k > 30)
SELECT draw_id, CASE WHEN j <= floor(m * 0.9) THEN 'fit' ELSE 'validation' END AS role FROM w
"""
