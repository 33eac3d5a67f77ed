"""Statistics against NumPy and the published Shapiro-Wilk check."""

import math

import numpy as np
from statistics import NormalDist

from pyspark.sql import functions as F

from lotwise.functions import lstm
from lotwise.functions.normal import inverse_normal, normal_upper_tail
from lotwise.operators import stats as S
from lotwise.operators.ordering import numbered, with_previous

SAMPLE = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def test_shapiro_wilk_check_values(spark):
    r = S.shapiro_wilk(frame(spark, SAMPLE), "x").collect()[0]
    assert r["n"] == 11 and abs(r["w"] - 0.788815) < 1e-6 and abs(r["p_value"] - 0.006704) < 1e-6
    assert r["is_normal"] is False


def test_shapiro_wilk_independent_of_bucket_width(spark):
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.normal(170, 30, 500).round()]
    a = S.shapiro_wilk(frame(spark, values), "x").collect()[0]
    b = S.shapiro_wilk(frame(spark, values), "x", bucket_rows=7).collect()[0]
    assert abs(a["w"] - b["w"]) < 1e-12 and a["is_normal"] == b["is_normal"]
    assert S.shapiro_wilk(frame(spark, [5, 5, 5, 5]), "x").count() == 0
    assert S.shapiro_wilk(frame(spark, [1, 2]), "x").count() == 0


def test_normal_functions(spark):
    ps = [1e-12, 0.001, 0.2, 0.5, 0.7, 0.999]
    rows = spark.createDataFrame([(p,) for p in ps], "p double").select(
        "p", inverse_normal(F.col("p")).alias("q"), normal_upper_tail(F.col("p") * 8 - 4).alias("t")
    ).collect()
    for r in rows:
        assert abs(r["q"] - NormalDist().inv_cdf(r["p"])) < 1e-12
        assert abs(r["t"] - (1 - NormalDist().cdf(r["p"] * 8 - 4))) < 1e-12


def test_describe_quartiles(spark):
    r = S.describe(frame(spark, [1, 2, 3, 4]), "x").collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (1.75, 2.5, 3.25)
    assert S.describe(frame(spark, [7]), "x").collect()[0]["std"] is None


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(21, 300, 400)]
    rows = sorted(S.histogram(frame(spark, values), "x").collect(), key=lambda r: r["bin"])
    q1, q3 = np.percentile(values, [25, 75])
    h = 2 * (q3 - q1) / len(values) ** (1 / 3)
    k = min(50, max(1, math.ceil((max(values) - min(values)) / h)))
    counts, edges = np.histogram(values, bins=k)
    assert [r["n"] for r in rows] == list(counts)
    assert np.allclose([r["lo"] for r in rows], edges[:-1])
    dens, _ = np.histogram(values, bins=k, density=True)
    assert np.allclose([r["density"] for r in rows], dens)


def test_kde_matches_direct_sum(spark):
    values = [100, 120, 120, 150, 190]
    rows = sorted(S.kde(frame(spark, values), "x").collect(), key=lambda r: r["point"])
    v = np.array(values, float)
    b = v.std(ddof=1) * len(v) ** -0.2
    xs = np.linspace(v.min() - 3 * b, v.max() + 3 * b, 200)
    dens = np.exp(-((xs[:, None] - v[None, :]) / b) ** 2 / 2).sum(1) / (len(v) * b * math.sqrt(2 * math.pi))
    assert len(rows) == 200 and np.allclose([r["x"] for r in rows], xs) and np.allclose([r["density"] for r in rows], dens)
    assert S.kde(frame(spark, [4, 4, 4]), "x").count() == 0


def test_growth_skips_holes_across_buckets(spark):
    df = spark.createDataFrame([(1, 30), (2, 33), (4, 40), (5, 30)], "draw_id bigint, v bigint")
    for bucket_rows in (1, 2, 100):
        n = numbered(df, "draw_id", [F.col("draw_id")], bucket_rows=bucket_rows)
        out = with_previous(n, "v", "prev").select(
            "draw_id", F.coalesce(F.greatest(F.lit(0), F.col("v") - F.col("prev")), F.lit(0)).alias("d")
        )
        assert sorted((r["draw_id"], r["d"]) for r in out.collect()) == [(1, 0), (2, 3), (4, 7), (5, 0)]


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = lstm.init_params(6, 4, 6, seed=1)
    x, y = rng.normal(size=(3, 5, 6)), rng.normal(size=(3, 6))
    _, g = lstm.gradients(p, x, y)
    for name in lstm.PARAMS:
        idx = tuple(rng.integers(0, s) for s in p[name].shape)
        q = {k: v.copy() for k, v in p.items()}
        q[name][idx] += 1e-6
        up = np.sum((lstm.predict(q, x) - y) ** 2)
        q[name][idx] -= 2e-6
        down = np.sum((lstm.predict(q, x) - y) ** 2)
        assert abs((up - down) / 2e-6 - g[name][idx]) < 1e-4
    assert lstm.n_params(lstm.init_params(6, 16, 6, 0)) == 1574


def test_outlying_keys_do_not_fill_one_bucket(spark):
    df = spark.createDataFrame([(k,) for k in [*range(1, 1000), 10 ** 12]], "draw_id bigint")
    n = numbered(df, "draw_id", [F.col("draw_id")], bucket_rows=100)
    sizes = [r["count"] for r in n.groupBy("_bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 150
    assert sorted((r["row_no"], r["draw_id"]) for r in n.collect()) == [*((k, k) for k in range(1, 1000)), (1000, 10 ** 12)]
