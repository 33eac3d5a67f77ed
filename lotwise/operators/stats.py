"""Distribution statistics: summaries, box plots, histograms, densities and
the Shapiro-Wilk normality test.

Every statistic first reduces its input to value counts (`groupBy(value)`),
which Spark combines on the map side, and works on those.  Exact quantiles
use `percentile` with the counts as frequencies: linear interpolation like
NumPy's default, memory bounded by the number of distinct values, not rows.
Per-group statistics are joined back to the counts on the group key; there
is one row per group, so that side is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.normal import inverse_normal, normal_upper_tail
from lotwise.operators.ordering import running_total

_QUARTILES = [0.25, 0.5, 0.75]


def _groups(groups: list[str] | None) -> list[str]:
    return list(groups) if groups else []


def _keyed(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    """Make sure there is at least one group column to join statistics on."""
    if groups:
        return df, groups
    return df.withColumn("_g", F.lit(0)), ["_g"]


def value_counts(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    gs = _groups(groups)
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*gs, F.col(value).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def describe(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    """count, mean, std (sample; NULL for one value), min, q1, median, q3, max."""
    gs = _groups(groups)
    v = F.col(value)
    q = F.percentile(v, _QUARTILES)
    out = (
        df.filter(v.isNotNull())
        .groupBy(*gs)
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg(v).cast("double").alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            q.alias("_q"),
            F.max(v).alias("max"),
        )
    )
    return out.select(
        *gs, "count", "mean",
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max",
    )


def box(df: DataFrame, value: str, groups: list[str] | None = None) -> DataFrame:
    """Box-plot statistics: q1, median, q3, whiskers, outlier count and values.

    Whiskers are the most extreme observations within 1.5 x IQR of the box;
    `n_outliers` counts observations beyond them with repeats and `outliers`
    lists their distinct values ascending.
    """
    gs_in = _groups(groups)
    vc = value_counts(df, value, gs_in)
    vc, gs = _keyed(vc, gs_in)
    quart = vc.groupBy(*gs).agg(F.percentile("v", _QUARTILES, F.col("c")).alias("_q")).select(
        *gs,
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col("v").cast("double")
    outside = (v < lo) | (v > hi)
    joined = vc.join(F.broadcast(quart), gs)
    out = joined.groupBy(*gs).agg(
        F.first("q1").alias("q1"), F.first("median").alias("median"), F.first("q3").alias("q3"),
        F.min(F.when(v >= lo, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi, v)).alias("whisker_hi"),
        F.coalesce(F.sum(F.when(outside, F.col("c"))), F.lit(0)).cast("bigint").alias("n_outliers"),
        F.sort_array(F.collect_set(F.when(outside, v))).alias("outliers"),
    )
    return out.select(*gs_in, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers", "outliers")


def histogram(df: DataFrame, value: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram with a Freedman-Diaconis bin count.

    h = 2 IQR / n^(1/3); k = ceil((max - min) / h), floor(sqrt(n)) when h = 0,
    1 when n < 2, then clipped to 1..max_bins.  A constant column spans
    value +- 0.5.  Only the last bin includes its upper edge.  Columns: bin,
    lo, hi, n, density = n / (total x width).
    """
    vals = df.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    vc = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c")).withColumn("_g", F.lit(0))
    stats = vc.groupBy("_g").agg(
        F.sum("c").alias("total"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
        F.percentile("v", [0.25, 0.75], F.col("c")).alias("_q"),
    )
    n = F.col("total")
    h = 2 * (F.col("_q")[1] - F.col("_q")[0]) / F.pow(n, F.lit(1.0 / 3.0))
    k = (
        F.when(n < 2, F.lit(1))
        .when(h == 0, F.floor(F.sqrt(n)))
        .otherwise(F.ceil((F.col("vmax") - F.col("vmin")) / h))
    )
    k = F.least(F.lit(max_bins), F.greatest(F.lit(1), k)).cast("int")
    same = F.col("vmin") == F.col("vmax")
    stats = stats.select(
        "_g", "total", k.alias("k"),
        F.when(same, F.col("vmin") - 0.5).otherwise(F.col("vmin")).alias("lo_edge"),
        F.when(same, F.col("vmax") + 0.5).otherwise(F.col("vmax")).alias("hi_edge"),
    ).withColumn("width", (F.col("hi_edge") - F.col("lo_edge")) / F.col("k"))
    binned = vc.join(F.broadcast(stats), "_g").select(
        "_g",
        F.least(
            F.col("k") - 1,
            F.floor((F.col("v") - F.col("lo_edge")) * F.col("k") / (F.col("hi_edge") - F.col("lo_edge"))),
        ).cast("int").alias("bin"),
        "c",
    )
    counts = binned.groupBy("_g", "bin").agg(F.sum("c").alias("n"))
    bins = stats.select("*", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    out = bins.join(counts, ["_g", "bin"], "left")
    cnt = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (F.col("lo_edge") + F.col("bin") * (F.col("hi_edge") - F.col("lo_edge")) / F.col("k")).alias("lo"),
        (F.col("lo_edge") + (F.col("bin") + 1) * (F.col("hi_edge") - F.col("lo_edge")) / F.col("k")).alias("hi"),
        cnt.alias("n"),
        (cnt / (F.col("total") * F.col("width"))).alias("density"),
    )


def kde(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth b = s n^(-1/5) on
    `points` even points from min - 3b to max + 3b.  No rows when n < 2 or
    s = 0.  Each distinct value contributes to every grid point, so the work
    is points x distinct values, combined per point on the map side.
    """
    vals = df.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("v"))
    vc = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c")).withColumn("_g", F.lit(0))
    stats = vals.withColumn("_g", F.lit(0)).groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("b", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("x0", F.col("lo") - 3 * F.col("b")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 6 * F.col("b")) / F.lit(points - 1)
    )
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = vc.join(F.broadcast(stats), "_g").select(
        "_g",
        F.posexplode(F.transform(
            grid,
            lambda j: F.col("c") * F.exp(
                -F.pow((F.col("x0") + j * F.col("step") - F.col("v")) / F.col("b"), 2) / 2
            ),
        )).alias("point", "w"),
    )
    sums = contrib.groupBy("_g", "point").agg(F.sum("w").alias("w"))
    return sums.join(F.broadcast(stats), "_g").select(
        F.col("point").cast("int").alias("point"),
        (F.col("x0") + F.col("point") * F.col("step")).alias("x"),
        (F.col("w") / (F.col("n") * F.col("b") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


# Royston's polynomial corrections of the two largest weights (AS R94).
_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]


def _poly_at(coeffs: list[float], x: float) -> float:
    out = 0.0
    for c in reversed(coeffs):
        out = out * x + c
    return out


def _inverse_normal_scalar(p: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(p)


def shapiro_wilk(df: DataFrame, value: str, alpha: float = 0.05, bucket_rows: int = 1 << 16) -> DataFrame:
    """Shapiro-Wilk W and p-value by Royston's approximation (AS R94, 1995).

    The i-th order statistic is found without sorting the rows: value counts
    give each distinct value an interval of ranks, which is cut into chunks and
    spread out.  One pass over the ranks then adds up what W needs, with the
    expected normal order statistics m_i = inverse_normal((i - 3/8) / (n + 1/4)).
    Returns one row (n, w, p_value, is_normal), or none when n < 3 or all
    values are equal.  `value` must be integral.
    """
    spark = df.sparkSession
    counts = value_counts(df, value).withColumn("v", F.col("v").cast("long")).persist()
    c, v = (F.col(name).cast("decimal(38,0)") for name in "cv")
    head = counts.agg(F.sum(c).alias("n"), F.sum(c * v).alias("sx"), F.sum(c * v * v).alias("sxx")).first()
    n = int(head["n"] or 0)
    spread = n * int(head["sxx"]) - int(head["sx"]) ** 2 if n else 0
    if n < 3 or not spread:
        counts.unpersist()
        return spark.createDataFrame([], "n bigint, w double, p_value double, is_normal boolean")

    last = F.col("s") + F.col("c")
    ranks = (
        running_total(counts, "v", "c", "s")
        .select("v", last.alias("last"), F.explode(F.sequence(F.col("s") + 1, last, F.lit(bucket_rows))).alias("first"))
        .repartition("v", "first")
        .select("v", F.explode(F.sequence("first", F.least("last", F.col("first") + bucket_rows - 1))).alias("i"))
    )
    m, i = inverse_normal((F.col("i") - F.lit(0.375)) / F.lit(n + 0.25)), F.col("i")
    ends = {"x1": 1, "x2": 2, "y2": n - 1, "y1": n}
    sums = ranks.select("i", "v", m.alias("m")).agg(
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.col("m") * F.col("v")).alias("mv"),
        *[F.max(F.when(i == at, F.col("v"))).alias(name) for name, at in ends.items()],
    ).first()
    counts.unpersist()

    outer, inner = sums["y1"] - sums["x1"], sums["y2"] - sums["x2"]
    if n == 3:
        total = math.sqrt(0.5) * outer
    else:
        m1, m2 = (_inverse_normal_scalar((n - k - 0.375) / (n + 0.25)) for k in (0, 1))
        mm, mv, u = sums["mm"], sums["mv"], 1 / math.sqrt(n)
        a1 = m1 / math.sqrt(mm) + _poly_at(_C1, u)
        total, rest, scale = a1 * outer, mv - m1 * outer, 1 - 2 * a1 ** 2
        mm -= 2 * m1 ** 2
        if n > 5:
            a2 = m2 / math.sqrt(sums["mm"]) + _poly_at(_C2, u)
            total, rest, scale = total + a2 * inner, rest - m2 * inner, scale - 2 * a2 ** 2
            mm -= 2 * m2 ** 2
        total += rest / math.sqrt(mm / scale)
    w = min(1.0, total ** 2 / (spread / n))
    found = spark.range(1).select(F.lit(n).cast("bigint").alias("n"), F.lit(w).alias("w"))
    return found.withColumn("p_value", _shapiro_p(F.col("w"), n)).withColumn("is_normal", F.col("p_value") >= F.lit(alpha))


def _shapiro_p(w: Column, n: int) -> Column:
    """Royston's p-value of W for a sample of size n."""
    if n == 3:
        p = F.lit(6 / math.pi) * (F.asin(F.sqrt(w)) - F.lit(math.asin(math.sqrt(0.75))))
        return F.greatest(F.lit(0.0), p)
    y = F.log(F.lit(1.0) - w)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = 0.544 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        z = (-F.log(F.lit(gamma) - y) - F.lit(mu)) / F.lit(sigma)
        return F.when(y >= F.lit(gamma), F.lit(1e-99)).otherwise(normal_upper_tail(z))
    ln = math.log(n)
    mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
    sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
    return normal_upper_tail((y - F.lit(mu)) / F.lit(sigma))
