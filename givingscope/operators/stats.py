"""Distribution statistics of gifts and donors: typical gift, histogram, smoothed
density, per-donor outlier gifts, a proportion with its confidence interval, and
box-plot figures.

Every statistic is a grouped or global aggregate; per-row work stays in the executors.
Where a small table meets a large one (three box-plot fences, a few per-segment
figures) the small side has a fixed, proven size and is broadcast; one row of global
figures is read as a scalar subquery.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.functions.rows import one_row
from givingscope.operators.quantiles import bracketed_quantiles, exact_quantiles

HIST_BINS = 20
KDE_POINTS = 200
WHISKER = 1.5
Z_95 = NormalDist().inv_cdf(0.975)  # two-sided 95 % normal quantile, 1.959963985...


def median_gift(amounts: DataFrame, col: str = "amount") -> DataFrame:
    """One row: number of positive amounts, their median, and the median on the log
    scale (10 to the median of base-10 logs). Both medians come from the distributed
    rank search, so no task holds every distinct amount."""
    pos = amounts.where(F.col(col) > 0)
    long = pos.select(
        F.explode(
            F.array(
                F.struct(F.lit("amount").alias("scale"), F.col(col).cast("double").alias("value")),
                F.struct(F.lit("log").alias("scale"), F.log10(col).alias("value")),
            )
        )
    ).select("col.scale", "col.value")
    by_scale = exact_quantiles(long, "value", [0.5], ["scale"])
    medians = by_scale.agg(
        F.coalesce(F.max(F.when(F.col("scale") == "amount", F.col("n"))), F.lit(0)).alias("gifts"),
        *[F.max(F.when(F.col("scale") == s, F.col("quantiles")[0])).alias(s) for s in ["amount", "log"]],
    )
    return medians.select(
        "gifts",
        F.col("amount").alias("median_amount"),
        F.pow(F.lit(10.0), F.col("log")).alias("median_log_gift"),
    )


def _grid(spark, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("point"))


def log_histogram(values: DataFrame, col: str = "x", bins: int = HIST_BINS) -> DataFrame:
    """Density histogram in ``bins`` equal-width bins between min and max.

    Bin i covers [min + i*w, min + (i+1)*w), the last bin also holds the max. All bins
    appear, empty ones with 0. With all values equal, bin 0 holds them and density is null.
    Without values the edges are null too.
    """
    spark = values.sparkSession
    b = one_row(
        values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).select(
            "lo", "n", ((F.col("hi") - F.col("lo")) / bins).alias("w")
        )
    )
    lo, n, w = b["lo"], b["n"], b["w"]
    x = F.col(col)
    binned = values.where(x.isNotNull()).select(
        F.when(w > 0, F.least(F.floor((x - lo) / w), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("gifts"))
    grid = _grid(spark, bins).withColumnRenamed("point", "bin")
    out = grid.join(counts, "bin", "left")
    return out.select(
        "bin",
        (lo + F.col("bin") * w).alias("lower"),
        (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("gifts", F.lit(0)).cast("long").alias("gifts"),
        F.when(w > 0, F.coalesce("gifts", F.lit(0)) / (n * w)).alias("density"),
    )


def gaussian_kde(
    values: DataFrame, col: str = "x", group: str | None = None, points: int = KDE_POINTS, scale_by_share: bool = False
) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid, per ``group`` if given.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation); the grid runs from
    min - 3h to max + 3h. Repeated values are collapsed to (value, count) first; each
    distinct value then adds its kernel to every grid point of its group, generated
    inside the task and summed by a partial aggregate, so only (group, point) partial
    sums are shuffled. Work is distinct values x grid points; nothing is joined pairwise.
    Groups with fewer than 2 values or no spread get no rows. With ``scale_by_share``
    each group's curve is multiplied by its share of all values.
    """
    keys = [group] if group else []
    x = F.col(col)
    clean = values.where(x.isNotNull())
    stats = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(col).alias("s"),
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
    )
    if scale_by_share:
        total = one_row(clean.agg(F.count(F.lit(1)).alias("total")))["total"]
    else:
        total = F.col("n")
    stats = (
        stats.where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("total", total)
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
        .withColumn("start", F.col("lo") - 3 * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1))
        .select(*keys, "n", "total", "h", "start", "step")
    )
    distinct = clean.groupBy(*keys, x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    if keys:
        # One stats row per group (a handful of groups), joined on the group key.
        with_stats = distinct.join(F.broadcast(stats), keys)
    else:
        # A global aggregate: one row, or none after the filter (the subquery is then null).
        st = one_row(stats)
        with_stats = distinct.select("v", "c", *[st[c].alias(c) for c in ["n", "total", "h", "start", "step"]]).where(
            F.col("h").isNotNull()
        )
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    spread = with_stats.select(*keys, "v", "c", "n", "total", "h", "start", "step", point)
    g = F.col("start") + F.col("point") * F.col("step")
    kernel = F.col("c") * F.exp(-0.5 * F.pow((g - F.col("v")) / F.col("h"), 2))
    summed = spread.groupBy(*keys, "point", "n", "total", "h", "start", "step").agg(F.sum(kernel).alias("k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    share = F.col("n") / F.col("total")
    return summed.select(
        *keys,
        "point",
        (F.col("start") + F.col("point") * F.col("step")).alias("log_amount"),
        (F.col("k") / norm * share).alias("density"),
    )


def iqr_outliers(gifts: DataFrame, key: str = "family_name", col: str = "amount") -> DataFrame:
    """Each gift flagged when outside its donor's [q1 - 1.5 iqr, q3 + 1.5 iqr] (strict).

    Per-donor quartiles are one grouped aggregate joined back on the donor (one row per
    donor on the small side), cheaper than a window over all gifts.
    """
    rows = gifts.where(F.col(key).isNotNull() & F.col(col).isNotNull())
    quart = rows.groupBy(key).agg(F.percentile(col, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    joined = rows.join(quart, key)
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    flag = (F.col(col) < q1 - WHISKER * iqr) | (F.col(col) > q3 + WHISKER * iqr)
    return joined.select(key, "gift_ts", col, flag.alias("is_outlier"))


def keys_with_outliers(gifts: DataFrame, key: str = "family_name", col: str = "amount") -> DataFrame:
    """Per donor whether any gift is outside the fences of :func:`iqr_outliers`.

    The smallest and the largest gift tell, so one grouped aggregate does.
    """
    rows = gifts.where(F.col(key).isNotNull() & F.col(col).isNotNull())
    per_key = rows.groupBy(key).agg(
        F.percentile(col, F.array(F.lit(0.25), F.lit(0.75))).alias("_q"), F.min(col).alias("_least"), F.max(col).alias("_most")
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    reach = WHISKER * (q3 - q1)
    return per_key.select(key, ((F.col("_least") < q1 - reach) | (F.col("_most") > q3 + reach)).alias("is_outlier"))


def proportion_ci(outliers: DataFrame, key: str = "family_name", z: float = Z_95) -> DataFrame:
    """Share of keys with at least one flagged row, with a normal-approximation CI.

    Conditions: n*p >= 10 and n*(1-p) >= 10; margin and bounds are null otherwise.
    """
    per_key = outliers.groupBy(key).agg(F.max(F.col("is_outlier").cast("int")).alias("o"))
    counts = per_key.agg(F.count(F.lit(1)).alias("donors"), F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("outlier_donors"))
    p = F.col("outlier_donors") / F.col("donors")
    with_p = counts.select("donors", "outlier_donors", F.when(F.col("donors") > 0, p).alias("p"))
    met = (F.col("donors") * F.col("p") >= 10) & (F.col("donors") * (1 - F.col("p")) >= 10)
    with_c = with_p.select("*", F.coalesce(met, F.lit(False)).alias("conditions_met"))
    margin = F.when(F.col("conditions_met"), F.lit(z) * F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("donors")))
    with_m = with_c.select("*", margin.alias("margin"))
    return with_m.select(
        "donors",
        "outlier_donors",
        "p",
        "conditions_met",
        "margin",
        (F.col("p") - F.col("margin")).alias("ci_low"),
        (F.col("p") + F.col("margin")).alias("ci_high"),
    )


RFM_FEATURES = ["recency", "frequency", "monetary"]


def _long_features(df: DataFrame, features: list[str], key: str) -> DataFrame:
    return df.select(
        key,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("kv"),
    ).select(key, "kv.feature", "kv.value")


def _fences(long: DataFrame) -> DataFrame:
    quart = bracketed_quantiles(long, "value", [0.25, 0.5, 0.75], "feature").withColumnRenamed("quantiles", "_q")
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    return quart.select(
        "feature",
        q1.alias("q1"),
        F.col("_q")[1].alias("median"),
        q3.alias("q3"),
        (q1 - WHISKER * (q3 - q1)).alias("lo_fence"),
        (q3 + WHISKER * (q3 - q1)).alias("hi_fence"),
    )


def box_stats(df: DataFrame, features: list[str] = RFM_FEATURES, key: str = "family_name") -> DataFrame:
    """Per feature: quartiles, whiskers (furthest values within the fences) and the
    number of values outside the fences. The fences (one row per feature) are broadcast."""
    long = _long_features(df, features, key)
    fences = _fences(long)
    joined = long.join(F.broadcast(fences), "feature")
    v = F.col("value")
    inside_lo = v >= F.col("lo_fence")
    inside_hi = v <= F.col("hi_fence")
    agg = joined.groupBy("feature", "q1", "median", "q3", "lo_fence", "hi_fence").agg(
        F.min(F.when(inside_lo, v)).alias("whisker_low"),
        F.max(F.when(inside_hi, v)).alias("whisker_high"),
        F.count_if(~inside_lo | ~inside_hi).alias("outliers"),
    )
    return agg.select("feature", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def box_outliers(df: DataFrame, features: list[str] = RFM_FEATURES, key: str = "family_name") -> DataFrame:
    """Rows (key, feature, value) whose value lies outside the feature's fences."""
    long = _long_features(df, features, key)
    fences = _fences(long)
    joined = long.join(F.broadcast(fences), "feature")
    outside = (F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence"))
    return joined.where(outside).select(key, "feature", "value")
