"""RFM scoring and named segments.

Monthly donors are scored: R from their silence against their own cadence, F and M by
quartile bins of frequency and monetary computed over all monthly donors. Other donors
are labelled one-time or recurring-not-monthly and get no scores.

Scale: the quartile edges form a single row; it reaches every donor as a scalar
subquery (computed once), so scoring needs no shuffle. The exact edges come from
``quantiles.bracketed_quantiles``, which reads the stored features twice and shuffles only
the values close to a quartile; ``approximate=True`` uses a fixed-size sketch alone (rank
error at most 1/accuracy of the donor count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingscope.functions import scoring
from givingscope.functions.rows import one_row
from givingscope.operators.quantiles import bracketed_quantiles

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10_000
BIN_FEATURES = ["frequency", "monetary"]


def _approx_quantiles(col: str, accuracy: int):
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    return F.percentile_approx(F.col(col).cast("double"), probs, accuracy)


def bins_row(features: DataFrame, approximate: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: monthly donor count and the quartile edges of frequency and monetary.

    Always exactly one row (edges null without monthly donors).
    """
    monthly = features.where(F.col("is_monthly"))
    if approximate:
        return monthly.agg(
            F.count(F.lit(1)).alias("donors"),
            *[_approx_quantiles(c, accuracy).alias(f"{c}_q") for c in BIN_FEATURES],
        )
    # One long table of (feature, value); the "donors" rows count every monthly donor,
    # so the count and the edges come from one pass over the features.
    entries = [F.struct(F.lit("donors").alias("feature"), F.lit(0.0).alias("value"))]
    entries += [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in BIN_FEATURES]
    long = monthly.select(F.explode(F.array(*entries))).select("col.feature", "col.value")
    by_feature = bracketed_quantiles(long, "value", QUARTILES, "feature")
    return by_feature.agg(
        F.coalesce(F.max(F.when(F.col("feature") == "donors", F.col("n"))), F.lit(0)).alias("donors"),
        *[F.max(F.when(F.col("feature") == c, F.col("quantiles"))).alias(f"{c}_q") for c in BIN_FEATURES],
    )


def rfm_bins(features: DataFrame, approximate: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Rows (feature, donors, q1, q2, q3) for frequency and monetary; none without
    monthly donors."""
    row = bins_row(features, approximate, accuracy)
    long = row.select(
        "donors",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}_q").alias("q")) for c in BIN_FEATURES])).alias(
            "b"
        ),
    )
    return long.where(F.col("donors") > 0).select(
        "b.feature",
        F.col("donors").cast("long").alias("donors"),
        *[F.col("b.q")[i].alias(f"q{i + 1}") for i in range(3)],
    )


def segment_donors(
    features: DataFrame,
    churn_days: int = scoring.CHURN_DAYS,
    lapse_factor: float = scoring.LAPSE_FACTOR,
    approximate: bool = False,
) -> DataFrame:
    """Behavioral features plus segment, r/f/m scores and the RFM string."""
    edges = one_row(bins_row(features, approximate).select("frequency_q", "monetary_q"))
    return scored_donors(features, edges["frequency_q"], edges["monetary_q"], churn_days, lapse_factor)


def scored_donors(
    features: DataFrame,
    frequency_q: Column,
    monetary_q: Column,
    churn_days: int = scoring.CHURN_DAYS,
    lapse_factor: float = scoring.LAPSE_FACTOR,
) -> DataFrame:
    """:func:`segment_donors` by given quartile edges (arrays of three)."""
    monthly = F.col("is_monthly")
    r = F.when(monthly, scoring.r_score("recency", "median_recent_interval", churn_days, lapse_factor))
    f = F.when(monthly, scoring.quartile_score("frequency", *[frequency_q[i] for i in range(3)]))
    m = F.when(monthly, scoring.quartile_score("monetary", *[monetary_q[i] for i in range(3)]))
    staged = features.select(
        *features.columns,
        r.alias("r_score"),
        f.alias("f_score"),
        m.alias("m_score"),
    )
    rfm = F.when(monthly, scoring.rfm_string("r_score", "f_score", "m_score"))
    staged = staged.withColumn("rfm_score", rfm)
    segment = (
        F.when(~F.col("is_recurring"), F.lit(scoring.ONE_TIME))
        .when(~monthly, F.lit(scoring.RECURRING_NOT_MONTHLY))
        .otherwise(scoring.segment_of(F.col("rfm_score")))
    )
    return staged.select(
        *features.columns,
        segment.alias("segment"),
        "r_score",
        "f_score",
        "m_score",
        "rfm_score",
    )


def initial_segments(features: DataFrame) -> DataFrame:
    """First labelling step: ``one_time`` when not recurring, ``rec_not_monthly`` when
    recurring but not monthly; monthly donors get no label here (they are scored)."""
    label = F.when(~F.col("is_recurring"), F.lit(scoring.ONE_TIME)).when(
        ~F.col("is_monthly"), F.lit(scoring.RECURRING_NOT_MONTHLY)
    )
    return features.select("family_name", "is_recurring", "is_monthly", label.alias("initial_segment"))


def score_steps(segmented: DataFrame, step: str) -> DataFrame:
    """One step of the scoring, read from the segmented donors for auditing it alone.

    ``r``: recency score of monthly donors with its inputs; ``fm``: frequency and
    monetary scores of monthly donors; ``rfm``: the three scores and the RFM string of
    every donor; ``segment``: RFM string and segment of every donor.
    """
    monthly = segmented.where(F.col("is_monthly"))
    if step == "r":
        return monthly.select("family_name", "recency", "median_recent_interval", "r_score")
    if step == "fm":
        return monthly.select("family_name", "frequency", "monetary", "f_score", "m_score")
    if step == "rfm":
        return segmented.select("family_name", "r_score", "f_score", "m_score", "rfm_score")
    if step == "segment":
        return segmented.select("family_name", "rfm_score", "segment")
    raise ValueError(f"unknown scoring step: {step}")
