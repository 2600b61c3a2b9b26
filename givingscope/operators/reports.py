"""Report tables behind the dashboard and the segment overview.

Reports are grouped aggregates over the model tables or the gifts. Where gifts meet
donor attributes (state, segment), gifts are first reduced to one row per donor and only
then joined, so the join input is the donor count, not the gift count, and a very active
donor cannot skew it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions import dates
from givingscope.functions.numeric import MONEY, exact_mean, exact_sum
from givingscope.functions.rows import one_row
from givingscope.functions.scoring import SEGMENTS
from givingscope.operators.quantiles import exact_quantiles

STATES = ["AZ", "TX", "CO"]
DEFAULT_SEGMENTS = ["champions", "loyal_donors"]


def donations_by_state(typed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Total giving and gift lines per donor state (exact text), largest total first.

    Gifts are summed per donor (exact decimals) before the join to profiles; gifts of
    names without a profile or with a null state are left out.
    """
    per_donor = (
        typed.where(F.col("family_name").isNotNull())
        .groupBy("family_name")
        .agg(F.sum(F.col("amount").cast(MONEY)).alias("dec_total"), F.count(F.lit(1)).alias("lines"))
    )
    states = profiles.where(F.col("state").isNotNull() & F.col("family_name").isNotNull()).select("family_name", "state")
    joined = per_donor.join(states, "family_name")
    out = joined.groupBy("state").agg(
        F.sum("dec_total").cast("double").alias("total_amount"), F.sum("lines").cast("long").alias("gifts")
    )
    return out.orderBy(F.col("total_amount").desc_nulls_last(), "state")


def donors_by_state(base: DataFrame) -> DataFrame:
    """Named donors per non-null state value."""
    return (
        base.where(F.col("state").isNotNull() & F.col("family_name").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("donors"))
    )


def monthly_trend(typed: DataFrame) -> DataFrame:
    """Per UTC calendar month with gifts: total amount, gift lines, distinct donors."""
    return (
        typed.withColumn("month", dates.utc_month("gift_ts"))
        .groupBy("month")
        .agg(
            exact_sum("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("gifts"),
            F.countDistinct("family_name").alias("donors"),
        )
    )


def approx_monthly_donors(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: a HyperLogLog++ estimate of distinct donors (fixed memory per month).

    With a relative standard deviation of 1 % the estimate stays within 5 % of the exact
    count with overwhelming probability.
    """
    est = F.approx_count_distinct("family_name", rsd)
    return (
        typed.withColumn("month", dates.utc_month("gift_ts"))
        .groupBy("month")
        .agg(est.alias("_e"), F.max(F.col("family_name").isNotNull().cast("int")).alias("_any"))
        .select("month", F.when(F.col("_any") == 1, F.greatest(F.col("_e"), F.lit(1))).otherwise(F.lit(0)).cast("long").alias("donors_estimate"))
    )


def written_near(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Gift lines whose date, as text, is at most a day outside a range of UTC dates.

    No UTC offset moves a gift by more than a day, so none in the range is missing.
    """
    first = date.fromisoformat(start) - timedelta(days=1)
    after = date.fromisoformat(end) + timedelta(days=2)
    return lines.where((F.col("trans_date") >= first.isoformat()) & (F.col("trans_date") < after.isoformat()))


def filter_gifts(
    typed: DataFrame,
    segmentation: DataFrame | None = None,
    start: str | None = None,
    end: str | None = None,
    segments: list[str] | None = None,
) -> DataFrame:
    """Dashboard filters: UTC date range (both ends included) and donor segments.

    The segment filter is a semi join against the donors of the chosen segments (one
    row per donor), so gift rows are never multiplied.
    """
    out = typed
    day = dates.utc_date("gift_ts")
    if start is not None:
        out = out.where(day >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(day <= F.to_date(F.lit(end)))
    if segments is not None:
        chosen = segmentation.where(F.col("segment").isin(list(segments)) & F.col("family_name").isNotNull()).select(
            "family_name"
        )
        out = out.join(chosen, "family_name", "left_semi")
    return out


def segment_overview(seg: DataFrame, *by: str) -> DataFrame:
    """Donors and total monetary per segment (and per value of the columns ``by``)."""
    return seg.groupBy(*by, "segment").agg(F.count(F.lit(1)).alias("donors"), exact_sum("monetary").alias("monetary"))


def segment_share(overview: DataFrame) -> DataFrame:
    """Each segment's share of donors and of total monetary (fractions).

    Totals are one global row read as a scalar subquery by the (few) segment rows.
    """
    totals = one_row(
        overview.agg(
            F.sum("donors").alias("donors"), F.sum(F.col("monetary").cast(MONEY)).cast("double").alias("monetary")
        )
    )
    return overview.select(
        "segment",
        "donors",
        (F.col("donors") / totals["donors"]).alias("donor_share"),
        F.when(totals["monetary"] != 0, F.col("monetary") / totals["monetary"]).alias("volume_share"),
    )


def segment_summary(seg: DataFrame) -> DataFrame:
    """Per segment: donors, and mean / min / max of the donors' median gift."""
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("donors"),
        exact_mean("med_amount").alias("mean_median_gift"),
        F.min("med_amount").alias("min_median_gift"),
        F.max("med_amount").alias("max_median_gift"),
    )


def state_segment_matrix(seg: DataFrame, states: list[str] = STATES, segments: list[str] = SEGMENTS) -> DataFrame:
    """Donor counts by state (chosen states, exact text) and segment, one column per
    segment. Pivot values are given, so every segment column exists and no extra job
    is run to discover them."""
    chosen = seg.where(F.col("state").isin(list(states)))
    wide = chosen.groupBy("state").pivot("segment", list(segments)).agg(F.count(F.lit(1)))
    return wide.select("state", *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in segments])


def segment_profile_by_state(seg: DataFrame) -> DataFrame:
    """Per state and segment: donors, their total giving and the median of the donors'
    median gift (the figures behind a state map filtered by segment).

    Counts and totals are one grouped aggregate; the medians come from the distributed
    rank search, so a state holding a large share of donors is not merged in one task.
    Donors without a state form their own row; a group whose donors have no known gift
    amount gets a null median.
    """
    figures = seg.groupBy("state", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("donors"), exact_sum("monetary").alias("total_giving")
    )
    medians = exact_quantiles(seg, "med_amount", [0.5], ["state", "segment"]).select(
        F.col("state").alias("_m_state"), F.col("segment").alias("_m_segment"), F.col("quantiles")[0].alias("_median")
    )
    same = F.col("state").eqNullSafe(F.col("_m_state")) & F.col("segment").eqNullSafe(F.col("_m_segment"))
    return figures.join(medians, same, "left").select(
        "state", "segment", "donors", "total_giving", F.col("_median").alias("median_median_gift")
    )


def kpi_summary(seg: DataFrame, positive_amounts: DataFrame) -> DataFrame:
    """One row of headline figures: donors, monthly donors, total donations, median
    gift (over positive gift amounts) and monthly-donor churn rate."""
    figures = seg.agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.col("is_monthly")).alias("monthly_donors"),
        exact_sum("monetary").alias("total_donations"),
        F.count_if(F.col("segment") == "churned").alias("_churned"),
    )
    median = one_row(exact_quantiles(positive_amounts, "amount", [0.5]).select(F.col("quantiles")[0].alias("median_gift")))
    return figures.select(
        F.col("donors").cast("long"),
        F.col("monthly_donors").cast("long"),
        "total_donations",
        median["median_gift"].alias("median_gift"),
        F.when(F.col("monthly_donors") > 0, F.col("_churned") / F.col("monthly_donors")).alias("churn_rate"),
    )


def recurring_share(base: DataFrame) -> DataFrame:
    """Donors and share per is_recurring value."""
    total = one_row(base.agg(F.count(F.lit(1)).alias("donors")))["donors"]
    counts = base.groupBy("is_recurring").agg(F.count(F.lit(1)).alias("donors"))
    return counts.select("is_recurring", "donors", (F.col("donors") / total).alias("share"))


def top_k(df: DataFrame, k: int, order: list[Column], columns: list) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy + limit`` plans as a per-task top-k merged once (no full sort); the rank is
    numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def lapsed_donor_list(seg: DataFrame) -> DataFrame:
    """Outreach list: lapsed and churned monthly donors with contact details."""
    return seg.where(F.col("segment").isin("lapsed", "churned") & F.col("family_name").isNotNull()).select(
        "family_name", "email", "segment", "last_donation_date", "recency", "monetary", "median_recent_interval"
    )


def retention_by_cohort(typed: DataFrame) -> DataFrame:
    """Cohorts by UTC year of first positive gift: donors of each cohort active in each
    year from the cohort year to the last year with any such gift.

    Work is on distinct (donor, year) pairs; the cohort x year grid is generated from
    the (few) cohort rows, so every year appears, with 0 when nobody gave.
    """
    g = typed.where(F.col("family_name").isNotNull() & (F.col("amount") > 0)).select(
        "family_name", F.year(dates.utc_date("gift_ts")).alias("year")
    )
    active = g.distinct()
    cohort = active.groupBy("family_name").agg(F.min("year").alias("cohort_year"))
    last_year = one_row(active.agg(F.max("year").alias("last_year")))["last_year"]
    sizes = cohort.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_donors"))
    grid = sizes.select("cohort_year", "cohort_donors", F.explode(F.sequence("cohort_year", last_year)).alias("year"))
    counts = (
        active.join(cohort, "family_name")
        .groupBy("cohort_year", "year")
        .agg(F.count(F.lit(1)).alias("active_donors"))
    )
    out = grid.join(counts, ["cohort_year", "year"], "left")
    return out.select(
        F.col("cohort_year").cast("int"),
        F.col("year").cast("int"),
        F.col("cohort_donors").cast("long"),
        F.coalesce("active_donors", F.lit(0)).cast("long").alias("active_donors"),
        (F.coalesce("active_donors", F.lit(0)) / F.col("cohort_donors")).alias("retention"),
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Donor counts per (segment in the earlier run, segment now); donors absent from
    the earlier run come from ``new``."""
    b = before.where(F.col("family_name").isNotNull()).select("family_name", F.col("segment").alias("segment_before"))
    a = after.where(F.col("family_name").isNotNull()).select("family_name", F.col("segment").alias("segment_after"))
    joined = a.join(b, "family_name", "left")
    return joined.groupBy(F.coalesce("segment_before", F.lit("new")).alias("segment_before"), "segment_after").agg(
        F.count(F.lit(1)).alias("donors")
    )
