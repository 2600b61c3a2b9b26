"""Report, statistics, profiling and data-test jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope import schemas
from givingscope.operators import campaigns, concentration, date_ranges, gifts, history, identity, ids, profile, quality, reports, stats, yearly
from givingscope.plans.chain import DonorChain

# -- reports ------------------------------------------------------------------------------


def donations_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total giving and gift lines per donor state, largest first."""
    chain = DonorChain(spark, source_dir)
    return reports.donations_by_state(chain.typed_norm, chain.donors_norm)


def donors_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named donors per state, for the state map."""
    return reports.donors_by_state(DonorChain(spark, source_dir).base_metrics)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Giving per UTC calendar month: total, gift lines, distinct donors."""
    return reports.monthly_trend(DonorChain(spark, source_dir).typed_norm)


def monthly_trend_filtered(
    spark: SparkSession,
    source_dir: str,
    start: str = "2023-01-01",
    end: str = "2024-12-31",
    segments: tuple = tuple(reports.DEFAULT_SEGMENTS),
) -> DataFrame:
    """Monthly trend of the gifts in a UTC date range from donors of chosen segments."""
    chain = DonorChain(spark, source_dir)
    # The text filter reaches the scan; the exact one follows on the parsed times.
    near = reports.written_near(chain.tables.gift_records, start, end)
    typed = gifts.typed_gifts(identity.normalize_transactions(near, chain.tables.name_lookup))
    chosen = reports.filter_gifts(typed, chain.segmentation, start, end, list(segments))
    return reports.monthly_trend(chosen)


def dashboard_date_ranges(spark: SparkSession, source_dir: str, first: str = "2019-01-01", last: str = "2025-12-31") -> DataFrame:
    """Giving, gifts and donors for every range of months and every segment."""
    chain = DonorChain(spark, source_dir)
    return date_ranges.range_totals(chain.gifts_saved, chain.segmentation, first, last)


def campaign_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each fundraising campaign brought in."""
    chain = DonorChain(spark, source_dir)
    return campaigns.campaign_response(chain.tables.mail_events, chain.donors_norm, chain.typed_norm)


def giving_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each year's giving depends on the few largest donors."""
    return concentration.giving_concentration(DonorChain(spark, source_dir).typed_norm)


def approx_distinct_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct donors per month (fixed memory per month)."""
    return reports.approx_monthly_donors(DonorChain(spark, source_dir).typed_norm)


def segment_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donors and total giving per segment."""
    return reports.segment_overview(DonorChain(spark, source_dir).segmentation)


def segment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each segment's share of donors and of total giving."""
    return reports.segment_share(reports.segment_overview(DonorChain(spark, source_dir).segmentation))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment: donors and mean / min / max of the donors' median gift."""
    return reports.segment_summary(DonorChain(spark, source_dir).segmentation)


def state_segment_matrix(spark: SparkSession, source_dir: str, states: tuple = tuple(reports.STATES)) -> DataFrame:
    """Donor counts by state and segment for chosen states."""
    return reports.state_segment_matrix(DonorChain(spark, source_dir).segmentation, list(states))


def segment_profile_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and segment: donors, total giving and median of the donors' median gift."""
    return reports.segment_profile_by_state(DonorChain(spark, source_dir).segmentation)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures: donors, monthly donors, total donations, median gift, churn."""
    chain = DonorChain(spark, source_dir)
    return reports.kpi_summary(chain.segmentation, chain.positive_amounts)


def recurring_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recurring versus one-time donors: counts and shares."""
    return reports.recurring_share(DonorChain(spark, source_dir).base_metrics)


def top_one_time_donors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` one-time donors who gave the most (ties by name), by donor id."""
    chain = DonorChain(spark, source_dir)
    base = chain.base_metrics
    one_time = base.where(~F.col("is_recurring") & F.col("monetary").isNotNull() & F.col("family_name").isNotNull())
    with_id = one_time.join(ids.donor_ids(base), "family_name")
    order = [F.col("monetary").desc(), F.col("family_name").asc()]
    return reports.top_k(with_id, k, order, ["donor_id", "monetary", "recency"])


def lapsed_donor_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lapsed and churned monthly donors with contact details, for outreach."""
    return reports.lapsed_donor_list(DonorChain(spark, source_dir).segmentation)


def donor_retention_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-gift-year cohorts and how many of each gave again in each later year."""
    return reports.retention_by_cohort(DonorChain(spark, source_dir).typed_norm)


def annual_giving_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly statement of each donor: gifts, refunds and net total, with the mailing address."""
    chain = DonorChain(spark, source_dir)
    return yearly.giving_statements(chain.tables.gift_records, chain.tables.name_lookup, chain.donors_norm)


def giving_gains_and_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """What new, recovered, upgraded, downgraded and lapsed donors changed from year to year."""
    return yearly.gains_and_losses(yearly.yearly_totals(DonorChain(spark, source_dir).typed_norm))


def segment_history(spark: SparkSession, source_dir: str, first: str = "2019-02-01", last: str = "2026-01-01") -> DataFrame:
    """Donors and total giving per segment at the start of every month."""
    chain = DonorChain(spark, source_dir)
    return history.segment_history(chain.gifts_saved, first, last, chain.monthly_gap_days, chain.churn_days, chain.lapse_factor)


# -- statistics ---------------------------------------------------------------------------


def median_gift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median of positive gift amounts, plain and on the log scale."""
    return stats.median_gift(DonorChain(spark, source_dir).positive_amounts)


def _log_amounts(chain: DonorChain) -> DataFrame:
    return chain.positive_amounts.select(F.log10("amount").alias("x"))


def amount_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density histogram of base-10 log gift amounts, 20 equal-width bins."""
    return stats.log_histogram(_log_amounts(DonorChain(spark, source_dir)))


def amount_kde(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaussian kernel density of base-10 log gift amounts on 200 grid points."""
    return stats.gaussian_kde(_log_amounts(DonorChain(spark, source_dir)))


def segment_kde(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per segment, density of log10 median gift scaled by the segment's share."""
    seg = DonorChain(spark, source_dir).segmentation
    values = seg.where(F.col("med_amount") > 0).select("segment", F.log10("med_amount").alias("x"))
    return stats.gaussian_kde(values, group="segment", scale_by_share=True)


def gift_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each gift flagged when unusually small or large for its own donor (IQR rule)."""
    return stats.iqr_outliers(DonorChain(spark, source_dir).typed_norm)


def outlier_donor_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of donors with an outlier gift, with a 95 % confidence interval."""
    return stats.proportion_ci(stats.keys_with_outliers(DonorChain(spark, source_dir).typed_norm))


def _monthly(chain: DonorChain) -> DataFrame:
    return chain.features_saved.where(F.col("is_monthly"))


def rfm_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot figures of recency, frequency and monetary over monthly donors."""
    return stats.box_stats(_monthly(DonorChain(spark, source_dir)))


def rfm_box_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly donors outside the box-plot fences, per feature."""
    return stats.box_outliers(_monthly(DonorChain(spark, source_dir)))


# -- profiling and data tests -------------------------------------------------------------

NUMERIC_METRICS = ["monetary", "frequency", "mean_amount", "med_amount", "max_amount", "min_amount", "recency"]


def profile_non_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column, type and non-null count of the donor and gift exports."""
    t = DonorChain(spark, source_dir).tables
    return profile.non_null_summary(t.donor_records, "donor_records").unionByName(
        profile.non_null_summary(t.gift_records, "gift_records")
    )


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls and blank strings per column of the donor and gift exports."""
    t = DonorChain(spark, source_dir).tables
    return profile.null_blank_summary(t.donor_records, "donor_records").unionByName(
        profile.null_blank_summary(t.gift_records, "gift_records")
    )


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Describe the numeric columns of the donor base metrics."""
    return profile.numeric_describe(DonorChain(spark, source_dir).base_metrics_saved, NUMERIC_METRICS)


def profile_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null, distinct and most-common counts of the donor export's text columns."""
    return profile.categorical_describe(DonorChain(spark, source_dir).tables.donor_records)


#: Tables that a load reads, whose counts are compared from load to load.
AUDITED = ["donor_records", "gift_records", "name_lookup", "location_hints", "stage_files", "load_manifest"]


def row_count_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and distinct-row counts of every table that a load reads."""
    t = DonorChain(spark, source_dir).tables
    return profile.row_counts({name: t.get(name) for name in AUDITED})


def dq_unique_family_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: names occurring on more than one base-metrics row (empty = pass)."""
    return quality.unique_check(DonorChain(spark, source_dir).base_metrics, "family_name")


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: null counts of the required base-metrics columns."""
    return quality.not_null_check(DonorChain(spark, source_dir).base_metrics)


def dq_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data test: declared against actual column types of the written base metrics."""
    chain = DonorChain(spark, source_dir)
    written = chain.write(chain.base_metrics, "donor_base_metrics")
    return quality.schema_check(spark, written.schema, schemas.DONOR_BASE_METRICS)
