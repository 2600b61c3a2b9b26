"""Jobs of the donor model chain: normalisation, metrics, cadence, RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope.operators import cadence, gifts, metrics, rfm
from givingscope.plans.chain import DonorChain, write_data_tests
from givingscope.schemas import GIFT_COLUMNS
from givingscope.sources.versions import Load


def normalize_donors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical donor profiles (one per canonical name), written as ``donors_norm``."""
    chain = DonorChain(spark, source_dir)
    return chain.write(chain.donors_norm, "donors_norm")


def normalize_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every gift line under its canonical donor name, written as ``transactions_norm``."""
    chain = DonorChain(spark, source_dir)
    return chain.write(chain.transactions_norm, "transactions_norm")


def donor_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Giving statistics per raw donor name over typed gifts, before name rules."""
    chain = DonorChain(spark, source_dir)
    return metrics.donor_aggregates(gifts.typed_gifts(chain.tables.gift_records))


def donor_base_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per canonical donor metrics plus profile, written as ``donor_base_metrics`` with the
    findings of its data tests beside it."""
    chain = DonorChain(spark, source_dir)
    load = Load(spark)
    base = load.write(chain.base_metrics, "donor_base_metrics")
    write_data_tests(load, base)
    load.publish()
    return base


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older cleaning: valid dates, positive amounts, local wall-clock time."""
    chain = DonorChain(spark, source_dir)
    return gifts.clean_gifts_wallclock(chain.tables.gift_records)


def donor_aggregates_v1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Older per-donor metrics over the cleaned gifts (wall clock, unrounded mean)."""
    chain = DonorChain(spark, source_dir)
    return metrics.donor_aggregates_wallclock(gifts.clean_gifts_wallclock(chain.tables.gift_records), chain.as_of)


def recency_elapsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar-day and elapsed-day recency side by side for every named donor."""
    chain = DonorChain(spark, source_dir)
    return metrics.recency_comparison(chain.base_metrics, chain.as_of)


def donation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days since each donor's previous gift, per normalised typed gift."""
    chain = DonorChain(spark, source_dir)
    return cadence.donation_gaps(chain.typed_norm)


def giving_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every donor's unbroken runs of monthly giving, with the pause before each."""
    chain = DonorChain(spark, source_dir)
    return cadence.giving_streaks(chain.typed_norm, chain.as_of)


def median_recent_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per donor: gifts and the median of the last three gaps."""
    chain = DonorChain(spark, source_dir)
    return cadence.median_recent_interval(chain.typed_norm)


def behavioral_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base metrics plus cadence and the monthly flag, written as
    ``donor_behavioral_features``."""
    chain = DonorChain(spark, source_dir)
    return chain.write(chain.features, "donor_behavioral_features")


def donor_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor counts: recurring monthly, recurring not monthly, one time, totals."""
    return cadence.category_summary(DonorChain(spark, source_dir).features)


def rfm_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartile edges of frequency and monetary over monthly donors."""
    return rfm.rfm_bins(DonorChain(spark, source_dir).features_saved)


def approx_rfm_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartile edges for very large donor bases (bounded memory)."""
    return rfm.rfm_bins(DonorChain(spark, source_dir).features, approximate=True)


def donor_segmentation_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores and named segments of every donor, written as
    ``donor_segmentation_rfm``."""
    chain = DonorChain(spark, source_dir)
    return chain.write(chain.segmentation, "donor_segmentation_rfm")


def initial_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per donor: the label given before scoring (one-time, recurring not monthly)."""
    return rfm.initial_segments(DonorChain(spark, source_dir).features)


def r_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency score of every monthly donor, with the silence and cadence it compares."""
    return rfm.score_steps(DonorChain(spark, source_dir).segmentation, "r")


def fm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency and monetary scores of every monthly donor by the quartile bins."""
    return rfm.score_steps(DonorChain(spark, source_dir).segmentation, "fm")


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three scores and the RFM string of every donor (null when not monthly)."""
    return rfm.score_steps(DonorChain(spark, source_dir).segmentation, "rfm")


def donor_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM string and named segment of every donor."""
    return rfm.score_steps(DonorChain(spark, source_dir).segmentation, "segment")


def typed_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gift lines with a valid date as typed gifts (UTC instant); the others are written to
    ``transactions_quarantine`` with their reason."""
    chain = DonorChain(spark, source_dir)
    chain.write(gifts.undated_gifts(chain.tables.gift_records), "transactions_quarantine")
    return gifts.typed_gifts(chain.tables.gift_records).select(
        "gift_ts", *[c for c in GIFT_COLUMNS if c != "trans_date"], "file_name"
    )


def wallclock_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid gift line in local wall-clock time and in UTC, with its offset."""
    return gifts.wallclock_view(DonorChain(spark, source_dir).tables.gift_records)


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Donor counts per (segment a year earlier, segment now).

    The earlier run scores as of 2025-01-01 using only gifts before that instant, with
    its own quartile edges; donors absent from it are ``new``.
    """
    from givingscope.functions.dates import instant
    from givingscope.operators.reports import segment_migration as migration

    before_at = "2025-01-01T00:00:00Z"
    after = DonorChain(spark, source_dir)
    before = DonorChain(spark, source_dir, as_of=before_at, gift_filter=F.col("gift_ts") < instant(before_at), same_gifts=after)
    return migration(before.segmentation, after.segmentation)
