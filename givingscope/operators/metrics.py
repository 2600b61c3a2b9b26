"""Per-donor giving metrics.

``donor_base_metrics`` is the core model: one row per canonical donor with total,
count, first and last gift, mean, median and extremes, the recurring flag and recency,
plus the donor's profile. It follows from how often each amount was given
(:mod:`~givingscope.operators.donor_state`) and one join to the profiles.

Scale: every aggregate here is partial (combined per task before the shuffle), including
the exact median, whose per-task state is a map of distinct amounts to counts. A donor
with a very large share of all gift lines therefore costs one map of its distinct
amounts, not a task holding all its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingscope.functions import dates
from givingscope.functions.numeric import exact_mean, exact_mean_rounded, exact_sum
from givingscope.operators.donor_state import AS_OF, donor_state, metrics_of_state
from givingscope.schemas import PROFILE_COLUMNS


def _amount_stats(amount: Column, rounded_mean: bool = True) -> list[Column]:
    return [
        (exact_mean_rounded(amount) if rounded_mean else exact_mean(amount)).alias("mean_amount"),
        F.median(amount).alias("med_amount"),
        F.max(amount).alias("max_amount"),
        F.min(amount).alias("min_amount"),
    ]


def donor_aggregates(typed: DataFrame, keep_null_name: bool = False) -> DataFrame:
    """Giving statistics per ``family_name`` over typed gifts (``gift_ts`` set).

    ``frequency`` counts non-null amounts; amount statistics are null when no amount is
    known. The mean is exact and rounded half away from zero to cents.
    """
    src = typed if keep_null_name else typed.where(F.col("family_name").isNotNull())
    amount = F.col("amount")
    return src.groupBy("family_name").agg(
        exact_sum(amount).alias("monetary"),
        F.count(amount).alias("frequency"),
        F.min("gift_ts").alias("first_gift"),
        F.max("gift_ts").alias("last_gift"),
        *_amount_stats(amount),
    )


def donor_metrics(typed: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Metric columns per ``family_name`` of the gifts (null names form one group)."""
    agg = donor_aggregates(typed, keep_null_name=True)
    return agg.select(
        "family_name",
        "monetary",
        "frequency",
        F.col("first_gift").alias("donation_start_date"),
        F.col("last_gift").alias("last_donation_date"),
        "mean_amount",
        "med_amount",
        "max_amount",
        "min_amount",
        (F.col("frequency") > 1).alias("is_recurring"),
        dates.calendar_days(dates.instant(as_of), F.col("last_gift")).cast("int").alias("recency"),
    )


def donor_base_metrics(typed: DataFrame, profiles: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per canonical donor name of the gifts (null names form one group).

    ``typed``: normalised gift lines with ``gift_ts``. ``profiles``: one row per
    canonical name (normalised donors). Donors with gifts but no profile keep their own
    name and get null profile columns; profiles without gifts are absent. ``recency``
    counts UTC calendar days from the last gift to ``as_of``. Equal amounts of a name are
    counted together first.
    """
    return with_profiles(metrics_of_state(donor_state(typed), as_of), profiles)


def with_profiles(m: DataFrame, profiles: DataFrame) -> DataFrame:
    """The columns of :func:`donor_metrics` and the profile of the same name, if there is one."""
    prof = profiles.select(*PROFILE_COLUMNS)
    joined = m.join(prof, m["family_name"] == prof["family_name"], "left")
    profile_cols = [prof[c] for c in PROFILE_COLUMNS if c != "family_name"]
    return joined.select(m["family_name"], *profile_cols, *[m[c] for c in METRIC_COLUMNS[1:]])


METRIC_COLUMNS = [
    "family_name",
    "monetary",
    "frequency",
    "donation_start_date",
    "last_donation_date",
    "mean_amount",
    "med_amount",
    "max_amount",
    "min_amount",
    "is_recurring",
    "recency",
]


def donor_aggregates_wallclock(clean: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The older notebook metrics over cleaned gifts (positive amounts, wall clock).

    Mean not rounded; recency is whole days elapsed on the wall clock, rounded down.
    """
    amount = F.col("amount")
    agg = (
        clean.where(F.col("donor_name").isNotNull())
        .groupBy("donor_name")
        .agg(
            exact_sum(amount).alias("monetary"),
            F.count(F.lit(1)).alias("frequency"),
            F.min("gift_time").alias("donation_start_date"),
            F.max("gift_time").alias("last_donation_date"),
            *_amount_stats(amount, rounded_mean=False),
        )
    )
    return agg.select(
        "*",
        (F.col("frequency") > 1).alias("is_recurring"),
        dates.elapsed_days_wallclock(dates.wallclock(as_of), F.col("last_donation_date")).cast("int").alias("recency"),
    )


def recency_comparison(base: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Calendar-day against elapsed-day recency for every named donor."""
    elapsed = dates.elapsed_days(dates.instant(as_of), F.col("last_donation_date")).cast("int")
    return base.where(F.col("family_name").isNotNull()).select(
        "family_name",
        "last_donation_date",
        F.col("recency").alias("recency_calendar"),
        elapsed.alias("recency_elapsed"),
        (F.col("recency") != elapsed).alias("differs"),
    )
