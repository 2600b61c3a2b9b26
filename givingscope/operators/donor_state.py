"""Donor metrics that can be kept up to date from new gifts alone.

The state has a row for each donor and distinct amount, with how often it was given and when
first and last. Sums, extremes and even the exact median follow from these rows, and the states of
two sets of gifts together are the state of both: merging means appending rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions import dates

AS_OF = "2026-01-01T00:00:00Z"


def donor_state(typed: DataFrame, *by: str) -> DataFrame:
    """The state of some typed gifts; gifts without a name or an amount count too.

    It has separate rows for each value of the columns ``by``, such as those that name rules look at.
    """
    return typed.groupBy("family_name", *by, "amount").agg(
        F.count(F.lit(1)).alias("gifts"), F.min("gift_ts").alias("first_gift"), F.max("gift_ts").alias("last_gift")
    )


def metrics_of_state(state: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The columns of ``metrics.donor_metrics`` over all gifts that went into the state.

    The median is the mean of the amounts at the two middle ranks. Ranks come from a running count over a donor's
    rows in order of amount, so no map of amounts is built for each donor.
    """
    known = F.when(F.col("amount").isNotNull(), F.col("gifts"))
    of_donor = Window.partitionBy("family_name")
    up_to = F.sum(known).over(of_donor.orderBy(F.col("amount").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0))
    ranked = state.select("*", known.alias("known"), up_to.alias("end"), F.sum(known).over(of_donor).alias("all_known"))

    def amount_at(rank):
        return F.max(F.when((F.col("end") - F.col("known") <= rank) & (rank < F.col("end")), F.col("amount")))

    amount = F.col("amount").cast("decimal(28,10)") * F.col("gifts").cast("decimal(10,0)")
    merged = ranked.groupBy("family_name").agg(
        F.sum(amount).alias("total"),
        F.coalesce(F.sum("known"), F.lit(0)).alias("frequency"),
        F.min("first_gift").alias("donation_start_date"),
        F.max("last_gift").alias("last_donation_date"),
        amount_at(F.floor((F.col("all_known") - 1) / 2)).alias("lower"),
        amount_at(F.floor(F.col("all_known") / 2)).alias("upper"),
        F.max("amount").alias("max_amount"),
        F.min("amount").alias("min_amount"),
    )
    mean = F.when(F.col("frequency") > 0, F.col("total").cast("decimal(26,10)") / F.col("frequency"))
    return merged.select(
        "family_name",
        F.col("total").cast("double").alias("monetary"),
        "frequency",
        "donation_start_date",
        "last_donation_date",
        F.round(mean.cast("decimal(32,14)"), 2).cast("double").alias("mean_amount"),
        (F.col("lower") / 2 + F.col("upper") / 2).alias("med_amount"),
        "max_amount",
        "min_amount",
        (F.col("frequency") > 1).alias("is_recurring"),
        dates.calendar_days(dates.instant(as_of), F.col("last_donation_date")).cast("int").alias("recency"),
    )
