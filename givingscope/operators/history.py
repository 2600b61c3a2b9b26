"""Donor segments as they stood at the start of each month.

Scoring every month on its own would read all gifts once a month. Instead each donor's
state (totals, latest gift, cadence) is worked out once for every month with a gift; it holds
until the donor's next month with one. Only these states are laid out over the months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions import dates, scoring
from givingscope.functions.numeric import MONEY
from givingscope.operators.cadence import RECENT_GAPS
from givingscope.operators.quantiles import exact_quantiles
from givingscope.operators.reports import segment_overview
from givingscope.operators.rfm import BIN_FEATURES, QUARTILES, scored_donors
from givingscope.session import checkpoint_dir


def donor_states(typed: DataFrame, recent: int = RECENT_GAPS) -> DataFrame:
    """Each donor's gifts so far at the end of every month with a gift.

    ``month`` and ``next_month`` (null for the last) bound the time in which the state holds.
    Null names are one donor without a cadence.
    """
    # A key that is never null joins without another shuffle: the name after a mark, or nothing.
    donor = F.coalesce(F.concat(F.lit("="), "family_name"), F.lit("")).alias("donor")
    gifts = typed.select(donor, "gift_ts", "amount", dates.utc_month("gift_ts").alias("month"))
    donor_month = ["donor", "month"]
    sums = gifts.groupBy(*donor_month).agg(F.sum(F.col("amount").cast(MONEY)).alias("monetary"), F.count("amount").alias("frequency"))
    # No more than the latest gifts of a month leave a task, however many the donor has.
    latest = Window.partitionBy(*donor_month).orderBy(F.col("gift_ts").desc())
    times = (
        gifts.select(*donor_month, "gift_ts", F.row_number().over(latest).alias("place"))
        .where(F.col("place") <= recent + 1)
        .groupBy(*donor_month)
        .agg(F.sort_array(F.collect_list("gift_ts"), asc=False).alias("times"))
    )
    months = sums.join(times, donor_month)

    by_month = Window.partitionBy("donor").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The last gifts lie in as many months at most, since each of these months has one.
    last = F.flatten(F.collect_list("times").over(by_month.rowsBetween(-recent, Window.currentRow)))
    return months.select(
        F.when(F.col("donor") != "", F.substr("donor", F.lit(2))).alias("family_name"),
        "month",
        F.lead("month").over(by_month).alias("next_month"),
        F.sum("monetary").over(so_far).cast("double").alias("monetary"),
        F.sum("frequency").over(so_far).alias("frequency"),
        F.slice(F.sort_array(last, asc=False), 1, recent + 1).alias("times"),
    )


def segment_history(
    typed: DataFrame,
    first: str,
    last: str,
    monthly_gap_days: float = scoring.MONTHLY_GAP_DAYS,
    churn_days: int = scoring.CHURN_DAYS,
    lapse_factor: float = scoring.LAPSE_FACTOR,
) -> DataFrame:
    """Donors and total giving of each segment on the first day of each month.

    A donor is scored from the gifts before that day, against the quartiles of that day.
    Months before the first gift have no rows.
    """
    states = donor_states(typed)
    gaps = F.transform(
        F.sequence(F.lit(1), F.size("times") - 1), lambda i: dates.elapsed_days(F.get("times", i - 1), F.get("times", i))
    )
    gaps = F.sort_array(F.when(F.col("family_name").isNotNull() & (F.size("times") > 1), gaps))
    middle = F.size("gaps") - 1
    median = (F.get("gaps", F.floor(middle / 2).cast("int")) + F.get("gaps", F.ceil(middle / 2).cast("int"))) / 2
    monthly = F.col("is_recurring") & (F.col("median_recent_interval") < monthly_gap_days)
    # A state is scored in many months, but its cadence is worked out once, before it is saved.
    checkpoint_dir(typed.sparkSession)
    scorable = (
        states.select("*", (F.col("frequency") > 1).alias("is_recurring"), gaps.alias("gaps"))
        .withColumn("median_recent_interval", F.when(F.size("gaps") > 0, median))
        .withColumn("is_monthly", F.coalesce(monthly, F.lit(False)))
        .withColumn("last_day", dates.utc_date(F.get("times", F.lit(0))))
        .select("month", "next_month", "monetary", "frequency", "is_recurring", "median_recent_interval", "is_monthly", "last_day")
        .checkpoint(eager=True)
    )
    start, end = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    begins = F.greatest(F.add_months("month", 1), start)
    ends = F.least(F.coalesce("next_month", end), end)
    donors = (
        scorable.where(begins <= ends)
        .withColumn("snapshot", F.explode(F.sequence(begins, ends, F.expr("interval 1 month"))))
        .withColumn("recency", F.datediff("snapshot", "last_day"))
        .select("snapshot", "monetary", "frequency", "is_recurring", "median_recent_interval", "is_monthly", "recency")
    )
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in BIN_FEATURES]
    long = donors.where("is_monthly").select("snapshot", F.inline(F.array(*values)))
    edges = exact_quantiles(long, "value", QUARTILES, ["snapshot", "feature"])
    picked = [F.max(F.when(F.col("feature") == c, F.col("quantiles"))).alias(f"{c}_q") for c in BIN_FEATURES]
    by_day = edges.groupBy(F.col("snapshot").alias("day")).agg(*picked)
    # One row for each month, so it is small whatever the number of donors.
    binned = donors.join(F.broadcast(by_day), F.col("snapshot") == F.col("day"), "left")
    scored = scored_donors(binned, F.col("frequency_q"), F.col("monetary_q"), churn_days, lapse_factor)
    return segment_overview(scored, "snapshot")
