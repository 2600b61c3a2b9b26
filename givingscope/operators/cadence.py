"""Giving cadence: days between a donor's gifts, the median of the recent gaps, and the
monthly-donor flag.

Scale: a gap needs the donor's previous gift, which a plain window partitioned by donor
would find by putting all of the donor's gifts into one task - unbounded for a workplace
pool that gives a large share of all gifts. But gifts of one UTC day are less than a whole day
apart. So gifts are first counted by donor and instant, and only one row for each donor and
day, with its first and last gift, goes through a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions import dates
from givingscope.functions.numeric import MONEY
from givingscope.functions.scoring import MONTHLY_GAP_DAYS

RECENT_GAPS = 3
#: Repeated gifts of one instant are written out in runs of at most this many.
_AT_ONCE = 1 << 16


def _named(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("family_name").isNotNull() & F.col("gift_ts").isNotNull())


def _days(gifts: DataFrame, *totals: Column) -> DataFrame:
    """A row for each donor and UTC day with gifts: ``first``, ``last``, ``gap_days`` from the donor's last gift
    before that day to the first one of the day, and the ``totals``."""
    days = gifts.groupBy("family_name", dates.utc_date("gift_ts").alias("day")).agg(
        F.min("gift_ts").alias("first"), F.max("gift_ts").alias("last"), *totals
    )
    before = F.lag("last").over(Window.partitionBy("family_name").orderBy("day"))
    return days.withColumn("gap_days", dates.elapsed_days(F.col("first"), before))


def donation_gaps(typed: DataFrame) -> DataFrame:
    """One row per named typed gift: family_name, gift_ts, gap_days.

    The gap is in whole days since the donor's previous gift, null for the first. Of several gifts at
    one instant all but one have a gap of 0.
    """
    instants = _named(typed).groupBy("family_name", "gift_ts").agg(F.count(F.lit(1)).alias("gifts"))
    opening = _days(instants).select("family_name", F.col("first").alias("gift_ts"), "gap_days", F.lit(True).alias("opens"))
    linked = instants.join(opening, ["family_name", "gift_ts"], "left")
    runs = linked.withColumn("done", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gifts") - 1, F.lit(_AT_ONCE).cast("long"))))
    ends = F.least(F.col("gifts"), F.col("done") + _AT_ONCE) - 1
    each = runs.select("family_name", "gift_ts", "gap_days", "opens", F.explode(F.sequence("done", ends)).alias("place"))
    gap = F.when(F.col("opens") & (F.col("place") == 0), F.col("gap_days")).otherwise(F.lit(0).cast("long"))
    return each.select("family_name", "gift_ts", gap.alias("gap_days"))


def giving_streaks(typed: DataFrame, as_of: str, monthly_gap_days: int = int(MONTHLY_GAP_DAYS)) -> DataFrame:
    """Each unbroken run of a donor's gifts, with the pause before it.

    Gifts are those with a name and an amount above zero. A gift belongs to the run of the previous one if
    fewer than ``monthly_gap_days`` whole days lie between them. ``is_open`` says whether a gift at
    ``as_of`` would still belong to the run.
    """
    given = _named(typed).where(F.col("amount") > 0)
    days = _days(given, F.count(F.lit(1)).alias("gifts"), F.sum(F.col("amount").cast(MONEY)).alias("amount"))
    starts = F.coalesce(F.col("gap_days") >= monthly_gap_days, F.lit(True)).cast("int")
    run = F.sum(starts).over(Window.partitionBy("family_name").orderBy("day"))
    runs = days.withColumn("run", run).groupBy("family_name", "run").agg(
        F.min("first").alias("run_start"),
        F.max("last").alias("run_end"),
        F.sum("gifts").alias("gifts"),
        F.sum("amount").cast("double").alias("amount"),
        F.min_by("gap_days", "day").alias("pause_days"),
    )
    is_open = dates.elapsed_days(dates.instant(as_of), F.col("run_end")) < monthly_gap_days
    return runs.drop("run").withColumn("is_open", is_open)


def recent_intervals(typed: DataFrame, recent: int = RECENT_GAPS) -> DataFrame:
    """Per donor, the median gap of its last ``recent`` gifts (the last min(recent, gifts - 1)
    gaps; null for a single gift).

    Only the latest ``recent + 1`` gifts of a donor matter. Every task keeps no more of them
    before the shuffle, so a donor with very many gifts fills no task.
    """
    latest = Window.partitionBy("family_name").orderBy(F.col("gift_ts").desc())
    named = typed.where(F.col("family_name").isNotNull() & F.col("gift_ts").isNotNull())
    last = named.select("family_name", "gift_ts", F.row_number().over(latest).alias("place")).where(F.col("place") <= recent + 1)
    times = last.groupBy("family_name").agg(*[F.max(F.when(F.col("place") == place + 1, F.col("gift_ts"))).alias(f"at_{place}") for place in range(recent + 1)])
    gaps = F.array(*[dates.elapsed_days(F.col(f"at_{place}"), F.col(f"at_{place + 1}")) for place in range(recent)])
    known = times.select("family_name", F.array_sort(F.array_compact(gaps)).alias("gaps"))
    middle = [F.get("gaps", F.floor((F.size("gaps") - less) / 2).cast("int")) for less in (1, 0)]
    return known.select("family_name", ((middle[0] + middle[1]) / 2).alias("median_recent_interval"))


def median_recent_interval(typed: DataFrame, recent: int = RECENT_GAPS) -> DataFrame:
    """Per donor: number of gifts and the median gap of its last gifts."""
    named = typed.where(F.col("family_name").isNotNull() & F.col("gift_ts").isNotNull())
    gifts = named.groupBy("family_name").agg(F.count(F.lit(1)).alias("gifts"))
    return gifts.join(recent_intervals(typed, recent), "family_name").select("family_name", "gifts", "median_recent_interval")


def behavioral_features(base: DataFrame, typed: DataFrame, monthly_gap_days: float = MONTHLY_GAP_DAYS) -> DataFrame:
    """Base metrics plus ``median_recent_interval`` and ``is_monthly``.

    ``is_monthly``: recurring and a recent median gap under ``monthly_gap_days``; false
    (never null) when the interval is unknown.
    """
    mri = recent_intervals(typed)
    joined = base.join(mri, base["family_name"] == mri["family_name"], "left")
    is_monthly = F.coalesce(
        F.col("is_recurring") & (F.col("median_recent_interval") < F.lit(monthly_gap_days)), F.lit(False)
    )
    return joined.select(*[base[c] for c in base.columns], "median_recent_interval", is_monthly.alias("is_monthly"))


def category_summary(features: DataFrame) -> DataFrame:
    """Donors as recurring monthly, recurring not monthly, one time, and a totals row.

    One global aggregate (always one row, so zero counts appear) unpivoted to four rows.
    """
    counts = features.agg(
        F.count_if(F.col("is_monthly")).alias("Recurring Monthly"),
        F.count_if(F.col("is_recurring") & ~F.col("is_monthly")).alias("Recurring Not Monthly"),
        F.count_if(~F.col("is_recurring")).alias("One Time"),
        F.count(F.lit(1)).alias("Totals"),
    )
    long = counts.select(
        F.col("Totals").alias("_total"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("category"), F.col(f"`{name}`").cast("long").alias("donors"))
                    for name in ["Recurring Monthly", "Recurring Not Monthly", "One Time", "Totals"]
                ]
            )
        ).alias("c"),
    )
    return long.select(
        "c.category",
        "c.donors",
        F.when(F.col("_total") > 0, F.col("c.donors") / F.col("_total")).alias("share"),
    )
