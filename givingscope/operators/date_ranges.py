"""Figures for every range of months, so that a dashboard's filters read no gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions.dates import utc_date
from givingscope.functions.numeric import MONEY
from givingscope.session import checkpoint_dir

EVERYONE = "all"


def _month_number(day):
    return F.year(day) * 12 + F.month(day) - 1


def range_totals(typed: DataFrame, segments: DataFrame, first: str, last: str) -> DataFrame:
    """Giving, gifts and donors for each range of whole UTC months between ``first`` and ``last``, by segment.

    ``segments`` has a row for each ``family_name``; ``all`` stands for all donors together. Ranges without
    gifts have no row.

    Distinct donors don't add up over months. But a donor counts in a range exactly in the first month
    with a gift there, whose previous month with a gift lies before the range. So donors are
    counted once by pairs of such months, and all ranges follow from these few counts.
    """
    low, high = (_month_number(F.to_date(F.lit(day))) for day in (first, last))
    gifts = typed.where("family_name is not null").select("family_name", _month_number(utc_date("gift_ts")).alias("month"), "amount")
    active = (
        gifts.where(F.col("month").between(low, high))
        .groupBy("family_name", "month")
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum(F.col("amount").cast(MONEY)).alias("amount"))
        .withColumn("before", F.coalesce(F.lag("month").over(Window.partitionBy("family_name").orderBy("month")), low - 1))
        .join(segments.select("family_name", "segment"), "family_name")
    )
    counted = (
        active.withColumn("segment", F.explode(F.array(F.lit(EVERYONE), "segment")))
        .groupBy("segment", "before", "month")
        .agg(F.sum("gifts").alias("gifts"), F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("donors"))
    )
    # From here on there are a few thousand rows for each segment, whatever the number of gifts. They are read
    # twice, the gifts only once.
    checkpoint_dir(typed.sparkSession)
    counted = counted.checkpoint(eager=True)
    start = F.explode(F.sequence(low, F.col("month"))).alias("start")
    new = F.when(F.col("start") > F.col("before"), F.col("donors")).otherwise(0)
    monthly = counted.select("*", start).select("segment", "start", "month", "gifts", "amount", new.alias("donors"))
    nothing = counted.select("segment").distinct().select("segment", F.explode(F.sequence(low, high)).alias("month")).select(
        "segment", start, "month", F.lit(0).alias("gifts"), F.lit(None).cast(MONEY).alias("amount"), F.lit(0).alias("donors")
    )
    sums = [F.sum(name).alias(name) for name in ("gifts", "amount", "donors")]
    by_month = monthly.unionByName(nothing).groupBy("segment", "start", "month").agg(*sums)
    so_far = Window.partitionBy("segment", "start").orderBy("month")
    ranges = by_month.select("segment", "start", "month", *[F.sum(name).over(so_far).alias(name) for name in ("gifts", "amount", "donors")])
    day = lambda month: F.make_date(F.floor(F.col(month) / 12).cast("int"), (F.col(month) % 12 + 1).cast("int"), F.lit(1))
    return ranges.where("gifts > 0").select(
        day("start").alias("first_month"), day("month").alias("last_month"), "segment", F.col("amount").cast("double").alias("total_amount"), "gifts", "donors"
    )
