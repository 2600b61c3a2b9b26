"""How much of each year's giving depends on few donors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions.dates import utc_date
from givingscope.functions.numeric import MONEY

#: Totals are first sorted into this many classes for each factor of ten.
CLASSES = 200


def _before(order: Window, *columns: str) -> list:
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return [F.coalesce(F.sum(column).over(earlier), F.lit(0)).alias(f"{column}_before") for column in columns]


def giving_concentration(typed: DataFrame) -> DataFrame:
    """For each UTC year the number of donors, their giving, the fewest donors who gave half of it, and the
    shares of the largest 1 % and 10 % of donors (rounded up to whole ones).

    Gifts are those with a name and an amount above zero; totals are rounded to cents, and zero ones left out.

    Donors are never ranked all together. Totals are counted in classes of similar size, which shows
    in which classes the wanted ranks lie. Only their distinct totals are put in order.
    """
    cents = (F.round(F.sum(F.col("amount").cast(MONEY)), 2) * 100).cast("long")
    totals = (
        typed.where("family_name is not null and amount > 0")
        .groupBy("family_name", F.year(utc_date("gift_ts")).alias("year"))
        .agg(cents.alias("total"))
        .where("total > 0")
        .groupBy("year", "total")
        .agg(F.count(F.lit(1)).alias("donors"))
        .withColumn("class", F.floor(F.log10("total") * CLASSES))
        .withColumn("amount", F.col("total") * F.col("donors"))
    )
    classes = totals.groupBy("year", "class").agg(F.sum("donors").alias("donors"), F.sum("amount").alias("amount"))
    largest = Window.partitionBy("year").orderBy(F.desc("class"))
    whole = Window.partitionBy("year")
    placed = classes.select("*", *_before(largest, "donors", "amount"), F.sum("donors").over(whole).alias("all_donors"), F.sum("amount").over(whole).alias("all_amount"))

    top = {share: F.ceil(F.col("all_donors") / F.lit(100 // share)).cast("long") for share in (1, 10)}
    has_rank = lambda share: (F.col("donors_before") < top[share]) & (top[share] <= F.col("donors_before") + F.col("donors"))
    has_half = (2 * F.col("amount_before") < F.col("all_amount")) & (F.col("all_amount") <= 2 * (F.col("amount_before") + F.col("amount")))
    wanted = placed.where(has_rank(1) | has_rank(10) | has_half).drop("donors", "amount")
    wanted = wanted.withColumnsRenamed({"donors_before": "class_donors", "amount_before": "class_amount"})

    within = totals.join(wanted, ["year", "class"])
    inner = Window.partitionBy("year", "class").orderBy(F.desc("total"))
    ranked = within.select("*", *_before(inner, "donors", "amount"))
    ranked = ranked.withColumn("donors_before", F.col("donors_before") + F.col("class_donors")).withColumn("amount_before", F.col("amount_before") + F.col("class_amount"))
    share = lambda part: F.max(F.when(has_rank(part), (F.col("amount_before") + (top[part] - F.col("donors_before")) * F.col("total")) / F.col("all_amount")))
    half = F.max(F.when(has_half, F.col("donors_before") + F.expr("(all_amount - 2 * amount_before + 2 * total - 1) div (2 * total)")))
    return ranked.groupBy("year").agg(
        F.first("all_donors").alias("donors"),
        (F.first("all_amount") / 100).alias("amount"),
        half.alias("half_donors"),
        share(1).alias("top_1_share"),
        share(10).alias("top_10_share"),
    )
