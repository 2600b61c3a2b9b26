"""What fundraising mails brought in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.functions.dates import MICROS_PER_DAY, floor_div
from givingscope.functions.numeric import MONEY

RESPONSE_DAYS = 30


def _address(email: str):
    """An email without outer white space, in lower case; null if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(email), r"(?U)^\s+|\s+$", ""), F.lit(""))


def campaign_response(events: DataFrame, profiles: DataFrame, typed: DataFrame, response_days: int = RESPONSE_DAYS) -> DataFrame:
    """Each campaign's mails, and the gifts credited to it.

    A mail is a campaign and an address with a ``sent`` event and no ``bounced`` one. It reaches the donors
    whose profile has that address. A gift above zero is credited to the latest mail that reached its donor in the
    ``response_days`` before it, and of equally late ones to the first campaign by name.

    Gifts are added up by donor and instant first. Mails and gifts then meet by donor and span of
    time, so that neither a long history nor a large giving pool is compared as a whole.
    """
    happened = lambda event: F.col("event") == event
    mails = (
        events.groupBy("campaign", _address("email").alias("address"))
        .agg(F.min(F.when(happened("sent"), F.col("event_ts"))).alias("sent"), F.max(happened("bounced")).alias("bounced"), F.max(happened("opened")).alias("opened"))
        .where("address is not null and sent is not null and not bounced")
    )
    span = response_days * MICROS_PER_DAY
    at = F.unix_micros("sent")
    donors = profiles.where("family_name is not null").select("family_name", _address("email").alias("address"))
    reached = mails.join(donors, "address").select("family_name", "campaign", at.alias("sent_at"), F.explode(F.array(floor_div(at, span), floor_div(at, span) + 1)).alias("span"))
    given = (
        typed.where("family_name is not null and amount > 0")
        .groupBy("family_name", F.unix_micros("gift_ts").alias("given_at"))
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum(F.col("amount").cast(MONEY)).alias("amount"))
        .withColumn("span", floor_div(F.col("given_at"), span))
    )
    after = F.col("given_at") - F.col("sent_at")
    credited = (
        given.join(reached, ["family_name", "span"])
        .where(after.between(0, span))
        .groupBy("family_name", "given_at")
        .agg(F.min(F.struct(after.alias("after"), "campaign"))["campaign"].alias("campaign"), F.first("gifts").alias("gifts"), F.first("amount").alias("amount"))
        .groupBy("campaign")
        .agg(F.countDistinct("family_name").alias("donors"), F.sum("gifts").alias("gifts"), F.sum("amount").cast("double").alias("amount"))
    )
    sent = mails.groupBy("campaign").agg(F.count(F.lit(1)).alias("mails"), F.count_if("opened").alias("opened"))
    return sent.join(credited, "campaign", "left").na.fill(0, ["donors", "gifts", "amount"])
