"""Gift lines: typing, quarantine, repeated and late export lines, refunds.

A gift line is usable when its ``trans_date`` is a valid offset timestamp; it is then
placed at its UTC instant (``gift_ts``). Lines that cannot be typed are set aside with a
reason instead of failing the load or silently disappearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.functions import dates
from givingscope.functions.numeric import exact_sum
from givingscope.functions.text import is_blank
from givingscope.operators.containment import maybe_among

MISSING_DATE = "missing_date"
BAD_DATE = "bad_date"
MISSING_AMOUNT = "missing_amount"


def typed_gifts(gifts: DataFrame) -> DataFrame:
    """Lines with a valid date, ``trans_date`` replaced by ``gift_ts``; repeats kept.

    Each date is parsed once. If ``gift_ts`` were a plain expression, Spark would repeat it wherever
    a later filter uses the column.
    """
    rest = [c for c in gifts.columns if c != "trans_date"]
    parsed = F.explode(F.array(dates.gift_ts("trans_date"))).alias("gift_ts")
    return gifts.select(parsed, *rest).where(F.col("gift_ts").isNotNull())


def quarantine_reason(trans_date="trans_date", amount="amount"):
    """First problem of a line: missing date, unparseable date, missing amount; else null."""
    td = F.col(trans_date)
    return (
        F.when(td.isNull() | is_blank(td), F.lit(MISSING_DATE))
        .when(dates.gift_ts(td).isNull(), F.lit(BAD_DATE))
        .when(F.col(amount).isNull(), F.lit(MISSING_AMOUNT))
    )


def quarantined_gifts(gifts: DataFrame) -> DataFrame:
    """Lines that cannot be typed, with their reason; repeats kept."""
    return gifts.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def undated_gifts(gifts: DataFrame) -> DataFrame:
    """Lines that :func:`typed_gifts` leaves out, with their reason; repeats kept."""
    return gifts.where(dates.gift_ts("trans_date").isNull()).withColumn("reason", quarantine_reason())


def repeated_lines(gifts: DataFrame) -> DataFrame:
    """Gift lines exported more than once (all six gift columns equal, nulls equal).

    One row per repeated line with the number of copies, of distinct files, and the first
    and last file name. Hashes of all lines are counted first, so that only lines whose hash occurs
    again, and few others, are grouped as a whole.
    """
    key = ["trans_date", "family_name", "recurring", "description", "amount", "currency_type"]
    again = gifts.groupBy(F.xxhash64(*key).alias("key")).count().where("count > 1")
    return (
        gifts.where(maybe_among(again)(F.xxhash64(*key)))
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .where(F.col("copies") > 1)
    )


# Export month of a gift file: the YYYYMM of the date in
# ``transactions/gift_export_YYYYMMDD_KKKKK_NN.csv``.
EXPORT_FILE_PATTERN = r"gift_export_([0-9]{6})[0-9]{2}_"


def late_lines(gifts: DataFrame) -> DataFrame:
    """Lines per export month and lag in months, for lines exported after their month.

    The gift month is the local month written in the date (offset not applied).
    """
    valid = gifts.where(dates.gift_ts("trans_date").isNotNull())
    export_month = F.regexp_extract("file_name", EXPORT_FILE_PATTERN, 1)
    gift_index = F.substring("trans_date", 1, 4).cast("int") * 12 + F.substring("trans_date", 6, 2).cast("int")
    export_index = F.substring(export_month, 1, 4).cast("int") * 12 + F.substring(export_month, 5, 2).cast("int")
    lagged = valid.select(
        export_month.alias("export_month"),
        (export_index - gift_index).cast("int").alias("lag_months"),
    ).where((F.col("export_month") != "") & (F.col("lag_months") > 0))
    return lagged.groupBy("export_month", "lag_months").agg(F.count(F.lit(1)).alias("lines"))


def wallclock_view(gifts: DataFrame) -> DataFrame:
    """Each valid line in local wall-clock time and in UTC, with offset and date shift."""
    valid = gifts.where(dates.gift_ts("trans_date").isNotNull())
    local = dates.local_time("trans_date")
    utc = dates.gift_ts("trans_date")
    return valid.select(
        local.alias("local_time"),
        utc.alias("utc_time"),
        dates.offset_minutes("trans_date").alias("offset_minutes"),
        F.datediff(dates.utc_date(utc), F.to_date(local)).cast("int").alias("calendar_shift"),
        "family_name",
        "amount",
    )


def clean_gifts_wallclock(gifts: DataFrame) -> DataFrame:
    """The older notebook cleaning: valid dates, positive amounts, local wall clock.

    Null, zero and negative amounts are dropped; names are not normalised.
    """
    return gifts.where(dates.gift_ts("trans_date").isNotNull() & (F.col("amount") > 0)).select(
        dates.local_time("trans_date").alias("gift_time"),
        F.col("family_name").alias("donor_name"),
        "amount",
        "currency_type",
        "recurring",
    )


def refunds_by_donor(typed: DataFrame) -> DataFrame:
    """Per donor with at least one refund: refunds, refunded total, gross, net, last refund."""
    amount = F.col("amount")
    refund = amount < 0
    per_donor = (
        typed.where(F.col("family_name").isNotNull())
        .groupBy("family_name")
        .agg(
            F.count_if(refund).alias("refunds"),
            exact_sum(F.when(refund, -amount)).alias("refunded"),
            F.coalesce(exact_sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("gross"),
            exact_sum(amount).alias("net"),
            F.max(F.when(refund, F.col("gift_ts"))).alias("last_refund"),
        )
    )
    return per_donor.where(F.col("refunds") > 0)
