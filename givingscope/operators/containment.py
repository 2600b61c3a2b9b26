"""Which texts hold which parts, as an equi-join, and a test that spares it most of its rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingscope.functions.rows import one_row


#: The bits of :func:`maybe_among` are this many lists of this many numbers of 64 bits, 8 MB in all.
SIDE = 1024


def maybe_among(keys: DataFrame) -> Callable[[Column], Column]:
    """A test whether a hash is in the column ``key`` (long) of ``keys``.

    It is always true for those, and seldom for others while there are far fewer keys than bits. Each key
    sets one bit of a table of fixed size, which reaches every task as a constant. So rows that an
    equi-join would drop need not be shuffled for it.
    """
    numbers = keys.sparkSession.range(SIDE * SIDE).select((F.col("id") * 64).alias("key"), F.lit(0).cast("long").alias("bits"))
    set_bits = keys.where("key is not null").select("key", F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bits"))
    placed = numbers.unionByName(set_bits).select(_list_of("key").alias("list"), _number_of("key").alias("number"), "bits")
    lists = placed.groupBy("list", "number").agg(F.bit_or("bits").alias("bits")).groupBy("list").agg(_in_order("number", "bits"))
    table = one_row(lists.agg(_in_order("list", "bits")))["bits"]
    return lambda key: F.getbit(table[_list_of(key)][_number_of(key)], key.bitwiseAND(F.lit(63)).cast("int")) == 1


def _number_of(key: str | Column) -> Column:
    return F.shiftright(key, 6).bitwiseAND(F.lit(SIDE - 1)).cast("int")


def _list_of(key: str | Column) -> Column:
    return F.shiftright(key, 16).bitwiseAND(F.lit(SIDE - 1)).cast("int")


def _in_order(place: str, value: str) -> Column:
    return F.array_sort(F.collect_list(F.struct(place, value)))[value].alias(value)


def occurrences(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs (``text``, ``part``) of the columns of these names where the part occurs in the text.

    Each text is cut into its substrings of every length that some part has, and these meet
    the parts as equal keys: work grows with texts x part lengths, not with texts x parts.
    Only substrings that may be a part are shuffled.
    Case counts, nulls occur nowhere, and an empty part occurs in every text.
    """
    wanted = parts.select("part").where(F.col("part").isNotNull()).distinct()
    lengths = one_row(wanted.agg(F.collect_set(F.length("part")).alias("lengths")))["lengths"]
    sized = texts.select("text").where(F.col("text").isNotNull()).distinct().select("text", F.explode(lengths).alias("size"))
    placed = sized.where(F.length("text") >= F.col("size")).select(
        "text", "size", F.explode(F.sequence(F.lit(1), F.length("text") - F.col("size") + 1)).alias("at")
    )
    cut = placed.select("text", F.substring(F.col("text"), F.col("at"), F.col("size")).alias("part"))
    cut = cut.where(maybe_among(wanted.select(F.xxhash64("part").alias("key")))(F.xxhash64("part")))
    return cut.join(wanted, "part").select("text", "part").distinct()
