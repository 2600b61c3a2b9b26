"""Exact quantiles over all rows of a table, or of a few groups, without one task
holding every distinct value.

Spark's exact ``percentile`` keeps, per group, a map of distinct values to counts and
merges the maps of all tasks in one final task. For a global figure over per-donor
totals that final map grows with the number of donors. Here the same result is reached
in distributed steps:

1. count each distinct value per group (combined per task before the shuffle, so a
   value repeated in a third of all rows costs one row per task);
2. range-partition those counts on (group, value) and save them to the shared
   checkpoint folder with their partition number, so every later step (and every
   recomputation after a lost executor) sees the same ranges;
3. per partition and group, the number of values it holds; a prefix sum over these
   (one row per partition and group) gives the rank where each partition starts;
4. a running sum inside each partition gives the rank range of every distinct value;
   the values at the two ranks around ``p * (n - 1)`` are picked by a grouped max.

Interpolation is linear between the two neighbouring values, as in ``percentile``. A
group whose values are all null has no row; without keys there is always one row, with
``n = 0`` and null entries when no value is known.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.session import checkpoint_dir

#: Ranks of a sketch are off by at most one part in this many.
ACCURACY = 10_000
#: How far a bracket goes to either side: the sketch's error, the two ranks of an interpolation, and one to spare.
REACH = 4 / ACCURACY


def _window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def exact_quantiles(df: DataFrame, value: str, probs: list[float], keys: list[str] | None = None) -> DataFrame:
    """One row per group of ``keys`` (one row in all when there are none) with ``n``
    (non-null values) and ``quantiles`` (array of doubles, in the order of ``probs``)."""
    keys = list(keys or [])
    spark = df.sparkSession
    counts = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    checkpoint_dir(spark)
    ranged = counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    per_part = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_pc"))
    earlier = _window(keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select(
        "_part",
        *keys,
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_part_start"),
        F.sum("_pc").over(_window(keys)).alias("_n"),
    )
    before = Window.partitionBy("_part", *keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    in_part = ranged.select("_part", *keys, "_v", "_c", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_in_part"))
    # Group keys may be null (a null key is a group of its own): join them null-safely.
    renamed = starts.select(
        F.col("_part").alias("_s_part"), *[F.col(k).alias(f"_s_key{i}") for i, k in enumerate(keys)], "_part_start", "_n"
    )
    same = [F.col("_part") == F.col("_s_part")] + [F.col(k).eqNullSafe(F.col(f"_s_key{i}")) for i, k in enumerate(keys)]
    ranks = in_part.join(renamed, same)
    first = F.col("_part_start") + F.col("_in_part")  # 0-based rank of the value's first copy
    last = first + F.col("_c") - 1

    return _interpolated(ranks, keys, probs, first, last)


def _interpolated(ranks: DataFrame, keys: list[str], probs: list[float], first: Column, last: Column) -> DataFrame:
    """``n`` and ``quantiles`` per group, from rows that say which 0-based ranks a value ``_v`` has
    among the ``_n`` of its group."""

    def value_at(rank: Column) -> Column:
        return F.max(F.when((first <= rank) & (rank <= last), F.col("_v")))

    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        picks += [value_at(F.floor(pos)).alias(f"_lo{i}"), value_at(F.ceil(pos)).alias(f"_hi{i}")]
    grouped = ranks.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks) if keys else ranks.agg(F.max("_n").alias("_n"), *picks)

    out = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        v_lo, v_hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when((lo == hi) | (v_lo == v_hi), v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi))
    return grouped.select(*keys, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"), F.array(*out).alias("quantiles"))


def bracketed_quantiles(
    df: DataFrame, value: str, probs: list[float], group: str, accuracy: int = ACCURACY, reach: float = REACH
) -> DataFrame:
    """The result of :func:`exact_quantiles` for a stored table, which is read twice.

    A sketch of fixed size first finds, for each quantile, two values that enclose it: those ``reach``
    (a share of all rows) below and above. The second pass only counts what lies outside these brackets
    and ranks the values inside, so about ``2 * reach`` of the values are shuffled for each quantile. If
    a bracket misses its quantile, the distributed rank search takes over.

    ``group`` is a column with few values, such as the name of a figure: its brackets go to all tasks.
    """
    values = df.select(group, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    shares = [max(p - reach, 0.0) for p in probs] + [min(p + reach, 1.0) for p in probs]
    edges = values.groupBy(F.col(group).alias("_group")).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_least"),
        F.max("_v").alias("_most"),
        F.percentile_approx("_v", F.array(*map(F.lit, shares)), F.lit(accuracy)).alias("_edges"),
    )
    # In a small group one rank may be more than the reach.
    small = F.col("_n") <= accuracy
    lows = [F.when(small, F.col("_least")).otherwise(F.col("_edges")[i]) for i in range(len(probs))]
    highs = [F.when(small, F.col("_most")).otherwise(F.col("_edges")[len(probs) + i]) for i in range(len(probs))]
    begun = reduce(add, [(low <= F.col("_v")).cast("int") for low in lows])
    ended = reduce(add, [(high < F.col("_v")).cast("int") for high in highs])
    placed = values.join(F.broadcast(edges), F.col(group).eqNullSafe(F.col("_group")))
    # Both numbers only grow with the value, so their sum puts the stretches between edges in order.
    counts = (
        placed.select(group, "_n", (begun + ended).alias("_stretch"), F.when(begun > ended, F.col("_v")).alias("_v"))
        .groupBy(group, "_n", "_stretch", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    up_to = F.sum("_c").over(Window.partitionBy(group).orderBy("_stretch", "_v"))
    ranks = counts.withColumn("_end", up_to)
    checkpoint_dir(df.sparkSession)
    found = _interpolated(ranks, [group], probs, F.col("_end") - F.col("_c"), F.col("_end") - 1).checkpoint(eager=True)
    missed = found.where(F.exists("quantiles", lambda quantile: quantile.isNull()))
    return found if missed.isEmpty() else exact_quantiles(df, value, probs, [group])
