"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential random key scaled by its quality weight (Efraimidis
and Spirakis). A source is taken whole as often as its target allows, and the rest of the
target is filled with the documents of the smallest keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.functions.rows import one_row
from givingscope.llm.quality_rules import SYMBOLS
from givingscope.llm.tables import pick, saved

#: Each source's keys are dealt to so many buckets that one has about this many documents.
BUCKET_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_epochs: float) -> DataFrame:
    """How many words to take from each source.

    ``sizes`` has a row per ``source`` with its ``source_size``. The sources in code-point order,
    null last, weigh ``weights`` in turn and share ``share`` times all words. No target exceeds
    ``most_epochs`` times its source; the excess goes to the others by weight.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.select("source", "source_size", F.get(F.array(*map(F.lit, map(float, weights))), turn).alias("weight"))
    most = F.col("source_size") * float(most_epochs)
    before = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources fill up in the order of their limit per weight. Once the next one no longer
    # fills up at the level that is left for it and those after it, that level holds for all.
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighed.select(most.alias("most"), "weight", level.alias("level"))
    fits = F.col("level") * F.col("weight") <= F.col("most")
    found = one_row(levels.agg(F.max(F.when(fits, F.col("level"))).alias("level")))
    final = F.coalesce(found["level"], F.lit(float("inf")))
    return weighed.select("source", "source_size", F.least(most, final * F.col("weight")).alias("target"))


def mix_sources(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_epochs: int = 2,
    seed: int = 17,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """How many words of each document go into the mix.

    A document's size is its number of words, and it is taken whole, once for each epoch it
    is in; ``taken`` is its size times that number. The sum over a source comes as close to the
    target of :func:`source_targets` as the last document allows. Documents with fewer
    symbols per word are likelier to be chosen. The same input gives the same mix.

    Returns a row for each input row. A null text has size 0, rows without a source form a
    source of their own, and repeated rows are drawn one by one. An empty input gives no rows.
    The ``carried`` columns follow, under the names ``carried_0``, ``carried_1`` and so on.
    """
    others = {f"carried_{k}": name for k, name in enumerate(carried)}
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    symbols = F.coalesce(F.length("text") - F.length(F.translate("text", SYMBOLS, "")), F.lit(0))
    sized = pick(documents, id=id, text=text, source=source, **others).select(
        *others, "id", "source", words.alias("size"), symbols.alias("symbols"), F.xxhash64(F.lit(seed), "id", "text").alias("draw")
    )
    # A uniform number in (0, 1) to the power of 1 / weight; the largest numbers have the
    # smallest exponential keys.
    uniform = (F.shiftrightunsigned("draw", 11).cast("double") + 0.5) / float(1 << 53)
    weight = 1 / (1 + F.col("symbols") / F.greatest("size", F.lit(1)))
    key = 1 - F.pow(uniform, 1 / weight)
    sized = saved(sized.select(*others, "id", "source", "size", "draw", key.alias("key")), "mix-sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(totals, list(weights), share, most_epochs)
    plan = _same(totals.select("source", "documents"), targets, "source").withColumns(
        {
            "epochs": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
            "buckets": F.ceil(F.col("documents") / BUCKET_ROWS),
        }
    )
    plan = saved(plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-plan")
    dealt = _same(sized, plan, "source").withColumn("bucket", F.floor(F.col("key") * F.col("buckets")))

    # Words before each bucket, then before each document in the bucket.
    sums = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_bucket"))
    within = Window.partitionBy("source", "bucket").orderBy("key", "draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    chosen = F.col("before_bucket") + F.col("before") + F.col("size") / 2 <= F.col("rest")
    return _same(placed, sums, "source", "bucket").select(
        F.col("id").alias(id),
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("epochs") + F.when(chosen & (F.col("rest") > 0), 1).otherwise(0))).cast("long").alias("taken"),
        *others,
    )


def _same(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on equal keys, null equal to null."""
    right = right.withColumnsRenamed({k: f"{k}_2" for k in keys})
    equal: list[Column] = [F.col(k).eqNullSafe(F.col(f"{k}_2")) for k in keys]
    return left.join(right, equal).drop(*[f"{k}_2" for k in keys])
