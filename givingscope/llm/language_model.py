"""Scoring texts by a context-tree model of bytes, beside a plain word-frequency score.

Training counts words and runs of bytes over all training texts: each task sums what it
has read, and Spark adds up the sums. The context tree is worked on in parts by the tasks, and
has every context that occurs more than once. Only what bounded tables need comes to the
driver: the sums where the parts of the tree meet, and the most frequent words and runs.
Rarer ones meet their counts and scores in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.llm.context_tree import Decisions, byte_runs, byte_stream, fit_top, part_sums, score_runs, top_depth
from givingscope.llm.tables import pick, saved
from givingscope.llm.words import slices, split_words

_WORD, _RUN = 0, 1
#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0)
#: A task passes its sums on when it holds this many.
_HELD = 1_500_000
#: A part of the context tree has about this many runs.
_PART_RUNS = 1 << 17


class _Sums:
    """Counts by key, merged whenever many have come together."""

    def __init__(self, kind: int):
        self.kind, self.parts, self.held = kind, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append((keys, counts))
        self.held += len(keys)
        if self.held > _HELD:
            yield from self.passed_on()

    def passed_on(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            keys, places = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
            counts = np.bincount(places, np.concatenate([c for _, c in self.parts])).astype(np.int64)
            self.parts, self.held = [], 0
            for at in range(0, len(keys), 1 << 16):
                part = slice(at, at + (1 << 16))
                kind = np.full(len(keys[part]), self.kind, np.int32)
                yield pa.RecordBatch.from_arrays([kind, keys[part].view(np.int64), counts[part]], ["kind", "key", "times"])


def training_counts(texts: DataFrame, depth: int) -> DataFrame:
    """Occurrences of each word and each run of ``depth + 1`` bytes, by hash or number.

    Texts that are ``held_out`` add their runs only, with no occurrence.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, runs = _Sums(_WORD), _Sums(_RUN)
        for batch in batches:
            for held_out in (False, True):
                for part in slices(batch.filter(pc.equal(batch["held_out"], held_out)), "text"):
                    found = split_words(part["text"], lower=True)
                    keys, times = np.unique(byte_runs(*byte_stream(found, depth), depth)[0], return_counts=True)
                    yield from runs.add(keys, times * (not held_out))
                    if not held_out:
                        yield from words.add(*np.unique(found.hashes(), return_counts=True))
                        yield from words.add(np.array([_END]), np.array([part.num_rows]))
        yield from words.passed_on()
        yield from runs.passed_on()

    sums = texts.select("text", "held_out").mapInArrow(count, "kind int, key long, times long")
    return sums.groupBy("kind", "key").agg(F.sum("times").alias("times"))


def scored_runs(runs: DataFrame, depth: int) -> DataFrame:
    """Add to counted byte runs (``key``, ``times``) the ``score`` of their last byte."""
    meeting = F.shiftright("key", 8).bitwiseAND((1 << 8 * (top_depth(depth) + 1)) - 1)
    parts = runs.select("key", "times").repartition(runs.count() // _PART_RUNS + 1, meeting)

    def whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("times", pa.int64())]))
        return table["key"].to_numpy().view(np.uint64), table["times"].to_numpy()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bit, part in enumerate(part_sums(*whole(batches), depth)):
            columns = [np.full(len(part.keys), bit, np.int32), part.keys.view(np.int64), *part.counts, *part.rest, part.below]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bit", "key", *sums])

    sums = ["zeros", "ones", "rest_zeros", "rest_ones", "below"]
    added = parts.mapInArrow(add_up, "bit int, key long, " + ", ".join(f"{name} double" for name in sums))
    rows = added.groupBy("bit", "key").agg(*[F.sum(name).alias(name) for name in sums]).orderBy("key").toArrow()
    bits, columns = rows["bit"].to_numpy(), [rows[name].to_numpy() for name in ("key", *sums)]
    meetings = []
    for bit in range(8):
        keys, *values = (column[bits == bit] for column in columns)
        meetings.append(Decisions(keys.view(np.uint64), np.stack(values[:2]), np.stack(values[2:4]), values[4]))
    top = runs.sparkSession.sparkContext.broadcast(fit_top(meetings, depth))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times = whole(batches)
        scores = score_runs(keys, times, depth, top.value)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times), pa.array(scores)], ["key", "times", "score"])

    return parts.mapInArrow(score, "key long, times long, score double")


def most_frequent(counts: DataFrame, value: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, ascending, and values of the most frequent rows of ``counts``, ``most`` of them at most.

    Rows are taken by their ``times`` in steps of about nine percent, whole steps at a time.
    """
    step = F.floor(8 * F.log2("times")).cast("int")
    steps = counts.where("times > 0").groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    least, taken = None, 0
    for row in steps:
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0)
    rows = counts.where(step >= least).select("key", F.col(value).cast("double").alias("value")).toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows["value"].to_numpy()[order]


def _look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` are among ``keys``, and their values (others: 0)."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    # Each distinct key is searched once, in ascending order.
    distinct, number = np.unique(wanted, return_inverse=True)
    place = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
    known = keys[place] == distinct
    return known[number], np.where(known, values[place], 0.0)[number]


def _rest(wanted: np.ndarray, known: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each text, those of its ``wanted`` keys that are not ``known``."""
    ends = np.concatenate([[0], np.cumsum(~known)])[first]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(wanted[~known].view(np.int64)))


def score_texts(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    folds: int = 10,
    depth: int = 5,
    most_words: int = 1 << 20,
    most_runs: int = 1 << 20,
) -> DataFrame:
    """Score each document by models learnt from those outside the held-out fold.

    A document is held out if the crc32 of its id as text is divisible by ``folds``. A to Z
    count as a to z, and each text ends in a token of its own. ``score`` is the log10 probability
    of the text by a context tree of ``depth`` bytes (7 at most), see :mod:`~givingscope.llm.context_tree`.
    ``bits_per_byte`` is the same as the length of its code, for each byte of words, the spaces between them and the end.
    ``base_score`` adds up the log10 frequencies of the tokens, 0.1 added to each count and
    one more word allowed for; ``n_known`` tokens occur in training, which has ``train_tokens``.

    Returns a row for each input row. A null text counts as empty and has the end token alone,
    and so have all texts if nothing is left to learn from. Words are told apart by a 64-bit
    hash. Up to ``most_words`` frequent words and ``most_runs`` frequent runs of bytes are looked up
    inside the tasks, the others joined.
    """
    chosen = pick(documents, id=id, text=text)
    held_out = F.coalesce(F.crc32(F.col("id").cast("string")) % folds == 0, F.lit(False))
    counts = saved(training_counts(chosen.withColumn("held_out", held_out), depth), "training-counts")
    words = counts.where(F.col("kind") == _WORD).select("key", "times")
    size = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    runs = saved(scored_runs(counts.where(F.col("kind") == _RUN), depth), "run-scores")
    words = words.withColumn("score", F.log10(F.col("times") + 0.1))
    shared = documents.sparkSession.sparkContext.broadcast((most_frequent(words, "score", most_words), most_frequent(runs, "score", most_runs)))
    all_words = float(np.log10(size.tokens + 0.1 * (size.distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_runs = shared.value
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = split_words(part["text"], lower=True)
                tokens = np.insert(found.hashes(), found.first[1:], _END)
                first = found.first + np.arange(len(found.first))
                known, each = _look_up(tokens, *frequent_words)
                coded, begins = byte_runs(*byte_stream(found, depth), depth)
                met, scores = _look_up(coded, *frequent_runs)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["row"],
                        part["id"],
                        part["held_out"],
                        pa.array(np.diff(first)),
                        pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                        pa.array(np.add.reduceat(each, first[:-1])),
                        pa.array(np.add.reduceat(scores, begins[:-1])),
                        pa.array(np.diff(begins)),
                        _rest(tokens, known, first),
                        _rest(coded, met, begins),
                    ],
                    fields.names,
                )

    rows = chosen.select(F.monotonically_increasing_id().alias("row"), "id", held_out.alias("held_out"), "text")
    results = "n_tokens long, n_known long, frequent double, score double, n_bytes long, rare_words array<long>, rare_runs array<long>"
    fields = StructType([*rows.schema.fields[:3], *StructType.fromDDL(results)])
    scored = saved(rows.mapInArrow(score, fields), "text-scores")

    tables = {_WORD: (words, "rare_words"), _RUN: (runs, "rare_runs")}
    of_kind = lambda kind, table, *columns: table.select(F.lit(kind).alias("kind"), *columns)
    wanted = reduce(DataFrame.union, [of_kind(kind, scored, "row", F.explode(rare).alias("key")) for kind, (_, rare) in tables.items()])
    values = reduce(DataFrame.union, [of_kind(kind, table, "key", F.col("score").alias("value")) for kind, (table, _) in tables.items()])
    is_word = F.col("kind") == _WORD
    rare = wanted.join(values, ["kind", "key"], "left").groupBy(F.col("row").alias("of_row")).agg(
        F.sum(F.when(is_word, F.coalesce("value", F.log10(F.lit(0.1))))).alias("rare_base"),
        F.count_if(is_word & F.col("value").isNotNull()).alias("rare_known"),
        F.sum(F.when(~is_word, F.col("value"))).alias("rare_score"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, F.col("row") == F.col("of_row"), "left").select(
        F.col("id").alias(id),
        "held_out",
        "n_tokens",
        (F.col("n_known") + zero("rare_known")).alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent") + zero("rare_base") - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("score") + zero("rare_score")).alias("score"),
        (-(F.col("score") + zero("rare_score")) * F.lit(float(np.log2(10))) / F.col("n_bytes")).alias("bits_per_byte"),
    )
