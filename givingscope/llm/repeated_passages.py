"""Removing long passages that an earlier document has already.

A passage counts as repeated if its words, ``length`` or more in a row, also stand in a
document with a smaller id. Windows of that length are compared by hash, but only where a
repeat is possible at all. That is found from shorter anchors at few places:

The places of a difference cover modulo a period have every difference between two of
them. So wherever two copies of a window stand in their documents, some shift below the
period takes both to a place of the cover, and there the same anchor is hashed for both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.llm.quality_rules import WHITE
from givingscope.llm.tables import pick, saved
from givingscope.llm.words import Words, inside, ranges, run_hashes, slices, split_words

#: Every number below the period is a difference of two of these, modulo the period.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
#: Removed passages are sent to all tasks up to this size, and joined by shuffle beyond it.
BROADCAST_BYTES = 64 << 20


def _runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words at which a run of one text begins, and the hashes of the runs."""
    at = inside(words.first, length)
    return at, run_hashes(words.hashes(), length)[at]


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = _runs(words, length)
    place = at - np.repeat(words.first[:-1], np.maximum(words.counts() - length + 1, 0))
    chosen = np.isin(np.arange(PERIOD), COVER)[place % PERIOD]
    return at[chosen], hashes[chosen]


def _bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places for each hash in a filter of ``2 ** size`` bits."""
    return (hashes >> np.uint64(64 - size)).astype(np.int64), (hashes & np.uint64((1 << size) - 1)).astype(np.int64)


def repeated_anchors(texts: DataFrame, length: int, size: int) -> np.ndarray:
    """A Bloom filter of the anchors that more than one document has, ``2 ** size`` bits.

    Its size is fixed. A wrong hit only means that more windows are compared.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                at, hashes = _anchors(words, length)
                owner = part["id"].take(pa.array(np.searchsorted(words.first, at, "right") - 1))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), owner], ["hash", "id"])

    fields = StructType([*StructType.fromDDL("hash long"), texts.schema["id"]])
    owners = texts.mapInArrow(find, fields).groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    repeated = owners.where(F.col("first") < F.col("last")).select("hash")
    places = F.explode(F.array(F.shiftrightunsigned("hash", 64 - size), F.col("hash").bitwiseAND((1 << size) - 1)))
    groups = repeated.select(places.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at"))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    found = groups.agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (size - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def repeated_windows(texts: DataFrame, length: int, size: int) -> DataFrame:
    """For each ``id``, the starts of its windows that a smaller id has too."""
    anchor = length - PERIOD + 1
    shared = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts, anchor, size))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lambda bits: (shared.value[bits >> 6] >> (bits & 63).astype(np.uint64)) & np.uint64(1) == 1
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                at, hashes = _anchors(words, anchor)
                one, two = _bits(hashes, size)
                hits = at[known(one)]
                hits = hits[known(two[known(one)])]
                # An anchor lies in the windows that begin up to a period before it.
                near = np.zeros(len(words.starts) + 1, np.int32)
                np.add.at(near, np.maximum(hits - PERIOD + 1, 0), 1)
                np.add.at(near, hits + 1, -1)
                begin, windows = _runs(words, length)
                chosen = np.cumsum(near)[begin] > 0
                begin, windows = begin[chosen], windows[chosen]
                text = np.searchsorted(words.first, begin, "right") - 1
                start = pa.array((begin - words.first[text]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), part["id"].take(pa.array(text)), start], ["hash", "id", "start"])

    fields = StructType([*StructType.fromDDL("hash long"), texts.schema["id"], *StructType.fromDDL("start int")])
    windows = saved(texts.mapInArrow(compare, fields), "passage-windows")
    first = windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(F.col("first") < F.col("last"))
    late = windows.join(first.select("hash", "first"), "hash").where(F.col("first") < F.col("id"))
    return late.groupBy("id").agg(F.collect_set("start").alias("starts"))


def remove_repeats(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    length: int = 50,
    filter_bits: int = 27,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Remove every word that lies in a window which a smaller id has too.

    A window is ``length`` consecutive words of one document, as they stand in the input.
    Returns a row for each input row, with ``n_words``, ``n_removed``, and in ``kept`` the words left
    over with one space between them. A text that loses nothing is in ``kept`` as it was. The
    ``carried`` columns follow.

    A null text has no words and stays null. Of several rows with one id none removes from
    another, but each loses what any of them shares with a smaller id. A row without an id
    stays as it is and removes nothing. Windows are told apart by a 64-bit hash.
    """
    others = {f"carried_{k}": name for k, name in enumerate(carried)}
    rows = pick(documents, id=id, text=text, **others)
    late = saved(repeated_windows(rows.select("id", "text").where(F.col("id").isNotNull()), length, filter_bits), "passages")
    late = late.withColumnRenamed("id", "of_id")
    held = late.agg(F.sum(F.size("starts") * 4 + 64)).first()[0] or 0
    joined = rows.join(F.broadcast(late) if held <= BROADCAST_BYTES else late, F.col("id") == F.col("of_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                sizes = words.counts()
                lost = np.zeros(len(part), np.int64)
                kept = part["text"].to_pylist()
                for row in np.flatnonzero(part["starts"].is_valid().to_numpy(zero_copy_only=False)):
                    covered = np.zeros(sizes[row] + 1, np.int32)
                    starts = part["starts"][row].values.to_numpy()
                    starts = starts[starts + length <= sizes[row]]
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + length, -1)
                    left = np.cumsum(covered)[:-1] == 0
                    lost[row] = sizes[row] - left.sum()
                    own = slice(words.first[row], words.first[row + 1])
                    kept[row] = _joined(words.data, words.starts[own][left], words.ends[own][left])
                own = [part["id"], pa.array(sizes), pa.array(lost), pa.array(kept, pa.string())]
                names = ["id", "n_words", "n_removed", "kept", *others]
                yield pa.RecordBatch.from_arrays([*own, *[part[name] for name in others]], names)

    fields = [rows.schema["id"], *StructType.fromDDL("n_words long, n_removed long, kept string"), *rows.schema.fields[2:]]
    cleaned = joined.select("id", "text", "starts", *others).mapInArrow(cut, StructType(fields))
    return cleaned.toDF(id, "n_words", "n_removed", "kept", *carried)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    sizes = ends - starts
    out = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
    out[ranges(np.cumsum(sizes + 1) - sizes - 1, sizes)] = data[ranges(starts, sizes)]
    return out[:-1].tobytes().decode() if len(sizes) else ""


def digest_kept(removed: DataFrame, id: str = "doc_id") -> DataFrame:
    """The counts of :func:`remove_repeats`, and the SHA-256 of the words left over.

    The words are joined by one space for this, whatever stood between them.
    """
    words = F.trim(F.regexp_replace(F.coalesce("kept", F.lit("")), WHITE, " "))
    return removed.select(id, "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
