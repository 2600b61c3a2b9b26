"""Finding the phrases of a benchmark in training texts, by a positional inverted index.

The index is cut into shards of whole documents. A shard lists, for each word in it, all its
places. To find a phrase, the lists of its words are shifted by the words' offsets and
intersected, the shortest first. Tasks search the shards on their own, and no list of a common
word ever comes together in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from givingscope.llm.lettered_words import ALPHANUMERIC, lettered_words
from givingscope.llm.tables import pick, saved
from givingscope.llm.words import ranges, slices

#: A shard is full with this many words; a longer document is a shard of its own.
SHARD_WORDS = 1 << 20
#: Phrases are sent to the tasks in blocks of about this much text, each of which visits all shards.
BLOCK_BYTES = 16 << 20
_AT_ONCE = 1 << 20


@dataclass
class Shard:
    """Texts end to end: ``places`` has the places of the word ``terms[i]`` from ``first[i]`` on."""

    terms: np.ndarray
    first: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Shard:
        places = np.argsort(words, kind="stable")
        ordered = words[places]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(words) else np.zeros(0, np.int64)
        return cls(ordered[first], np.append(first, len(words)), places)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its number in the shard, and how often it occurs there."""
        if not len(self.terms):
            return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return at, np.where(self.terms[at] == words, np.diff(self.first)[at], 0).astype(np.int64)


@dataclass
class Phrases:
    """Distinct phrases as rows of numbers into ``vocabulary``; phrase ``i`` has ``size[i]`` words.

    ``item[k]`` is an item with the phrase ``phrase[k]``; both are in the order of the phrases.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    size: np.ndarray
    phrase: np.ndarray
    item: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, length: int) -> Phrases:
        """All runs of ``length`` words of each item, or its whole text if that is shorter."""
        found = lettered_words(items["text"], ALPHANUMERIC)
        counts = found.counts()
        vocabulary, numbers = np.unique(found.hashes(), return_inverse=True)
        runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
        item = np.repeat(np.arange(len(counts)), runs)
        start = ranges(found.first[:-1], runs)
        size = np.minimum(counts[item], length)
        padded = np.append(numbers, np.zeros(length, np.int64))
        words = np.where(np.arange(length) < size[:, None], padded[start[:, None] + np.arange(length)], -1).astype(np.int32)
        distinct, phrase = np.unique(words, axis=0, return_inverse=True)
        order = np.argsort(phrase.ravel(), kind="stable")
        sizes = (distinct >= 0).sum(axis=1)
        return cls(vocabulary, distinct, sizes, phrase.ravel()[order], item[order], items["item"].to_pylist())


def _next(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The smallest key that is not below each wanted one."""
    at = np.searchsorted(keys, wanted)
    return np.where(at < len(keys), keys[np.minimum(at, len(keys) - 1)], np.iinfo(np.int64).max)


def search(shard: Shard, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the phrases occur with up to ``slack`` other words in between.

    Returns the phrase, first and last place of each match, one for each place of the phrase's
    first word. An exact match is as long as its phrase. Texts are not told apart.
    """
    none = np.zeros(0, np.int64)
    out = [(none, none, none)]
    number, often = shard.find(phrases.vocabulary)
    total = len(shard.places)
    # One ascending list holds the places of all words, those of word i from i * span on.
    span = total + 2 * (slack + phrases.words.shape[1])
    keys = np.repeat(np.arange(len(shard.terms)), np.diff(shard.first)) * span + shard.places
    open_parts = [np.arange(len(phrases.size))[i : i + (1 << 16)] for i in range(0, len(phrases.size), 1 << 16)]
    while open_parts:
        part = open_parts.pop()
        counts = np.where(phrases.words[part] >= 0, often[phrases.words[part]], np.iinfo(np.int64).max)
        rarest = counts.min(axis=1)
        part, counts, rarest = part[rarest > 0], counts[rarest > 0], rarest[rarest > 0]
        if len(part) > 1 and rarest.sum() > _AT_ONCE:
            open_parts += [part[: len(part) // 2], part[len(part) // 2 :]]
            continue
        if not len(part):
            continue
        order = np.argsort(counts, axis=1, kind="stable")
        word = number[np.take_along_axis(phrases.words[part], order, axis=1)]
        row = np.repeat(np.arange(len(part)), rarest)
        start = shard.places[ranges(shard.first[word[:, 0]], rarest)] - order[row, 0]
        for k in range(1, order.shape[1]):
            # A shifted list may differ by the words in between.
            used = k < phrases.size[part[row]]
            wanted = word[row, k] * span + np.maximum(start + order[row, k] - slack, 0)
            near = _next(keys, wanted) <= word[row, k] * span + start + order[row, k] + slack
            row, start = row[near | ~used], start[near | ~used]
        if not slack:
            out.append((part[row], start, start + phrases.size[part[row]] - 1))
            continue
        # The phrase may begin earlier by the words in between; from there on, take each word's next place.
        earlier = np.arange(slack + 1)
        row, start = np.repeat(row, slack + 1), (start[:, None] - earlier).ravel()
        first = number[phrases.words[part[row], 0]] * span
        begins = (start >= 0) & (_next(keys, first + start) == first + start)
        row, start = np.divmod(np.unique(row[begins] * span + start[begins]), span)
        last = start
        for k in range(1, order.shape[1]):
            used = k < phrases.size[part[row]]
            base = number[phrases.words[part[row], k]] * span
            last = np.where(used, _next(keys, base + last + 1) - base, last)
            fits = last - start < phrases.size[part[row]] + slack
            row, start, last = row[fits], start[fits], last[fits]
        out.append((part[row], start, last))
    return tuple(np.concatenate(column) for column in zip(*out))


def index_texts(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the positional index of all texts, a row for each shard.

    A row has the ``rows`` and ``ids`` of its documents, where each one's words end in ``ends``, and the
    lists of a :class:`Shard` as packed integers. A null text has no words.
    """
    texts = pick(documents, id=id, text=text).withColumn("row", F.monotonically_increasing_id())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            own = Shard.of(np.concatenate([words for _, words, _ in held]))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            rows, ids = (pa.chunked_array([part[name] for part, _, _ in held]).combine_chunks() for name in ("row", "id"))
            ends = pa.array(np.cumsum(np.concatenate([counts for _, _, counts in held])))
            packed = [own.terms, own.first.astype(np.int32), own.places.astype(np.int32)]
            lists = [pa.array([values.tobytes()], pa.binary()) for values in packed]
            return pa.RecordBatch.from_arrays([one(rows), one(ids), one(ends), *lists], ["rows", "ids", "ends", "terms", "first", "places"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = lettered_words(part["text"], ALPHANUMERIC)
                if held and sum(len(words) for _, words, _ in held) + len(words.starts) > SHARD_WORDS:
                    yield shard()
                    held = []
                held.append((part.select(["row", "id"]), words.hashes(), words.counts()))
        if held:
            yield shard()

    fields = StructType.fromDDL("rows array<long>, ids array<long>, ends array<long>, terms binary, first binary, places binary")
    fields["ids"].dataType = ArrayType(texts.schema["id"].dataType)
    return saved(texts.mapInArrow(build, fields), "phrase-index")


def _covered(first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Whether each of ``size`` places lies in a stretch from ``first[i]`` to ``last[i]``."""
    change = np.bincount(first, minlength=size + 1) - np.bincount(last + 1, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def _stretches(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def find_phrases(index: DataFrame, phrases: Phrases, slack: int) -> DataFrame:
    """For each indexed document the stretches of words that match, and the items that they are from.

    ``exact`` and ``near`` are lists of stretches, each from its first word to the one after its last.
    """
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    stretches = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array(known.names, pa.string())
        for batch in batches:
            for i in range(batch.num_rows):
                lists = [np.frombuffer(batch[name][i].as_buffer(), kind) for name, kind in (("terms", np.uint64), ("first", np.int32), ("places", np.int32))]
                ends = batch["ends"][i].values.to_numpy()
                phrase, first, last = search(Shard(*lists), known, slack)
                document = np.searchsorted(ends, first, "right")
                whole = last < ends[document] if len(ends) else np.zeros(0, bool)
                phrase, first, last, document = phrase[whole], first[whole], last[whole], document[whole]
                exact = last - first + 1 == known.size[phrase]
                columns = [batch["rows"][i].values, batch["ids"][i].values, pa.array(np.diff(ends, prepend=0))]
                for chosen in (exact, np.ones(len(exact), bool)):
                    begin, end = _stretches(_covered(first[chosen], last[chosen], len(lists[2])))
                    # Stretches of two documents may touch each other.
                    cuts = ends[:-1][_inner(begin, end, ends[:-1])]
                    begin, end = np.sort(np.append(begin, cuts)), np.sort(np.append(end, cuts))
                    owner = np.searchsorted(ends, begin, "right")
                    offset = np.concatenate([[0], ends[:-1]])[owner] if len(ends) else begin
                    pairs = pa.StructArray.from_arrays([pa.array(begin - offset), pa.array(end - offset)], ["first", "end"])
                    columns.append(_lists(owner, pairs, len(ends)).cast(stretches))
                    columns.append(_items(known, phrase[chosen], document[chosen], names, len(ends)))
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_words", "exact", "items", "near", "near_items"])

    ids = index.schema["ids"].dataType.elementType.simpleString()
    stretch = "array<struct<first: long, end: long>>"
    return index.mapInArrow(
        look, f"row long, id {ids}, n_words long, exact {stretch}, items array<string>, near {stretch}, near_items array<string>"
    )


def _inner(begin: np.ndarray, end: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Which ``cuts`` lie inside a stretch; no two stretches touch. Equal cuts count once."""
    at = np.searchsorted(begin, cuts, "left") - 1
    inside = (at >= 0) & (cuts < end[np.maximum(at, 0)]) if len(begin) else np.zeros(len(cuts), bool)
    return inside & np.concatenate([[True], cuts[1:] != cuts[:-1]])[: len(cuts)]


def _lists(owner: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    """``values`` in ascending order of their owners, as a list for each of ``count`` owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), values)


def _items(known: Phrases, phrase: np.ndarray, document: np.ndarray, names: pa.Array, count: int) -> pa.ListArray:
    """The distinct items of each document's matches."""
    document, phrase = np.divmod(np.unique(document * len(known.size) + phrase), max(len(known.size), 1))
    first = np.searchsorted(known.phrase, phrase)
    sizes = np.searchsorted(known.phrase, phrase, "right") - first
    item = known.item[ranges(first, sizes)]
    document, item = np.divmod(np.unique(np.repeat(document, sizes) * len(names) + item), max(len(names), 1))
    return _lists(document, names.take(pa.array(item)), count)


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    length: int = 10,
    slack: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Words of each document that also stand in a benchmark.

    A phrase is any run of ``length`` words of an item, or the whole item if it has fewer. Words are runs
    of ASCII digits and letters and of characters beyond ASCII; case is ignored for A to Z.

    Returns a row for each document: ``n_words``; ``n_hit``, its words inside an exact occurrence of a
    phrase, and ``items``, the distinct ids of the items that these are from, as sorted strings; ``n_near``
    and ``near_items``, the same with up to ``slack`` other words inside the phrase.

    Null texts and texts without words match nothing. Repeated documents have a row each. Items may
    share an id, which counts once; words of an item without an id are hits, but no item is named.
    """
    index = index_texts(documents, id, text)
    items = pick(benchmark, item=item, text=item_text).select(F.col("item").cast("string").alias("item"), "text").where("text is not null")
    items = saved(items, "benchmark-items")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = None
    for k in range(blocks):
        part = find_phrases(index, Phrases.of(items.where(block == k).toArrow(), length), slack)
        found = part if found is None else found.unionByName(part)
    joined = lambda name: F.flatten(F.collect_list(name)).alias(name)
    columns = ("exact", "items", "near", "near_items")
    merged = found.groupBy("row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), *map(joined, columns))
    named = lambda name: F.array_sort(F.array_distinct(F.array_compact(name))).alias(name)
    return merged.select(
        F.col("id").alias(id), "n_words", _length("exact").alias("n_hit"), named("items"), _length("near").alias("n_near"), named("near_items")
    )


def _length(stretches: str):
    """How many words lie in any of the stretches."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))

    def add(so_far, stretch):
        new = F.greatest(F.lit(0).cast("long"), stretch["end"] - F.greatest(so_far["end"], stretch["first"]))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["end"], stretch["end"]).alias("end"))

    return F.aggregate(F.array_sort(stretches), start, add, lambda total: total["words"])


def digest_items(matches: DataFrame, id: str = "doc_id") -> DataFrame:
    """The counts of :func:`benchmark_matches`, and the SHA-256 of the item ids joined by commas."""
    return matches.select(
        id,
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
