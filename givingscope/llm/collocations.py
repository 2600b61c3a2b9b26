"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted in stripes: each prefix has a counter of the words that follow it. A
language is the empty prefix of its words. Tasks count the stripes of a few texts, split them
over parts, and merge those of a part element by element. So the counts of all phrases, of what
they begin with and of what extends them come from one structure, and the long stripe of a
common word is never in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingscope.llm.groups import whole_tasks
from givingscope.llm.lettered_words import lettered_words
from givingscope.llm.tables import pick, saved
from givingscope.llm.words import Words, mix64, ranges, slices

#: A part has the stripes of about this much text; a task holds one part at a time.
PART_BYTES = 8 << 20
#: Texts are counted together up to about this many bytes; more make fewer stripes.
_TOGETHER_BYTES = 7 << 20
_STEP = np.uint64(0xD1342543DE82EF95)

#: Phrases don't run over these characters; a line or page break ends them too.
BREAKS = ".,;:!?\n\x0b\x0c\r"
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS.encode())] = True
_LETTERS = ~_IS_BREAK
_LETTERS[[0x20, 0x09]] = False

_STRIPES = "task long, depth int, prefixes binary, sizes binary, words binary, counts binary, names array<string>"
_FOUND = "depth int, prefix long, word long, phrase long, count long, name string"


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase, from those of its prefix and of its last word."""
    return mix64(prefix * _STEP + word)


def _texts(words: Words, chosen: np.ndarray) -> pa.Array:
    """The chosen words as strings."""
    sizes = words.ends[chosen] - words.starts[chosen]
    data = words.data[ranges(words.starts[chosen], sizes)]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(data))


def _stripes(depth: int, prefix: np.ndarray, word: np.ndarray, count: np.ndarray, names: pa.Array | None, parts: int) -> pa.RecordBatch:
    """Counted extensions of prefixes as a row of stripes for each part that gets any.

    Equal prefixes must come together, and do so in each row.
    """
    part = _extended(prefix, word) % np.uint64(parts)
    order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.int64), kind="stable")
    part, prefix, word, count = part[order], prefix[order], word[order], count[order].astype(np.uint32)
    edges = lambda new: np.flatnonzero(np.concatenate([[True], new])) if len(order) else np.zeros(0, np.int64)
    rows, stripes = edges(part[1:] != part[:-1]), edges((part[1:] != part[:-1]) | (prefix[1:] != prefix[:-1]))
    sizes = np.diff(np.append(stripes, len(order))).astype(np.int32)
    cuts, stripe_cuts = np.append(rows, len(order)), np.append(np.searchsorted(stripes, rows), len(stripes))

    def packed(values: np.ndarray, at: np.ndarray) -> pa.Array:
        offsets = (at * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])

    texts = names.take(pa.array(order)) if names is not None else pa.array([], pa.string())
    text_cuts = cuts if names is not None else np.zeros(len(cuts), np.int64)
    columns = [
        pa.array(part[rows].astype(np.int64)),
        pa.array(np.full(len(rows), depth, np.int32)),
        packed(prefix[stripes], stripe_cuts),
        packed(sizes, stripe_cuts),
        packed(word, cuts),
        packed(count, cuts),
        pa.ListArray.from_arrays(pa.array(text_cuts.astype(np.int32)), texts),
    ]
    return pa.RecordBatch.from_arrays(columns, ["task", "depth", "prefixes", "sizes", "words", "counts", "names"])


def _count(part: pa.Table, longest: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The stripes of a few texts: of their languages, of each word, of each pair of words, and so on."""
    words = lettered_words(part["text"], _LETTERS)
    if not len(words.starts):
        return
    document = words.text_of_word()
    language = part["root"].to_numpy().view(np.uint64)
    breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[words.data], dtype=np.int32)])
    piece = breaks[words.starts] + document
    hashes = words.hashes()

    roots, place, sizes = np.unique(language[document], return_index=True, return_counts=True)
    yield _stripes(0, np.zeros(len(roots), np.uint64), roots, sizes, part["lang"].combine_chunks().take(pa.array(document[place])), parts)
    # Words and phrases get small numbers within the batch, so that one 64-bit number has prefix and word.
    phrase = _extended(language[document], hashes)
    ids, place, number, sizes = np.unique(phrase, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(language[document[place]], kind="stable")
    yield _stripes(1, language[document[place]][order], hashes[place][order], sizes[order], _texts(words, place[order]), parts)
    of_word, last = hashes[place], number.astype(np.uint64)
    number = last
    for depth in range(2, longest + 1):
        if len(piece) < depth:
            return
        whole = piece[depth - 1 :] == piece[: 1 - depth]
        codes = (number[: len(whole)] << np.uint64(32)) | last[depth - 1 :]
        codes = np.where(whole, codes, np.uint64(2**64 - 1))
        if depth < longest:
            found, number, sizes = np.unique(codes, return_inverse=True, return_counts=True)
            number = number.astype(np.uint64)
        else:
            found, sizes = np.unique(codes, return_counts=True)
        known = slice(0, len(found) - int(not whole.all()))
        prefix, word = ids[(found[known] >> np.uint64(32)).astype(np.int64)], of_word[(found[known] & np.uint64(2**32 - 1)).astype(np.int64)]
        yield _stripes(depth, prefix, word, sizes[known], None, parts)
        ids = np.append(_extended(prefix, word), np.uint64(0))


def _together(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows put together until they have about :data:`_TOGETHER_BYTES` of text."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, column, _TOGETHER_BYTES // 4):
            held.append(part)
            size += part[column].nbytes
            if size >= _TOGETHER_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _merge(stripes: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """Add up the stripes of equal prefixes, and keep the words that follow ``least`` times or more."""
    for depth in np.unique(stripes["depth"].to_numpy()):
        own = stripes.filter(pa.compute.equal(stripes["depth"], int(depth)))
        unpacked = lambda name, kind: np.concatenate([np.frombuffer(value.as_buffer(), kind) for value in own[name]])
        prefix = np.repeat(unpacked("prefixes", np.uint64), unpacked("sizes", np.int32))
        word, count = unpacked("words", np.uint64), unpacked("counts", np.uint32).astype(np.int64)
        phrase = _extended(prefix, word)
        order = np.argsort(phrase, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], phrase[order][1:] != phrase[order][:-1]]))
        total = np.add.reduceat(count[order], first)
        often = total >= least
        at = order[first[often]]
        names = own["names"].combine_chunks().flatten().take(pa.array(at)) if depth < 2 else pa.nulls(len(at), pa.string())
        # A language is known by the hash that its words have as their prefix.
        ids = word[at] if depth == 0 else phrase[at]
        signed = lambda values: pa.array(values.view(np.int64))
        columns = [pa.array(np.full(len(at), depth, np.int32)), signed(prefix[at]), signed(word[at]), signed(ids), pa.array(total[often]), names]
        yield pa.RecordBatch.from_arrays(columns, ["depth", "prefix", "word", "phrase", "count", "name"])


def frequent_phrases(documents: DataFrame, least: int, longest: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    ``documents`` has ``lang`` and ``text``. Returns ``lang``, ``n`` (its words), ``size``, ``phrase`` and ``count``.
    """
    texts = documents.withColumn("root", F.xxhash64("lang"))
    parts = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _together(batches, "text"):
            yield from _count(part, longest, parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in whole_tasks(batches, 1):
            yield from _merge(stripes, least)

    dealt = texts.mapInArrow(count, _STRIPES).repartition("task").sortWithinPartitions("task")
    found = saved(dealt.mapInArrow(merge, _FOUND), "phrase-stripes")
    at = lambda depth: found.where(F.col("depth") == depth)
    languages = at(0).select(F.col("phrase").alias("root"), F.col("name").alias("lang"), F.col("count").alias("n"))
    words = at(1).select(F.col("prefix").alias("root"), F.col("word").alias("last"), "phrase", "count", "name")
    levels = [words.select("root", "phrase", F.col("name").alias("text"), "count")]
    for depth in range(2, longest + 1):
        shorter = levels[-1].select(F.col("phrase").alias("prefix"), "root", F.col("text").alias("before"))
        longer = at(depth).select("prefix", F.col("word").alias("last"), "phrase", "count").join(shorter, "prefix")
        named = longer.join(words.select("root", "last", "name"), ["root", "last"])
        levels.append(named.select("root", "phrase", F.concat_ws(" ", "before", "name").alias("text"), "count"))
    sized = [level.select("root", F.lit(size + 1).alias("size"), "text", "count") for size, level in enumerate(levels)]
    phrases = reduce(DataFrame.unionByName, sized).join(languages, "root")
    return saved(phrases.select("lang", "n", "size", F.col("text").alias("phrase"), "count"), "frequent-phrases")


def _some_words(phrase: Column, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(
    documents: DataFrame,
    lang: str = "lang",
    text: str = "text",
    least: int = 10,
    longest: int = 3,
    subsumed_percent: int = 50,
    most: int = 2000,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    A phrase has 2 to ``longest`` words of one piece of text, and occurs ``least`` times or more. Pieces end at
    :data:`BREAKS`, words at spaces and tabs; A to Z count as a to z. Cut in two, its parts occur ``l`` and
    ``r`` times, and the phrase ``a`` times. Its score is the whole part of ``1000000 * a * a / (l * r)``, for the
    cut where that is least, or the first of equal ones.

    A phrase is left out if a longer one that contains it occurs at least ``subsumed_percent`` % as often.
    Of the others each language has its first ``most``, by score, then ``a``, then the phrase itself.

    Documents without a language are of the language ``und``. Null and empty texts have no words, and a
    language without phrases has no rows. Repeated documents count each time.
    """
    texts = pick(documents, lang=lang, text=text).withColumn("lang", F.coalesce("lang", F.lit("und")))
    phrases = frequent_phrases(texts, least, longest, part_bytes)
    whole = phrases.where("size > 1").withColumnRenamed("count", "a")

    # Each way to cut a phrase, with the counts of both parts.
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _some_words(F.col("phrase"), 1, F.col("cut")))
    cuts = cuts.withColumn("right", _some_words(F.col("phrase"), F.col("cut") + 1, F.col("size") - F.col("cut")))
    part = lambda side, name: phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("(cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least"), F.first("a").alias("a"), F.first("n").alias("n")
    )

    # How often the most frequent longer phrase around each one occurs.
    inner = whole.where("size > 2").select("lang", "phrase", "size", "a")
    inner = inner.withColumn("inner_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1)))
    inner = inner.select("lang", _some_words(F.col("phrase"), F.col("start"), F.col("inner_size")).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "least.l", "least.r", "n", "least.score")
