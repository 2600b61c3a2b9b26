"""Groups of documents whose sets of word shingles are nearly the same.

1. Every document gets its number of shingles, a digest of the set, a bitmap and a few keys
   made of minimum hashes. Documents with equal sets go on as one.
2. Documents that share a key meet in a signature tree, which leaves those that may be
   similar enough. They form blocks.
3. The documents of a block are compared shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.llm.groups import in_tasks, whole_tasks
from givingscope.llm.signature_tree import possible_links
from givingscope.llm.tables import pick, saved, side
from givingscope.llm.words import Words, inside, mix64, ranges, run_hashes, slices, split_words
from givingscope.operators.graph import connected_components

BITS = 1024
#: Chance that two documents just similar enough share no key.
MISSED = 1e-9
#: Members of a group, and bytes of shingles of a block, in one part of a task.
PART_ROWS, PART_BYTES = 1 << 13, 32 << 20

_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and where each text's begin.

    A text with fewer words than a shingle has one shingle of all its words.
    """
    hashes, counts = words.hashes(), words.counts()
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(begins[-1], np.uint64)
    at = inside(words.first, length)
    long = ranges(begins[:-1], np.maximum(counts - length + 1, 0))
    out[long] = run_hashes(hashes, length)[at]
    for short in range(1, length):
        texts = np.flatnonzero(counts == short)
        out[begins[texts]] = run_hashes(hashes, short)[words.first[texts]] if len(texts) else 0
    for lo, hi in zip(begins[:-1], begins[1:]):
        out[lo:hi].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[begins[:-1][sizes > 0]] = True
    return out[new], np.concatenate([[0], np.cumsum(new)])[begins]


def _signatures(texts: DataFrame, length: int, keys: int) -> DataFrame:
    """``size``, ``digest``, ``bits`` and ``keys`` of the shingle set of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, begins = shingle_sets(split_words(part["text"], lower=True), length)
                sizes = np.diff(begins)
                filled = np.flatnonzero(sizes)
                starts = begins[filled]
                digest = np.zeros((len(sizes), 2), np.uint64)
                bits = np.zeros((len(sizes), BITS), bool)
                own = np.zeros((len(sizes), keys), np.uint64)
                if len(filled):
                    for k in range(2):
                        digest[filled, k] = np.add.reduceat(mix64(shingles * _FACTORS[-1 - k]), starts)
                    bits[np.repeat(filled, sizes[filled]), (shingles >> np.uint64(54)).astype(np.int64)] = True
                    for k in range(keys):
                        one, two = (np.minimum.reduceat(mix_light(shingles, f), starts) for f in _FACTORS[2 * k : 2 * k + 2])
                        own[filled, k] = mix64(mix64(one) + two + np.uint64(k))
                lists = np.concatenate([[0], np.cumsum(np.where(sizes > 0, keys, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["id"],
                        pa.array(sizes),
                        _binary(digest.view(np.uint8)),
                        _binary(np.packbits(bits, axis=1)),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(own[filled].ravel().view(np.int64))),
                    ],
                    ["id", "size", "digest", "bits", "keys"],
                )

    return texts.mapInArrow(sign, StructType([texts.schema["id"], *StructType.fromDDL("size long, digest binary, bits binary, keys array<long>")]))


def mix_light(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of many orders of the hashes."""
    return (shingles ^ (factor >> np.uint64(7))) * factor


def _binary(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal length as a matrix of 64-bit numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, width // 8)


def _blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``u``, ``v`` that hold together all documents that may be similar enough."""
    keys = saved(sets.select("id", F.explode("keys").alias("key")), "shingle-keys")
    common = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = keys.join(common, "key").join(sets.select("id", "size", "bits"), "id")
    tasks = in_tasks(members, "key", F.ceil(F.col("members") / PART_ROWS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tasks(batches):
            table = table.sort_by([("task", "ascending"), ("size", "ascending")])
            task, size = table["task"].to_numpy(), table["size"].to_numpy()
            labels = possible_links(task, size, _matrix(table["bits"], BITS // 8), percent)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            ids = table["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(labels[linked]))], ["u", "v"])

    kind = sets.schema["id"].dataType
    rows = tasks.select("task", "id", "size", "bits")
    return rows.mapInArrow(search, StructType().add("u", kind).add("v", kind)).distinct()


def compare_sets(shingles: np.ndarray, begins: np.ndarray, percent: int) -> np.ndarray:
    """Components of sets under a Jaccard similarity of ``percent`` or more.

    Returns the first set of each one's component. Starting from one set, all that are similar
    to a set reached are reached too; each set reached is compared with those left over.
    """
    sizes = np.diff(begins)
    names, elements = np.unique(shingles, return_inverse=True)
    labels = np.full(len(sizes), -1)
    marked = np.zeros(len(names), bool)
    left = np.arange(len(sizes))
    tokens, starts = elements, begins[:-1]
    for seed in range(len(sizes)):
        if labels[seed] >= 0:
            continue
        labels[seed], reached = seed, [seed]
        while reached:
            own = reached.pop()
            still = labels[left] < 0
            if still.sum() < 0.9 * len(left) or not still.any():
                left = left[still]
                if not len(left):
                    break
                tokens = elements[ranges(begins[left], sizes[left])]
                starts = np.cumsum(sizes[left]) - sizes[left]
            marked[elements[begins[own] : begins[own + 1]]] = True
            overlap = np.add.reduceat(marked[tokens], starts, dtype=np.int64)
            marked[elements[begins[own] : begins[own + 1]]] = False
            near = left[(100 + percent) * overlap >= percent * (sizes[own] + sizes[left])]
            near = near[labels[near] < 0]
            labels[near] = seed
            reached += near.tolist()
    return labels


def _links(texts: DataFrame, blocks: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``u``, ``v`` between documents of a block that are similar enough."""
    size = blocks.groupBy("block").agg(F.sum("size").alias("shingles"))
    blocks = saved(blocks.join(size, "block").select(F.col("id").alias("of_id"), "block", "shingles"), "shingle-blocks")
    members = texts.join(side(blocks), F.col("id") == F.col("of_id"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, begins = shingle_sets(split_words(part["text"], lower=True), length)
                found = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield part.select(["block", "shingles", "id"]).append_column("set", found)

    fields = [blocks.schema["block"], blocks.schema["shingles"], texts.schema["id"], *StructType.fromDDL("set array<long>")]
    sets = members.select("block", "shingles", "id", "text").mapInArrow(shingle, StructType(fields))
    tasks = in_tasks(sets, "block", F.ceil(F.col("shingles") * 8 / PART_BYTES))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tasks(batches, 1):
            tasks = table["task"].to_numpy()
            ids, sets = table["id"].combine_chunks(), table["set"].combine_chunks()
            begins = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])
            shingles = sets.flatten().to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], tasks[1:] != tasks[:-1], [True]]))
            first = np.arange(len(tasks))
            for lo, hi in zip(edges[:-1], edges[1:]):
                own = begins[lo : hi + 1]
                first[lo:hi] = lo + compare_sets(shingles[own[0] : own[-1]], own - own[0], percent)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(first[linked]))], ["u", "v"])

    kind = texts.schema["id"].dataType
    return tasks.select("task", "id", "set").mapInArrow(compare, StructType().add("u", kind).add("v", kind))


def near_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 4, percent: int = 85
) -> DataFrame:
    """Put documents together whose sets of word shingles are nearly the same.

    A shingle is ``length`` words in a row, A to Z counting as a to z. A text with fewer words has
    one shingle of all of them, and a text without words has none and links with nothing. Two
    documents link if their sets have a Jaccard similarity of ``percent`` or more.

    Returns a row for each input row: ``n_shingles``, and ``component_id``, the smallest id that
    links lead to, its own included. Rows with one id count as one document with the links of
    all of them. A null text has no words, and a row without an id has no component.
    Shingles are told apart by a 64-bit hash, and two similar documents fail to meet with a
    chance of about one in a billion.
    """
    chance = (percent / 100) ** 2
    keys = math.ceil(math.log(MISSED) / math.log(1 - chance)) if chance < 1 else 1
    texts = pick(documents, id=id, text=text)
    sets = saved(_signatures(texts, length, keys), "shingle-sets")
    filled = sets.where("size > 0 and id is not null")
    first = filled.groupBy("size", "digest").agg(F.min("id").alias("first"), F.min_by("bits", "id").alias("bits"), F.min_by("keys", "id").alias("keys"))
    first = saved(first.select("size", "digest", F.col("first").alias("id"), "bits", "keys"), "distinct-sets")
    possible = saved(_blocks(first, percent), "possible-links")
    touched = possible.select(F.col("u").alias("id")).union(possible.select(F.col("v").alias("id"))).distinct()
    blocks = connected_components(touched, possible, "id").withColumnRenamed("component", "block")
    links = _links(texts, blocks.join(first.groupBy("id").agg(F.sum("size").alias("size")), "id"), length, percent)

    copies = filled.select("size", "digest", F.col("id").alias("u")).join(first.select("size", "digest", F.col("id").alias("v")), ["size", "digest"])
    linked = saved(links.union(copies.select("u", "v")).where("u <> v").distinct(), "shingle-links")
    ends = linked.select(F.col("u").alias("id")).union(linked.select(F.col("v").alias("id"))).distinct()
    found = connected_components(ends, linked, "id").withColumnRenamed("id", "of_id")
    return sets.join(found, F.col("id") == F.col("of_id"), "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
