"""The tree of conversation beginnings, and how much text is saved by keeping each only once.

A node is a distinct sequence of first turns. Conversations are dealt to shards, each of which
has the nodes that its conversations pass. A node counts in the shard of its smallest member, so
sums over the subtrees of all shards add up to those of the whole tree, however many
conversations begin alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from givingscope.llm.groups import whole_tasks
from givingscope.llm.slot_table import SlotTable, add_to_parents
from givingscope.llm.tables import pick, saved

#: A shard has about this many turns; a conversation is never split.
SHARD_TURNS = 1 << 19
_ROWS = 1 << 14
ROOT = bytes(16)


def _steps(turns: DataFrame) -> DataFrame:
    """Each conversation's way from the root: a row for the root and for each turn.

    ``turns`` has a row for each turn in ``id``, its order in ``turn`` and ``tie``, ``digest`` and ``words``. A
    row without a digest stands for a conversation, not for a turn.
    """
    kind = turns.schema["id"].dataType

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        own, node, depth = None, ROOT, 0
        for batch in batches:
            for id, digest, words in zip(*(batch[name].to_pylist() for name in ("id", "digest", "words"))):
                if id != own:
                    own, node, depth = id, ROOT, 0
                    yield id, 0, ROOT, ROOT, 0
                if digest is not None:
                    parent, depth = node, depth + 1
                    node = hashlib.blake2b(parent + digest, digest_size=16).digest()
                    yield id, depth, node, parent, words

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        before = None
        for step in chain(walk(batches), [None]):
            # A conversation ends where the next row belongs to another.
            if before is not None:
                held.append((*before, step is None or step[0] != before[0]))
            before = step
            if len(held) >= _ROWS or (step is None and held):
                columns = [pa.array(column) for column in zip(*held)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "depth", "node", "parent", "words", "ended"])
                held = []

    # By a hash of the id: Spark may leave out a shuffle by the id itself if the tables of a union had one each.
    ordered = turns.repartition(F.xxhash64("id")).sortWithinPartitions("id", "turn", "tie").select("id", "digest", "words")
    fields = StructType([StructField("id", kind), *StructType.fromDDL("depth long, node binary, parent binary, words long, ended boolean")])
    return saved(ordered.mapInArrow(rows, fields), "conversation-steps")


def _digests(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _subtree_sums(shard: pa.Table) -> pa.RecordBatch:
    """For each node of a shard, what the nodes that count here add to it."""
    table = SlotTable(_digests(shard["node"]))
    slot = table.slots(_digests(shard["node"]))
    # From here on everything is in the order of the slots.
    shard = shard.take(pa.array(np.argsort(slot)))
    number = lambda name: shard[name].to_numpy().astype(np.int64)
    depth, members, words, counts = number("depth"), number("members"), number("words"), number("counts")
    parent = np.where(depth > 0, table.slots(_digests(shard["parent"])), -1)
    children = np.zeros(len(depth), np.int64)
    np.add.at(children, parent[parent >= 0], counts[parent >= 0])
    leaves = counts * (members == number("ending"))
    tokens = counts * (members - 1) * words
    add_to_parents(parent, depth, leaves, tokens)

    owner = shard["owner"].combine_chunks()
    here = pa.array(counts == 1)
    of_parent = owner.take(pa.array(parent, mask=parent < 0))
    only_here = lambda values: pa.compute.if_else(here, values, pa.scalar(None, values.type))
    columns = [only_here(owner), only_here(pa.array(depth)), only_here(of_parent), only_here(pa.array(members))]
    columns = [shard["node"].combine_chunks(), *columns, pa.array(children), pa.array(leaves), pa.array(tokens)]
    return pa.RecordBatch.from_arrays(columns, ["node", "id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _digest_of_ends(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, read in order and never held."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, so_far = None, None
        for batch in batches:
            done = []
            for node, id in zip(batch["node"].to_pylist(), batch["id"].to_pylist()):
                if node == own:
                    so_far.update(b",")
                else:
                    done += [(own, so_far.hexdigest())] if own is not None else []
                    own, so_far = node, hashlib.sha256()
                so_far.update(str(id).encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["end", "ends_sha256"])
        if own is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([so_far.hexdigest()])], ["end", "ends_sha256"])

    ends = steps.where("ended").select("node", "id")
    return ends.repartition("node").sortWithinPartitions("node", "id").mapInArrow(digest, "end binary, ends_sha256 string")


def conversation_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """Nodes of the tree of all conversations in ``turns``, with their members and savings.

    The node of depth ``d`` has the conversations with the same first ``d`` turns in role and text; the root
    has all. Returns a row for each node: its smallest member as ``id``, ``depth``, ``parent_<id>``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (summed over
    its subtree, the words of a node's last text times its members but one), and ``ends_sha256``, the digest
    of the comma-joined ids of the members that have no further turn.

    Turns stand in the order of ``turn``, null first; equal ones by role and the text's first 64 characters. A
    null role or text is an empty one. A repeated row is one more turn. Turns without a
    conversation are left out. Conversations without turns can be given by their ids in the further
    table ``conversations``; they end at the root. Each conversation's turns must fit into a task as numbers.
    """
    rows = pick(turns, id=id, turn=turn, role=role, text=text).where("id is not null")
    role_, text_ = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.octet_length(role_).cast("string"), F.lit(" "), role_, text_)
    rows = rows.select(
        "id",
        "turn",
        F.struct(role_.alias("role"), F.left(text_, F.lit(64)).alias("opening"), F.md5(whole).alias("digest")).alias("tie"),
        F.unhex(F.md5(whole)).alias("digest"),
        F.regexp_count(text_, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"),
    )
    if conversations is not None:
        rows = rows.unionByName(pick(conversations, id=id).where("id is not null").distinct(), allowMissingColumns=True)
    steps = _steps(rows)
    shards = max(1, -(-steps.count() // shard_turns))
    shard = lambda of: F.pmod(F.xxhash64(of), F.lit(shards))

    nodes = steps.groupBy("node").agg(
        F.min("id").alias("owner"),
        F.count(F.lit(1)).alias("members"),
        F.count_if("ended").alias("ending"),
        *[F.min(name).alias(name) for name in ("depth", "parent", "words")],
    )
    passed = steps.select(shard("id").alias("task"), "node").distinct().join(nodes, "node")
    passed = passed.withColumn("counts", (shard("owner") == F.col("task")).cast("int"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tasks(batches, 1):
            tasks = table["task"].to_numpy()
            cuts = np.flatnonzero(np.diff(tasks)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(tasks)]):
                yield _subtree_sums(table.slice(first, end - first))

    kind = steps.schema["id"].dataType.simpleString()
    counts = "n_convs long, n_children long, n_leaves long, saved_tokens long"
    parts = passed.repartition("task").sortWithinPartitions("task").mapInArrow(add_up, f"node binary, id {kind}, depth long, parent_id {kind}, {counts}")
    known = [F.max(name).alias(name) for name in ("id", "depth", "parent_id", "n_convs")]
    tree = parts.groupBy("node").agg(*known, *[F.sum(name).alias(name) for name in ("n_children", "n_leaves", "saved_tokens")])
    tree = tree.join(_digest_of_ends(steps), F.col("node") == F.col("end"), "left")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return tree.select(F.col("id").alias(id), "depth", F.col("parent_id").alias(f"parent_{id}"), "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
