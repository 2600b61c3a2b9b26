"""Groups of embeddings that point in nearly the same direction.

All vectors are indexed by product quantisation. Each is compared, within its label, with
the lists around it: first by table lookups on the codes, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.llm.groups import join_labels, whole_tasks
from givingscope.llm.quantiser import Quantiser, nearest
from givingscope.llm.tables import pick, saved
from givingscope.operators.graph import connected_components

#: Vectors of a list, and visitors to it, in one task.
PART_ROWS = 1 << 13
_AT_ONCE = 1 << 15
#: The reach of the search is measured on links of this many vectors, if these have so many links.
MEASURED, LEAST_LINKS = 512, 200


def _unit(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Unit vectors in double precision, with zeros up to ``width`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out /= np.maximum(np.abs(out).max(axis=1, initial=0), 1e-300)[:, None]
    return out / np.maximum(np.linalg.norm(out, axis=1), 1e-300)[:, None]


def _linked(index: Quantiser, of_list: int, stored: tuple, visitors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a visitor and a stored vector with a cosine of ``least`` or more."""
    vectors, codes, error = stored
    radius = np.sqrt(2 - 2 * least)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(1, (1 << 21) // max(len(vectors), 1))
    for lo in range(0, len(visitors), step):
        # The codes of a vector within the radius can't look farther away than this.
        near = index.stored_distances(visitors[lo : lo + step], of_list, codes) <= radius + error + 1e-9
        left, right = np.nonzero(near)
        for at in range(0, len(left), _AT_ONCE):
            a, b = left[at : at + _AT_ONCE] + lo, right[at : at + _AT_ONCE]
            close = np.einsum("ij,ij->i", visitors[a], vectors[b]) >= least
            found.append((a[close], b[close]))
    return tuple(np.concatenate(side) for side in zip(*found))


def needed_reach(distinct: DataFrame, index: Broadcast, width: int, least: float) -> float:
    """How far beyond the border of its list a vector must look, so that links are found from either end.

    Some vectors, drawn by a hash, are compared with all. The reach covers all of their links, and a tenth
    more. With few links to learn from, it is the distance that no link can pass.
    """
    farthest = float(np.sqrt(2 - 2 * least))
    grouped = distinct.select("id", "vector", F.xxhash64("label", F.size("vector")).alias("group"))
    drawn = grouped.orderBy(F.xxhash64(F.lit("reach"), "vector")).limit(MEASURED).toArrow()
    asked, groups = _unit(drawn["vector"], width), drawn["group"].to_numpy()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, most = 0, 0.0
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                unit = _unit(part["vector"], width)
                cosine = asked @ unit.T
                left, right = np.nonzero((cosine >= least) & (cosine < 1 - 1e-12) & (groups[:, None] == part["group"].to_numpy()))
                if len(left):
                    count += len(left)
                    most = max(most, float(index.value.borders(asked[left], unit[right]).max()))
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([most])], ["links", "reach"])

    found = grouped.mapInArrow(measure, "links long, reach double").agg(F.sum("links").alias("links"), F.max("reach").alias("reach")).first()
    return min(farthest, 1.1 * found.reach) if (found.links or 0) >= LEAST_LINKS else farthest


def near_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    least: float = 0.93,
    sample_rows: int = 16384,
) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    The index is fitted on ``sample_rows`` vectors at most and holds all. A vector is compared
    with its own list and with each whose border is within :func:`needed_reach`. So nearly all
    links are found, and none is below ``least``. A link counts for both of its ends, whichever finds it.

    Returns a row for each input row: ``n_links`` other vectors linked directly, ``component_id``,
    the smallest id that links lead to, its own included, and ``kept`` where that is its own. A
    vector links with nothing if its label is null, or if it is null, empty or zero or holds a
    null or non-finite component. Vectors of different lengths don't link. Rows with one id
    get the links of all of them; a row without an id has no component.
    """
    rows = pick(vectors, id=id, label=label, vector=vector)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    # Equal vectors go on as one.
    distinct = saved(valid.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    size = distinct.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    alone = rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    if not size.rows:
        return alone

    width, lists = size.width, max(1, round(size.rows**0.5 / 16))
    sample = distinct.select("vector", F.xxhash64("vector").alias("draw")).orderBy("draw").limit(sample_rows).toArrow()
    index = Quantiser.fit(_unit(sample["vector"], width), lists)
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    reach = needed_reach(distinct, shared, width, least)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                unit = _unit(part["vector"], width)
                near = shared.value.visits(unit, reach)
                ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
                visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int32)))
                own = pa.array(nearest(unit, shared.value.coarse).astype(np.int32))
                yield part.append_column("own", own).append_column("visits", visits)

    fields = StructType([*distinct.schema, *StructType.fromDDL("own int, visits array<int>")])
    placed = saved(distinct.mapInArrow(assign, fields), "vector-lists")
    group = F.xxhash64("label", F.size("vector"), "list")
    columns = ["id", "vector", "copies", "own", "visits", "list", group.alias("group")]
    stored = placed.withColumn("list", F.col("own")).select(*columns, F.lit(True).alias("stored"))
    visiting = placed.withColumn("list", F.explode("visits")).withColumn("visits", F.lit(None).cast("array<int>"))
    visiting = visiting.select(*columns, F.lit(False).alias("stored"))
    parts = visiting.groupBy("group").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    meeting = stored.union(visiting).join(parts, "group")
    mine, other = F.pmod(F.xxhash64("id"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    meeting = meeting.withColumn("other", other)
    task = F.when(F.col("stored"), F.xxhash64("group", mine, "other")).otherwise(F.xxhash64("group", "other", mine))
    tasks = meeting.select(task.alias("task"), "list", "stored", "id", "vector", "copies", "own", "visits").repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_tasks(batches, 1):
            edges = np.flatnonzero(np.diff(table["task"].to_numpy())) + 1
            for lo, hi in zip([0, *edges], [*edges, table.num_rows]):
                part = table.slice(lo, hi - lo)
                unit, own = _unit(part["vector"], width), part["stored"].to_numpy()
                names = part["id"].combine_chunks().dictionary_encode()
                name, copies = names.indices.to_numpy(), part["copies"].to_numpy()
                of_list = part["list"][0].as_py()
                at, visitor = np.flatnonzero(own), np.flatnonzero(~own)
                codes, error = shared.value.encode(unit[at], np.full(len(at), of_list))
                left, right = _linked(shared.value, of_list, (unit[at], codes, error), unit[visitor], least)
                visits = part["visits"].combine_chunks()
                back = np.zeros((len(part), len(shared.value.coarse)), bool)
                back[np.repeat(np.arange(len(part)), visits.value_lengths().fill_null(0).to_numpy()), visits.flatten().to_numpy()] = True
                left, right = visitor[left], at[right]
                apart = name[left] != name[right]
                left, right = left[apart], right[apart]
                # The stored vector counts the link in another task if it visits the list of this visitor.
                here = ~back[right, part["own"].to_numpy()[left]]
                ends, others = np.append(name[left], name[right[here]]), np.append(copies[right], copies[left[here]])
                links = np.bincount(ends, others, len(names.dictionary)).astype(np.int64)
                root = join_labels(np.arange(len(names.dictionary)), name[left], name[right])
                some = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
                ids = names.dictionary
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), ids.take(pa.array(root[some])), pa.array(links[some])], ["u", "v", "links"])

    kind = rows.schema["id"].dataType
    found = saved(tasks.mapInArrow(compare, StructType().add("u", kind).add("v", kind).add("links", "long")), "vector-links")
    links = found.groupBy(F.col("u").alias("first")).agg(F.sum("links").alias("links"))
    same = valid.select("label", "vector", F.col("id").alias("member")).join(distinct, ["label", "vector"]).withColumnRenamed("id", "first")
    members = same.join(links, "first", "left").select("member", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    members = saved(members, "vector-members")
    pairs = found.select("u", "v").union(members.select(F.col("member").alias("u"), F.col("first").alias("v"))).where("u <> v").distinct()
    ends = pairs.select(F.col("u").alias("id")).union(pairs.select(F.col("v").alias("id"))).distinct()
    component = connected_components(ends, pairs, "id").withColumnRenamed("id", "of_id")
    total = members.groupBy(F.col("member").alias("links_of")).agg(F.max("links").alias("links"))
    smallest = F.coalesce("component", "id")
    return (
        rows.select("id")
        .join(total, F.col("id") == F.col("links_of"), "left")
        .join(component, F.col("id") == F.col("of_id"), "left")
        .select(
            F.col("id").alias(id),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            smallest.alias("component_id"),
            F.coalesce(smallest == F.col("id"), F.lit(False)).alias("kept"),
        )
    )
