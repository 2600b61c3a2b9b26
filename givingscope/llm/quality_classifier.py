"""Predicting the quality label of documents from their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.llm.logistic import Leader, features, score
from givingscope.llm.tables import pick
from givingscope.llm.words import slices, split_words


def train(documents: DataFrame, labels: DataFrame, most_rows: int, bits: int) -> np.ndarray:
    """Weights learnt from labelled documents (``id``, ``text`` and ``id``, ``label``).

    ``most_rows`` labels at most are used, drawn by a hash of the id. Their documents go to
    one task, which learns them one by one in the order of that hash.
    """
    draw = F.xxhash64(F.lit("train"), "id", "label")
    sample = labels.select("id", "label", draw.alias("draw")).orderBy("draw", "id", "label").limit(most_rows)
    chosen = documents.join(F.broadcast(sample), "id").select("draw", "label", "text")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader = Leader(bits)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                index, value, begins = features(split_words(part["text"]), bits)
                for row, label in enumerate(part["label"].to_pylist()):
                    own = slice(begins[row], begins[row + 1])
                    leader.learn(index[own], value[own], label)
        weights = leader.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["place", "weight"])

    in_order = chosen.repartition(1).sortWithinPartitions("draw", "text")
    learnt = in_order.mapInArrow(learn, "place long, weight double").toArrow()
    weights = np.zeros((1 << bits) + 1)
    weights[learnt["place"].to_numpy()] = learnt["weight"].to_numpy()
    return weights


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    folds: int = 3,
    held_out_fold: int = 1,
    most_rows: int = 8192,
    bits: int = 18,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Probability that each document has label 1, by a hashed logistic regression.

    Labels of the held-out fold (the crc32 of the id as text leaves the remainder
    ``held_out_fold`` on division by ``folds``) and null labels are not learnt from. The model sees
    the words of a text and nothing else, and learns from ``most_rows`` labels at most.

    Returns a row for each input row. A null text counts as empty and gets the score that the
    share of labels alone suggests; without any label to learn from every score is 0.5. The
    ``carried`` columns follow, under the names ``carried_0``, ``carried_1`` and so on.
    """
    remainder = F.crc32(F.col("id").cast("string")) % folds
    held_out = F.coalesce(remainder == held_out_fold, F.lit(False))
    others = {f"carried_{k}": name for k, name in enumerate(carried)}
    chosen = pick(documents, id=id, text=text, **others)
    known = pick(labels, id=id, label=label).where(~held_out & F.col("label").isin(0, 1) & F.col("id").isNotNull())
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(train(chosen.select("id", "text"), known, most_rows, bits).astype(np.float32))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = pa.array(score(split_words(part["text"]), shared.value), pa.float64())
                kept = [part[name] for name in ("id", "held_out", *others)]
                yield pa.RecordBatch.from_arrays([*kept, found], ["id", "held_out", *others, "score"])

    rows = chosen.select("id", held_out.alias("held_out"), *others, "text")
    scored = rows.mapInArrow(apply, StructType(rows.schema.fields[:-1]).add("score", "double"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(F.col("id").alias(id), "held_out", "score", predicted, *others)
