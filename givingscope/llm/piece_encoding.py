"""Encoding documents with a SentencePiece model, and decoding them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from givingscope.llm.sentence_pieces import piece_model
from givingscope.llm.tables import pick
from givingscope.llm.words import slices


def encode_pieces(documents: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The piece ids of each text, as the SentencePiece library gives them.

    Returns ``ids`` for each input row, and ``restored``: whether they decode to the same text.
    A null text counts as empty and has no ids. Only a text with the character U+2581, which
    the model writes for a space, is not restored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_model(model)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, sizes = known.encode(part["text"])
                same = known.decode(ids, sizes).cast(pa.string())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                restored = pc.equal(same, pc.fill_null(part["text"], ""))
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes), restored, lists], ["id", "n_pieces", "restored", "ids"])

    rows = pick(documents, id=id, text=text)
    fields = StructType([rows.schema["id"], *StructType.fromDDL("n_pieces long, restored boolean, ids array<int>")])
    return rows.mapInArrow(encode, fields).withColumnRenamed("id", id)


def decode_pieces(encoded: DataFrame, model: bytes, id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The ``text`` of each row's piece ids (null: an empty text)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_model(model)
        for batch in batches:
            sizes = batch["ids"].value_lengths().to_numpy()
            texts = known.decode(batch["ids"].flatten().to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([batch["id"], texts.cast(pa.string())], ["id", "text"])

    rows = pick(encoded, id=id, ids=ids).select("id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(decode, StructType([rows.schema["id"]]).add("text", "string")).withColumnRenamed("id", id)
