"""Writing a tokenised corpus as packed token ids, and reading it back.

The files hold the documents in ascending order of their ids. Each row of a file is a run
of documents: their ids and lengths, and all their token ids as one packed block sequence
(see :mod:`givingscope.llm.packed_ids`). ``part`` and ``run`` give the order of the rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from givingscope.llm import packed_ids
from givingscope.llm.tables import pick
from givingscope.llm.token_ids import encoder
from givingscope.llm.words import slices

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def write_token_files(
    documents: DataFrame, folder: str, definition: str, id: str = "doc_id", text: str = "text", end_id: int = 1
) -> None:
    """Encode each text, add ``end_id`` and write the ids below ``folder``.

    ``definition`` is the JSON of a tokenizer. A null text counts as empty and has the end id
    alone. Documents with one id stand next to each other, a null id comes first.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = pick(documents, id=id, text=text).repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    rows = ordered.select(F.spark_partition_id().alias("part"), "id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = 0
        for batch in batches:
            for texts in slices(batch, "text", 4 << 20):
                ids, sizes = encoder(definition).encode(texts["text"])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                one = pa.array([0, texts.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        texts["part"][:1],
                        pa.array([run], pa.int64()),
                        pa.ListArray.from_arrays(one, texts["id"]),
                        pa.ListArray.from_arrays(one, pa.array(sizes + 1)),
                        pa.array([packed_ids.encode(ids)], pa.binary()),
                    ],
                    ["part", "run", "ids", "sizes", "tokens"],
                )
                run += 1

    kind = rows.schema["id"].dataType
    fields = StructType([rows.schema["part"], StructField("run", LongType()), StructField("ids", ArrayType(kind))])
    rows.mapInArrow(encode, StructType([*fields, *StructType.fromDDL("sizes array<long>, tokens binary")])).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str, id: str = "doc_id") -> DataFrame:
    """A row per document of the files below ``folder``.

    ``start`` counts the token ids of all documents before it, ``n_tokens`` its own, and
    ``ids_crc32`` is the crc32 of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(folder)
    lengths = files.select("part", "run", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("length"))
    earlier = lambda window: F.coalesce(F.sum("length").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = lengths.groupBy("part").agg(F.sum("length").alias("length")).select("part", earlier(Window.orderBy("part")).alias("before_part"))
    runs = lengths.select("part", "run", earlier(Window.partitionBy("part").orderBy("run")).alias("before_run"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, owners = batch["sizes"][row].values.to_numpy(), batch["ids"][row].values
                ends = np.cumsum(sizes)
                tokens = memoryview(packed_ids.decode(batch["tokens"][row].as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(tokens[4 * a : 4 * b]) for a, b in zip(ends - sizes, ends)]
                same = lambda name: pa.array(np.full(len(sizes), batch[name][row].as_py()), batch[name].type)
                yield pa.RecordBatch.from_arrays(
                    [same("part"), same("run"), owners, pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "run", "id", "offset", "n_tokens", "ids_crc32"],
                )

    fields = StructType([*files.schema.fields[:2], StructField("id", files.schema["ids"].dataType.elementType)])
    found = files.mapInArrow(digest, StructType([*fields, *StructType.fromDDL("offset long, n_tokens long, ids_crc32 long")]))
    return found.join(runs, ["part", "run"]).join(parts, "part").select(
        F.col("id").alias(id), (F.col("before_part") + F.col("before_run") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
