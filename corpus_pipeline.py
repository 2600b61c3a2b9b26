"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it left, as a table of its own. All but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingscope.llm.mixing import mix_sources
from givingscope.llm.piece_encoding import encode_pieces
from givingscope.llm.quality_classifier import classify_quality
from givingscope.llm.queries import tokenizer_file
from givingscope.llm.repeated_passages import remove_repeats
from givingscope.llm.shingle_join import near_duplicates
from givingscope.llm.tables import read, saved, side


#: Added to the documents while a stage decides about each row.
ROW = "pipeline_row"


def _numbered(documents: DataFrame) -> DataFrame:
    """The documents with a number for each row, as ids may be missing or repeated. Columns go by their
    place, ``column_0`` and so on, so that none clashes with what an operator adds."""
    placed = documents.toDF(*[f"column_{k}" for k in range(len(documents.columns))])
    return saved(placed.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _place(documents: DataFrame, name: str) -> str:
    return f"column_{documents.columns.index(name)}"


def keep_good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Each row is judged by its own text. Null and empty texts are judged as empty ones, and rows without an
    id as others; repeated rows share one fate.
    """
    placed = documents.toDF(*[f"column_{k}" for k in range(len(documents.columns))])
    labels = read(spark, folder, "labels").withColumnRenamed("doc_id", _place(documents, "doc_id"))
    scored = classify_quality(placed, labels, _place(documents, "doc_id"), _place(documents, "text"), carried=tuple(placed.columns))
    return scored.where("predicted = 1").select([f"carried_{k}" for k in range(len(placed.columns))]).toDF(*documents.columns)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of documents that share most runs of five words.

    Of repeated rows one stays. Rows without words are never duplicates, and all stay. The ids play no part.
    """
    rows = _numbered(documents)
    groups = near_duplicates(rows, ROW, _place(documents, "text"), length=5, percent=80)
    dropped = side(saved(groups.where(f"{ROW} <> component_id").select(F.col(ROW).alias("dropped")), "dropped-documents"))
    return rows.join(dropped, rows[ROW] == dropped["dropped"], "left_anti").drop(ROW).toDF(*documents.columns)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take out passages of 50 words or more that an earlier document has already.

    All rows stay, even those that lose all their words. Rows without an id stay as they are, and rows with the
    same id take nothing from each other.
    """
    places = [f"column_{k}" for k in range(len(documents.columns))]
    at = {name: places[documents.columns.index(name)] for name in ("doc_id", "text", "n_chars")}
    others = tuple(place for place in places if place not in (at["doc_id"], at["text"]))
    left = remove_repeats(documents.toDF(*places), at["doc_id"], at["text"], carried=others)
    left = left.withColumn(at["text"], F.col("kept")).withColumn(
        at["n_chars"], F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col(at["n_chars"]))
    )
    return left.select(places).toDF(*documents.columns)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights.

    Every row is drawn on its own, with or without an id. Rows without words add nothing and go; rows without a
    source are a source of their own.
    """
    rows = _numbered(documents)
    id, text, source = (_place(documents, name) for name in ("doc_id", "text", "source"))
    taken = mix_sources(rows, id, text, source, carried=(ROW,)).where("taken > 0")
    copies = side(saved(taken.select(F.col("carried_0").alias("taken_row"), (F.col("taken") / F.col("size")).cast("int").alias("copies")), "mix-copies"))
    chosen = rows.join(copies, rows[ROW] == copies["taken_row"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return chosen.drop(ROW, "taken_row", "copies", "copy").toDF(*documents.columns)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into SentencePiece ids, a row for each document; null texts have none."""
    return encode_pieces(documents, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    documents = read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = saved(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
