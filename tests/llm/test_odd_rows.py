"""Every operator on rows with nulls, empty and long texts, repeats and clashing columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from givingscope.llm.language_model import score_texts
from givingscope.llm.mixing import mix_sources
from givingscope.llm.piece_encoding import decode_pieces, encode_pieces
from givingscope.llm.quality_classifier import classify_quality
from givingscope.llm.quality_rules import judge_documents
from givingscope.llm.queries import tokenizer_file
from givingscope.llm.repeated_passages import digest_kept, remove_repeats
from givingscope.llm.shingle_join import near_duplicates
from givingscope.llm.token_files import read_token_files, write_token_files
from givingscope.llm.url_templates import judge_urls
from givingscope.llm.vector_links import near_vectors
from givingscope.session import new_run_dir

LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ROWS = [
    (1, "Some words here, and more of them.", "en", "a", 34, "x", 1, True),
    (1, "Some words here, and more of them.", "en", "a", 34, "x", 1, True),
    (2, None, None, None, None, None, None, None),
    (3, "", "en", "a", 0, "", 0, False),
    (4, " \t\n\r\x0b\f ", "en", "b", 7, "y", 2, None),
    (5, LONG, "en", "b", len(LONG), "y", 2, None),
    (6, "x" * 50_000, "en", None, 50_000, "y", 2, None),
    (7, "Ünï cødé 日本語 😀 end", "de", "c", 20, "z", 3, True),
]
# The last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, kept boolean"


def token_rows(documents):
    folder = new_run_dir(documents.sparkSession, "tokens")
    write_token_files(documents, folder, tokenizer_file("word_bpe_49k.json").decode())
    return read_token_files(documents.sparkSession, folder)


def labelled(documents):
    return classify_quality(documents, documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")))


OPERATORS = {
    "rules": judge_documents,
    "mix": mix_sources,
    "scores": score_texts,
    "near duplicates": near_duplicates,
    "quality": labelled,
    "passages": lambda d: digest_kept(remove_repeats(d)),
    "token files": token_rows,
    "pieces": lambda d: encode_pieces(d, tokenizer_file("piece_bpe_32k.model")),
    "urls": lambda d: judge_urls(d, id="doc_id", url="text", html="text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_a_row_for_each_input_row(spark, name):
    found = OPERATORS[name](spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert sorted(row["doc_id"] for row in found) == [row[0] for row in ROWS]
    first = [row for row in found if row["doc_id"] == 1]
    assert name in ("mix", "token files") or first[0] == first[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, None, 1), (6, [0.0, 0.0], 1)]
    rows += [(7, [1.0, None], 1), (8, [float("nan"), 1.0], 1), (9, [1.0, 0.0], None), (10, [1.0, 0.0, 0.0], 1), (11, [], 1), (12, [2.0, 0.0], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = {row.vec_id: (row.n_links, row.component_id) for row in near_vectors(spark.createDataFrame(rows, schema)).collect()}
    assert found == {i: (3, 1) if i in (1, 2, 3, 12) else (0, i) for i in range(1, 13)}
    assert near_vectors(spark.createDataFrame([], schema)).collect() == []


def test_stages_keep_the_columns(spark, data_root):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, documents, os.path.join(data_root, "sf0.001"))
        assert after.dtypes == documents.dtypes
        after.collect()


def test_pieces_decode_to_the_texts(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(spark.createDataFrame(ROWS, SCHEMA), model)
    assert all(row.restored for row in encoded.collect())
    assert {row.doc_id: row.text for row in decode_pieces(encoded, model).collect()} == {row[0]: row[1] or "" for row in ROWS}


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def survivors(rows):
    return sorted((row.doc_id is None, row.doc_id or 0, row.text or "") for row in rows.collect())


@pytest.fixture(scope="module")
def unsure(spark):
    """Rows with repeated and missing ids. Texts are made up for the test."""
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, words("a", 60), "s")] * 3 + [(1, words("b", 60), "s"), (None, words("c", 60), "s"), (None, words("d", 60), "t"), (None, None, "t")]
    rows += [(5, words("c", 60), "t"), (6, "", "s"), (6, "", "s")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(2)


def test_one_row_of_each_group_stays(spark, unsure):
    left = survivors(stage("near duplicates")(spark, unsure, ""))
    texts = [text for _, _, text in left]
    # One of the three equal rows, one of the two texts with c, and the three rows without words.
    assert len(left) == 7 and len(set(texts)) == 5 and texts.count("") == 3


def test_mix_repeats_rows_as_often_as_it_says(spark, unsure):
    wanted = sorted(text for row in mix_sources(unsure, carried=("text",)).collect() if row.taken for text in [row.carried_0] * (row.taken // row.size))
    mixed = stage("source mix")(spark, unsure, "")
    assert sorted(row.text for row in mixed.collect()) == wanted and mixed.columns == unsure.columns
    assert any(row.doc_id is None for row in mixed.collect())


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    good, bad = "clear words and more of them", "$$$ buy buy now $$$"
    labels = [(i, i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"file://{tmp_path}/labels.parquet")
    rows = [(i, f"{good if i % 2 else bad} {i}") for i in range(200)] + [(7, bad), (None, good), (None, bad)]
    left = survivors(stage("quality classifier")(spark, spark.createDataFrame(rows, "doc_id long, text string"), f"file://{tmp_path}"))
    assert left == sorted((id is None, id or 0, text) for id, text in rows if good in text)
