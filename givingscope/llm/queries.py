"""Each operator applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from givingscope.llm.collocations import collocations
from givingscope.llm.language_model import score_texts
from givingscope.llm.mixing import mix_sources
from givingscope.llm.phrase_index import benchmark_matches, digest_items
from givingscope.llm.piece_encoding import encode_pieces
from givingscope.llm.quality_classifier import classify_quality
from givingscope.llm.quality_rules import judge_documents
from givingscope.llm.repeated_passages import digest_kept, remove_repeats
from givingscope.llm.shingle_join import near_duplicates
from givingscope.llm.tables import new_run_dir, read
from givingscope.llm.token_files import read_token_files, write_token_files
from givingscope.llm.url_templates import judge_urls
from givingscope.llm.vector_links import near_vectors


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules for their text and for their host."""
    return judge_documents(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    return mix_sources(read(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is, judged by the others."""
    return score_texts(read(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings that nearly agree with another of the same label."""
    return near_vectors(read(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nearly all runs of four words."""
    return near_duplicates(read(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted quality label of each document."""
    return classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, by their URLs."""
    return judge_urls(read(spark, folder, "pages"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    return digest_kept(remove_repeats(read(spark, folder, "documents")))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in token files written from all documents."""
    target = new_run_dir(spark, "token-files")
    write_token_files(read(spark, folder, "documents"), target, tokenizer_file("word_bpe_49k.json").decode())
    return read_token_files(spark, target)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_pieces(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold phrases of the benchmark."""
    return digest_items(benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark")))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read(spark, folder, "documents"))
