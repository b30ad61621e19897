"""Runnable corpus jobs: each takes a session and the folder holding the stored tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text), each as
``<root>/<table>.parquet``. Every job reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanpulse.config import fresh_subdir
from loanpulse.llm import decontamination, language, licences, near_duplicates, packing, personal_data, quality_classifier, quality_rules, token_files
from loanpulse.sources.tables import read_table

#: Quarter of the documents, by checksum of their id, that language training leaves out.
HELD_OUT_PART, PARTS = 2, 4


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    documents = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(PARTS)) == HELD_OUT_PART
    model = language.train(documents.where(~held_out & F.col("lang").isNotNull()))
    return language.with_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set, its group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of 1,024-token sequences that hold the corpus's mixture of sources."""
    return packing.pack(read_table(spark, root, "documents"), packing.default_tokenizer())


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document and the quality rules' verdict on it."""
    judged = quality_rules.with_rules(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good, from its text and its source's record."""
    return quality_classifier.classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return decontamination.contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal identifiers in every document: counts by kind, and where they are."""
    found = personal_data.personal_data(read_table(spark, root, "documents"))
    counts = [personal_data.count_of(F.col("base"), k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"), personal_data.listed(F.col("spans")).alias("spans"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, and their checksum, read back from token files."""
    files = token_files.write_token_files(read_table(spark, root, "documents"), fresh_subdir(spark, "token-files"), packing.default_tokenizer())
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
