"""Prepare a text corpus for training, stage by stage.

Every stage is a function of (spark, docs, sf_dir) that returns a DataFrame:
``docs`` is what the stage before kept, and ``sf_dir`` the folder with the stored
tables. All but the last return the columns of ``documents``. :func:`run` writes
each stage's result below the session's shared folder and reads it back, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanpulse.config import fresh_subdir
from loanpulse.llm import decontamination, language, near_duplicates, packing, personal_data
from loanpulse.sources.tables import read_table


#: Texts that Spark hands to a Python task at once.
TEXTS_AT_ONCE = 1000


def _hand_over_few_texts(spark: SparkSession) -> None:
    """Keep the memory of Python tasks small; it holds for the session, because results are written later."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be determined; label the others that have none."""
    _hand_over_few_texts(spark)
    return language.in_known_language(docs, language.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    _hand_over_few_texts(spark)
    return near_duplicates.without_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers by their kind."""
    return personal_data.without_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", in_known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences."""
    folder, docs = fresh_subdir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
