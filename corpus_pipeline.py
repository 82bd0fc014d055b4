"""A corpus for training a language model, cleaned and tokenized in stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents with the same columns. The last
returns their tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventlayers.llm import bpe, decontamination, language, near_duplicates, secrets
from eventlayers.session import run_dir
from eventlayers.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with texts sent to Python tasks in batches of 8 MB, since each
    executor runs several. The setting outlasts the call: what a stage returns is
    computed later."""
    @functools.wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
        return stage(spark, docs, data_dir)

    return bounded


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus knows."""
    return language.in_known_language(docs)


@in_small_batches
def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@in_small_batches
def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


@in_small_batches
def free_of_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return secrets.without_secrets(docs)


@in_small_batches
def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of each text, with their number, checked by decoding."""
    coded = bpe.tokenized(docs.select("doc_id", "text"), bpe.ranks_path())
    return coded.selectExpr("doc_id", "n_tokens", "token_ids",
                            "decoded = CAST(coalesce(text, '') AS BINARY) AS round_trip")


STAGES = [
    ("language ID", known_language),
    ("MinHash near-dedup", unique_documents),
    ("benchmark decontamination", free_of_benchmarks),
    ("secret scans", free_of_secrets),
    ("byte-level BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
