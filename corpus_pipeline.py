"""Prepare the stored documents for training: from raw rows to token ids, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. `run` writes it as Parquet and gives it
to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm import bpe, language, mixing, secret_scan, shingles, texts
from logsift.session import work_path


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_known(docs, language.train(language.labelled_sample(docs)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingles.one_of_each(docs, work_path(spark, "shingles"))


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact_documents(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source's documents to reach its target weight."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, keep=("doc_id", "source"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents and return the result of the last."""
    docs, folder = texts.documents(spark, root), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
