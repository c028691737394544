"""From raw documents to token files, in five stages.

Each stage is a function of the session, the documents its predecessor left and
the folder with the tables. ``run`` writes every stage's result to the
shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontaminate, jobs, language, mixing, simhash
from shopstream.llm.storage import stored, without_ids


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without a known language; those in several known ones stay, however even their shares."""
    unclear = language.predict(docs, language.train(docs)).where(F.col("lang_pred") == language.UNKNOWN)
    return without_ids(docs, unclear)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.without_benchmark_items(docs, jobs.table(spark, tables, "benchmark"))


def at_target_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as the target of its source asks for."""
    return mixing.mixed(docs, weights=(5, 2, 1), share=1.5, most=2)


def token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token files and report what they hold."""
    return jobs.tokenised(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("mix", at_target_weights),
    ("tokens", token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
