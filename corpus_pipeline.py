"""From raw documents to a training mix, in five stages.

Each stage takes the documents that its predecessor kept and returns those to
go on with.  The last one adds how many words the mix takes of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import decontaminate, language, mixing, near_duplicates, secret_scan
from shelfcast.session import shared_path
from shelfcast.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in no language that the corpus labels."""
    return language.drop_unknown_languages(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secret_scan.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents until every source meets its share of words."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_per_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``.  Each stage's result
    is written to the cluster's shared folder, so a lost executor never costs
    more than the stage at work."""
    docs, folder = read_table(spark, sf_dir, "documents"), shared_path(spark, "corpus", unique=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
