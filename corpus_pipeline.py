"""From raw documents to the shards of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes what a stage returns as Parquet, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlab.llm import decontaminate, language, mixing, queries, sharding, similar
from eventlab.llm.tables import written
from eventlab.session import work_folder


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be found."""
    model = queries.learned_languages(spark, data_dir)
    return language.with_known_language(docs, *model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return similar.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_test_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the domains meet their target shares."""
    return mixing.mix(docs, queries.labelled_domains(spark, data_dir), queries.DOMAIN_TARGETS)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard."""
    return sharding.shard_records(docs, queries.SHARDS, f"{work_folder(spark, 'slot-map')}/store")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("domain mix", mix_domains),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
