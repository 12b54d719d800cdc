"""Pipeline that filters, deduplicates and mixes raw documents into balanced training shards.

Each stage is a function of ``(spark, docs, sf_dir)``. It transforms ``docs``, the output of the
previous stage, and reads labelled examples and the benchmark from the directory ``sf_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from hourlake.llm import (
    decontamination,
    mixing,
    near_duplicates,
    plans,
    sharding,
    toxicity,
)
from hourlake.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model classifies as toxic."""
    return toxicity.drop_toxic(docs, plans.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return decontamination.drop_leaks(docs, plans.table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample, without replacement, that matches the target language mix."""
    return mixing.sample_mixture(
        docs, plans.train_language_classifier(spark, sf_dir), plans.LANGUAGE_WEIGHTS
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a shard and a position within that shard."""
    return sharding.assign_shards(docs, plans.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared directory."""
    docs = plans.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
