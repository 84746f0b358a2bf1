"""A training corpus from raw documents: five stages, each a table written before the next one reads it.

Every stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns of
``docs``; the last one places each remaining document in a shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopforge.llm import contamination, language, mixing, sharding, simhash
from shopforge.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents whose language is clear; languages are learned from their own labels."""
    return language.keep_identified(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked by 4 or fewer differing bits."""
    return simhash.keep_one(docs, shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents without passages of the benchmark."""
    return contamination.keep_clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents for half of the tokens, with flatter shares of sources, languages and topics."""
    return mixing.sample(docs, keep=0.5, flatten=0.7)


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's shard and its slot there, in 40 shards of equal row counts."""
    return sharding.assign(docs, shards=40)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
