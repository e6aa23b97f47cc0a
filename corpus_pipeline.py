"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

    from corpus_pipeline import run
    run(spark, "/path/to/tables").write.partitionBy("shard").parquet("/path/to/shards")

Each stage takes the documents that the one before it kept and writes its own as Parquet below the folder in
``spark.checkpoint.dir``, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.llm.decontamination import drop_leaking
from stockwise.llm.frames import read_corpus
from stockwise.llm.mixing import mix_sources, tempered_weights
from stockwise.llm.near_duplicates import keep_one_of_each
from stockwise.llm.quality import quality_rules, train_quality_model
from stockwise.llm.sharding import shard_documents
from stockwise.session import materialise

SHARDS = 24


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops what the fixed rules or the quality model reject."""
    model = train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return quality_rules(docs, model).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return keep_one_of_each(docs)


def untested_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_leaking(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents so that small sources weigh more, in a new order."""
    return mix_sources(docs, tempered_weights(docs)).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the shard of each document."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", untested_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
