"""From a raw corpus to shuffled training shards, in five stages that each write their result as Parquet.

Toxic documents go first, then all but one of each group of near-duplicates, then documents that hold items of
the benchmark. What is left is mixed from its sources to even weights and dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskbeam.llm import decontamination, mixing, sharding, simhash, toxicity
from riskbeam.llm.corpus import read_documents
from riskbeam.session import output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    chain = toxicity.fit_toxicity_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, chain)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document stays; those of small sources come up to twice."""
    return mixing.mix_sources(docs).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' columns with the shard and the place in it. Repeated uses of a document are dealt apart."""
    numbered = sharding.numbered_copies(docs, "_copy_number")
    return sharding.shuffle_into_shards(numbered, copy="_copy_number").select("document.*", "shard", "slot").drop("_copy_number")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table of documents; returns the shards as read back from storage."""
    docs, folder = read_documents(spark, sf_dir), output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
