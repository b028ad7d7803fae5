"""Shuffling a corpus that fits no single machine into shards of equal row counts.

Two passes: the first scatters records uniformly into buckets small enough for a task's memory, by a seeded
hash. The second shuffles each bucket in memory (Fisher-Yates) and numbers its records from where the previous
bucket ends, which cuts the corpus into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm.corpus import read_documents, text_bytes
from riskbeam.session import checkpoint_dir, output_dir

SHARDS = 8
BUCKET_BYTES = 16_000_000


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES,
                        seed: int = 3, copy: str | None = None) -> DataFrame:
    """(document, shard, slot) of every row; document is the whole row and slot its gapless place in the shard.

    The order depends on the seed, the ids and the texts alone. Rows that repeat both share a bucket, unless the column
    named by ``copy`` numbers them: then each goes its own way.
    """
    checkpoint_dir(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), "doc_id", "text", *([copy] if copy else []))
    total = docs.agg(F.sum(text_bytes(F.col("text")) + 1)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(draw, F.lit(buckets)).cast("int")
    counts = docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(  # one short row per bucket
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total")).checkpoint()
    scattered = docs.select(bucket.alias("bucket"), F.struct(draw.alias("draw"), F.struct("*").alias("document")).alias(
        "record")).repartitionById(buckets, F.col("bucket"))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.sort_array(F.collect_list("record")), seed).alias("records"))
    placed = shuffled.join(F.broadcast(starts), "bucket").select(
        "start", "total", F.posexplode("records").alias("at", "record"))
    place = F.col("start") + F.col("at")
    shard = F.floor(place * shards / F.col("total"))
    return placed.select("record.document", place.alias("place"), "total", shard.cast("int").alias("shard")).select(
        "document", "shard", (F.col("place") - F.ceil(F.col("shard") * F.col("total") / shards)).alias("slot"))


def numbered_copies(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that counts the rows of the same id and text, from 1."""
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return docs.withColumn(name, F.row_number().over(same))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES,
                 seed: int = 3) -> None:
    """Writes ``docs`` as Parquet with one folder per shard (``shard=0`` ...) and the column ``slot``."""
    placed = shuffle_into_shards(docs, shards, bucket_bytes, seed)
    placed.write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as eight shuffled shards and lists where each document went, with its size and checksum."""
    path = output_dir(spark, "shards")
    write_shards(read_documents(spark, tables_dir).select("doc_id", "text"), path)
    text = F.col("document.text")
    return spark.read.parquet(path).select(
        "document.doc_id", (text_bytes(text) + 1).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
