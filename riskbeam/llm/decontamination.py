"""Finding test items of a benchmark inside training documents, also when they were edited or paraphrased.

Rare word n-grams of each item are joined to the n-grams of all documents. Around every hit, the item is
aligned with the passage by Smith-Waterman over words: the score counts matching words less edits, as a share
of the item's words. A document leaks an item when that share reaches ``min_score``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.llm.corpus import read_documents, words

SEED_WORDS = 3
MIN_SCORE = 0.5
#: Seeds that one search of the corpus broadcasts, about 50 MB. A larger benchmark is searched in several parts.
BROADCAST_SEEDS = 500_000


def _gram(array: str, at: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(F.col(array), at + k) for k in range(n)])


def rare_seeds(items: DataFrame, seed_words: int = SEED_WORDS) -> DataFrame:
    """(item_id, item_pos, item_words, gram): of each item's n-grams the half with the least common words.

    Commonness of an n-gram is the number of items that hold its words, summed; ties with the median stay.
    Items with fewer words than a seed have none: such short texts occur everywhere by chance.
    """
    cut = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("_words")).where(
        F.size("_words") >= seed_words)
    spots = cut.select("item_id", F.size("_words").alias("item_words"), "_words",
                       F.explode(F.sequence(F.lit(0), F.size("_words") - seed_words)).alias("item_pos"))
    seeds = spots.select("item_id", "item_words", "item_pos", _gram("_words", F.col("item_pos"), seed_words).alias("gram"))
    common = cut.select("item_id", F.posexplode("_words").alias("at", "word"))
    common = common.join(common.select("item_id", "word").distinct().groupBy("word").agg(
        F.count(F.lit(1)).alias("in_items")), "word")
    offsets = F.explode(F.sequence(F.lit(0), F.lit(seed_words - 1)))
    weight = common.select("item_id", "in_items", "at", offsets.alias("k")).groupBy(
        "item_id", (F.col("at") - F.col("k")).alias("item_pos")).agg(F.sum("in_items").alias("commonness"))
    seeds = seeds.join(weight, ["item_id", "item_pos"])
    median = seeds.groupBy("item_id").agg(F.median("commonness").alias("median"))
    return seeds.join(median, "item_id").where("commonness <= median").select(
        "item_id", "item_pos", "item_words", "gram").distinct()


def alignment_share(item: list[str], passage: list[str]) -> float:
    """Best local alignment score (match 1, mismatch -1, gap -1) as a share of the item's words."""
    if not len(item) or not len(passage):
        return 0.0
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    text = np.array([codes.get(w, -1) for w in passage], np.int64)
    slope, row, best = np.arange(len(text) + 1), np.zeros(len(text) + 1, np.int64), 0
    for w in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == codes[w], 1, -1))
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item, all lengths at once
        best = max(best, int(row.max()))
    return best / len(item)


@F.pandas_udf(T.DoubleType())
def _alignment_shares(item: pd.Series, passage: pd.Series) -> pd.Series:
    return pd.Series([alignment_share(a, b) for a, b in zip(item, passage)], dtype="float64")


def benchmark_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE,
                    seed_words: int = SEED_WORDS) -> DataFrame:
    """(doc_id, item_id, score, word_pos): every item that a document holds, with the start of the best passage.

    Documents without text or id and items without words leak nothing. Repeated rows give one result.
    """
    items = items.select("item_id", "text")
    seeds = rare_seeds(items, seed_words).checkpoint()
    parts = max(1, math.ceil(seeds.count() / BROADCAST_SEEDS))
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", words(F.col("text")).alias("_words"))
    spots = texts.where(F.size("_words") >= seed_words).select(
        "doc_id", "_words", F.explode(F.sequence(F.lit(0), F.size("_words") - seed_words)).alias("pos")).select(
        "doc_id", "_words", "pos", _gram("_words", F.col("pos"), seed_words).alias("gram"))
    slack = F.greatest(F.lit(4), F.ceil(F.col("item_words") / 4)).cast("int")
    start = F.greatest(F.lit(0), F.col("pos") - F.col("item_pos") - slack)
    passages = None
    for part in range(parts):
        mine = seeds.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        found = spots.join(F.broadcast(mine), "gram").select(
            "doc_id", "item_id", F.floor((F.col("pos") - F.col("item_pos")) / slack).alias("_shift"),
            F.struct(start.alias("start"), F.slice("_words", start + 1, F.col("item_words") + 2 * slack).alias("words")
                     ).alias("passage"))
        passages = found if passages is None else passages.unionByName(found)
    passages = passages.groupBy("doc_id", "item_id", "_shift").agg(F.min("passage").alias("passage"))
    item_texts = items.groupBy("item_id").agg(F.min("text").alias("text")).select("item_id", words(F.col("text")).alias("item"))
    scored = passages.join(item_texts, "item_id").withColumn("score", _alignment_shares("item", "passage.words"))
    best = scored.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", (-F.col("passage.start")).alias("p"))).alias("best"))
    return best.select("doc_id", "item_id", "best.score", (-F.col("best.p")).cast("int").alias("word_pos"))


def drop_leaking(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those that hold an item, with the same columns. Rows without id stay."""
    leaking = benchmark_leaks(docs, items, min_score).select(F.col("doc_id").alias("_id")).distinct()
    packed = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_doc"))
    return packed.join(leaking, "_id", "left_anti").select("_doc.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the corpus, one row per document and item."""
    return benchmark_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
