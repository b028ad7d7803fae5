"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are counted by dynamic itemset counting. The corpus is cut into shards that are scanned in turn, over and over.
Words are counted from the first scan on; a longer phrase as soon as both phrases that it has without its last and
without its first word have reached the least count. Every phrase is counted for one full cycle of shards, whichever
it starts with, and no phrase is counted that can't reach the least count.

While they are counted, phrases are 64-bit keys, as most of them turn out to be rare. A last scan spells out those that
reached the least count and counts them exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents
from riskbeam.session import output_dir
from riskbeam.sources.tables import write_table

LONGEST = 5
#: Each scan of a shard is a Spark job or two; more shards let longer phrases start sooner.
SHARDS = 2
#: Text that a worker handles at once; texts are cut between pieces, which no phrase crosses.
BLOCK_BYTES = 2_000_000
#: Size of the filters that tell workers which phrases have reached the least count, whatever their number. A phrase that
#: passes by chance costs time only: it is counted like the others and left out if it is rare.
FILTER_BITS = 26
#: Counts that a worker sums up before it hands them on.
HELD_PHRASES = 2_000_000
COUNTED = "lang string, phrase string, words int, n long"

BREAK = b"\n"
TO_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _word_hashes(words, lang: str) -> np.ndarray:
    own = np.uint64(xxhash.xxh3_64_intdigest(lang))
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words)) ^ own


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word at their end."""
    return (phrase * MIX) ^ word


def _bits(keys: np.ndarray) -> np.ndarray:
    return (keys * SPREAD) >> np.uint64(64 - FILTER_BITS)


def _passes(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = _bits(keys)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _filter_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(slot, bits, is_new): the filter's words of 64 bits that the phrases of (key, is_new) set."""
    for batch in batches:
        at = _bits(batch["key"].to_numpy(np.int64).view(np.uint64))
        bits = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
        yield pd.DataFrame({"slot": (at >> np.uint64(6)).astype(np.int64), "bits": bits, "is_new": batch["is_new"]})


def phrase_filters(reached: DataFrame) -> list[bytes]:
    """Bit filters over all and over the new phrases of (key, is_new), compressed: few phrases, few bytes."""
    marked = reached.select("key", "is_new").mapInPandas(_filter_bits, "slot long, bits long, is_new boolean")
    rows = marked.groupBy("slot", "is_new").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = []
    for chosen in (rows, rows[rows["is_new"]]):
        bits = np.zeros(1 << max(0, FILTER_BITS - 6), np.uint64)
        np.bitwise_or.at(bits, chosen["slot"].to_numpy(np.int64), chosen["bits"].to_numpy(np.int64).view(np.uint64))
        packed.append(zlib.compress(bits.tobytes(), 1))
    return packed


def _blocks(texts) -> Iterator[bytes]:
    """Normalised texts, joined and cut into blocks: words between blanks, pieces between line breaks."""
    joined, size = [], 0
    for text in texts:
        data = (text or "").encode().lower().translate(TO_BREAKS)
        while len(data) > BLOCK_BYTES and (cut := data.rfind(BREAK, 0, BLOCK_BYTES)) >= 0:
            yield data[:cut]
            data = data[cut + 1:]
        joined.append(data)
        size += len(data)
        if size > BLOCK_BYTES:
            yield BREAK.join(joined)
            joined, size = [], 0
    yield BREAK.join(joined)


def phrases(data: bytes, lang: str, reached: np.ndarray, new: np.ndarray, longest: int) -> Iterator[tuple]:
    """(size, words, at, keys, is_fresh) for the words of a block and then for phrases of each length.

    ``at`` is where in ``words`` they begin. Longer phrases are those whose parts without the last and without the first
    word have both reached the least count; a fresh one has a new part.
    """
    words = [w for w in data.replace(BREAK, b" \n ").split(b" ") if w]
    codes, distinct = pd.factorize(np.array(words, dtype=object))
    if not len(codes):
        return
    inside = np.array([w != BREAK for w in distinct])[codes]
    single = _word_hashes(distinct, lang)[codes]
    at, keys = np.flatnonzero(inside), single[inside]
    yield 1, words, at, keys, np.ones(len(at), bool)
    for size in range(2, longest + 1):
        common = _passes(keys, reached)
        at, keys = at[common], keys[common]
        follows = np.flatnonzero(at[1:] == at[:-1] + 1)
        if not len(follows):
            return
        fresh = _passes(keys, new)
        fresh = fresh[follows] | fresh[follows + 1]
        at = at[follows]
        keys = _longer(keys[follows], single[at + size - 1])
        yield size, words, at, keys, fresh


def _texts_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, group in batch.groupby("lang"):
            for block in _blocks(group["text"]):
                yield lang, block


def _opened(filters: Broadcast) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(bits), np.uint64) for bits in filters.value]


def scan_shard(shard: DataFrame, count_words: bool, filters: Broadcast, longest: int = LONGEST) -> DataFrame:
    """(key, words, found): how often the phrases to count occur in a shard of (lang, text), in several rows each."""
    def summed(held: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        for size in sorted({size for size, _, _ in held}):
            keys, at = np.unique(np.concatenate([k for s, k, _ in held if s == size]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for s, _, n in held if s == size])).astype(np.int64)
            yield pd.DataFrame({"key": keys.view(np.int64), "words": np.full(len(keys), size, np.int32), "found": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached, new = _opened(filters)
        held, rows = [], 0
        for lang, block in _texts_by_language(batches):
            for size, _, _, keys, fresh in phrases(block, lang, reached, new, longest):
                if size > 1 or count_words:
                    held.append((size, *np.unique(keys[fresh], return_counts=True)))
                    rows += len(held[-1][1])
            if rows > HELD_PHRASES:
                yield from summed(held)
                held, rows = [], 0
        yield from summed(held)

    return shard.mapInPandas(count, "key long, words int, found long")


def spelled_out(texts: DataFrame, filters: Broadcast, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n) over (lang, text) of all phrases that pass the filter; the empty one counts all words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached, new = _opened(filters)
        for lang, block in _texts_by_language(batches):
            rows = []
            for size, words, at, keys, _ in phrases(block, lang, reached, new, longest):
                if size == 1:
                    rows.append((lang, "", 0, len(at)))
                chosen = _passes(keys, reached)
                _, first, n = np.unique(keys[chosen], return_index=True, return_counts=True)
                rows += [(lang, b" ".join(words[a:a + size]).decode(), size, m)
                         for a, m in zip(at[chosen][first].tolist(), n.tolist())]
            yield pd.DataFrame(rows, columns=["lang", "phrase", "words", "n"])

    return texts.mapInPandas(count, COUNTED).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = LONGEST, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    The empty phrase counts all words of a language. A null language is 'und', a null text is empty. ``shards`` is 62 at most.
    """
    spark, folder = docs.sparkSession, output_dir(docs.sparkSession, "phrase_counts")
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"))
    dealt.write.partitionBy("shard").parquet(f"{folder}/shards")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    # seen has a bit for each shard that n covers; last is the latest scan that found the phrase.
    state = "key long, words int, n long, seen long, last int, reached int"
    totals, step = spark.createDataFrame([], state), 0
    while True:
        reached = totals.where("reached is not null").withColumn("is_new", F.col("reached") >= step - shards)
        ended = step >= shards and reached.where(F.col("is_new") & (F.col("words") < longest)).isEmpty()
        filters = spark.sparkContext.broadcast(phrase_filters(reached))
        if ended:
            counted = spelled_out(texts.drop("shard"), filters, longest).where((F.col("n") >= least) | (F.col("words") == 0))
            return spark.read.parquet(write_table(counted, f"{folder}/counts"))
        shard = step % shards
        found = scan_shard(texts.where(F.col("shard") == shard).drop("shard"), step < shards, filters, longest)
        both = totals.withColumn("found", F.lit(0)).unionByName(found, allowMissingColumns=True)
        now = both.groupBy("key", "words").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.max("seen"), F.lit(0)).alias("seen"),
            F.max("last").alias("last"), F.max("reached").alias("reached"), F.sum("found").alias("found"))
        is_found, bit = F.col("found") > 0, F.lit(1 << shard).cast("long")
        now = now.select(
            "key", "words", F.when(F.col("seen").bitwiseAND(bit) == 0, F.col("n") + F.col("found")).otherwise(F.col("n")).alias("n"),
            F.when(is_found, F.col("seen").bitwiseOR(bit)).otherwise(F.col("seen")).alias("seen"),
            F.when(is_found, F.lit(step)).otherwise(F.col("last")).alias("last"), "reached")
        now = now.withColumn("reached", F.coalesce("reached", F.when(F.col("n") >= least, F.lit(step))))
        pending = (F.col("seen") != (1 << shards) - 1) & (F.col("last") > step - shards + 1)
        totals = spark.read.parquet(write_table(now.where(F.col("reached").isNotNull() | pending), f"{folder}/totals/{step}"))
        filters.destroy()
        step += 1


def collocations(docs: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000, absorbed: int = 100,
                 shards: int = SHARDS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of each language.

    A phrase that occurs ``a`` times is cut where its parts, occurring ``l`` and ``r`` times among ``n`` words, make
    1000 x a x n / (l x r) least; that is its score. A phrase inside a longer one that occurs at least ``absorbed``
    percent as often is left out. Ties go by count, then by the phrase.
    """
    counts = phrase_counts(docs, least, longest, shards)
    phrases = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), "
                   "i -> array_join(slice(w, i, k), ' '))))")
    longer = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * n")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "w", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.expr("array_join(slice(w, 1, cut), ' ')").alias("left"),
                       F.expr("array_join(slice(w, cut + 1, words - cut), ' ')").alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    score = F.expr("(1000 * cast(a as decimal(19, 0)) * n) div (cast(l as decimal(19, 0)) * r)").cast("long")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(read_documents(spark, tables_dir))
