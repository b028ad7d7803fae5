"""Near-duplicate documents by SimHash fingerprints and a distributed vantage-point tree.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of its word shingles. Two
documents are linked when their fingerprints differ in few bits; linked documents form groups.

All distinct fingerprints are searched exactly. Two of them that differ in at most k bits agree fully on one of
k + 1 blocks of bits. So there is a vantage-point tree for each block: it parts fingerprints by the block's Hamming
distance to vantage points, and by the triangle inequality a pair that agrees on the block is never parted. Each
fingerprint thus goes to k + 1 leaves, whatever their number, and a leaf compares what it holds. The depth follows
from the number of fingerprints, so that leaves stay small.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.components import connected_components
from riskbeam.llm.corpus import read_documents
from riskbeam.session import checkpoint_dir

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
LEAF_ROWS = 2_000
#: How many times fewer fingerprints share a leaf with one when a vantage point's distances part a 16-bit block.
CHILDREN = 7


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for null and for texts without words.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer words than a shingle is one
    shingle. Repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = [words] if len(words) < shingle_words else zip(*(words[k:] for k in range(shingle_words)))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(g, HASH_SEED) for g in map(b" ".join, grams)]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[start:start + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprints(F.col("text").cast("binary")).alias("fingerprint"))


def _leaves(block: int, blocks: int, vantages: list[int]) -> Column:
    """The leaf of a block's tree: the block's distances to all vantage points, written as one number."""
    low, high = 64 * block // blocks, 64 * (block + 1) // blocks
    mask = (1 << high) - (1 << low)
    leaf = F.lit(block).cast("long")
    for vantage in vantages:
        differing = F.col("fingerprint").bitwiseXOR(F.lit(vantage)).bitwiseAND(F.lit(mask - (mask >> 63 << 64)))
        leaf = leaf * 65 + F.bit_count(differing)
    return F.struct(F.lit(block).alias("block"), leaf.alias("leaf"))


def _leaf_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a leaf that reach each other, one per fingerprint but the first."""
    has_partner = np.zeros(len(fingerprints), bool)
    rows = max(1, 2_000_000 // max(1, len(fingerprints)))
    for start in range(0, len(fingerprints), rows):
        near = np.bitwise_count(fingerprints[start:start + rows, None] ^ fingerprints[None, :]) <= max_bits
        has_partner[start:start + rows] = near.sum(axis=1) > 1
    rest, links = fingerprints[has_partner], []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            origin = reached.pop()
            near = np.bitwise_count(rest ^ origin) <= max_bits
            links += [(int(origin), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def fingerprint_groups(distinct: DataFrame, max_bits: int = MAX_BITS, leaf_rows: int = LEAF_ROWS,
                       seed: int = 11) -> DataFrame:
    """(node, root) for every fingerprint that has another one within ``max_bits``."""
    n = distinct.count()
    depth = min(9, max(0, math.ceil(math.log(max(n, 1) / leaf_rows, CHILDREN))))
    draw = random.Random(seed)
    vantages = [draw.getrandbits(64) - 2**63 for _ in range(depth)]
    leaves = distinct.select("fingerprint", F.explode(F.array(
        *[_leaves(b, max_bits + 1, vantages) for b in range(max_bits + 1)])).alias("leaf"))

    def link(leaf: pd.DataFrame) -> pd.DataFrame:
        found = np.array(_leaf_links(leaf["fingerprint"].to_numpy().view(np.uint64), max_bits), np.uint64).reshape(-1, 2)
        return pd.DataFrame(found.view(np.int64), columns=["x", "y"])

    return connected_components(leaves.groupBy("leaf").applyInPandas(link, "x long, y long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; component_id is the smallest doc_id of its group.

    Documents without words share fingerprint 0 and are linked like any others. Repeated rows stay. Rows
    without id belong to a group too but never name it; a group of only such rows has a null component_id.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    groups = fingerprint_groups(distinct.select("fingerprint"), max_bits).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(named.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Of rows that repeat an id one stays. Rows without id can't be told apart and all stay.
    """
    groups = near_duplicates(docs.where("doc_id is not null"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.select(F.col("doc_id").alias("_id"), F.struct("*").alias("_doc")).join(first, "_id")
    kept = kept.dropDuplicates(["_id"]).select("_doc.*")
    return kept.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, for three-word shingles and up to three bits."""
    groups = near_duplicates(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
