"""Removing long passages that already occurred earlier in the corpus, exactly to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with a smaller
id, or further up in the same one. Different texts that share an id are documents of their own, in the order of a
checksum. Comparing all strings at once would move the corpus many times over, so:

1. Of texts that are equal, only the first is searched; the others go whole.
2. Every string has an anchor, the position inside it where a hash of the next ``GRAM`` bytes is least. Equal
   strings have equal anchors at equal places. Neighbouring strings share theirs, so there is about one anchor
   for each 35 bytes, with a context that spans all its strings.
3. Anchors are grouped by their hash. Where contexts are equal, all but the first are repeats as a whole. That
   settles the inside of repeated passages without moving text.
4. Only anchors whose hash has several contexts, at the edges of passages, bring their texts together, and
   their strings are compared one by one. Strings of a hash with very many contexts are spread by their own
   hashes, so no task holds all occurrences of a frequent passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents
from riskbeam.session import checkpoint_dir, output_dir

LENGTH = 100
GRAM = 32
#: Bytes of a text that are anchored at a time, which bounds memory for very long texts.
CHUNK_BYTES = 4_000_000
RUNS = "array<struct<start: int, stop: int>>"
#: What tells documents apart: ``copy`` is 0 but for different texts with one id.
DOCUMENT = ["id", "copy"]
#: Anchors whose strings are compared in one call, on average.
GROUP_ANCHORS = 20_000
#: Contexts of one gram beyond which its strings are compared by their hashes, spread over all tasks.
FREQUENT_CONTEXTS = 1_000
#: Positions up to which a table of them is broadcast to the texts, about 30 MB; beyond it both sides are shuffled.
BROADCAST_POSITIONS = 300_000
ANCHOR = "id long, copy long, anchor int, before int, after int, gram long, context long"


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A well-mixed hash of the GRAM bytes from each position on; GRAM is a power of two."""
    h, width, factor = text.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor % 2**64
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first string, last string, gram hash): each anchor with the range of string starts that it serves."""
    found = []
    for start in range(0, max(0, len(text) - LENGTH + 1), CHUNK_BYTES):
        piece = np.frombuffer(text[start:start + CHUNK_BYTES + LENGTH - 1], np.uint8)
        grams = gram_hashes(piece)
        offsets = LENGTH - GRAM + 1
        least = np.lib.stride_tricks.sliding_window_view(grams, offsets)
        of_string = np.concatenate([np.arange(a, min(a + 65_536, len(least))) + least[a:a + 65_536].argmin(axis=1)
                                    for a in range(0, len(least), 65_536)])
        first = np.flatnonzero(np.diff(of_string, prepend=-1))
        last = np.append(first[1:], len(of_string)) - 1
        at = of_string[first]
        found.append((at + start, first + start, last + start, grams[at].view(np.int64)))
    if not found:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*found))


def _anchor_rows(batches):
    for batch in batches:
        rows, held = [], 0
        for doc_id, copy, text in zip(batch["id"], batch["copy"], batch["text"]):
            at, first, last, grams = anchors(text)
            contexts = [xxhash.xxh3_64_intdigest(text[a:b]) - 2**63 for a, b in zip(first.tolist(), (last + LENGTH).tolist())]
            rows.append((np.full(len(at), doc_id), np.full(len(at), copy), at, at - first, last + LENGTH - at, grams,
                         np.array(contexts, np.int64)))
            held += len(at)
            if held > 500_000:
                yield _anchor_frame(rows)
                rows, held = [], 0
        if rows:
            yield _anchor_frame(rows)


def _anchor_frame(rows: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip([*DOCUMENT, "anchor", "before", "after", "gram", "context"], map(np.concatenate, zip(*rows)))))


def _repeats_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """(id, copy, start, stop) of strings that occur at an earlier anchor with the same gram. Contexts there differ.

    A row that comes twice in the corpus brings its anchors twice; they are one place, not a repeat.
    """
    group = group.drop_duplicates([*DOCUMENT, "anchor", "before", "after"]).sort_values([*DOCUMENT, "anchor"])
    seen, found = set(), []
    group = group[[*DOCUMENT, "anchor", "before", "after", "text"]]
    for doc_id, copy, anchor, before, after, context in group.itertuples(index=False):
        run = None
        for k in range(before + after - LENGTH + 1):
            string = hash((before - k, context[k:k + LENGTH]))
            if string not in seen:
                seen.add(string)
                run = None
            elif run is None:
                run = [doc_id, copy, anchor - before + k, anchor - before + k + LENGTH]
                found.append(run)
            else:
                run[3] += 1
    return pd.DataFrame(found, columns=[*DOCUMENT, "start", "stop"])


def _small(rows: DataFrame, positions: Column) -> DataFrame:
    """``rows``, written to the checkpoint folder and marked for broadcast if they hold few positions in all."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if (rows.agg(F.sum(positions)).first()[0] or 0) <= BROADCAST_POSITIONS else rows


def _merged(ranges: Column) -> Column:
    """Sorted ranges with those that touch or overlap made one."""
    def add(runs: Column, r: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], r["stop"]).alias("stop"))
        return F.when(F.size(runs) == 0, F.array(r)).when(
            r["start"] <= last["stop"],
            F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(r)))

    return F.aggregate(F.sort_array(ranges), F.array().cast(RUNS), add)


def _edge_strings(batches):
    """(gram, string, id, copy, start): the hash of every string around an anchor, with its place relative to the anchor."""
    for batch in batches:
        rows, batch = [], batch[["gram", *DOCUMENT, "anchor", "before", "text"]]
        for gram, doc_id, copy, anchor, before, context in batch.itertuples(index=False):
            rows += [(gram, xxhash.xxh3_64_intdigest(context[k:k + LENGTH], seed=before - k) - 2**63, doc_id, copy,
                      anchor - before + k) for k in range(len(context) - LENGTH + 1)]
        yield pd.DataFrame(rows, columns=["gram", "string", *DOCUMENT, "start"])


def _repeats_of_frequent(edges: DataFrame) -> DataFrame:
    """What ``_repeats_in_group`` finds, without bringing the anchors of a gram together."""
    strings = edges.mapInPandas(_edge_strings, "gram long, string long, id long, copy long, start int")
    first = strings.groupBy("gram", "string").agg(F.min(F.struct(*DOCUMENT, "start")).alias("first"))
    return strings.join(first, ["gram", "string"]).where(F.struct(*DOCUMENT, "start") > F.col("first")).select(
        *DOCUMENT, "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(id, copy, start, stop), overlapping, of all repeats in ``texts`` (id, copy, text as binary), whose texts differ."""
    spark, folder = texts.sparkSession, output_dir(texts.sparkSession, "repeated_passages")
    texts.where(F.octet_length("text") >= LENGTH).mapInPandas(_anchor_rows, ANCHOR).write.parquet(f"{folder}/anchors")
    rows = spark.read.parquet(f"{folder}/anchors")
    # Counting and joining, unlike a window, lets a gram that much of the corpus shares be spread over tasks.
    repeated = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    rows.join(repeated.hint("merge"), "gram", "left_semi").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    same = ["gram", "context", "before", "after"]
    first = shared.groupBy(*same).agg(F.min(F.struct(*DOCUMENT, "anchor")).alias("first"))
    whole = shared.join(first, same).where(F.struct(*DOCUMENT, "anchor") > F.col("first")).select(
        *DOCUMENT, (F.col("anchor") - F.col("before")).alias("start"), (F.col("anchor") + F.col("after")).alias("stop"))
    contexts = first.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    edges = first.join(contexts, "gram").select("gram", "before", "after", "contexts", "first.*")
    at = F.col("anchor") - F.col("before") + 1
    texts.join(edges, DOCUMENT).select("gram", *DOCUMENT, "anchor", "before", "after", "contexts", F.substring(
        F.col("text"), at, F.col("before") + F.col("after")).alias("text")).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    groups = edges.count() // GROUP_ANCHORS + 1
    partly = edges.where(F.col("contexts") <= FREQUENT_CONTEXTS).groupBy(F.pmod("gram", F.lit(groups))).applyInPandas(
        _repeats_in_group, "id long, copy long, start int, stop int")
    frequent = _repeats_of_frequent(edges.where(F.col("contexts") > FREQUENT_CONTEXTS))
    return whole.unionByName(partly).unionByName(frequent)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) of every row: the removed (start, stop) byte runs and the bytes that stay.

    Null texts count as empty. Rows without id come last in the order of documents and lose nothing. Equal rows
    count as one document and get the same result.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    keys = texts.where("id is not null").select("id", F.octet_length("text").alias("stop"), F.unhex(
        F.sha2("text", 256)).alias("same")).checkpoint()
    clashing = keys.groupBy("id").agg(F.min("same").alias("a"), F.max("same").alias("b")).where("a < b").select(
        "id", F.lit(True).alias("clashes"))
    clashing = _small(clashing, F.lit(1))

    def told_apart(rows: DataFrame, checksum: Column) -> DataFrame:
        return rows.join(clashing, "id", "left").withColumn(
            "copy", F.when(F.col("clashes"), F.xxhash64(checksum)).otherwise(F.lit(0))).drop("clashes")

    texts, keys = told_apart(texts, F.unhex(F.sha2("text", 256))), told_apart(keys.where(F.col("stop") >= LENGTH), F.col("same"))
    first = keys.groupBy("same").agg(F.min(F.struct(*DOCUMENT)).alias("first"))
    copies = keys.join(first, "same").where(F.struct(*DOCUMENT) > F.col("first")).select(
        *DOCUMENT, F.lit(0).alias("start"), "stop")
    copies = _small(copies.distinct(), F.lit(1))
    ranges = repeated_ranges(texts.where("id is not null").join(copies, DOCUMENT, "left_anti")).unionByName(copies)
    runs = ranges.groupBy(*DOCUMENT).agg(_merged(F.collect_set(F.struct("start", "stop"))).alias("runs"))
    marked = texts.join(_small(runs, F.size("runs")), DOCUMENT, "left")

    @F.pandas_udf("binary")
    def without(texts: pd.Series, runs: pd.Series) -> pd.Series:
        kept = []
        for text, removed in zip(texts, runs):
            edges = [0, *(e for run in removed for e in (run["start"], run["stop"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(kept, dtype=object)

    removed = F.coalesce("runs", F.array().cast(RUNS))
    return marked.select(F.col("id").alias("doc_id"), F.octet_length("text").cast("long").alias("n_bytes"),
                         removed.alias("removed"), without("text", removed).alias("kept"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of every document repeats 100 bytes or more of earlier text, and the checksum of the rest."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
