"""Packing tokenised documents into training sequences of one length, with as little room left over as possible.

Documents longer than a sequence are cut. Pieces and the gaps of open sequences are then matched by best fit in rounds
that run over all of them at once: both are sorted by size into ranges, every piece takes the smallest gap that holds
it and that no larger piece took, the gaps shrink, and what found no place tries again.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents
from riskbeam.session import output_dir
from riskbeam.sources.tables import write_table

SEQUENCE = 2048
END_OF_TEXT = 0
KNOWN_WORDS = 1_000_000
LETTERS_AND_MARKS = re.compile(r"([a-z]+)([^a-z0-9'\s]*)")
PIECES = "doc_id {id}, piece int, start long, length long, ids binary"
SWEPT = "item long, length long, sequence long, range int, place long"


def text_encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function that gives a text's token ids as little-endian 32-bit numbers.

    The vocabulary (a tokenizer as JSON) must ignore letter case and white space, as those with word ends do. Each word is
    then encoded once and remembered; letters skip the steps that only change other characters.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if ids("A word\n") != ids("a") + ids("word"):
        raise ValueError("this vocabulary depends on letter case or white space")
    known: dict[str, bytes] = {}
    parts: dict[str, bytes] = {"": b""}

    def written(found: list[int]) -> bytes:
        return struct.pack(f"<{len(found)}I", *found)

    def encode_word(word: str) -> bytes:
        plain = LETTERS_AND_MARKS.fullmatch(word.lower()) if word.isascii() else None
        if not plain:
            return written(ids(word))
        letters, marks = plain.groups()
        if letters not in parts:
            parts[letters] = written([t.id for t in tokenizer.model.tokenize(letters)])
        if marks not in parts:
            parts[marks] = written(ids(marks))
        return parts[letters] + parts[marks]

    def encode(text: str) -> bytes:
        if len(known) > KNOWN_WORDS:
            known.clear()
            parts.clear()
            parts[""] = b""
        words = text.replace("\n", " ").split(" ")
        for word in words:
            if word not in known:
                known[word] = encode_word(word)
        return b"".join([known[word] for word in words])

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end: int = END_OF_TEXT) -> DataFrame:
    """(doc_id, piece, start, length, ids): every document's tokens and an end token, cut into pieces of ``length``.

    ``start`` counts the document's tokens before the piece. A null text counts as empty and has the end token alone.
    """
    shared, step = docs.sparkSession.sparkContext.broadcast(vocabulary), 4 * length

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, last = text_encoder(shared.value), end.to_bytes(4, "little")
        for batch in batches:
            for first in range(0, len(batch), 500):
                part, rows = batch.iloc[first:first + 500], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = encode(text or "") + last
                    rows += [(doc_id, k, k * length, len(ids[at:at + step]) // 4, ids[at:at + step])
                             for k, at in enumerate(range(0, len(ids), step))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches one range of gaps and pieces, sorted from the largest down.

    The last gap that is still free is the smallest one that holds the piece. Pieces and gaps without a partner in the
    range keep their place among those left, so that ranges can be matched with each other.
    """
    columns, here = ["item", "length", "sequence", "range", "place"], TaskContext.get().partitionId()
    free, waiting = [], 0
    for batch in batches:
        rows = []
        for size, is_piece, number in zip(batch["size"], batch["is_piece"], batch["number"]):
            if not is_piece:
                free.append(number)
            elif free:
                rows.append((number, size, free.pop(), None, None))
            else:
                rows.append((number, size, None, here, waiting))
                waiting += 1
        yield pd.DataFrame(rows, columns=columns).astype("Int64")
    for first in range(0, len(free), 100_000):
        rows = [(None, None, s, here, first + k) for k, s in enumerate(free[first:first + 100_000])]
        yield pd.DataFrame(rows, columns=columns).astype("Int64")


def _match_ranges(swept: DataFrame) -> DataFrame:
    """(item, length, sequence) of the pieces left by the ranges; sequence is null where no gap is large enough.

    Going down in size, a gap opens a bracket and a piece closes the last open one. Partners have the same depth, and a
    range has at most two entries of a depth. Depths need one count per range, as many as there are tasks.
    """
    left = swept.where("range is not null").withColumn("is_gap", F.col("item").isNull())
    ranges = left.groupBy("range").agg(F.count("item").alias("pieces"), F.count_if("is_gap").alias("gaps"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("open", F.coalesce(F.sum(F.col("gaps") - F.col("pieces")).over(before), F.lit(0)))
    depth = F.when(F.col("is_gap"), F.col("open") - F.col("pieces") + F.col("place") + 1).otherwise(F.col("open") - F.col("place"))
    nearest = F.lag("sequence").over(Window.partitionBy("depth").orderBy("range", "is_gap"))
    return left.join(ranges, "range").withColumn("depth", depth).withColumn("nearest", nearest).where("not is_gap").select(
        "item", "length", F.col("nearest").alias("sequence"))


def best_fit(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """(item, sequence_id, offset) for pieces of (item, length), each of at most ``length``.

    ``item`` must be unique. Gaps much larger than the largest piece left take several pieces in a round, so the number
    of rounds doesn't grow with the number of pieces. Each round is written, and a lost executor repeats only its part.
    """
    spark = pieces.sparkSession
    folder, rounds = output_dir(spark, "packing"), 0

    def kept(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, f"{folder}/{name}/round={rounds}"))

    left = pieces.where(F.col("length") < length).select("item", "length")
    gaps, opened, placed = None, 0, 0
    while True:
        now = left.agg(F.count("item").alias("n"), F.sum("length").alias("tokens"), F.min("length").alias("least"),
                       F.max("length").alias("most")).first()
        if not now["n"]:
            break
        if not placed:
            more = -(-now["tokens"] // length)
            new = spark.range(opened, opened + more).select(F.col("id").alias("sequence"), F.lit(length).cast("long").alias("gap"))
            gaps, opened = new if gaps is None else gaps.unionByName(new), opened + more
        slots = F.greatest(F.expr(f"gap div {now['most']}"), F.lit(1))
        free = gaps.where(F.col("gap") >= now["least"]).withColumn("slots", slots).select(
            F.expr("gap div slots").alias("size"), F.lit(False).alias("is_piece"), F.col("sequence").alias("number"),
            F.explode(F.sequence(F.lit(1).cast("long"), "slots")).alias("slot")).drop("slot")
        both = free.unionByName(left.select(F.col("length").alias("size"), F.lit(True).alias("is_piece"), F.col("item").alias("number")))
        order = [F.desc("size"), F.asc("is_piece"), F.asc("number")]
        swept = kept(both.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_sweep, SWEPT), "swept")
        found = swept.where("range is null").select("item", "length", "sequence").unionByName(_match_ranges(swept))
        moves = kept(found, "moves")
        taken = moves.groupBy("sequence").agg(F.sum("length").alias("taken"))
        gaps = kept(gaps.join(taken, "sequence", "left").select(
            "sequence", (F.col("gap") - F.coalesce("taken", F.lit(0))).alias("gap")).where("gap > 0"), "gaps")
        left = moves.where("sequence is null").select("item", "length")
        placed = moves.where("sequence is not null").count()
        rounds += 1
    whole = pieces.where(F.col("length") == length).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    if not rounds:
        return whole
    inside = Window.partitionBy("sequence").orderBy("item").rowsBetween(Window.unboundedPreceding, 0)
    shared = spark.read.parquet(f"{folder}/moves").where("sequence is not null")
    return whole.unionByName(shared.select("item", F.col("sequence").alias("sequence_id"),
                                           (F.sum("length").over(inside) - F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids; the ids themselves are written beside."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read_documents(spark, tables_dir), file.read(), length)
    path = f"{output_dir(spark, 'packed_documents')}/pieces"
    pieces.withColumn("item", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    return written.select("item", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).join(
        best_fit(written, length), "item").drop("item")
