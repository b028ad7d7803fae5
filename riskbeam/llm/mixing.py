"""Mixing the sources of a corpus to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent, normalised. The exponent between
1 (shares as they are) and 0 (equal weights) is found by bisection: the most even mix that repeats no source
more than ``max_repeats`` times, or the mix that reaches ``target_entropy``.

Documents of a source are dealt into blocks by a seeded hash. Every pass over the source takes its blocks in
an order of its own; whole passes take all blocks, the last takes blocks until the source's token budget is
filled. So no document is split, and a source misses its budget by less than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskbeam.llm.corpus import read_documents
from riskbeam.session import checkpoint_dir

MAX_REPEATS = 2.0
BLOCKS = 1024
BISECTION_STEPS = 24
#: Blocks whose plan is broadcast, about 50 MB; a larger plan is joined by shuffle.
BROADCAST_BLOCKS = 500_000


def token_count(text: Column) -> Column:
    """Words between white space; a text without any counts as one token, so that no source weighs nothing."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def _mix(sources: DataFrame, exponent: float, budget: float | None) -> tuple[DataFrame, float]:
    """Sources with their weight, and the budget: as given, or the least that uses every source whole."""
    total = sources.agg(F.sum("tokens").alias("t"), F.sum(F.pow("tokens", F.lit(exponent))).alias("z"),
                        F.max(F.pow("tokens", F.lit(1 - exponent))).alias("m")).first()
    weighted = sources.withColumn("weight", F.pow("tokens", F.lit(exponent)) / F.lit(float(total["z"] or 1)))
    return weighted, budget if budget is not None else float((total["z"] or 0) * (total["m"] or 0))


def source_weights(sources: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                   budget_tokens: float | None = None) -> tuple[DataFrame, float]:
    """``sources`` (source, tokens) with ``weight`` and ``repeats``, and the token budget of the mix.

    Without ``budget_tokens`` the mix is just large enough to hold every document. ``target_entropy`` in nats
    takes the place of the repetition limit. An unreachable target gives the nearest mix.
    """
    low, high = 0.0, 1.0  # the most even mix, the corpus as it is
    for _ in range(BISECTION_STEPS):
        exponent = (low + high) / 2
        weighted, budget = _mix(sources, exponent, budget_tokens)
        got = weighted.agg(F.max(F.lit(budget) * F.col("weight") / F.col("tokens")).alias("repeats"),
                           F.sum(-F.col("weight") * F.ln("weight")).alias("entropy")).first()
        even_enough = got["entropy"] or 0.0
        too_even = even_enough > target_entropy if target_entropy is not None else (got["repeats"] or 0) > max_repeats
        low, high = (exponent, high) if too_even else (low, exponent)
    weighted, budget = _mix(sources, high, budget_tokens)
    return weighted.withColumn("repeats", F.lit(budget) * F.col("weight") / F.col("tokens")), budget


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                budget_tokens: float | None = None, seed: int = 5) -> DataFrame:
    """A row for each time that the mix uses a document: (document, weight, pass, turn).

    ``document`` is the whole row and ``weight`` its source's share of the mix. Sorted by ``turn`` (0 to 1),
    every stretch of the mix has about the target weights. Rows without source form a source of their own, and
    repeated rows count each time that they occur.
    """
    checkpoint_dir(docs.sparkSession)
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    blocks = docs.select("source", block.alias("block"), token_count(F.col("text")).alias("tokens")).groupBy(
        "source", "block").agg(F.sum("tokens").alias("block_tokens")).checkpoint()
    sources = blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens")).checkpoint()
    weighted, _ = source_weights(sources, max_repeats, target_entropy, budget_tokens)
    same_source = F.col("b.source").eqNullSafe(F.col("s.source"))
    repeats = F.round("repeats", 6)
    plan = blocks.alias("b").join(weighted.alias("s"), same_source).select(
        "b.source", "block", "block_tokens", "tokens", "weight", repeats.alias("repeats"),
        F.explode(F.sequence(F.lit(1), F.ceil(repeats).cast("int"))).alias("pass"))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    before = F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share_before = F.col("pass") - 1 + before / F.col("tokens")
    plan = plan.withColumn("used_before", share_before).where("used_before < repeats").groupBy("source", "block").agg(
        F.first("weight").alias("weight"),
        F.sort_array(F.collect_list(F.struct("pass", (F.col("used_before") / F.col("repeats")).alias("turn")))
                     ).alias("uses")).checkpoint()
    if plan.count() <= BROADCAST_BLOCKS:
        plan = F.broadcast(plan)
    rows = docs.select("source", block.alias("block"), F.struct("*").alias("document"))
    used = rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                & (F.col("d.block") == F.col("p.block")))
    return used.select("document", "weight", F.explode("uses").alias("use")).select(
        "document", "weight", "use.pass", "use.turn")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus mixed as evenly as two uses of a document allow: which document comes when, in which pass."""
    docs = read_documents(spark, tables_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select("document.doc_id", "document.source", "weight", "pass", "turn")
