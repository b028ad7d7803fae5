"""Splitting, sampling, rebalancing and class weights.

Random choices are keyed hashes of (purpose, seed, key), so a split or sample depends only on the seed and
the key, never on partitioning or file order. Exact counts come from numbering rows by that hash within
each class (a distributed row index), not from Bernoulli sampling, which only matches counts on average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import half_up, keyed_hash
from riskbeam.operators.ordering import group_row_index, row_index
from riskbeam.sources.tables import KEY, LABEL

# Above this many rows a sample is numbered by a distributed row index instead of a single top-n sort.
TOP_N_LIMIT = 100_000


def _class_rank(df: DataFrame, label: str, seed: int, salt: str, key: str) -> DataFrame:
    hashed = df.withColumn("_rb_h", keyed_hash(salt, seed, F.col(key)))
    return group_row_index(hashed, [label], ["_rb_h", key], out="_rb_rank", size="_rb_class_n").drop("_rb_h")


def _first_of_class(df: DataFrame, wanted, label: str, seed: int, salt: str, key: str, out: str) -> DataFrame:
    """Marks the first ``wanted`` rows of each class in the order of the keyed hash.

    Only keys and labels are numbered. The place at which a class is cut then tells for each row on which side it is, so
    the other columns are neither sorted nor shuffled.
    """
    place = F.struct(keyed_hash(salt, seed, F.col(key)).alias("hash"), F.col(key).alias("key"))
    inside = F.col("_rb_rank") < wanted
    cuts = _class_rank(df.select(key, label), label, seed, salt, key).groupBy(label).agg(
        F.max(F.when(inside, place)).alias("_rb_last"), F.min(F.when(~inside, place)).alias("_rb_next"))
    rows = cuts.collect()  # one per class
    if any(r["_rb_last"] is not None and r["_rb_last"] == r["_rb_next"] for r in rows):
        # A class is cut between rows of one key, which only a number for each row tells apart.
        return _class_rank(df, label, seed, salt, key).withColumn(out, inside).drop("_rb_rank", "_rb_class_n")
    cuts = F.broadcast(df.sparkSession.createDataFrame(rows, cuts.schema).drop("_rb_next"))
    return df.join(cuts, label).select(*df.columns, F.coalesce(place <= F.col("_rb_last"), F.lit(False)).alias(out))


def stratified_split(df: DataFrame, label: str = LABEL, test: float = 0.2, seed: int = 42, key: str = KEY,
                     out: str = "is_test") -> DataFrame:
    """Marks exactly round(test x n_c) rows of each class c (half rounds up) as held out."""
    return _first_of_class(df, half_up(F.col("_rb_class_n") * F.lit(test)), label, seed, "split", key, out)


def undersample(df: DataFrame, label: str = LABEL, seed: int = 42, key: str = KEY) -> DataFrame:
    """Keeps every row of the smaller class and as many rows of the larger one, without replacement."""
    # Class sizes are one number per class; the smallest comes back to the driver as a literal.
    smallest = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).agg(F.min("n")).first()[0] or 0
    return _first_of_class(df, F.lit(smallest), label, seed, "undersample", key, "_rb_kept").where("_rb_kept").drop("_rb_kept")


def sample_n(df: DataFrame, n: int, seed: int = 42, key: str = KEY) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the first n by keyed hash.

    Small n uses one top-n sort (each partition keeps n candidates); large n numbers rows with the
    distributed row index so no single task holds the sample.
    """
    hashed = df.withColumn("_rb_h", keyed_hash("sample", seed, F.col(key)))
    if n <= TOP_N_LIMIT:
        return hashed.orderBy("_rb_h", key).limit(n).drop("_rb_h")
    return row_index(hashed, ["_rb_h", key], out="_rb_pos").where(F.col("_rb_pos") < n).drop("_rb_h", "_rb_pos")


def class_weights(df: DataFrame, label: str = LABEL, modes=("w1", "w5", "w10", "ratio", "balanced"),
                  out: str = "weight") -> DataFrame:
    """One row per input row and mode with its training weight.

    w1, w5, w10: fraud rows weigh 1, 5, 10; ratio: n_neg / n_pos; legitimate rows weigh 1. balanced: each
    row weighs n / (2 x its class count).
    """
    c = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos"),
               F.count_if(F.col(label) == 0).alias("neg")).first()
    n, n_pos, n_neg = float(c["n"]), float(c["pos"]), float(c["neg"])
    one = F.lit(1.0)
    is_pos = F.col(label) == 1
    table = {
        "w1": F.when(is_pos, F.lit(1.0)).otherwise(one),
        "w5": F.when(is_pos, F.lit(5.0)).otherwise(one),
        "w10": F.when(is_pos, F.lit(10.0)).otherwise(one),
        "ratio": F.when(is_pos, F.lit(n_neg / n_pos if n_pos else None)).otherwise(one),
        "balanced": F.when(is_pos, F.lit(n / (2 * n_pos) if n_pos else None))
                     .otherwise(F.lit(n / (2 * n_neg) if n_neg else None)),
    }
    entries = F.array(*[F.struct(F.lit(m).alias("mode"), table[m].cast("double").alias(out)) for m in modes])
    return df.select(*df.columns, F.inline(entries))


def weight_column(df: DataFrame, mode, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Adds a training weight column for one mode: a number (fraud weight), 'ratio', 'balanced' or None."""
    if mode is None:
        return df.withColumn(out, F.lit(1.0))
    if isinstance(mode, (int, float)):
        return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(mode))).otherwise(F.lit(1.0)))
    weighted = class_weights(df, label, modes=(mode,), out=out)
    return weighted.drop("mode")
