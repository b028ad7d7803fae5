"""Readers for the card-payment tables and the derived inputs every job starts from.

Transactions arrive with exact replays (the same TransactionID and values twice) and NaN where a value is
missing. Every job therefore starts from :func:`transactions`: one row per TransactionID, NaN turned into
NULL, and only the columns the job needs, so the Parquet scan reads no other column.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import nan_to_null

KEY = "TransactionID"
LABEL = "isFraud"
TIME = "TransactionDT"
#: Partition column of tables that a stream fills, one folder for each batch; it is no part of the data.
BATCH = "received_batch"
#: Cells that one task sorts when it looks for copies: some 500 MB as Spark rows.
CELLS_PER_TASK = 50_000_000


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Reads one table. CSV input has a header; the usual missing-value tokens become NULL."""
    path = table_path(base_dir, name) if fmt == "parquet" else os.path.join(base_dir, name)
    if fmt == "parquet":
        return spark.read.parquet(path).drop(BATCH)
    if fmt == "csv":
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        df = reader.option("nullValue", "").option("nanValue", "NaN").csv(path)
        tokens = ["NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "#N/A", "<NA>", "-NaN", "-nan"]
        return df.select(*[
            F.when(F.col(f.name).isin(tokens), None).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ])
    return spark.read.format(fmt).load(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=(), mode: str = "errorifexists") -> str:
    """Writes a stage output or report. Parquet by default; CSV gets a header and no index."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def require_columns(df: DataFrame, columns=(KEY, LABEL)) -> DataFrame:
    """Fails when a required column (by default the key and the label) is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    return df


def distinct_rows(df: DataFrame, key: str = KEY, columns=None) -> DataFrame:
    """One row per key. Replays are identical copies, so any copy can stand for the key.

    Columns are chosen before the de-duplication, so the shuffle carries only what the job uses. The first row of a key is
    kept whole: dropDuplicates would aggregate every column of the wide table by itself, which takes three times as long.
    """
    if columns is not None:
        cols = [key] + [c for c in columns if c != key]
        df = df.select(*cols)
    copy = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return nan_to_null(df.withColumn("_copy", copy).where("_copy = 1").drop("_copy"))


def transactions(spark: SparkSession, base_dir: str, columns=None, name: str = "card_txn") -> DataFrame:
    """Distinct transactions with NaN as NULL, optionally narrowed to ``columns``.

    The more cells there are, the more tasks look for copies, so that none has to hold more than CELLS_PER_TASK.
    """
    raw = require_columns(read_table(spark, base_dir, name))
    width = len(raw.columns if columns is None else {KEY, *columns})
    tasks = math.ceil(raw.count() * width / CELLS_PER_TASK)  # Parquet files know their number of rows
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        raw = raw.repartition(tasks, KEY)
    return distinct_rows(raw, KEY, columns)


def identity(spark: SparkSession, base_dir: str, name: str = "txn_identity") -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, name))


def enrich(tx: DataFrame, ident: DataFrame, key: str = KEY) -> DataFrame:
    """Left outer join of identity attributes onto transactions; identity rows without a transaction drop out.

    Identity holds at most one row per key, so the join never multiplies transactions. Catalyst picks
    broadcast or sort-merge from the sizes; both sides are hash-partitioned on the key.
    """
    extra = [c for c in ident.columns if c != key]
    return tx.join(ident.select(key, *extra), on=key, how="left").select(*tx.columns, *extra)


def merged_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct transactions left-joined to identity: every card_txn column, then identity's."""
    return enrich(transactions(spark, base_dir), identity(spark, base_dir))


def scored_rows(spark: SparkSession, base_dir: str, extra_columns=()) -> DataFrame:
    """Stored model scores joined to the transaction label: (TransactionID, model, score, isFraud, ...).

    Rows with a NULL score are dropped, as are scores of unknown transactions (inner join). Both sides are shuffled:
    two narrow columns of a wide table look small to the optimiser, which would send millions of labels to the driver.
    """
    scores = (
        nan_to_null(read_table(spark, base_dir, "txn_scores"))
        .where(F.col("score").isNotNull())
        .select(KEY, "model", "score")
    )
    tx = transactions(spark, base_dir, columns=[LABEL, *extra_columns])
    return scores.join(tx.hint("merge"), on=KEY, how="inner")
