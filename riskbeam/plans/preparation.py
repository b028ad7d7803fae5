"""Preparation jobs: merge, prune, impute and encode the wide transaction table, and fitted preparation.

The chain ingest -> prune -> impute -> encode writes each stage's wide table as Parquet with its source
types; the returned long form (one row per key and column) is read back from the written table, so the
stage is computed once and later stages start from storage rather than from a growing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import numeric_columns, text_columns
from riskbeam.operators import prepare, profile
from riskbeam.operators.ordering import row_index
from riskbeam.session import output_dir
from riskbeam.sources.tables import KEY, LABEL, TIME, merged_table, transactions, write_table

IDENTITY_BATCH_COLUMNS = ("TransactionAmt", "card1", LABEL)


def _written(df: DataFrame, spark: SparkSession, job: str, name: str) -> DataFrame:
    path = write_table(df, f"{output_dir(spark, job)}/{name}")
    return spark.read.parquet(path)


def merged_stage(spark: SparkSession, base_dir: str, job: str = "ingest_transactions") -> DataFrame:
    """The merged table, written once as Parquet and read back."""
    return _written(merged_table(spark, base_dir), spark, job, "merged")


def ingest_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct transactions left-joined to identity attributes, written wide; returns its non-null cells."""
    return prepare.cells_long(merged_stage(spark, base_dir))


def narrowed_stage(spark: SparkSession, base_dir: str, job: str = "prune_sparse_columns", max_null: float = 0.9):
    """(narrowed table written and read back, null profile of the merged table)."""
    merged = merged_stage(spark, base_dir, job)
    narrowed, prof = prepare.drop_sparse(merged, max_null)
    return _written(narrowed, spark, job, "narrowed"), prof


def prune_sparse_columns(spark: SparkSession, base_dir: str, max_null: float = 0.9) -> DataFrame:
    """Null share per column of the merged table and whether it is kept; writes the narrowed table."""
    _, prof = narrowed_stage(spark, base_dir, max_null=max_null)
    return prof.select(
        "column_name", "null_cells", "null_share", "kept",
        F.sum("null_cells").over(Window.partitionBy()).cast("bigint").alias("total_null_cells"))


def imputed_stage(spark: SparkSession, base_dir: str, job: str = "impute_merged_table") -> DataFrame:
    """Narrowed table with numeric NULLs filled by exact medians and text NULLs by modes."""
    narrowed, _ = narrowed_stage(spark, base_dir, job)
    numeric = numeric_columns(narrowed, exclude=(KEY, LABEL))
    text = text_columns(narrowed)
    values = {**prepare.fit_medians(narrowed, numeric), **prepare.fit_modes(narrowed, text)}
    return _written(prepare.fill(narrowed, values), spark, job, "imputed")


def impute_merged_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the imputed table except the key; none is NULL."""
    return prepare.cells_long(imputed_stage(spark, base_dir))


def encoded_stage(spark: SparkSession, base_dir: str, job: str = "encode_features", max_card: int = 50) -> DataFrame:
    """Imputed table with text columns turned into target means (many values) or sorted codes."""
    imputed = imputed_stage(spark, base_dir, job)
    return _written(prepare.auto_encode(imputed, max_card=max_card), spark, job, "encoded")


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell of the all-numeric table as a double, one row per key and column."""
    return prepare.cells_long(encoded_stage(spark, base_dir), value_kind="value", keep_nulls=True)


def column_cardinality(spark: SparkSession, base_dir: str, max_card: int = 50) -> DataFrame:
    """Exact distinct values of every text column of the merged table and the encoder it selects."""
    merged = merged_table(spark, base_dir)
    return profile.cardinality(merged, text_columns(merged), max_card)


def approx_column_cardinality(spark: SparkSession, base_dir: str, rsd: float = 0.01, max_card: int = 50) -> DataFrame:
    """HyperLogLog estimate of distinct values of every text column of the merged table."""
    merged = merged_table(spark, base_dir)
    return profile.approx_cardinality(merged, text_columns(merged), rsd, max_card)


def impute_median_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Numeric NULLs of transactions filled by a sketch median within 1/accuracy rank error."""
    tx = transactions(spark, base_dir)
    cols = numeric_columns(tx, exclude=(KEY, LABEL, TIME))
    distinct = _written(tx.select(KEY, LABEL, TIME, *cols), spark, "impute_median_approx", "distinct")
    medians = prepare.fit_medians(distinct, cols, exact=False, accuracy=accuracy)
    write_table(prepare.fill(distinct, medians), f"{output_dir(spark, 'impute_median_approx')}/imputed")
    # A cell and whether it was filled come from the same row, so cells aren't joined.
    filled = [F.coalesce(F.col(c), F.lit(medians[c]).cast(distinct.schema[c].dataType)).cast("double") for c in cols]
    return distinct.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("filled"), value.alias("value"))
        for c, value in zip(cols, filled)])))


def temporal_halves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged table numbered by (TransactionDT, TransactionID), with is_training for the earlier half."""
    indexed = row_index(merged_table(spark, base_dir), [TIME, KEY], total="n")
    return indexed.withColumn("is_training", F.col("row_idx") < F.floor(F.col("n") / 2)).drop("n")


def fitted_preparation(spark: SparkSession, base_dir: str, job: str = "fit_temporal_preprocessor"):
    """(halves, preparation fitted on the earlier half, saved path)."""
    halves = temporal_halves(spark, base_dir)  # numbering has written it, so each step reads only its own columns
    train = halves.where("is_training").drop("is_training")
    prep = prepare.Preparation.fit(train, order="row_idx", exclude=(KEY, TIME, "row_idx"))
    path = f"{output_dir(spark, job)}/preparation"
    prep.save(path)
    return halves, prep, path


def fit_temporal_preprocessor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Later-half transactions prepared with statistics frozen on the earlier half, in long form."""
    halves, prep, path = fitted_preparation(spark, base_dir)
    later = halves.where(~F.col("is_training"))
    prepared = _written(prep.transform(later), spark, "fit_temporal_preprocessor", "prepared_later")
    return prepare.long_prepared(prepared, prep.columns)


def target_encode_with_fallback(spark: SparkSession, base_dir: str,
                                columns=("R_emaildomain", "DeviceInfo")) -> DataFrame:
    """Training fraud rate per value of the mail domain and device; NULL is 0, unseen values get the
    training positive rate."""
    halves = temporal_halves(spark, base_dir)
    train = halves.where("is_training")
    stats = prepare.category_stats(train, list(columns))
    prior = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    encoded = prepare.encode_columns(halves.select(KEY, "is_training", *columns),
                                     stats.withColumnRenamed("rate", "code"), list(columns),
                                     unseen=prior, null_value=0.0)
    return encoded.select(KEY, "is_training", *[F.col(c).alias(f"{c}_te") for c in columns])


def identity_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identity rows inner-joined to a few columns of their transactions: a batch narrower than training."""
    from riskbeam.sources.tables import identity

    tx = transactions(spark, base_dir, list(IDENTITY_BATCH_COLUMNS))
    return identity(spark, base_dir).join(tx, KEY, "inner")


def align_to_training_schema(spark: SparkSession, base_dir: str, preparation_path: str | None = None) -> DataFrame:
    """A new batch conformed to the saved training list: absent columns get defaults, extras drop out."""
    if preparation_path is None:
        _, _, preparation_path = fitted_preparation(spark, base_dir, "align_to_training_schema")
    prep = prepare.Preparation.load(spark, preparation_path)
    aligned = _written(prep.transform(identity_batch(spark, base_dir)), spark, "align_to_training_schema", "aligned")
    return prepare.long_prepared(aligned, prep.columns)
