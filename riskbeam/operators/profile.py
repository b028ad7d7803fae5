"""Table profiles: summaries, null shares, cardinalities, class balance and histograms.

Wide tables are profiled in one aggregation (or one unpivot and one grouped aggregation), never one job
per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.sources.tables import LABEL, TIME


def table_summary(df: DataFrame, by=(), time: str = TIME, label: str = LABEL, amount: str = "TransactionAmt",
                  overall: bool = True) -> DataFrame:
    """Rows, first and last time, positive rate and amount total per group, plus an overall row."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.min(time).alias("first_dt"),
        F.max(time).alias("last_dt"),
        F.avg(F.col(label).cast("double")).alias("fraud_rate"),
        F.sum(amount).alias("amount_total"),
    ]
    if not by:
        return df.agg(*aggs)
    grouped = df.groupBy(*by).agg(*aggs)
    if not overall:
        return grouped
    # Grand totals come from the grouped rows, so the table is scanned once.
    total = grouped.agg(
        F.sum("rows").alias("rows"), F.min("first_dt").alias("first_dt"), F.max("last_dt").alias("last_dt"),
        (F.sum(F.col("fraud_rate") * F.col("rows")) / F.sum("rows")).alias("fraud_rate"),
        F.sum("amount_total").alias("amount_total"))
    nulls = [F.lit(None).cast(grouped.schema[c].dataType).alias(c) for c in by]
    return grouped.unionByName(total.select(*nulls, *total.columns))


def null_profile(df: DataFrame) -> DataFrame:
    """Null cells and null share per column, with the row count; one aggregation for all columns."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"_n{i}").alias("null_cells"))
        for i, c in enumerate(cols)])))
    return stacked.select(
        "column_name", "position", F.col("null_cells").cast("bigint").alias("null_cells"),
        F.when(F.col("_rows") > 0, F.col("null_cells") / F.col("_rows")).otherwise(F.lit(0.0)).alias("null_share"),
        F.col("_rows").alias("rows"))


def sparse_columns(profile: DataFrame, max_null: float = 0.9, keep=()) -> DataFrame:
    """Adds ``kept``: false when the null share is strictly above ``max_null`` (``keep`` always stays)."""
    return profile.withColumn(
        "kept", (F.col("null_share") <= F.lit(max_null)) | F.col("column_name").isin(list(keep) or [""]))


def long_values(df: DataFrame, cols, key: str | None = None) -> DataFrame:
    """Unpivots ``cols`` (all of one type) into (column_name, value), dropping NULLs."""
    ids = [key] if key else []
    return df.select(*ids, *cols).unpivot(ids, list(cols), "column_name", "value").where(F.col("value").isNotNull())


def cardinality(df: DataFrame, cols, max_card: int = 50) -> DataFrame:
    """Exact distinct non-null values per column, and the encoder that count selects.

    Values are unpivoted and de-duplicated per (column, value) with map-side partial aggregation, so only
    distinct pairs cross the shuffle. Columns with no value report 0.
    """
    pairs = long_values(df, cols).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(F.broadcast(counts), "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"))
    return out.withColumn("encoder", F.when(F.col("distinct_values") > max_card, F.lit("target_mean"))
                          .otherwise(F.lit("ordinal")))


def approx_cardinality(df: DataFrame, cols, rsd: float = 0.01, max_card: int = 50) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass over the table."""
    est = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    out = est.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(cols)])))
    return out.withColumn("encoder", F.when(F.col("approx_distinct") > max_card, F.lit("target_mean"))
                          .otherwise(F.lit("ordinal")))


def class_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share per class, with the negative-to-positive ratio on every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(everything)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(everything)
    return counts.select(
        label, "rows", (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.when(pos > 0, neg / pos).alias("neg_to_pos"))


def rate_by_time_bin(df: DataFrame, time: str = TIME, label: str = LABEL, bins: int = 20) -> DataFrame:
    """Positive rate in equal-width, right-closed time bins; the minimum falls in bin 0."""
    lo, hi = df.agg(F.min(time), F.max(time)).first()
    if lo is None:
        return df.sparkSession.createDataFrame(
            [], "bin int, bin_start double, bin_end double, rows bigint, fraud_rate double")
    width = (hi - lo) / float(bins)
    if hi == lo:
        b = F.lit(0)
    else:
        b = F.greatest(F.ceil((F.col(time) - F.lit(lo)) / F.lit(width)) - 1, F.lit(0))
    binned = df.withColumn("bin", F.least(b, F.lit(bins - 1)).cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("fraud_rate")
    ).select("bin", (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("bin_start"),
             (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"), "rows", "fraud_rate")


def _attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row table as literals (fetched once to the driver)."""
    row = one_row.first()
    return df.select("*", *[F.lit(row[c]).alias(c) for c in one_row.columns])


def density_histogram(df: DataFrame, value: str, bins: int, by=(), clip=None, n_col: str | None = None) -> DataFrame:
    """Left-closed equal-width bins over each group's own range (the last bin also holds the maximum).

    Density is rows / (n x width), with n the group's value count (or ``n_col`` when given). Equal
    minimum and maximum widen the range to [lo - 0.5, hi + 0.5]. Every bin appears, empty ones with 0.
    """
    v = F.col(value)
    df = df.where(v.isNotNull())  # before clipping: greatest() and least() would turn NULL into a bound
    if clip is not None:
        v = F.least(F.greatest(v, F.lit(float(clip[0]))), F.lit(float(clip[1])))
    vals = df.select(*by, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*by).agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx"), F.count(F.lit(1)).alias("_n"))
    stats = stats.select(
        *by, "_n",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    # Group statistics hold one row per group; they join on the group columns.
    joined = vals.join(F.broadcast(stats), list(by)) if by else _attach_scalars(vals, stats)
    binned = joined.withColumn(
        "bin", F.least(F.floor((F.col("_v") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select(*by, "_n", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)))
    return out.select(
        *by, "bin", (F.col("_lo") + F.col("bin") * width).alias("bin_start"),
        (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_end"), F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / (F.col("_n") * width)).alias("density"))
