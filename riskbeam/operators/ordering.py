"""Global order without a single partition: row numbers, positional cuts and running sums.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one task. Here rows are sorted into
ranges of the key, numbered inside their range, and a table with one row per range gives each its starting
offset. The result is exact and deterministic for a unique sort key: where the ranges are cut only affects
how evenly work is spread, never the numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.session import output_dir
from riskbeam.sources.tables import KEY, TIME, write_table

_BUCKET = "_rb_bucket"
_PLACE = "_rb_place"
SAMPLE_PER_BUCKET = 40
#: Groups up to which their sizes are broadcast, so that a few large classes don't shuffle the table on their label.
BROADCAST_GROUPS = 100_000


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def _sort_key(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def _at_or_above(cols, bound) -> Column:
    """Lexicographic (cols) >= bound, with NULL ordered first as in an ascending sort."""
    expr = None
    for i in range(len(cols) - 1, -1, -1):
        c, v = F.col(cols[i]), bound[i]
        if v is None:
            gt, eq = c.isNotNull(), c.isNull()
        else:
            gt, eq = c.isNotNull() & (c > F.lit(v)), c.isNotNull() & (c == F.lit(v))
        expr = (gt | eq) if expr is None else (gt | (eq & expr))
    return expr


def _bucket_of(cols, bounds, lo: int, hi: int) -> Column:
    """Number of boundaries <= the row's key, by a balanced binary search over sorted boundaries."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(_at_or_above(cols, bounds[mid]), _bucket_of(cols, bounds, mid + 1, hi)).otherwise(
        _bucket_of(cols, bounds, lo, mid))


def key_buckets(df: DataFrame, order_by, buckets: int, seed: int = 17) -> Column:
    """A bucket id in 0..buckets-1 that is monotone in the (multi-column) sort key.

    Boundaries come from a bounded sample of the key collected to the driver (about
    SAMPLE_PER_BUCKET rows per bucket, whatever the table size).
    """
    if buckets <= 1:
        return F.lit(0)
    n = df.count()
    if n == 0:
        return F.lit(0)
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / n)
    sample = [tuple(r) for r in df.select(*order_by).sample(fraction=fraction, seed=seed).collect()]
    sample.sort(key=_sort_key)
    if not sample:
        return F.lit(0)
    bounds = []
    for j in range(1, buckets):
        b = sample[min(len(sample) - 1, j * len(sample) // buckets)]
        if not bounds or _sort_key(b) > _sort_key(bounds[-1]):
            bounds.append(b)
    return _bucket_of(list(order_by), bounds, 0, len(bounds))


def row_index(df: DataFrame, order_by, out: str = "row_idx", total: str | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Numbers rows 0..n-1 in ``order_by`` order (column names; the key must be unique).

    With ``total`` set, the row count n is added as a column of that name. Rows are sorted into ranges by one
    shuffle and written to the shared folder with their place in it. So ``df`` is evaluated twice, to sample where ranges
    end and to sort, and the numbers stay as they are when a task is repeated.
    """
    order_by = list(order_by)
    spark = df.sparkSession
    # The id holds the number of the partition above its lower 33 bits, and the row's position within it below.
    ranges = df.repartitionByRange(_partitions(df, num_partitions), *order_by).sortWithinPartitions(*order_by)
    path = write_table(ranges.withColumn(_PLACE, F.monotonically_increasing_id()), output_dir(spark, "row_index"))
    placed = spark.read.parquet(path).withColumn(_BUCKET, F.shiftright(_PLACE, 33))
    # One row per partition: a bounded table, safe to broadcast whatever the data size.
    counts = placed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_rb_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("_rb_n").over(before), F.lit(0)).alias("_rb_offset"),
        F.sum("_rb_n").over(Window.partitionBy()).alias("_rb_total"),
    )
    position = F.col(_PLACE) - F.shiftleft(_BUCKET, 33)
    out_df = placed.join(F.broadcast(offsets), on=_BUCKET, how="inner").withColumn(
        out, (F.col("_rb_offset") + position).cast("bigint"))
    if total:
        out_df = out_df.withColumn(total, F.col("_rb_total").cast("bigint"))
    return out_df.drop(_BUCKET, _PLACE, "_rb_offset", "_rb_total")


def time_index(df: DataFrame, time: str = TIME, key: str = KEY, out: str = "row_idx",
               total: str | None = None) -> DataFrame:
    """Rows numbered in (time, key) order: the position used by every positional cut."""
    return row_index(df, [time, key], out=out, total=total)


def group_row_index(df: DataFrame, by, order_by, out: str = "rank_in_group",
                    size: str | None = None) -> DataFrame:
    """Numbers rows 0.. within each group of ``by``, in ``order_by`` order.

    Rows are numbered globally in (by, order) order, then each group's start is subtracted. The table of
    group sizes has one row per group; it is broadcast only for the small group counts this is used with
    (class labels), and joined normally otherwise.
    """
    by = list(by)
    indexed = row_index(df, [*by, *order_by], out="_rb_global")
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rb_size"))
    w = Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_rb_start", F.coalesce(F.sum("_rb_size").over(w), F.lit(0)))
    if sizes.count() <= BROADCAST_GROUPS:
        starts = F.broadcast(starts)
    joined = indexed.join(starts, on=by, how="inner")
    joined = joined.withColumn(out, F.col("_rb_global") - F.col("_rb_start"))
    if size:
        joined = joined.withColumn(size, F.col("_rb_size"))
    return joined.drop("_rb_global", "_rb_start", "_rb_size")


def temporal_split(indexed: DataFrame, cuts=(0.5, 0.75), names=("early", "middle", "late"),
                   row_idx: str = "row_idx", total: str = "n", out: str = "period") -> DataFrame:
    """Early, middle and late periods by row count: row_idx < floor(n * cut) for each cut in turn."""
    expr = None
    for cut, name in zip(cuts, names):
        cond = F.col(row_idx) < F.floor(F.col(total) * F.lit(cut))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return indexed.withColumn(out, expr.otherwise(F.lit(names[-1])))


def equal_count_windows(indexed: DataFrame, windows: int, warmup: int = 0, row_idx: str = "row_idx",
                        total: str = "n", out: str = "window", keep_warmup: bool = True) -> DataFrame:
    """Windows of floor(n / (windows + warmup)) rows; the remainder is dropped.

    Chunks below ``warmup`` form the warm-up (window NULL); the rest are windows 1..windows.
    """
    size = F.floor(F.col(total) / F.lit(windows + warmup))
    chunk = F.when(size > 0, F.floor(F.col(row_idx) / size))
    with_chunk = indexed.withColumn("_rb_chunk", chunk)
    kept = with_chunk.where(F.col("_rb_chunk").isNotNull() & (F.col("_rb_chunk") < windows + warmup))
    if not keep_warmup:
        kept = kept.where(F.col("_rb_chunk") >= warmup)
    return kept.withColumn(
        out, F.when(F.col("_rb_chunk") >= warmup, (F.col("_rb_chunk") - warmup + 1).cast("int"))
    ).drop("_rb_chunk")


def keep_last(indexed: DataFrame, n: int, row_idx: str = "row_idx", total: str = "n") -> DataFrame:
    """The newest n rows by position."""
    return indexed.where(F.col(row_idx) >= F.col(total) - F.lit(n))


def quantile_bucket(df: DataFrame, order: str, buckets: int | None = None, rel_error: float = 0.001) -> Column:
    """A bucket id that is monotone in the numeric column ``order``, cut at its approximate quantiles."""
    n = buckets or _partitions(df, None)
    cuts = sorted(set(df.approxQuantile(order, [i / n for i in range(1, n)], rel_error))) if n > 1 else []

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.col(order) > F.lit(cuts[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(cuts))


def running_sums(df: DataFrame, by, order: str, values, buckets: int | None = None,
                 rel_error: float = 0.001) -> DataFrame:
    """Adds ``cum_<v>``: the sum of v over rows of the same ``by`` group with order <= this row's.

    ``order`` must be numeric and unique within each group (aggregate first). Rows are cut into
    buckets at approximate quantiles of ``order``; a window runs inside each (group, bucket), and a
    small table of bucket totals supplies each bucket's offset. Bucket boundaries only affect balance,
    never the result.
    """
    by = list(by)
    keyed = df.withColumn("_rb_bucket", quantile_bucket(df, order, buckets, rel_error))
    inside = Window.partitionBy(*by, "_rb_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        keyed = keyed.withColumn(f"_rb_in_{v}", F.sum(v).over(inside))
    totals = keyed.groupBy(*by, "_rb_bucket").agg(*[F.sum(v).alias(f"_rb_tot_{v}") for v in values])
    before = Window.partitionBy(*by).orderBy("_rb_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_rb_bucket", *[
        F.coalesce(F.sum(f"_rb_tot_{v}").over(before), F.lit(0)).alias(f"_rb_off_{v}") for v in values
    ])
    out = keyed.join(offsets, on=[*by, "_rb_bucket"], how="inner")
    for v in values:
        out = out.withColumn(f"cum_{v}", F.col(f"_rb_off_{v}") + F.col(f"_rb_in_{v}"))
    return out.drop("_rb_bucket", *[f"_rb_in_{v}" for v in values], *[f"_rb_off_{v}" for v in values])
