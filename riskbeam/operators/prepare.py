"""Preparation of the wide transaction table: sparse-column pruning, imputation and encoding.

Statistics for all columns are fitted in a fixed number of aggregations (one for medians, one for modes,
one unpivoted aggregation for category statistics), whatever the column count. Category dictionaries are
DataFrames; they are applied by joins, broadcast when a dictionary's size is checked to be small and
shuffled otherwise, so a dictionary never has to fit on the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import is_numeric, is_text, keyed_hash
from riskbeam.operators.ordering import running_sums
from riskbeam.operators.profile import null_profile, sparse_columns
from riskbeam.session import output_dir
from riskbeam.sources.tables import KEY, LABEL, write_table

# Dictionaries of up to this many entries become part of the plan instead of a join each.
LITERAL_ENTRIES = 200
# A dictionary with at most this many entries per column is broadcast to the join.
BROADCAST_ENTRIES = 200_000


def drop_sparse(df: DataFrame, max_null: float = 0.9, keep=(KEY, LABEL)) -> tuple[DataFrame, DataFrame]:
    """Drops columns whose null share is strictly above ``max_null``; returns (table, profile)."""
    prof = sparse_columns(null_profile(df), max_null, keep)
    kept = {r["column_name"] for r in prof.where("kept").select("column_name").collect()}
    return df.select(*[c for c in df.columns if c in kept]), prof


def _cells(df: DataFrame, cols, kind: str) -> DataFrame:
    """(place, value) of every non-null cell; ``place`` is the column's position in ``cols``."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("place"), F.col(c).cast(kind).alias("value"))
                                        for i, c in enumerate(cols)]))).where("value is not null")


def fit_medians(df: DataFrame, cols, exact: bool = True, accuracy: int = 10000) -> dict:
    """Median of each column's non-null values; an even count averages the middle two.

    Exact medians come from value counts and their running sums, so no task holds a column's values.
    ``exact=False`` uses a quantile sketch with rank error 1/accuracy of the count instead.
    """
    if not cols:
        return {}
    if not exact:
        found = _cells(df, cols, "double").groupBy("place").agg(F.percentile_approx("value", 0.5, accuracy).alias("median")).collect()
        return dict.fromkeys(cols) | {cols[r["place"]]: r["median"] for r in found}
    path = write_table(_cells(df, cols, "double").groupBy("place", "value").agg(F.count("value").alias("n")),
                       f"{output_dir(df.sparkSession, 'medians')}/counts")
    counts = df.sparkSession.read.parquet(path)
    totals = counts.groupBy("place").agg(F.sum("n").alias("total"))  # one row per column
    middle = running_sums(counts, ["place"], "value", ["n"]).join(F.broadcast(totals), "place").where(
        "cum_n >= (total + 1) div 2 and cum_n - n < (total + 2) div 2")
    found = middle.groupBy("place").agg((0.5 * F.min("value") + 0.5 * F.max("value")).alias("median")).collect()
    return dict.fromkeys(cols) | {cols[r["place"]]: r["median"] for r in found}


def fit_modes(df: DataFrame, cols) -> dict:
    """Most frequent non-null value of each column; ties go to the smallest value."""
    if not cols:
        return {}
    counts = _cells(df, cols, "string").groupBy("place", "value").agg((-F.count("value")).alias("n"))
    found = counts.groupBy("place").agg(F.min(F.struct("n", "value")).alias("best")).collect()
    return dict.fromkeys(cols) | {cols[r["place"]]: r["best"]["value"] for r in found}


def fill(df: DataFrame, values: dict) -> DataFrame:
    """Replaces NULLs with the fitted value of each column, keeping column order and types."""
    out = []
    for f in df.schema.fields:
        if f.name in values and values[f.name] is not None:
            out.append(F.coalesce(F.col(f.name), F.lit(values[f.name]).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def category_stats(df: DataFrame, cols, label: str = LABEL) -> DataFrame:
    """(column_name, value, rows, rate): rows and mean label per non-null value of each text column."""
    long = df.select(label, *cols).unpivot([label], list(cols), "column_name", "value").where(
        F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("rate"))


def sorted_codes(stats: DataFrame) -> DataFrame:
    """(column_name, value, code): 0-based position in code-point order of the column's values."""
    w = Window.partitionBy("column_name").orderBy(F.col("value").cast("binary"))
    return stats.select("column_name", "value", (F.row_number().over(w) - 1).cast("double").alias("code"))


def first_seen_codes(df: DataFrame, cols, order: str) -> DataFrame:
    """(column_name, value, code): codes 0, 1, ... in order of each value's first appearance by ``order``."""
    long = df.select(order, *cols).unpivot([order], list(cols), "column_name", "value").where(
        F.col("value").isNotNull())
    first = long.groupBy("column_name", "value").agg(F.min(order).alias("_first"))
    w = Window.partitionBy("column_name").orderBy("_first", F.col("value").cast("binary"))
    return first.select("column_name", "value", (F.row_number().over(w) - 1).cast("double").alias("code"))


def _dictionary(mapping: DataFrame, column: str, value_col: str):
    d = mapping.where(F.col("column_name") == column).select(
        F.col("value").alias(f"_k_{column}"), F.col(value_col).alias(f"_v_{column}"))
    return d


def encode_columns(df: DataFrame, mapping: DataFrame, cols, value_col: str = "code", unseen=None,
                   null_value=None, sizes: dict | None = None) -> DataFrame:
    """Replaces each text column in ``cols`` with its dictionary value (double).

    NULL becomes ``null_value`` and a value missing from the dictionary becomes ``unseen``. Very small
    dictionaries are looked up in the projection itself. Each other one joins on its own column; if its size is
    known to be small it is broadcast, so all lookups run in the scan's stage without a shuffle of the wide table.
    """
    if not cols:
        return df
    if sizes is None:
        sizes = {r["column_name"]: r["n"] for r in mapping.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n")).collect()}
    short = [c for c in cols if sizes.get(c, 0) <= LITERAL_ENTRIES]
    entries: dict = {c: {} for c in short}
    for r in mapping.where(F.col("column_name").isin(short)).select("column_name", "value", value_col).collect() if short else []:
        entries[r["column_name"]][r["value"]] = r[value_col]
    out = df.withColumns({f"_v_{c}": F.try_element_at(F.from_json(F.lit(json.dumps(entries[c])), "map<string, double>"), F.col(c))
                          for c in short})
    for c in cols:
        if c in entries:
            continue
        d = _dictionary(mapping, c, value_col)
        d = F.broadcast(d) if sizes.get(c, 0) <= BROADCAST_ENTRIES else d
        out = out.join(d, out[c] == d[f"_k_{c}"], "left")
    exprs = []
    for f in df.schema.fields:
        if f.name in cols:
            v = F.col(f"_v_{f.name}").cast("double")
            unseen_v = F.lit(unseen).cast("double")
            null_v = F.lit(null_value).cast("double")
            exprs.append(F.when(F.col(f.name).isNull(), null_v).otherwise(F.coalesce(v, unseen_v)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return out.select(*exprs)


def auto_encode(df: DataFrame, label: str = LABEL, max_card: int = 50, null_value=None, ordinal: str = "sorted",
                order: str | None = None, stats_source: DataFrame | None = None, exclude=(KEY,)) -> DataFrame:
    """Turns every text column into a double: the mean label when it has more than ``max_card`` distinct
    values, otherwise a code (sorted order, or order of first appearance by ``order``).

    Statistics come from ``stats_source`` (default: ``df`` itself), so they can be fitted on training rows.
    """
    source = stats_source if stats_source is not None else df
    cols = [f.name for f in df.schema.fields if is_text(f.dataType) and f.name not in exclude]
    if not cols:
        return df
    stats = category_stats(source, cols, label).cache()
    card = {r["column_name"]: r["n"] for r in stats.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    many = [c for c in cols if card.get(c, 0) > max_card]
    few = [c for c in cols if c not in many]
    out = df
    if many:
        out = encode_columns(out, stats.withColumnRenamed("rate", "code"), many, null_value=null_value, sizes=card)
    if few:
        codes = sorted_codes(stats.where(F.col("column_name").isin(few))) if ordinal == "sorted" else \
            first_seen_codes(source, few, order)
        out = encode_columns(out, codes, few, null_value=null_value, sizes=card)
    return out


def cells_long(df: DataFrame, key: str = KEY, value_kind: str = "split", keep_nulls: bool = False) -> DataFrame:
    """One row per (key, column) cell other than the key.

    ``split``: (key, column_name, num_value, text_value), numeric cells as double and text cells as text.
    ``value``: (key, column_name, value), every cell as double.
    """
    entries = []
    for f in df.schema.fields:
        if f.name == key:
            continue
        if value_kind == "value":
            entries.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("double").alias("value")))
            continue
        num = F.col(f.name).cast("double") if is_numeric(f.dataType) else F.lit(None).cast("double")
        text = F.col(f.name).cast("string") if is_text(f.dataType) else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(f.name).alias("column_name"), num.alias("num_value"), text.alias("text_value")))
    long = df.select(key, F.inline(F.array(*entries)))
    if keep_nulls:
        return long
    if value_kind == "value":
        return long.where(F.col("value").isNotNull())
    return long.where(F.col("num_value").isNotNull() | F.col("text_value").isNotNull())


class Preparation:
    """Preparation fitted on one table and applied unchanged to another.

    Fitting keeps the training column list (table order, minus excluded and sparse columns), exact medians
    of numeric columns and frozen category codes in order of first appearance. Transforming fills numeric
    NULLs with the training median and maps strings to their code, -1 for NULL or unseen. Columns of the
    list that a batch lacks are added as 0 (numeric) or -1 (text); extra batch columns are dropped.
    """

    def __init__(self, columns, kinds, medians, codes: DataFrame, exclude=()):
        self.columns = list(columns)
        self.kinds = dict(kinds)
        self.medians = dict(medians)
        self.codes = codes
        self.exclude = tuple(exclude)

    @classmethod
    def fit(cls, train: DataFrame, order: str, exclude=(KEY,), max_null: float = 0.9) -> "Preparation":
        candidates = train.select(*[c for c in train.columns if c not in exclude])
        prof = sparse_columns(null_profile(candidates), max_null)
        kept = {r["column_name"] for r in prof.where("kept").collect()}
        fields = [f for f in candidates.schema.fields if f.name in kept]
        kinds = {f.name: ("text" if is_text(f.dataType) else "numeric") for f in fields}
        numeric = [f.name for f in fields if kinds[f.name] == "numeric"]
        text = [f.name for f in fields if kinds[f.name] == "text"]
        medians = fit_medians(train, numeric)
        codes = first_seen_codes(train, text, order) if text else train.sparkSession.createDataFrame(
            [], "column_name string, value string, code double")
        return cls([f.name for f in fields], kinds, medians, codes.cache(), exclude)

    def transform(self, df: DataFrame, key: str = KEY, keep=()) -> DataFrame:
        """Wide prepared table: the key, the ``keep`` columns as they are, then the training list in order,
        all double."""
        present = set(df.columns)
        text_present = [c for c in self.columns if self.kinds[c] == "text" and c in present]
        encoded = encode_columns(df, self.codes, text_present, unseen=-1.0, null_value=-1.0) if text_present else df
        exprs = [F.col(key), *[F.col(c) for c in keep]]
        for c in self.columns:
            if c not in present:
                exprs.append(F.lit(0.0 if self.kinds[c] == "numeric" else -1.0).alias(c))
            elif self.kinds[c] == "numeric":
                med = self.medians.get(c)
                v = F.col(c).cast("double")
                exprs.append((F.coalesce(v, F.lit(med)) if med is not None else v).alias(c))
            else:
                exprs.append(F.col(c).cast("double").alias(c))
        return encoded.select(*exprs)

    def save(self, path: str) -> None:
        spark = self.codes.sparkSession
        meta = json.dumps({"columns": self.columns, "kinds": self.kinds, "medians": self.medians,
                           "exclude": list(self.exclude)})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/meta")
        self.codes.write.mode("errorifexists").parquet(f"{path}/codes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        codes = spark.read.parquet(f"{path}/codes")
        return cls(meta["columns"], meta["kinds"], meta["medians"], codes, meta["exclude"])


class RatePreparation:
    """Preparation of labelled rows for learners, fitted on training rows and saved with the model.

    Numeric NULLs take the training median and text NULLs the training mode. A text column of more than ``max_card``
    values becomes the fraud rate of each value, any other a code. A value that training rows never had gets their
    overall fraud rate, or -1 as a code. Columns that a batch lacks are 0 (numeric) or -1 (text); others are ignored.
    """

    def __init__(self, kinds: dict, fills: dict, codes: DataFrame, prior: float):
        self.kinds, self.fills, self.codes, self.prior = kinds, fills, codes, prior

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    def _of_kind(self, kind: str, df: DataFrame) -> list[str]:
        return [c for c, k in self.kinds.items() if k == kind and c in df.columns]

    @classmethod
    def fit(cls, train: DataFrame, order: str, exclude=(KEY, LABEL), ordinal: str = "sorted", max_null: float = 0.9,
            max_card: int = 50) -> "RatePreparation":
        """``order`` numbers values by first appearance when ``ordinal`` is 'first_seen'."""
        prof = sparse_columns(null_profile(train.select(*[c for c in train.columns if c not in exclude])), max_null)
        kept = {r["column_name"] for r in prof.where("kept").collect()}
        fields = [f for f in train.schema.fields if f.name in kept]
        text = [f.name for f in fields if is_text(f.dataType)]
        fills = {**fit_medians(train, [f.name for f in fields if f.name not in text]), **fit_modes(train, text)}
        filled, spark = fill(train, fills), train.sparkSession
        codes, many = spark.createDataFrame([], "column_name string, value string, code double"), set()
        if text:
            stats = spark.read.parquet(write_table(category_stats(filled, text), f"{output_dir(spark, 'categories')}/stats"))
            sizes = stats.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
            many = {r["column_name"] for r in sizes if r["n"] > max_card}
            few = [c for c in text if c not in many]
            codes = stats.where(F.col("column_name").isin(list(many))).select("column_name", "value", F.col("rate").alias("code"))
            if few:
                codes = codes.unionByName(sorted_codes(stats.where(F.col("column_name").isin(few))) if ordinal == "sorted"
                                          else first_seen_codes(filled, few, order))
        prior = train.agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
        kinds = {f.name: "rate" if f.name in many else "code" if f.name in text else "numeric" for f in fields}
        return cls(kinds, fills, codes, prior or 0.0)

    def transform(self, df: DataFrame, key: str = KEY, keep=()) -> DataFrame:
        """The key, the ``keep`` columns as they are, then every training column as a number."""
        filled = fill(df, self.fills)
        return self._numbers(encode_columns(filled, self.codes, self._of_kind("rate", df), unseen=self.prior, null_value=self.prior), key, keep)

    def transform_training(self, df: DataFrame, key: str = KEY, keep=(), folds: int = 5, seed: int = 42) -> DataFrame:
        """As :meth:`transform`, for the rows that it was fitted on.

        A row's fraud rates come from the rows of other folds, so its own label isn't among its inputs.
        """
        filled, rated = fill(df, self.fills), self._of_kind("rate", df)
        if rated:
            fold = F.pmod(keyed_hash("fold", seed, F.col(key)), F.lit(folds)).cast("string")
            filled = filled.withColumns({c: F.concat(fold, F.lit(":"), c) for c in rated})
            cells = filled.select(LABEL, *rated).unpivot([LABEL], rated, "column_name", "value").where("value is not null")
            own = cells.groupBy("column_name", "value").agg(F.count(LABEL).alias("n"), F.sum(F.col(LABEL).cast("double")).alias("frauds"))
            everywhere = Window.partitionBy("column_name", F.expr("substring(value, instr(value, ':'))"))
            others = own.select("column_name", "value", F.try_divide(F.sum("frauds").over(everywhere) - F.col("frauds"),
                                                                     F.sum("n").over(everywhere) - F.col("n")).alias("code"))
            filled = encode_columns(filled, others, rated, unseen=self.prior, null_value=self.prior)
        return self._numbers(filled, key, keep)

    def _numbers(self, df: DataFrame, key: str, keep) -> DataFrame:
        """The last step of both: codes instead of text, and the training columns in their order."""
        encoded = encode_columns(df, self.codes, self._of_kind("code", df), unseen=-1.0, null_value=-1.0)
        absent = {"numeric": 0.0, "code": -1.0, "rate": -1.0}
        return encoded.select(key, *keep, *[
            (F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) if c in df.columns else F.lit(absent[kind])).alias(c)
            for c, kind in self.kinds.items()])

    def save(self, path: str) -> None:
        meta = json.dumps({"kinds": self.kinds, "fills": self.fills, "prior": self.prior})
        self.codes.write.parquet(f"{path}/codes")
        self.codes.sparkSession.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatePreparation":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(meta["kinds"], meta["fills"], spark.read.parquet(f"{path}/codes"), meta["prior"])


def long_prepared(prepared: DataFrame, columns, key: str = KEY) -> DataFrame:
    """(key, column_name, position, value) for every column of a prepared wide table."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)]
    return prepared.select(key, F.inline(F.array(*entries)))

