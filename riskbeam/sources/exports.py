"""CSV exports whose column types are not known: missing-value words become NULL and numbers become numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cells that mean a missing value, quoted or not.
MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"


def read_text_cells(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, as written; cells may hold commas, doubled quotes and line breaks."""
    raw = spark.read.options(header=True, multiLine=True, escape='"', inferSchema=False).csv(path)
    return raw.select(*[F.when(~raw[f"`{c}`"].isin(*MISSING), raw[f"`{c}`"]).alias(c) for c in raw.columns])


def column_types(cells: DataFrame) -> dict[str, str]:
    """'bigint', 'double' or 'string' for each column of text, in one pass.

    What a task finds about a column is three flags, which merge in any order. A column without values is 'double'.
    """
    long = cells.select(F.inline(F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").alias("value"))
                                           for i, c in enumerate(cells.columns)]))).where("value is not null")
    whole = F.col("value").rlike(WHOLE) & F.expr("try_cast(value as bigint)").isNotNull()
    found = {r["position"]: r for r in long.groupBy("position").agg(
        F.bool_and(whole).alias("whole"), F.bool_and(F.col("value").rlike(DECIMAL)).alias("decimal")).collect()}
    return {c: "double" if i not in found else "bigint" if found[i]["whole"] else "double" if found[i]["decimal"] else "string"
            for i, c in enumerate(cells.columns)}


def typed(cells: DataFrame, types: dict[str, str]) -> DataFrame:
    return cells.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in cells.columns])


def column_report(table: DataFrame, name: str) -> DataFrame:
    """(table_name, column_name, position, type, missing_cells, distinct_values, total) of a typed table."""
    kinds = dict(table.dtypes)
    cells = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.lit(kinds[c]).alias("type"),
                      F.col(f"`{c}`").cast("string").alias("value"),
                      (F.lit(None) if kinds[c] == "string" else F.col(f"`{c}`")).cast("double").alias("number"))
             for i, c in enumerate(table.columns, 1)]
    # Equal values are merged before they are counted, so no task holds all of a column.
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "position", "type", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("number").alias("part"))
    report = values.groupBy("column_name", "position", "type").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing_cells"),
        F.count("value").alias("distinct_values"), F.sum("part").alias("total"))
    return report.select(F.lit(name).alias("table_name"), *report.columns)


def load_exports(spark: SparkSession, paths: dict[str, str], folder: str) -> DataFrame:
    """Writes every export as a typed Parquet table into ``folder`` and reports on all their columns."""
    reports = None
    for name, path in paths.items():
        cells = read_text_cells(spark, path)
        typed(cells, column_types(cells)).write.parquet(f"{folder}/{name}.parquet")
        report = column_report(spark.read.parquet(f"{folder}/{name}.parquet"), name)
        reports = report if reports is None else reports.unionByName(report)
    return reports
