"""Column expressions shared by the operators: missing values, keyed randomness and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_text(f.dataType) and f.name not in exclude]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL, so that it never sorts above real numbers or counts as a value."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def keyed_hash(salt: str, seed: int, key: Column) -> Column:
    """A 32-bit draw from the first 8 hex digits of md5('salt:seed:key').

    It depends on the key alone, so results do not change with partitioning or file order, and any SQL
    engine with md5 reproduces it.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_uniform(salt: str, seed: int, key: Column) -> Column:
    """A uniform draw in [0, 1) from :func:`keyed_hash`."""
    return keyed_hash(salt, seed, key) / F.lit(4294967296.0)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, with 0 when the denominator is 0 (the convention of the quality metrics)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def half_up(x: Column) -> Column:
    """Round half up to an integer, for non-negative inputs."""
    return F.floor(x + F.lit(0.5)).cast("bigint")
