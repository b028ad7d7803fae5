"""Parsing of scoring-service request bodies.

A body is JSON ``{"features": {name: number}, "true_label": 0|1}``. Bodies are parsed once into Spark's
VARIANT type, which keeps JSON types, so a number can be told apart from a string that looks like one.
Everything is built-in SQL, so the same parser runs in batch jobs and in streaming queries.

error_type:
- ``internal_error``: the body is not a JSON object; or ``features`` is neither an object nor empty; or a
  model feature holds a non-null value that is not a JSON number.
- ``empty_payload``: otherwise, when ``features`` is absent, null, or empty (an empty object, string or
  array, zero or false).
Unknown feature names are ignored whatever their values; names are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four inputs whose absence the service tracks (the missing-input rate and drift use these).
EXPECTED_FEATURES = ("TransactionAmt", "card1", "card2", "addr1")

#: Variant types that are JSON numbers.
NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _path(feature: str) -> str:
    """The JSON path of a feature, written for use inside a single-quoted SQL string."""
    if feature.replace("_", "a").isalnum() and feature.isascii():
        return f"$.features.{feature}"
    return "$.features[\\'" + feature.replace("'", "") + "\\']"


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns whose values later steps only read.

    As output of a generator with one row they can't be merged into the filters and columns that use them, each of which
    would parse the body again for every place that names it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def parse_requests(df: DataFrame, model_features, body: str = "body", expected=EXPECTED_FEATURES) -> DataFrame:
    """Adds error_type, true_label, missing_rate and one double column per model or expected feature.

    Feature columns hold the value when it is a JSON number, else NULL. missing_rate is the share of
    ``expected`` features that are absent or null, NULL for rejected requests.
    """
    names = list(dict.fromkeys([*model_features, *expected]))
    inputs, types = ({f: f"_rb_{kind}{i}" for i, f in enumerate(names)} for kind in ("input", "type"))
    parsed = _computed_once(df, _rb_body=F.expr(f"try_parse_json({body})"))
    parts = _computed_once(parsed, _rb_features=F.expr("variant_get(_rb_body, '$.features')"),
                           **{inputs[f]: F.expr(f"variant_get(_rb_body, '{_path(f)}')") for f in names})
    typed = _computed_once(parts, **{types[f]: F.schema_of_variant(inputs[f]) for f in names})
    is_object = F.schema_of_variant("_rb_body").startswith("OBJECT")
    feats_type = F.schema_of_variant("_rb_features")
    feats_object = feats_type.startswith("OBJECT")
    feats_empty = (
        F.col("_rb_features").isNull() | (feats_type == "VOID") | (feats_type == "OBJECT<>")
        | (~feats_object & (
            F.expr("try_variant_get(_rb_features, '$', 'string') = ''")
            | F.expr("size(try_variant_get(_rb_features, '$', 'array<variant>')) = 0")
            | F.expr("try_variant_get(_rb_features, '$', 'double') = 0")
            | F.expr("try_variant_get(_rb_features, '$', 'boolean') = false")))
    )
    # A value that is present but no number.
    other = {f: F.col(inputs[f]).isNotNull() & (F.col(types[f]) != "VOID") & ~F.col(types[f]).rlike(NUMBER) for f in names}
    bad_value = F.lit(False)
    for f in model_features:
        bad_value = bad_value | other[f]
    error = (
        F.when(F.col("_rb_body").isNull() | ~is_object, F.lit("internal_error"))
        .when(feats_empty, F.lit("empty_payload"))
        .when(~feats_object, F.lit("internal_error"))
        .when(bad_value, F.lit("internal_error"))
    )
    values = {f: F.when(F.col(types[f]).rlike(NUMBER), F.expr(f"try_variant_get({inputs[f]}, '$', 'double')")) for f in names}
    missing = sum((F.when(~F.coalesce(F.col(types[f]).rlike(NUMBER) | other[f], F.lit(False)), 1).otherwise(0) for f in expected), F.lit(0))
    found = _computed_once(
        typed,
        error_type=error,
        true_label=F.expr("try_variant_get(_rb_body, '$.true_label', 'int')"),
        **values,
        _rb_missing=missing / F.lit(float(len(expected))),
    )
    return found.select(*df.columns, "error_type", "true_label", *names,
                        F.when(F.col("error_type").isNull(), F.col("_rb_missing")).alias("missing_rate"))
