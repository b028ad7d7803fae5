"""A saved model and its preparation, used on batches that differ from the training rows."""

from __future__ import annotations

import pytest
from riskbeam.operators.prepare import Preparation
from riskbeam.sources.tables import KEY, LABEL


def _by_id(scores):
    return {r[KEY]: r["probability"] for r in scores.collect()}


def test_missing_columns_take_defaults(spark, tmp_path):
    train = spark.createDataFrame([(1, 0, 2.0, "a", 0), (2, 1, 4.0, "b", 1)],
                                  f"{KEY} long, {LABEL} int, C1 double, card4 string, row_idx long")
    Preparation.fit(train, order="row_idx", exclude=(KEY, LABEL, "row_idx")).save(str(tmp_path / "saved"))
    prep = Preparation.load(spark, str(tmp_path / "saved"))
    assert [tuple(r) for r in prep.transform(train.select(KEY).where(f"{KEY} = 1")).collect()] == [(1, 0.0, -1.0)]
    odd = spark.createDataFrame([(3, "b", None), (4, "z", 9.0)], f"{KEY} long, card4 string, C1 double")
    assert sorted(tuple(r) for r in prep.transform(odd).collect()) == [(3, 3.0, 1.0), (4, 9.0, -1.0)]
