"""Statistics and encodings of the preparation against values worked out by hand or by Spark's own functions."""

from __future__ import annotations

import random
from statistics import median, mode

import pytest

from riskbeam.operators import prepare
from riskbeam.operators.prepare import RatePreparation
from riskbeam.plans import preparation
from riskbeam.sources.tables import KEY, LABEL


def test_medians_and_modes_of_many_columns(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, draw.randint(-5, 5)]), draw.random(), None, draw.choice(["b", "a", None]), "x") for _ in range(301)]
    table = spark.createDataFrame(rows, "a int, b double, c double, d string, e string").repartition(5)
    columns = list(zip(*rows))
    assert prepare.fit_medians(table, ["a", "b", "c"]) == {
        "a": median(v for v in columns[0] if v is not None), "b": median(columns[1]), "c": None}
    assert prepare.fit_modes(table, ["d", "e"]) == {"d": mode(sorted(v for v in columns[3] if v)), "e": "x"}
    assert prepare.fit_medians(table.limit(0), ["a"]) == {"a": None} and prepare.fit_modes(table.limit(0), ["d"]) == {"d": None}


def test_training_rows_get_rates_from_other_folds(spark, tmp_path):
    rows = [(i, int(i % 3 == 0), f"v{i % 4}", "LR"[i % 2], float(i), 0) for i in range(60)] + [(60, 1, "alone", None, None, 0)]
    train = spark.createDataFrame(rows, f"{KEY} long, {LABEL} int, shop string, side string, amount double, row_idx long")
    prep = RatePreparation.fit(train, "row_idx", (KEY, LABEL, "row_idx"), max_card=3)
    prior = 21 / 61
    assert prep.columns == ["shop", "side", "amount"] and prep.prior == pytest.approx(prior)
    own = {r[KEY]: r for r in prep.transform_training(train).collect()}
    assert own[60]["shop"] == pytest.approx(prior)  # no other row has this value
    folds = {(r["shop"]) for k, r in own.items() if k % 4 == 1 and k < 60}
    assert len(folds) > 1 and all(0 < rate < 1 for rate in folds)
    prep.save(f"{tmp_path}/saved")
    batch = spark.createDataFrame([(1, "v1", "R"), (2, "new", "?"), (3, None, None)], f"{KEY} long, shop string, side string")
    got = {r[KEY]: tuple(r)[1:] for r in RatePreparation.load(spark, f"{tmp_path}/saved").transform(batch).collect()}
    assert got == {1: (pytest.approx(1 / 3), 1.0, 0.0), 2: (pytest.approx(prior), -1.0, 0.0), 3: (pytest.approx(1 / 3), 0.0, 0.0)}


def test_the_table_of_all_columns_is_not_kept_in_memory(spark, sf0001):
    halves, prep, _ = preparation.fitted_preparation(spark, sf0001)
    assert not halves.is_cached and prep.columns
