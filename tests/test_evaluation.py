"""Evaluation jobs against their SQL statements, and the worked cases of the metric operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskbeam.operators import evaluation as ev
from riskbeam.plans import evaluation as plans
from tests.conftest import assert_same

TABLES = ["card_txn", "txn_scores"]

CASES = [
    ("evaluate_registered_models", plans.EVALUATE_REGISTERED_MODELS_SQL),
    ("class_report", plans.CLASS_REPORT_SQL),
    ("roc_curve_points", plans.ROC_CURVE_POINTS_SQL),
    ("pr_curve_points", plans.PR_CURVE_POINTS_SQL),
    ("business_cost_by_model", plans.BUSINESS_COST_BY_MODEL_SQL),
    ("cheapest_threshold", plans.CHEAPEST_THRESHOLD_SQL),
    ("evaluation_history", plans.EVALUATION_HISTORY_SQL),
    ("metrics_by_product", plans.METRICS_BY_PRODUCT_SQL),
    ("best_model_by_auc", plans.BEST_MODEL_BY_AUC_SQL),
    ("window_metrics", plans.WINDOW_METRICS_SQL),
    ("retrain_decisions", plans.RETRAIN_DECISIONS_SQL),
    ("policy_comparison", plans.POLICY_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sql, sf001, TABLES)


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)], "isFraud int, score double")
    assert ev.roc_auc(df).collect()[0]["auc"] == pytest.approx(0.875)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.4)], "isFraud int, score double")
    assert ev.roc_auc(df).collect()[0]["auc"] is None


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0.1), (1, 0.2)], "isFraud int, score double")
    m = ev.binary_metrics(ev.confusion(ev.with_prediction(df))).collect()[0]
    assert (m["precision"], m["recall"], m["f1"]) == (0.0, 0.0, 0.0)


def test_cost_example(spark):
    counts = spark.createDataFrame([(3, 7)], "fn long, fp long")
    assert ev.business_cost(counts).collect()[0]["cost"] == 1570


def test_gate_is_inclusive(spark):
    df = spark.createDataFrame([(0.85,), (0.8499,), (None,)], "auc double")
    assert [r["passed"] for r in ev.gate(df).collect()] == [True, False, False]


def test_auc_survives_repartitioning(spark, sf001):
    from riskbeam.sources.tables import scored_rows

    scored = scored_rows(spark, sf001)
    a = {r["model"]: r["auc"] for r in ev.roc_auc(scored, ["model"]).collect()}
    b = {r["model"]: r["auc"] for r in ev.roc_auc(scored.repartition(13), ["model"], ).collect()}
    assert a == pytest.approx(b)


def test_cheapest_threshold_example(spark):
    df = spark.createDataFrame([("a", 0, 0.2), ("a", 1, 0.4), ("a", 1, 0.9), ("b", 0, 0.3), ("b", 0, 0.9)],
                               "model string, isFraud int, score double")
    got = {r["model"]: tuple(r)[1:] for r in ev.cheapest_threshold(df, ["model"]).collect()}
    assert got == {"a": (0.4, 0, 0, 0, 500, 500), "b": (None, 0, 0, 0, 10, 10)}


def test_history_is_stable_when_repeated(spark, sf0001):
    first = plans.evaluation_history(spark, sf0001).collect()
    assert first and sorted(first, key=str) == sorted(plans.evaluation_history(spark, sf0001).collect(), key=str)


def test_area_is_summed_over_ranges_without_a_join(spark):
    rows = [(g, i * 7 % 5 == 0, None if i == 9 else i * 31 % 97 / 97.0) for g in "ab" for i in range(200 if g == "a" else 60)]
    scored = spark.createDataFrame(rows, "g string, y boolean, score double").withColumn("isFraud", F.col("y").cast("int"))
    auc = ev.roc_auc(scored, ["g"])
    assert "Join" not in auc._jdf.queryExecution().optimizedPlan().toString()

    def by_pairs(group):
        own = [(y, -1.0 if s is None else s) for g, y, s in rows if g == group]
        pairs = [(p > n) + (p == n) / 2 for y, p in own if y for z, n in own if not z]
        return sum(pairs) / len(pairs)

    assert {r["g"]: r["auc"] for r in auc.collect()} == pytest.approx({g: by_pairs(g) for g in "ab"})
