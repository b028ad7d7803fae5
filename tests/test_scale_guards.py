"""NULL values in histograms, result columns of the drift scores, and lookups that outgrow a broadcast."""

from __future__ import annotations

import pytest

from riskbeam.operators import ordering, profile
from riskbeam.plans import evaluation, monitoring, preparation
from riskbeam.sources import tables
from riskbeam.sources.tables import distinct_rows


def test_clipped_histogram_ignores_nulls(spark):
    df = spark.createDataFrame([(None,), (5.0,), (7.0,), (9000.0,)], "v double")
    got = profile.density_histogram(df, "v", 5, clip=(0, 100)).orderBy("bin").collect()
    assert sum(r["rows"] for r in got) == 3 and got[0]["bin_start"] == 5.0


def test_drift_scores_return_their_columns(spark, sf0001, monkeypatch):
    broadcast = monitoring.feature_drift_scores(spark, sf0001)
    assert broadcast.columns == ["request_id", "feature", "value", "drift", "flagged"]
    monkeypatch.setattr(monitoring, "SMALL_TABLE_ROWS", 0)
    shuffled = monitoring.feature_drift_scores(spark, sf0001)
    assert shuffled.exceptAll(broadcast).count() == 0 and shuffled.count() == broadcast.count()


def test_group_index_is_the_same_without_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([(i % 3 == 0, i) for i in range(50)], "label boolean, id long")
    want = sorted(ordering.group_row_index(df, ["label"], ["id"]).collect())
    monkeypatch.setattr(ordering, "BROADCAST_GROUPS", 0)
    assert sorted(ordering.group_row_index(df, ["label"], ["id"]).collect()) == want
    assert [r["rank_in_group"] for r in want if r["label"]] == list(range(17))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    evaluation.business_cost_by_model,
    evaluation.cheapest_threshold,
    evaluation.class_report,
    evaluation.evaluate_registered_models,
    evaluation.roc_curve_points,
    evaluation.pr_curve_points,
    evaluation.best_model_by_auc,
])
def test_labels_are_not_broadcast_to_the_scores(spark, tmp_path, job):
    spark.createDataFrame([(i, i % 2, i) for i in range(8)], "TransactionID long, isFraud int, TransactionDT long").write.parquet(
        f"{tmp_path}/card_txn.parquet")
    spark.createDataFrame([(i, "m", i / 8) for i in range(8)], "TransactionID long, model string, score double").write.parquet(
        f"{tmp_path}/txn_scores.parquet")
    plan = _plan(job(spark, str(tmp_path)))
    assert "SortMergeJoin [TransactionID" in plan and "BroadcastHashJoin [TransactionID" not in plan


def test_approximate_medians_fill_cells_without_a_join(spark, tmp_path):
    rows = [(1, 0, 10, 5.0, None), (2, 1, 20, None, None), (3, 0, 30, 7.0, None), (3, 0, 30, 7.0, None), (4, 0, 40, 9.0, None)]
    spark.createDataFrame(rows, "TransactionID long, isFraud int, TransactionDT long, a double, b int").write.parquet(f"{tmp_path}/card_txn.parquet")
    cells = preparation.impute_median_approx(spark, str(tmp_path))
    assert "Join" not in _plan(cells)
    got = {(r["TransactionID"], r["column_name"]): (r["filled"], r["value"]) for r in cells.collect()}
    assert got == {(1, "a"): (False, 5.0), (2, "a"): (True, 7.0), (3, "a"): (False, 7.0), (4, "a"): (False, 9.0)} | {
        (i, "b"): (True, None) for i in (1, 2, 3, 4)}


def test_replays_are_dropped_without_an_aggregate_for_each_column(spark):
    rows = [(1, "a", float("nan")), (1, "a", float("nan")), (2, None, 2.0), (3, "c", 3.0), (3, "c", 3.0)]
    distinct = distinct_rows(spark.createDataFrame(rows, "TransactionID long, a string, b double"))
    assert "first(" not in _plan(distinct)
    assert sorted(map(tuple, distinct.collect())) == [(1, "a", None), (2, None, 2.0), (3, "c", 3.0)]


def test_more_cells_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    rows = [(i % 90, i % 2, float(i % 90)) for i in range(180)]
    spark.createDataFrame(rows, "TransactionID long, isFraud int, a double").write.parquet(f"{tmp_path}/card_txn.parquet")
    monkeypatch.setattr(tables, "CELLS_PER_TASK", 27)
    wide, narrow = tables.transactions(spark, str(tmp_path)), tables.transactions(spark, str(tmp_path), ["isFraud"])
    assert wide.count() == narrow.count() == 90
    assert wide.rdd.getNumPartitions() == 20 and narrow.rdd.getNumPartitions() == 14
