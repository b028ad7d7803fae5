"""Transaction jobs against their SQL statements, and worked cases of the profile and sampling operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskbeam.operators import ordering, profile, sampling
from riskbeam.plans import transactions as plans
from tests.conftest import assert_same

TABLES = ["card_txn"]

CASES = [
    ("table_summary_by_period", plans.TABLE_SUMMARY_BY_PERIOD_SQL),
    ("class_balance", plans.CLASS_BALANCE_SQL),
    ("fraud_rate_by_time_bin", plans.FRAUD_RATE_BY_TIME_BIN_SQL),
    ("amount_density_by_class", plans.AMOUNT_DENSITY_BY_CLASS_SQL),
    ("row_index_by_time", plans.ROW_INDEX_BY_TIME_SQL),
    ("temporal_split", plans.TEMPORAL_SPLIT_SQL),
    ("equal_count_windows_job", plans.EQUAL_COUNT_WINDOWS_SQL),
    ("keep_newest_rows", plans.KEEP_NEWEST_ROWS_SQL),
    ("min_support_windows", plans.MIN_SUPPORT_WINDOWS_SQL),
    ("stratified_split", plans.STRATIFIED_SPLIT_SQL),
    ("undersample_majority", plans.UNDERSAMPLE_MAJORITY_SQL),
    ("sample_rows", plans.SAMPLE_ROWS_SQL),
    ("class_weights", plans.CLASS_WEIGHTS_SQL),
    ("stress_scale_amounts", plans.STRESS_SCALE_AMOUNTS_SQL),
    ("stress_replace_values", plans.STRESS_REPLACE_VALUES_SQL),
    ("stress_ramp_windows", plans.STRESS_RAMP_WINDOWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sql, sf001, TABLES)


def test_time_bins_are_right_closed(spark):
    df = spark.createDataFrame([(t, 0) for t in (0, 5, 10, 11, 20)], "TransactionDT long, isFraud int")
    rows = profile.rate_by_time_bin(df, bins=4).orderBy("bin").collect()
    assert [(r["bin"], r["rows"]) for r in rows] == [(0, 2), (1, 1), (2, 1), (3, 1)]


def test_density_bins_are_left_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 5, 10, 11, 20)], "v double")
    rows = profile.density_histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [1, 1, 2, 1]


def test_density_widens_a_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.density_histogram(df, "v", 2).orderBy("bin").collect()
    assert [(r["bin_start"], r["rows"]) for r in rows] == [(2.5, 0), (3.0, 2)]


def test_split_counts_and_disjointness(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(100)], "TransactionID long, isFraud int")
    split = sampling.stratified_split(df)
    counts = {(r["isFraud"], r["is_test"]): r["count"] for r in split.groupBy("isFraud", "is_test").count().collect()}
    assert counts == {(0, True): 18, (0, False): 72, (1, True): 2, (1, False): 8}
    assert split.select("TransactionID").distinct().count() == 100


def test_split_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, i % 7 == 0) for i in range(500)], "TransactionID long, f boolean").select(
        "TransactionID", F.col("f").cast("int").alias("isFraud"))
    a = {r[0] for r in sampling.stratified_split(df).where("is_test").select("TransactionID").collect()}
    b = {r[0] for r in sampling.stratified_split(df.repartition(7)).where("is_test").select("TransactionID").collect()}
    assert a == b


def test_undersample_balances(spark):
    df = spark.createDataFrame([(i, 1 if i < 10 else 0) for i in range(100)], "TransactionID long, isFraud int")
    counts = {r["isFraud"]: r["count"] for r in sampling.undersample(df).groupBy("isFraud").count().collect()}
    assert counts == {0: 10, 1: 10}


def test_undersample_moves_keys_only(spark):
    df = spark.createDataFrame([(i, int(i < 10), "x") for i in range(100)], "TransactionID long, isFraud int, other string")
    plan = sampling.undersample(df)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_split_and_undersample_cut_between_equal_keys(spark):
    df = spark.createDataFrame([(i // 10, int(i < 30)) for i in range(100)], "TransactionID long, isFraud int")
    counts = {(r["isFraud"], r["is_test"]): r["count"] for r in sampling.stratified_split(df).groupBy("isFraud", "is_test").count().collect()}
    assert counts == {(0, True): 14, (0, False): 56, (1, True): 6, (1, False): 24}
    assert {r["count"] for r in sampling.undersample(df).groupBy("isFraud").count().collect()} == {30}


def test_windows_drop_remainder(spark):
    df = spark.createDataFrame([(i, i) for i in range(30)], "TransactionID long, TransactionDT long")
    w = ordering.equal_count_windows(ordering.time_index(df, total="n"), 12, 2)
    counts = {r["window"]: r["count"] for r in w.groupBy("window").count().collect()}
    assert counts[None] == 4 and all(counts[i] == 2 for i in range(1, 13)) and w.count() == 28


def test_temporal_split_eleven_rows(spark):
    df = spark.createDataFrame([(i, i // 2) for i in range(11)], "TransactionID long, TransactionDT long")
    p = ordering.temporal_split(ordering.time_index(df, total="n"))
    counts = {r["period"]: r["count"] for r in p.groupBy("period").count().collect()}
    assert counts == {"early": 5, "middle": 3, "late": 3}


def test_row_index_splits_tied_times(spark):
    # One time value holds a third of the rows: the index must still be exact and unique.
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "TransactionID long, TransactionDT long")
    got = ordering.time_index(df).orderBy("row_idx").select("TransactionID").collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r[0] for r in got] == [r[0] for r in want]


def test_row_index_evaluates_its_input_twice(spark):
    evaluated = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            evaluated.add(len(rows))
            yield rows

    df = spark.range(1_000).mapInPandas(counted, "id long")
    got = ordering.row_index(df, ["id"], total="n").where("row_idx = id and n = 1000")
    assert got.count() == 1_000 and evaluated.value <= 2_000
