"""Monitoring jobs: request parsing, drift, quantile interpolation, alert states and SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskbeam.plans import monitoring as plans
from riskbeam.sources.requests import parse_requests
from tests.conftest import assert_same

CASES = [
    ("latency_histogram", plans.LATENCY_HISTOGRAM_SQL),
    ("score_histogram", plans.SCORE_HISTOGRAM_SQL),
    ("instance_liveness", plans.INSTANCE_LIVENESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(plans, name)(spark, sf001), sql, sf001, ["score_responses"])


def test_parse_error_types(spark):
    # Bodies made up for the test: valid, empty, malformed, non-numeric, unknown and odd shapes.
    bodies = [
        ('{"features": {"card1": 5, "TransactionAmt": 1.5, "x": "s"}, "true_label": 1}', None, 1),
        ('{"features": {}}', "empty_payload", None),
        ('{bad', "internal_error", None),
        ('{"features": {"card1": "x"}}', "internal_error", None),
        ('{"features": {"card1": "12"}}', "internal_error", None),
        ('{"true_label": 0}', "empty_payload", 0),
        ('{"features": null}', "empty_payload", None),
        ('[1, 2]', "internal_error", None),
        ('{"features": {"card1": null, "Ém": "x"}, "true_label": null}', None, None),
        ('{"features": {"card1": true}}', "internal_error", None),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(bodies)], "id int, body string")
    got = {r["id"]: (r["error_type"], r["true_label"]) for r in parse_requests(df, ["card1", "TransactionAmt"]).collect()}
    assert got == {i: (e, lab) for i, (_, e, lab) in enumerate(bodies)}


def test_missing_rate(spark):
    df = spark.createDataFrame([('{"features": {"TransactionAmt": 1.0, "card1": 2, "card2": null}}',)], "body string")
    assert parse_requests(df, ["card1"]).first()["missing_rate"] == 0.5


def test_drift_example(spark):
    v = F.col("v")
    df = spark.createDataFrame([(529.0,), (1714.0,), (5000.0,)], "v double")
    drift = F.least(F.abs(v - 134.0) / (395.0 + 1e-9) / 5.0, F.lit(1.0))
    got = [round(r[0], 6) for r in df.select(drift).collect()]
    assert got == [0.2, 0.8, 1.0]


def test_rolling_quality_window(spark):
    # 120 labelled pairs made up for the test: the first 20 are true positives, the rest true negatives.
    base = dt.datetime(2026, 3, 1)
    rows = [(i, base + dt.timedelta(seconds=i), 1 if i < 20 else 0, 1 if i < 20 else 0) for i in range(120)]
    pairs = spark.createDataFrame(rows, "request_id long, received_at timestamp, y int, p int")
    out = {r["seq"]: r for r in plans.rolling_counts(pairs, block=100).collect()}
    assert min(out) == 10 and max(out) == 120
    assert out[100]["tp"] == 20 and out[101]["tp"] == 19 and out[119]["tp"] == 1 and out[120]["tp"] == 0
    assert out[120]["tn"] == 100 and out[120]["recall"] == 0.0


def test_served_jobs_run(spark, sf001):
    counters = plans.request_counters(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/score_responses.parquet").dropDuplicates()
    joined = lines.join(spark.read.parquet(f"{sf001}/score_requests.parquet").select("request_id"), "request_id")
    total = counters.where("counter = 'requests'").agg(F.sum("value")).first()[0]
    assert total == joined.count()
    q = plans.latency_quantiles(spark, sf001)
    assert q.where("seconds < 0 OR seconds > 2.5").count() == 0


def test_baseline_and_served_numbers(spark):
    tx = spark.createDataFrame([(1, 0, 5, 10.0), (2, 1, 6, 14.0), (3, 0, 7, None)],
                               "TransactionID long, isFraud int, TransactionDT long, C1 double")
    assert [tuple(r) for r in plans.fit_baseline(tx).collect()] == [("C1", 2, 12.0, pytest.approx(8 ** 0.5))]
    # Bodies made up for the test: numbers, a null, text and a name in another case.
    bodies = [('{"features": {"C1": 3, "c1": 4.5, "D1": null, "\u00c9": 1e2}}',), ('{"features": {"C1": 7}}',)]
    got = sorted(tuple(r) for r in plans.served_numbers(spark.createDataFrame(bodies, "body string")).collect())
    assert got == [("C1", 3.0), ("C1", 7.0), ("c1", 4.5), ("\u00c9", 100.0)]


def test_refitted_baseline_counts_like_the_drift_scores(spark, sf0001):
    rows = {r["feature"]: r for r in plans.refit_drift_baseline(spark, sf0001).collect()}
    served = {r["feature"]: r["count"] for r in plans.feature_drift_scores(spark, sf0001).groupBy("feature").count().collect()}
    assert len(rows) > 60 and {f: rows[f]["served_values"] for f in served} == served
    assert all(0 <= r["flagged_values"] <= r["served_values"] for r in rows.values())


def test_seconds_by_colour(spark):
    day = 86_400_000_000
    series = spark.createDataFrame(
        [("recall", day - 10_000_000, 0.75), ("recall", day, 0.85), ("recall", day + 10_000_000, 0.1),
         ("recall", day + 20_000_000, None), ("drift_card1", day, 0.7), ("precision", day, 0.5)],
        "series string, tick_us long, value double")
    got = sorted(tuple(r) for r in plans.seconds_by_colour(plans.coloured_ticks(series, 10)).collect())
    assert got == [(dt.date(1970, 1, 1), "recall", 0, 10, 0), (dt.date(1970, 1, 2), "drift_card1", 0, 0, 10),
                   (dt.date(1970, 1, 2), "recall", 10, 0, 10)]


def test_daily_report_agrees_with_gauges(spark, sf0001):
    total = F.sum(F.col("green_seconds") + F.col("yellow_seconds") + F.col("red_seconds"))
    report = plans.daily_status_report(spark, sf0001).cache()
    assert report.groupBy("day", "series").agg(total.alias("s")).where("s > 86400").count() == 0
    got = {r["series"]: r["s"] for r in report.groupBy("series").agg(total.alias("s")).collect()}
    ticks = plans.gauge_samples(spark, sf0001).where("gauge != 'precision' and value is not null")
    want = {r["gauge"]: 10 * r["count"] for r in ticks.groupBy("gauge").count().collect()}
    assert got.pop("latency_p95") > 0 and got == want


def test_filtered_requests_are_parsed_once(spark):
    # Made-up request bodies for the test.
    df = spark.createDataFrame([(1, '{"features": {"card1": 7}}'), (2, "no json")], "id int, body string")
    accepted = parse_requests(df, ["card1", "C1"]).where("error_type is null and card1 > 0")
    plan = accepted._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.replace("_", "").count("parsejson") == 1
    assert [(r["id"], r["card1"]) for r in accepted.collect()] == [(1, 7.0)]


def test_gauges_parse_each_request_body_once(spark, sf0001, monkeypatch):
    calls = []

    def parse(*args):
        calls.append(args)
        return parse_requests(*args)

    monkeypatch.setattr(plans, "parse_requests", parse)
    gauges = {r["gauge"] for r in plans.gauge_updates(spark, sf0001).select("gauge").distinct().collect()}
    assert {"recall", "missing_rate", "drift_card1"} <= gauges and len(calls) == 1
