"""Monitoring jobs over the scoring service's request and response logs.

The served log is the distinct response lines joined to their parsed requests. Every series (quality,
drift, missing inputs, rates, latency quantiles, liveness) is an aggregation over that log on a tick grid,
and alert rules from the ``alert_rules`` table are evaluated over those series tick by tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import numeric_columns
from riskbeam.operators import monitor
from riskbeam.operators.ordering import row_index
from riskbeam.operators.trees import load_ensembles
from riskbeam.session import output_dir
from riskbeam.sources.requests import EXPECTED_FEATURES, NUMBER, parse_requests
from riskbeam.sources.tables import KEY, LABEL, TIME, read_table, table_path, transactions, write_table

SERVING_MODEL = "gbt_v2"
STEP_RATES = 15
STEP_GAUGES = 10
# Largest rule or baseline table broadcast to a join; both are a handful of rows by nature.
SMALL_TABLE_ROWS = 10_000
DRIFT_LIMIT = 0.7


def model_features(spark: SparkSession, base_dir: str, model: str = SERVING_MODEL) -> list[str]:
    return load_ensembles(spark, table_path(base_dir, "model_trees"), [model])[model].features


def parsed_requests(spark: SparkSession, base_dir: str, model: str = SERVING_MODEL) -> DataFrame:
    """Requests with error_type, true_label, missing_rate and numeric feature columns."""
    return parse_requests(read_table(spark, base_dir, "score_requests"), model_features(spark, base_dir, model))


def monitored_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the monitoring series need of the parsed requests."""
    return parsed_requests(spark, base_dir).select(
        "request_id", "received_at", "error_type", "true_label", "missing_rate", *EXPECTED_FEATURES)


def served_log(spark: SparkSession, base_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Distinct response lines joined to their parsed requests (inner: a line needs its request).

    ``requests`` are the :func:`monitored_requests`, for jobs that have them already.
    """
    responses = read_table(spark, base_dir, "score_responses").dropDuplicates()
    return responses.join(monitored_requests(spark, base_dir) if requests is None else requests, "request_id", "inner")


def _small(df: DataFrame) -> DataFrame:
    """A lookup table, marked for broadcast if it is small; a larger one joins by shuffle."""
    return F.broadcast(df) if df.count() <= SMALL_TABLE_ROWS else df


def feature_drift_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drift of every feature value in accepted requests from its training baseline."""
    return timed_drift_scores(spark, base_dir).drop("received_at")


def timed_drift_scores(spark: SparkSession, base_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """With the time of the request, per accepted request and present expected feature: min(|v - mean| / (std + 1e-9) / 5, 1)."""
    requests = monitored_requests(spark, base_dir) if requests is None else requests
    long = feature_values(requests.where(F.col("error_type").isNull()))
    baseline = _small(read_table(spark, base_dir, "drift_baseline").select("feature", "mean", "std"))
    return score_drift(long, baseline)


def feature_values(requests: DataFrame) -> DataFrame:
    """One row per request and present expected feature: request_id, received_at, feature, value."""
    return requests.select("request_id", "received_at", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in EXPECTED_FEATURES]))).where(
        F.col("value").isNotNull())


def score_drift(values: DataFrame, baseline: DataFrame) -> DataFrame:
    """Drift of each feature value from its baseline: min(|v - mean| / (std + 1e-9) / 5, 1), flagged above 0.7.

    A feature without a baseline scores 0. ``baseline`` is the small per-feature table, already broadcast.
    """
    scored = values.join(baseline, "feature", "left").withColumn(
        "drift", F.when(F.col("mean").isNull(), F.lit(0.0)).otherwise(_drift()))
    return scored.select("request_id", "feature", "value", "drift", (F.col("drift") > DRIFT_LIMIT).alias("flagged"),
                         "received_at")


def _drift() -> Column:
    """Distance of ``value`` from the baseline's ``mean`` in units of five ``std``, 1 at most."""
    return F.least(F.abs(F.col("value") - F.col("mean")) / (F.col("std") + F.lit(1e-9)) / F.lit(5.0), F.lit(1.0))


def fit_baseline(tx: DataFrame) -> DataFrame:
    """(feature, training_values, mean, std) of every numeric column but key, label and time."""
    names = numeric_columns(tx, exclude=(KEY, LABEL, TIME))
    # One row per partition and column leaves the map side, however many transactions there are.
    cells = tx.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names])))
    return cells.groupBy("feature").agg(F.count("value").alias("training_values"), F.avg("value").alias("mean"),
                                        F.stddev_samp("value").alias("std"))


def served_numbers(requests: DataFrame) -> DataFrame:
    """(feature, value) for every JSON number among the features of requests with a valid ``body``."""
    features = F.expr("cast(variant_get(parse_json(body), '$.features') as map<string, variant>)")
    cells = requests.select(F.explode(features).alias("feature", "_value"))
    return cells.where(F.expr("schema_of_variant(_value)").rlike(NUMBER)).select(
        "feature", F.expr("cast(_value as double)").alias("value"))


def refit_drift_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """A new drift baseline fitted on the transactions, and how many served values it would flag.

    The baseline is written in the form of ``drift_baseline``.
    """
    run_dir = output_dir(spark, "refit_drift_baseline")
    fitted = spark.read.parquet(write_table(fit_baseline(transactions(spark, base_dir)), f"{run_dir}/fitted"))
    write_table(fitted.select("feature", "mean", "std", F.current_date().cast("string").alias("fitted_on")),
                f"{run_dir}/drift_baseline")
    accepted = parsed_requests(spark, base_dir).where(F.col("error_type").isNull())
    served = served_numbers(accepted).join(_small(fitted), "feature").groupBy("feature").agg(
        F.count("value").alias("served_values"), F.count_if(_drift() > DRIFT_LIMIT).alias("flagged_values"))
    return fitted.join(served, "feature", "left").fillna(0, ["served_values", "flagged_values"])


def rolling_quality(spark: SparkSession, base_dir: str, size: int = 100, min_rows: int = 10,
                    block: int = 100_000, requests: DataFrame | None = None) -> DataFrame:
    """Recall, FPR and precision over the last ``size`` labelled requests, after each from the 10th.

    Rows are numbered globally by (received_at, request_id); blocks of ``block`` rows are windowed
    independently, each with a copy of the previous block's last size - 1 rows as context.
    """
    log = served_log(spark, base_dir, requests)
    labelled = log.where(F.col("error_type").isNull() & F.col("true_label").isNotNull() & (F.col("status") == 200))
    pairs = labelled.select("request_id", "received_at", F.col("true_label").alias("y"),
                            F.col("prediction").alias("p"))
    return rolling_counts(_written(pairs, "labelled_requests"), size, min_rows, block)  # numbering reads them twice


def rolling_counts(pairs: DataFrame, size: int = 100, min_rows: int = 10, block: int = 100_000) -> DataFrame:
    """Counts of (y, p) pairs over the last ``size`` rows in (received_at, request_id) order.

    A block must hold at least ``size`` rows so that one previous block supplies the whole context.
    """
    block = max(block, size)
    indexed = row_index(pairs, ["received_at", "request_id"], out="row_idx").withColumn("seq", F.col("row_idx") + 1)
    own = indexed.withColumn("_blk", F.floor(F.col("row_idx") / block)).withColumn("_ctx", F.lit(False))
    ctx = indexed.where(F.pmod(F.col("row_idx"), F.lit(block)) >= block - (size - 1)).withColumn(
        "_blk", F.floor(F.col("row_idx") / block) + 1).withColumn("_ctx", F.lit(True))
    w = Window.partitionBy("_blk").orderBy("row_idx").rowsBetween(-(size - 1), 0)
    y, p = F.col("y"), F.col("p")
    counted = own.unionByName(ctx).select(
        "*",
        F.sum(((y == 1) & (p == 1)).cast("long")).over(w).alias("tp"),
        F.sum(((y == 0) & (p == 1)).cast("long")).over(w).alias("fp"),
        F.sum(((y == 1) & (p == 0)).cast("long")).over(w).alias("fn"),
        F.sum(((y == 0) & (p == 0)).cast("long")).over(w).alias("tn"),
    ).where(~F.col("_ctx") & (F.col("seq") >= min_rows))
    eps = F.lit(1e-9)
    return counted.select(
        "request_id", "received_at", "seq", "tp", "fp", "fn", "tn",
        (F.col("tp") / (F.col("tp") + F.col("fn") + eps)).alias("recall"),
        (F.col("fp") / (F.col("fp") + F.col("tn") + eps)).alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp") + eps)).alias("precision"))


def request_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests by status, errors by type and predictions by class, per serving instance."""
    log = served_log(spark, base_dir)
    tags = F.array(
        F.struct(F.lit("requests").alias("counter"), F.col("status").cast("string").alias("label")),
        F.struct(F.lit("errors").alias("counter"), F.col("error_type").alias("label")),
        F.struct(F.lit("predictions").alias("counter"),
                 F.when(F.col("status") == 200, F.col("prediction_label")).alias("label")))
    return log.select("instance", F.inline(tags)).where(F.col("label").isNotNull()).groupBy(
        "instance", "counter", "label").agg(F.count(F.lit(1)).alias("value"))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative latency histogram per instance with the standard bounds, line count and sum."""
    lines = read_table(spark, base_dir, "score_responses").dropDuplicates()
    return monitor.cumulative_histogram(lines, F.col("latency_ms") / 1000.0, monitor.LATENCY_BOUNDS,
                                        by=["instance"], sum_name="sum_seconds")


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative histogram of served fraud probabilities per model version."""
    lines = read_table(spark, base_dir, "score_responses").dropDuplicates().where(F.col("status") == 200)
    return monitor.cumulative_histogram(lines, F.col("fraud_probability"), monitor.SCORE_BOUNDS,
                                        by=["model_version"], sum_name="sum")


def _written(df: DataFrame, job: str) -> DataFrame:
    """Written and read back, for what is used more than once; a log that grows meanwhile doesn't change it."""
    return df.sparkSession.read.parquet(write_table(df, f"{output_dir(df.sparkSession, job)}/rows"))


def _rate_series(spark: SparkSession, base_dir: str, step: int) -> DataFrame:
    log = _written(served_log(spark, base_dir).select("received_at", "status", "prediction_label", "error_type"), "served_log")
    requests = monitor.sliding_counts(log, "received_at", F.lit("requests"), 60, step).withColumn("w", F.lit(60))
    preds = monitor.sliding_counts(log.where(F.col("status") == 200), "received_at",
                                   F.concat(F.lit("predictions_"), F.col("prediction_label")), 60, step) \
        .withColumn("w", F.lit(60))
    errors = monitor.sliding_counts(log.where(F.col("error_type").isNotNull()), "received_at",
                                    F.concat(F.lit("errors_"), F.col("error_type")), 300, step).withColumn("w", F.lit(300))
    counts = requests.unionByName(preds).unionByName(errors)
    bounds = counts.agg(F.min("tick_us").alias("first_us"), F.max("tick_us").alias("last_us"))
    names = counts.select("series", "w").distinct()
    # One row per series (a few): the global tick range is attached as literals.
    b = bounds.first()
    if b["first_us"] is None:
        return counts.select("series", "tick_us", F.lit(0.0).alias("rate"))
    ranges = names.select("series", "w", F.lit(b["first_us"]).alias("first_us"), F.lit(b["last_us"]).alias("last_us"))
    grid = monitor.tick_grid(ranges, step, by=("series", "w"))
    return grid.join(counts.drop("w"), ["series", "tick_us"], "left").select(
        "series", "tick_us", (F.coalesce(F.col("count"), F.lit(0)) / F.col("w")).alias("rate"))


def event_rates(spark: SparkSession, base_dir: str, step: int = STEP_RATES) -> DataFrame:
    """Per-second rates on 15-s ticks: requests and predictions over 1 min, errors by type over 5 min."""
    return _rate_series(spark, base_dir, step).select(monitor.to_ts(F.col("tick_us")).alias("tick"), "series", "rate")


BUCKETS = [f"b{i}" for i in range(1, len(monitor.LATENCY_BOUNDS) + 2)]


def _latency_by_tick(spark: SparkSession, base_dir: str, step: int, window: int = 300) -> DataFrame:
    """Per tick with lines in (tick - window, tick]: the line count of every latency bucket."""
    lines = read_table(spark, base_dir, "score_responses").dropDuplicates()
    bucket = monitor.bucket_index(F.col("latency_ms") / 1000.0, monitor.LATENCY_BOUNDS)
    counts = monitor.sliding_counts(lines, "responded_at", bucket, window, step)
    return counts.groupBy("tick_us").agg(*[
        F.sum(F.when(F.col("series") == i + 1, F.col("count")).otherwise(0)).alias(b) for i, b in enumerate(BUCKETS)])


def latency_quantiles(spark: SparkSession, base_dir: str, step: int = STEP_RATES,
                      quantiles=(0.5, 0.95, 0.99)) -> DataFrame:
    """p50, p95 and p99 latency over sliding 5-minute windows, interpolated inside histogram buckets."""
    per_tick = _latency_by_tick(spark, base_dir, step)
    rows = F.array(*[F.struct(F.lit(q).alias("quantile"),
                              monitor.bucket_quantile(BUCKETS, q, monitor.LATENCY_BOUNDS).alias("seconds"))
                     for q in quantiles])
    return per_tick.select(monitor.to_ts(F.col("tick_us")).alias("tick"), F.inline(rows))


def _liveness(spark: SparkSession, base_dir: str, step: int) -> DataFrame:
    lines = read_table(spark, base_dir, "score_responses").dropDuplicates()
    counts = lines.select("instance", monitor.first_tick(F.col("responded_at"), step).alias("tick_us")).distinct()
    b = counts.agg(F.min("tick_us"), F.max("tick_us")).first()
    if b[0] is None:
        return counts.select("instance", "tick_us", F.lit(0).alias("up"))
    ranges = lines.select("instance").distinct().select("instance", F.lit(b[0]).alias("first_us"),
                                                        F.lit(b[1]).alias("last_us"))
    grid = monitor.tick_grid(ranges, step, by=("instance",))
    return grid.join(counts.withColumn("_seen", F.lit(1)), ["instance", "tick_us"], "left").select(
        "instance", "tick_us", F.coalesce(F.col("_seen"), F.lit(0)).alias("up"))


def instance_liveness(spark: SparkSession, base_dir: str, step: int = STEP_RATES) -> DataFrame:
    """Whether each instance logged any response in each 15-s tick."""
    return _liveness(spark, base_dir, step).select("instance", monitor.to_ts(F.col("tick_us")).alias("tick"), "up")


def _rules(spark: SparkSession, base_dir: str, names) -> list:
    rules = read_table(spark, base_dir, "alert_rules").where(F.col("alert").isin(list(names)))
    found = rules.limit(SMALL_TABLE_ROWS + 1).collect()
    if len(found) > SMALL_TABLE_ROWS:
        raise ValueError(f"alert rules are read by the driver; more than {SMALL_TABLE_ROWS} are not supported")
    return found


def _evaluate(series: DataFrame, rule) -> DataFrame:
    """Grid from each series' first to last tick, rule columns attached, state machine applied."""
    step = int(rule["tick_seconds"])
    ranges = series.groupBy("series").agg(F.min("tick_us").alias("first_us"), F.max("tick_us").alias("last_us"))
    grid = monitor.tick_grid(ranges, step).join(series, ["series", "tick_us"], "left")
    with_rule = grid.select(
        F.lit(rule["alert"]).alias("alert"), "series", "tick_us", "value",
        F.lit(rule["comparator"]).alias("comparator"), F.lit(float(rule["threshold"])).alias("threshold"),
        F.lit(int(rule["hold_seconds"])).alias("hold_seconds"), F.lit(rule["severity"]).alias("severity"))
    return monitor.alert_states(with_rule)


def _serving_series(spark: SparkSession, base_dir: str, metric: str, step: int) -> DataFrame:
    if metric.startswith("latency"):
        per_tick = _latency_by_tick(spark, base_dir, step)
        return per_tick.select(F.lit("latency_p95").alias("series"), "tick_us",
                               monitor.bucket_quantile(BUCKETS, 0.95, monitor.LATENCY_BOUNDS).alias("value"))
    if metric.startswith("error_rate"):
        return _rate_series(spark, base_dir, step).where(F.col("series").startswith("errors_")).withColumnRenamed(
            "rate", "value")
    return _liveness(spark, base_dir, step).select(F.col("instance").alias("series"), "tick_us",
                                                   F.col("up").cast("double").alias("value"))


def _finish(states: list[DataFrame], spark: SparkSession, job: str) -> DataFrame:
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    out = out.select("alert", "series", monitor.to_ts(F.col("tick_us")).alias("tick"), "tick_us", "state", "severity")
    written = spark.read.parquet(write_table(out, f"{output_dir(spark, job)}/states"))
    changes = monitor.state_changes(written)
    write_table(changes.drop("tick_us"), f"{output_dir(spark, job)}/alert_changes")
    return written.drop("tick_us")


def alert_states(spark: SparkSession, base_dir: str, rules=("latency_spike", "error_rate", "source_down")) -> DataFrame:
    """Latency, error-rate and source-down rules evaluated tick by tick; state changes are written."""
    states = [_evaluate(_serving_series(spark, base_dir, r["metric"], int(r["tick_seconds"])), r)
              for r in _rules(spark, base_dir, rules)]
    return _finish(states, spark, "alert_states")


def status_bands(spark: SparkSession, base_dir: str, step: int = STEP_RATES) -> DataFrame:
    """Green, yellow or red for each tick of the p95 latency and the carried-forward rolling recall."""
    p95 = _serving_series(spark, base_dir, "latency", step).where(F.col("value").isNotNull())
    latency = p95.select(F.lit("latency_p95").alias("series"), "tick_us", "value",
                         monitor.band_colour(F.col("value"), BANDS["latency_p95"]).alias("colour"))
    requests = _written(monitored_requests(spark, base_dir), "monitored_requests")
    recall_updates = rolling_quality(spark, base_dir, requests=requests).select(
        F.lit("recall").alias("gauge"), F.col("received_at").alias("ts"), "request_id", F.col("recall").alias("value"))
    last = requests.where("error_type is null").agg(F.max(monitor.first_tick(F.col("received_at"), step))).first()[0]
    sampled = monitor.carry_forward(recall_updates, step, order=("ts", "request_id"), last_us=F.lit(last).cast("long"))
    recall = sampled.where(F.col("value").isNotNull()).select(
        F.lit("recall").alias("series"), "tick_us", "value",
        monitor.band_colour(F.col("value"), BANDS["recall"]).alias("colour"))
    return latency.unionByName(recall).select("series", monitor.to_ts(F.col("tick_us")).alias("tick"), "value",
                                              "colour")


def gauge_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(gauge, ts, request_id, value): every update of the quality, missing-input and drift gauges.

    Request bodies are parsed once for all gauges.
    """
    requests = _written(monitored_requests(spark, base_dir), "monitored_requests")
    quality = rolling_quality(spark, base_dir, requests=requests).select(
        "request_id", F.col("received_at").alias("ts"), F.inline(F.array(*[
            F.struct(F.lit(g).alias("gauge"), F.col(g).alias("value")) for g in ("recall", "fpr", "precision")])))
    missing = requests.where(F.col("error_type").isNull()).select(
        "request_id", F.col("received_at").alias("ts"), F.lit("missing_rate").alias("gauge"),
        F.col("missing_rate").alias("value"))
    drift = timed_drift_scores(spark, base_dir, requests).select(
        "request_id", F.col("received_at").alias("ts"), F.concat(F.lit("drift_"), F.col("feature")).alias("gauge"),
        F.col("drift").alias("value"))
    return quality.unionByName(missing).unionByName(drift)


def _gauge_samples(spark: SparkSession, base_dir: str, step: int) -> DataFrame:
    updates = _written(gauge_updates(spark, base_dir), "gauge_updates")
    last = updates.agg(F.max(monitor.first_tick(F.col("ts"), step))).first()[0]
    return monitor.carry_forward(updates, step, order=("ts", "request_id"), last_us=F.lit(last))


def gauge_samples(spark: SparkSession, base_dir: str, step: int = STEP_GAUGES) -> DataFrame:
    """The latest value of every monitoring gauge at each 10-s tick, carried forward."""
    return _gauge_samples(spark, base_dir, step).select(
        "gauge", monitor.to_ts(F.col("tick_us")).alias("tick"), "value")


#: Where the colours of a monitored value start; all drift gauges share one scale.
BANDS = {
    "recall": [(None, "red"), (0.75, "yellow"), (0.85, "green")],
    "fpr": [(None, "green"), (0.15, "yellow"), (0.25, "red")],
    "latency_p95": [(None, "green"), (0.5, "yellow"), (1.0, "red")],
    "drift": [(None, "green"), (0.5, "yellow"), (0.7, "red")],
    "missing_rate": [(None, "green"), (0.1, "yellow"), (0.2, "red")],
}


def series_colour() -> Column:
    """The colour of ``value`` by the bands of ``series``, null for series without."""
    scale = F.regexp_replace("series", "^drift_.*", "drift")
    return F.coalesce(*[F.when(scale == name, monitor.band_colour(F.col("value"), steps)) for name, steps in BANDS.items()])


def coloured_ticks(series: DataFrame, step: int) -> DataFrame:
    """(series, tick_us, value, colour, step) of ticks with a value, for the series that have bands."""
    return series.where("value is not null").select(
        "series", "tick_us", "value", series_colour().alias("colour"), F.lit(step).alias("step")).where("colour is not null")


def seconds_by_colour(ticks: DataFrame) -> DataFrame:
    """Seconds that each series was green, yellow and red, per UTC day."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("tick_us") / 86_400_000_000).cast("int"))
    return ticks.groupBy(day.alias("day"), "series").agg(*[
        F.sum(F.when(F.col("colour") == c, F.col("step")).otherwise(0)).alias(f"{c}_seconds")
        for c in ("green", "yellow", "red")])


def daily_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each monitored series was green, yellow and red on each day; the coloured ticks are written."""
    gauges = _gauge_samples(spark, base_dir, STEP_GAUGES).withColumnRenamed("gauge", "series")
    ticks = coloured_ticks(gauges, STEP_GAUGES).unionByName(
        coloured_ticks(_serving_series(spark, base_dir, "latency", STEP_RATES), STEP_RATES))
    return seconds_by_colour(spark.read.parquet(
        write_table(ticks, f"{output_dir(spark, 'daily_status_report')}/ticks")))


QUALITY_METRICS = {"rolling_recall": "recall", "rolling_precision": "precision", "rolling_fpr": "fpr",
                   "missing_rate": "missing_rate"}


def quality_alert_states(spark: SparkSession, base_dir: str,
                         rules=("recall_drop", "precision_drop", "high_false_positive_rate", "missing_values",
                                "feature_drift")) -> DataFrame:
    """Recall, precision, false-positive, missing-value and drift rules over sampled gauges, tick by tick."""
    rule_rows = _rules(spark, base_dir, rules)
    samples = _written(_gauge_samples(spark, base_dir, STEP_GAUGES), "gauge_samples")
    states = []
    for r in rule_rows:
        step = int(r["tick_seconds"])
        if r["metric"] == "drift_score":
            chosen = samples.where(F.col("gauge").startswith("drift_"))
        else:
            chosen = samples.where(F.col("gauge") == QUALITY_METRICS.get(r["metric"], r["metric"]))
        # A rule tick reads the gauge's last value at or before it: the sample at that tick.
        on_rule_ticks = chosen.where(F.pmod(F.col("tick_us"), F.lit(step * 1_000_000)) == 0).where(
            F.col("value").isNotNull())
        states.append(_evaluate(on_rule_ticks.select(F.col("gauge").alias("series"), "tick_us", "value"), r))
    return _finish(states, spark, "quality_alert_states")


def monitor_serving_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert rule over every derived series: serving health and model-quality rules together."""
    serving = alert_states(spark, base_dir)
    quality = quality_alert_states(spark, base_dir)
    return serving.unionByName(quality)


LATENCY_HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM score_responses),
b AS (SELECT * FROM (VALUES (0.01::DOUBLE), (0.025), (0.05), (0.1), (0.25), (0.5), (1.0), (2.5), (NULL)) AS t(le))
SELECT instance, b.le, count(*) FILTER (WHERE b.le IS NULL OR latency_ms / 1000.0 <= b.le) AS cumulative_count,
  (SELECT count(*) FROM l l2 WHERE l2.instance = l.instance) AS total,
  (SELECT sum(latency_ms / 1000.0) FROM l l2 WHERE l2.instance = l.instance) AS sum_seconds
FROM l, b GROUP BY instance, b.le
"""

SCORE_HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM score_responses WHERE status = 200),
b AS (SELECT * FROM (VALUES (0.1::DOUBLE), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7), (0.8), (0.9), (1.0), (NULL)) AS t(le))
SELECT model_version, b.le, count(*) FILTER (WHERE b.le IS NULL OR fraud_probability <= b.le) AS cumulative_count,
  (SELECT count(*) FROM l l2 WHERE l2.model_version = l.model_version) AS total,
  (SELECT sum(fraud_probability) FROM l l2 WHERE l2.model_version = l.model_version) AS sum
FROM l, b GROUP BY model_version, b.le
"""

INSTANCE_LIVENESS_SQL = """
WITH l AS (SELECT DISTINCT instance, (ceil(epoch_us(responded_at) / 15000000.0) * 15000000)::BIGINT AS t
           FROM score_responses),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM l),
g AS (SELECT i.instance, s.t FROM (SELECT DISTINCT instance FROM score_responses) i,
      r, generate_series(r.lo, r.hi, 15000000) AS s(t))
SELECT g.instance, make_timestamp(g.t) AS tick, CASE WHEN l.t IS NULL THEN 0 ELSE 1 END AS up
FROM g LEFT JOIN l ON g.instance = l.instance AND g.t = l.t
"""
