"""Releasing models over time: daily releases of saved ensembles, and retraining on labels from the serving log."""

from __future__ import annotations

import json
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators import evaluation as ev
from riskbeam.operators import models, prepare, trees
from riskbeam.operators.ordering import row_index
from riskbeam.operators.sampling import undersample
from riskbeam.plans.monitoring import model_features, served_log
from riskbeam.plans.training import held_out_metrics
from riskbeam.session import lasting_dir, output_dir
from riskbeam.sources import registry
from riskbeam.sources.metrics import log_metrics
from riskbeam.sources.requests import parse_requests
from riskbeam.sources.tables import read_table, table_path, write_table

MINIMUM_AUC = 0.85


def _probability(ensemble: trees.Ensemble):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(f"_rb_margin_{ensemble.name}")))


def release_daily(spark: SparkSession, requests: DataFrame, models_path: str, registry_dir: str, log_dir: str,
                  minimum_auc: float = MINIMUM_AUC) -> list[dict]:
    """Tests every saved ensemble on each day's labelled requests and publishes the best if it passes the gate.

    Returns {version, run, path} of what is published; ``run`` is the day. All runs are added to the metrics log.
    """
    ensembles = trees.load_ensembles(spark, models_path)
    labelled = requests.where("true_label in (0, 1)").withColumn("day", F.to_date("received_at"))
    scored = trees.with_margins(labelled, ensembles).select("day", "true_label", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), _probability(e).alias("score")) for name, e in ensembles.items()])))
    auc = ev.roc_auc(scored, ["day", "model"], label="true_label")
    counts = ev.binary_metrics(ev.confusion(scored.select("day", "model", F.col("true_label").alias("isFraud"),
                                                          (F.col("score") >= 0.5).cast("int").alias("prediction")), ["day", "model"]))
    measured = auc.join(counts.select("day", "model", "recall", "f1"), ["day", "model"])
    measured = spark.read.parquet(write_table(measured, f"{output_dir(spark, 'release_daily')}/metrics"))
    log_metrics(measured.withColumn("run_id", F.col("day").cast("string")), log_dir)
    for day in sorted({r["day"] for r in measured.where(F.col("auc") >= minimum_auc).collect()}):
        best = measured.where((F.col("day") == day) & F.col("auc").isNotNull()).orderBy(F.desc("auc"), "model").first()
        chosen = read_table(spark, models_path.rsplit("/", 1)[0], "model_trees").where(F.col("model") == best["model"])
        registry.publish(spark, registry_dir, str(day), lambda path, rows=chosen: write_table(rows.coalesce(1), f"{path}/trees"))
    return registry.versions(spark, registry_dir)


def serve_versions(requests: DataFrame, released: list[dict]) -> DataFrame:
    """(request_id, version, model, fraud_probability, prediction) by the version current when a request came.

    A version is current from the midnight after its run until the next one's. Each scores only its own requests.
    """
    spark, parts = requests.sparkSession, []
    starts = [datetime.combine(datetime.fromisoformat(r["run"]), time()) + timedelta(days=1) for r in released]
    before = requests if not starts else requests.where(F.col("received_at") < F.lit(starts[0].isoformat(" ")).cast("timestamp"))
    parts.append(before.selectExpr("request_id", "cast(null as int) as version", "cast(null as string) as model",
                                   "cast(null as double) as fraud_probability", "cast(null as int) as prediction"))
    for version, start, end in zip(released, starts, [*starts[1:], None]):
        (ensemble,) = trees.load_ensembles(spark, f"{version['path']}/trees").values()
        own = requests.where(F.col("received_at") >= F.lit(start.isoformat(" ")).cast("timestamp"))
        own = own if end is None else own.where(F.col("received_at") < F.lit(end.isoformat(" ")).cast("timestamp"))
        probability = _probability(ensemble)
        parts.append(trees.with_margins(own, {ensemble.name: ensemble}).select(
            "request_id", F.lit(version["version"]).alias("version"), F.lit(ensemble.name).alias("model"),
            F.bround(probability, 4).alias("fraud_probability"), (probability >= 0.5).cast("int").alias("prediction")))
    served = parts[0]
    for part in parts[1:]:
        served = served.unionByName(part)
    return served


def release_and_serve_model(spark: SparkSession, base_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Scores of all accepted requests by the versions that daily releases had published when they came."""
    path = table_path(base_dir, "model_trees")
    features = sorted({f for e in trees.load_ensembles(spark, path).values() for f in e.features})
    parsed = parse_requests(read_table(spark, base_dir, "score_requests"), features).where("error_type is null").select(
        "request_id", "received_at", "true_label", *features)
    requests = spark.read.parquet(write_table(parsed, f"{output_dir(spark, 'release_and_serve_model')}/requests"))
    released = release_daily(spark, requests, path, registry_dir or lasting_dir(spark, "released_trees", base_dir),
                             lasting_dir(spark, "release_log", base_dir))
    return serve_versions(requests, released)


def retrain_from_served_labels(spark: SparkSession, base_dir: str, minimum_auc: float = MINIMUM_AUC, preset: str = "backtest",
                               seed: int = 42, registry_dir: str | None = None) -> DataFrame:
    """Quality of the served model and of one trained on the earlier half of the labelled requests, on the later half.

    The new model is saved with its medians and published if it passes the gate.
    """
    run_dir, features = output_dir(spark, "retrain_from_served_labels"), model_features(spark, base_dir)
    requests = parse_requests(read_table(spark, base_dir, "score_requests"), features).select("request_id", *features)
    log = served_log(spark, base_dir).where(
        "error_type is null and true_label is not null and status = 200 and fraud_probability is not null").select(
        "request_id", "received_at", F.col("true_label").alias("isFraud"), F.col("fraud_probability").alias("served"))
    numbered = row_index(log.join(requests, "request_id"), ["received_at", "request_id"], total="n")
    rows = spark.read.parquet(write_table(numbered.withColumn("is_training", F.expr("row_idx < n div 2")), f"{run_dir}/labelled"))
    medians = prepare.fit_medians(rows.where("is_training"), features)
    rows = prepare.fill(rows, medians).fillna(0.0, features)
    trees_, depth, rate = models.BOOSTED_PRESETS[preset]
    fitted = models.fit(models.boosted(features, trees_, depth, rate, seed),
                        undersample(rows.where("is_training"), seed=seed, key="request_id"))

    def save(path: str) -> None:
        models.save(fitted, f"{path}/model")
        spark.createDataFrame([(json.dumps(medians),)], "medians string").coalesce(1).write.text(f"{path}/medians")

    save(run_dir)
    new = models.score(fitted, rows.where("not is_training"), keep=("isFraud",)).withColumn("model", F.lit("retrained"))
    served = rows.where("not is_training").select("isFraud", F.col("served").alias("probability"),
                                                  (F.col("served") >= 0.5).cast("int").alias("prediction"), F.lit("served").alias("model"))
    scored = spark.read.parquet(write_table(new.unionByName(served), f"{run_dir}/scores"))
    quality = ev.gate(held_out_metrics(scored, ["model"]), "auc", minimum_auc).select(
        "model", F.col("rows").cast("long").alias("rows"), (F.col("tp") + F.col("fn")).cast("long").alias("positives"),
        "auc", "recall", "precision", "f1", "passed")
    quality = spark.read.parquet(write_table(quality, f"{run_dir}/quality"))
    if not quality.where("model = 'retrained' and passed").isEmpty():
        registry.publish(spark, registry_dir or lasting_dir(spark, "retrained_models", base_dir), run_dir.rsplit("/", 1)[-1], save)
    return quality
