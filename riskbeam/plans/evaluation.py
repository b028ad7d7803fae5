"""Evaluation jobs over the stored scores of registered models.

Each job joins ``txn_scores`` to the distinct transactions' labels and evaluates every model (or every
model and segment) in one pass. The SQL constants state the same results for a SQL engine with views
named after the tables; the tests run them against these jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.operators import evaluation as ev
from riskbeam.operators.ordering import equal_count_windows, row_index
from riskbeam.sources.metrics import log_metrics, read_metrics
from riskbeam.sources.tables import KEY, LABEL, TIME, scored_rows
from riskbeam.session import lasting_dir, output_dir

PERIOD_SECONDS = 30 * 24 * 3600

# Shared SQL prelude: distinct transactions and labelled scores.
SCORED_SQL = """
WITH tx AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY TransactionID) = 1),
s AS (
  SELECT sc.TransactionID, sc.model, sc.score, tx.isFraud, tx.TransactionDT, tx.ProductCD
  FROM txn_scores sc JOIN tx ON sc.TransactionID = tx.TransactionID
  WHERE sc.score IS NOT NULL AND NOT isnan(sc.score)
)"""

_AUC_SQL = """
sc AS (SELECT {by}, score, sum(isFraud) AS pos, sum(1 - isFraud) AS neg FROM {src} GROUP BY {by}, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY score
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM sc),
auc AS (SELECT {by}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
          THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
        FROM cum GROUP BY {by})"""


def evaluate_registered_models(spark: SparkSession, base_dir: str, threshold: float = 0.5,
                               minimum_auc: float = 0.85, log_path: str | None = None) -> DataFrame:
    """Confusion counts, precision, recall, F1, exact AUC and the release gate for every stored model."""
    scored = ev.with_prediction(scored_rows(spark, base_dir), threshold=threshold)
    metrics = ev.binary_metrics(ev.confusion(scored, ["model"]))
    auc = ev.roc_auc(scored, ["model"])
    result = ev.gate(metrics.join(auc, "model", "left"), "auc", minimum_auc).select(
        "model", "rows", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "auc", "passed")
    log_metrics(result.withColumn("run_id", F.lit(uuid.uuid4().hex)),
                log_path or lasting_dir(spark, "metrics_log", base_dir))
    return result


EVALUATE_REGISTERED_MODELS_SQL = SCORED_SQL + "," + _AUC_SQL.format(by="model", src="s") + """,
c AS (SELECT model, count(*) AS rows,
        count(*) FILTER (WHERE isFraud = 0 AND score < 0.5) AS tn,
        count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE isFraud = 1 AND score < 0.5) AS fn,
        count(*) FILTER (WHERE isFraud = 1 AND score >= 0.5) AS tp FROM s GROUP BY model)
SELECT c.model, rows, tn, fp, fn, tp,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  auc, coalesce(auc >= 0.85, false) AS passed
FROM c LEFT JOIN auc USING (model)
"""


def class_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means, per model."""
    scored = ev.with_prediction(scored_rows(spark, base_dir), threshold=threshold)
    return ev.class_report(ev.confusion(scored, ["model"]), ["model"])


CLASS_REPORT_SQL = SCORED_SQL + """,
c AS (SELECT model, count(*)::DOUBLE AS n,
        count(*) FILTER (WHERE isFraud = 0 AND score < 0.5)::DOUBLE AS tn,
        count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5)::DOUBLE AS fp,
        count(*) FILTER (WHERE isFraud = 1 AND score < 0.5)::DOUBLE AS fn,
        count(*) FILTER (WHERE isFraud = 1 AND score >= 0.5)::DOUBLE AS tp FROM s GROUP BY model),
m AS (SELECT *,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1_1,
  CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1_0,
  CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS acc, tn + fp AS s0, tp + fn AS s1 FROM c)
SELECT model, '0' AS row_name, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT model, '1', p1, r1, f1_1, s1::BIGINT FROM m
UNION ALL SELECT model, 'accuracy', acc, acc, acc, n::BIGINT FROM m
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM m
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f1_0 * s0 + f1_1 * s1) / n, n::BIGINT FROM m
"""


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of every model at each distinct score, numbered from the (0, 0) start."""
    return ev.roc_curve(scored_rows(spark, base_dir), ["model"])


ROC_CURVE_POINTS_SQL = SCORED_SQL + """,
sc AS (SELECT model, score, sum(isFraud) AS pos, sum(1 - isFraud) AS neg FROM s GROUP BY model, score),
t AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM sc GROUP BY model HAVING sum(pos) > 0 AND sum(neg) > 0),
r AS (SELECT sc.model, score, t.P, t.N,
        sum(pos) OVER (PARTITION BY sc.model ORDER BY score DESC) AS tp,
        sum(neg) OVER (PARTITION BY sc.model ORDER BY score DESC) AS fp,
        row_number() OVER (PARTITION BY sc.model ORDER BY score DESC) AS point_no
      FROM sc JOIN t ON sc.model = t.model)
SELECT model, point_no::INT AS point_no, score AS threshold, fp / N AS fpr, tp / P AS tpr FROM r
UNION ALL SELECT model, 0, NULL, 0.0, 0.0 FROM t
"""


def pr_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision-recall points of every model at each distinct score, plus the end point."""
    return ev.pr_curve(scored_rows(spark, base_dir), ["model"])


PR_CURVE_POINTS_SQL = SCORED_SQL + """,
sc AS (SELECT model, score, sum(isFraud) AS pos, sum(1 - isFraud) AS neg FROM s GROUP BY model, score),
t AS (SELECT model, sum(pos) AS P FROM sc GROUP BY model HAVING sum(pos) > 0),
r AS (SELECT sc.model, score, t.P,
        sum(pos) OVER (PARTITION BY sc.model ORDER BY score DESC) AS tp,
        sum(neg) OVER (PARTITION BY sc.model ORDER BY score DESC) AS fp
      FROM sc JOIN t ON sc.model = t.model)
SELECT model, score AS threshold, tp / (tp + fp) AS precision, tp / P AS recall FROM r
UNION ALL SELECT model, NULL, 1.0, 0.0 FROM t
"""


def business_cost_by_model(spark: SparkSession, base_dir: str, threshold: float = 0.5,
                           fn_cost: int = 500, fp_cost: int = 10) -> DataFrame:
    """Cost of each model's decisions; the cheapest model is flagged (ties to the first name)."""
    scored = ev.with_prediction(scored_rows(spark, base_dir), threshold=threshold)
    costs = ev.business_cost(ev.confusion(scored, ["model"]), fn_cost, fp_cost)
    return ev.pick_best(costs, "cost", position="model", out="lowest").select(
        "model", "fn", "fp", "fn_cost_total", "fp_cost_total", "cost", "lowest")


BUSINESS_COST_BY_MODEL_SQL = SCORED_SQL + """,
c AS (SELECT model, count(*) FILTER (WHERE isFraud = 1 AND score < 0.5) AS fn,
        count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5) AS fp FROM s GROUP BY model)
SELECT model, fn, fp, fn * 500 AS fn_cost_total, fp * 10 AS fp_cost_total, fn * 500 + fp * 10 AS cost,
  row_number() OVER (ORDER BY fn * 500 + fp * 10, model) = 1 AS lowest FROM c
"""


def cheapest_threshold(spark: SparkSession, base_dir: str, fn_cost: int = 500, fp_cost: int = 10) -> DataFrame:
    """The decision threshold at which each model's errors cost least, and what it saves over 0.5."""
    return ev.cheapest_threshold(scored_rows(spark, base_dir), ["model"], fn_cost, fp_cost)


CHEAPEST_THRESHOLD_SQL = SCORED_SQL + """,
k AS (SELECT DISTINCT model, score AS threshold FROM s UNION ALL SELECT DISTINCT model, NULL FROM s),
c AS (SELECT k.model, threshold, count(*) FILTER (WHERE isFraud = 1 AND NOT coalesce(score >= threshold, false)) AS fn,
        count(*) FILTER (WHERE isFraud = 0 AND coalesce(score >= threshold, false)) AS fp,
        count(*) FILTER (WHERE coalesce(score >= threshold, false)) AS flagged
      FROM k JOIN s USING (model) GROUP BY k.model, threshold),
h AS (SELECT model, count(*) FILTER (WHERE isFraud = 1 AND score < 0.5) * 500
        + count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5) * 10 AS cost_at_half FROM s GROUP BY model)
SELECT model, threshold, fn, fp, fn * 500 + fp * 10 AS cost, cost_at_half, cost_at_half - (fn * 500 + fp * 10) AS saving
FROM c JOIN h USING (model)
QUALIFY row_number() OVER (PARTITION BY model ORDER BY fn * 500 + fp * 10, flagged) = 1
"""


def evaluation_history(spark: SparkSession, base_dir: str, threshold: float = 0.5,
                       log_path: str | None = None) -> DataFrame:
    """AUC, recall and F1 of every model in each 30-day period, with the change since the model's previous one.

    Each period is a run of its own in the metrics log that all calls share; the result is read from that log.
    """
    period = F.floor(F.col(TIME) / PERIOD_SECONDS)
    scored = ev.with_prediction(scored_rows(spark, base_dir, [TIME]), threshold=threshold)
    scored = scored.withColumn("run_id", period).where("run_id is not null")
    by, log = ["run_id", "model"], log_path or lasting_dir(spark, "evaluation_history", base_dir)
    log_metrics(ev.binary_metrics(ev.confusion(scored, by)).join(ev.roc_auc(scored, by), by), log)
    earlier = F.lag("value").over(Window.partitionBy("model", "metric").orderBy("run_id"))
    return read_metrics(spark, log).withColumn("run_id", F.col("run_id").cast("bigint")).withColumn(
        "change", F.col("value") - earlier)


EVALUATION_HISTORY_SQL = SCORED_SQL.replace("tx.TransactionDT,", "tx.TransactionDT // 2592000 AS run_id,") + "," + \
    _AUC_SQL.format(by="run_id, model", src="s") + """,
c AS (SELECT run_id, model, count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE isFraud = 1 AND score < 0.5) AS fn,
        count(*) FILTER (WHERE isFraud = 1 AND score >= 0.5) AS tp FROM s GROUP BY run_id, model),
m AS (SELECT run_id, model, unnest(['auc', 'recall', 'f1']) AS metric,
        unnest([auc, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END,
                CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END]) AS value
      FROM c JOIN auc USING (run_id, model))
SELECT run_id, model, metric, value, value - lag(value) OVER (PARTITION BY model, metric ORDER BY run_id) AS change FROM m
"""


def metrics_by_product(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Exact AUC and threshold metrics per model and product line."""
    by = ["model", "ProductCD"]
    scored = ev.with_prediction(scored_rows(spark, base_dir, ["ProductCD"]), threshold=threshold)
    counts = ev.binary_metrics(ev.confusion(scored, by)).withColumn("positives", F.col("tp") + F.col("fn"))
    return counts.join(ev.roc_auc(scored, by), by, "left").select(
        "model", "ProductCD", "rows", "positives", "auc", "precision", "recall", "f1")


METRICS_BY_PRODUCT_SQL = SCORED_SQL + "," + _AUC_SQL.format(by="model, ProductCD", src="s") + """,
c AS (SELECT model, ProductCD, count(*) AS rows, sum(isFraud) AS positives,
        count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE isFraud = 1 AND score < 0.5) AS fn,
        count(*) FILTER (WHERE isFraud = 1 AND score >= 0.5) AS tp FROM s GROUP BY model, ProductCD)
SELECT model, ProductCD, rows, positives::BIGINT AS positives, auc,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c LEFT JOIN auc USING (model, ProductCD)
"""


def best_model_by_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks models by AUC on the transactions that every model has scored."""
    scored = scored_rows(spark, base_dir)
    n_models = scored.select("model").distinct().count()
    models = F.size(F.collect_set("model").over(Window.partitionBy(KEY)))
    shared = scored.withColumn("_models", models).where(F.col("_models") == n_models).drop("_models")
    counts = shared.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))
    ranked = counts.join(ev.roc_auc(shared, ["model"]), "model", "left")
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("model"))
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "chosen", F.col("rank") == 1).select("model", "rows", "auc", "rank", "chosen")


BEST_MODEL_BY_AUC_SQL = SCORED_SQL + """,
common AS (SELECT TransactionID FROM s GROUP BY TransactionID
           HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM s)),
sh AS (SELECT * FROM s WHERE TransactionID IN (SELECT TransactionID FROM common)),""" + _AUC_SQL.format(
    by="model", src="sh") + """
SELECT model, (SELECT count(*) FROM sh WHERE sh.model = auc.model) AS rows, auc,
  row_number() OVER (ORDER BY auc DESC NULLS LAST, model)::INT AS rank,
  row_number() OVER (ORDER BY auc DESC NULLS LAST, model) = 1 AS chosen FROM auc
"""


def windowed_scores(spark: SparkSession, base_dir: str, model: str, windows: int) -> DataFrame:
    """One model's labelled scores cut into equal-count windows by (TransactionDT, TransactionID)."""
    scored = scored_rows(spark, base_dir, [TIME]).where(F.col("model") == model)
    indexed = row_index(scored, [TIME, KEY], total="n")
    return equal_count_windows(indexed, windows, 0)


def window_metrics(spark: SparkSession, base_dir: str, model: str = "risk_a", windows: int = 10,
                   min_positives: int = 5, floor: float = 0.75, threshold: float = 0.5) -> DataFrame:
    """AUC, recall and F1 of a fixed model per time window; windows with too few frauds are skipped."""
    scored = ev.with_prediction(windowed_scores(spark, base_dir, model, windows), threshold=threshold)
    counts = ev.binary_metrics(ev.confusion(scored, ["window"])).withColumn("positives", F.col("tp") + F.col("fn"))
    out = counts.join(ev.roc_auc(scored, ["window"]), "window", "left").where(F.col("positives") >= min_positives)
    return out.select("window", "rows", "positives", "auc", "recall", "f1",
                      (F.col("recall") < floor).alias("below_floor"))


_WINDOWED_SQL = SCORED_SQL + """,
o AS (SELECT *, row_number() OVER (ORDER BY TransactionDT, TransactionID) - 1 AS row_idx,
        count(*) OVER () AS n FROM s WHERE model = 'risk_a'),
w AS (SELECT *, (floor(row_idx / floor(n / {windows})) + 1)::INT AS "window" FROM o WHERE floor(n / {windows}) > 0),
ww AS (SELECT * FROM w WHERE "window" <= {windows}),
c AS (SELECT "window", count(*) AS rows, sum(isFraud)::BIGINT AS positives,
        count(*) FILTER (WHERE isFraud = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE isFraud = 1 AND score < 0.5) AS fn,
        count(*) FILTER (WHERE isFraud = 1 AND score >= 0.5) AS tp FROM ww GROUP BY "window"),
m AS (SELECT *, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c)"""

WINDOW_METRICS_SQL = _WINDOWED_SQL.format(windows=10) + "," + _AUC_SQL.format(by='"window"', src="ww") + """
SELECT "window", rows, positives, auc, recall, f1, recall < 0.75 AS below_floor
FROM m LEFT JOIN auc USING ("window") WHERE positives >= 5
"""


def window_recall(spark: SparkSession, base_dir: str, model: str = "risk_a", windows: int = 12,
                  threshold: float = 0.5) -> DataFrame:
    """Recall of a fixed model in every one of ``windows`` equal-count windows."""
    scored = ev.with_prediction(windowed_scores(spark, base_dir, model, windows), threshold=threshold)
    return ev.binary_metrics(ev.confusion(scored, ["window"])).select("window", "recall")


def retrain_decisions(spark: SparkSession, base_dir: str, model: str = "risk_a", windows: int = 12,
                      floor: float = 0.75, every: int = 3, max_gap: int = 6) -> DataFrame:
    """When the threshold, periodic and hybrid retraining policies would retrain, window by window."""
    from riskbeam.operators.drift import retrain_policies

    return retrain_policies(window_recall(spark, base_dir, model, windows), floor, every, max_gap)


_DECISIONS_SQL = """,
h AS (
  WITH RECURSIVE walk(i, last, retrain, reason) AS (
    SELECT 0, CASE WHEN recall < 0.75 OR 0 - (-1) >= 6 THEN 0 ELSE -1 END,
           recall < 0.75 OR 0 - (-1) >= 6,
           CASE WHEN recall < 0.75 THEN 'low_recall' WHEN 0 - (-1) >= 6 THEN 'max_gap' END
    FROM m WHERE "window" = 1
    UNION ALL
    SELECT walk.i + 1,
           CASE WHEN m.recall < 0.75 OR walk.i + 1 - walk.last >= 6 THEN walk.i + 1 ELSE walk.last END,
           m.recall < 0.75 OR walk.i + 1 - walk.last >= 6,
           CASE WHEN m.recall < 0.75 THEN 'low_recall' WHEN walk.i + 1 - walk.last >= 6 THEN 'max_gap' END
    FROM walk JOIN m ON m.window = walk.i + 2
  ) SELECT * FROM walk),
d AS (
  SELECT 'threshold' AS policy, "window", recall, recall < 0.75 AS retrain,
    CASE WHEN recall < 0.75 THEN 'low_recall' END AS reason FROM m
  UNION ALL SELECT 'periodic', "window", recall, "window" % 3 = 0, CASE WHEN "window" % 3 = 0 THEN 'scheduled' END FROM m
  UNION ALL SELECT 'hybrid', m.window, m.recall, h.retrain, h.reason FROM m JOIN h ON m.window = h.i + 1)"""

RETRAIN_DECISIONS_SQL = _WINDOWED_SQL.format(windows=12) + _DECISIONS_SQL + """
SELECT * FROM d
"""


def policy_comparison(spark: SparkSession, base_dir: str, model: str = "risk_a", windows: int = 12,
                      floor: float = 0.75) -> DataFrame:
    """Retrains, compute, windows below the floor and recall stability per policy, with a recommendation."""
    from riskbeam.operators.drift import policy_summary

    return policy_summary(retrain_decisions(spark, base_dir, model, windows, floor), floor)


POLICY_COMPARISON_SQL = _WINDOWED_SQL.format(windows=12) + _DECISIONS_SQL + """,
g AS (SELECT policy, count(*) FILTER (WHERE retrain) AS retrains, count(*) FILTER (WHERE recall < 0.75) AS below,
        avg(recall) AS mean_recall, min(recall) AS min_recall, stddev_samp(recall) AS stability,
        CASE policy WHEN 'threshold' THEN 0 WHEN 'periodic' THEN 1 ELSE 2 END AS pos FROM d GROUP BY policy)
SELECT policy, retrains, retrains * 1.0 AS compute, below AS windows_below_floor, mean_recall, min_recall,
  stability, row_number() OVER (ORDER BY retrains * 1.0 / (mean_recall + 1e-9), pos) = 1 AS recommended FROM g
"""
