"""Quality of scored tables: confusion counts, threshold metrics, exact ranking metrics and business cost.

Every operator takes a scored table with a label and a score (or prediction) column and optional grouping
columns ``by``, so one job evaluates many models, products or windows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import ratio_or_zero
from riskbeam.operators.ordering import quantile_bucket, running_sums


def with_prediction(scored: DataFrame, score: str = "score", threshold: float = 0.5,
                    out: str = "prediction") -> DataFrame:
    """Predicted class: 1 when score >= threshold."""
    return scored.withColumn(out, (F.col(score) >= F.lit(threshold)).cast("int"))


def confusion(scored: DataFrame, by=(), label: str = "isFraud", prediction: str = "prediction") -> DataFrame:
    """rows, tn, fp, fn, tp per group, in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall and F1 from confusion counts; a zero denominator gives 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "*",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def score_counts(scored: DataFrame, by=(), label: str = "isFraud", score: str = "score") -> DataFrame:
    """Positives and negatives per group and distinct score: the compact form all ranking metrics use."""
    return scored.groupBy(*by, score).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label)).cast("long")).alias("neg"),
    )


def _ranked(scored: DataFrame, by, label: str, score: str) -> DataFrame:
    counts = score_counts(scored, by, label, score).withColumn("one", F.lit(1).cast("long"))
    ranked = running_sums(counts, by, score, ["pos", "neg", "one"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("one").alias("D"))
    return ranked.join(totals, list(by)) if by else ranked.withColumns({c: F.lit(v) for c, v in totals.first().asDict().items()})


def roc_auc(scored: DataFrame, by=(), label: str = "isFraud", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count half. NULL for a one-class group.

    AUC = sum over distinct scores s of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N). Scores are cut into ranges that are
    summed up by themselves; then each range adds the negatives of the ranges below it, so no score is joined to them.
    """
    ranged = score_counts(scored, by, label, score).withColumn("_range", quantile_bucket(scored, score))
    inside = Window.partitionBy(*by, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    below = F.col("_upto") - F.col("neg")
    ranges = ranged.withColumn("_upto", F.sum("neg").over(inside)).groupBy(*by, "_range").agg(
        F.sum(F.col("pos") * (below.cast("double") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("_P"),
        F.sum("neg").alias("_N"),
    )
    lower = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_group = ranges.withColumn("_below", F.coalesce(F.sum("_N").over(lower), F.lit(0))).groupBy(*by).agg(
        F.sum(F.col("_u") + F.col("_P").cast("double") * F.col("_below")).alias("_u"),
        F.sum("_P").alias("_P"),
        F.sum("_N").alias("_N"),
    )
    return per_group.select(
        *by,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0),
               F.col("_u") / (F.col("_P").cast("double") * F.col("_N"))).alias("auc"),
    )


def roc_curve(scored: DataFrame, by=(), label: str = "isFraud", score: str = "score") -> DataFrame:
    """FPR and TPR at every distinct threshold (score >= s), plus the (0, 0) start; collinear points kept."""
    r = _ranked(scored, by, label, score).where((F.col("P") > 0) & (F.col("N") > 0))
    tp = F.col("P") - (F.col("cum_pos") - F.col("pos"))
    fp = F.col("N") - (F.col("cum_neg") - F.col("neg"))
    points = r.select(
        *by,
        (F.col("D") - F.col("cum_one") + 1).cast("int").alias("point_no"),
        F.col(score).alias("threshold"),
        (fp / F.col("N")).alias("fpr"),
        (tp / F.col("P")).alias("tpr"),
    )
    starts = r.select(*by).distinct().select(
        *by, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(starts)


def pr_curve(scored: DataFrame, by=(), label: str = "isFraud", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct threshold, plus the end point (precision 1, recall 0)."""
    r = _ranked(scored, by, label, score).where(F.col("P") > 0)
    tp = F.col("P") - (F.col("cum_pos") - F.col("pos"))
    fp = F.col("N") - (F.col("cum_neg") - F.col("neg"))
    points = r.select(
        *by, F.col(score).alias("threshold"),
        (tp / (tp + fp)).alias("precision"), (tp / F.col("P")).alias("recall"))
    ends = r.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def class_report(counts: DataFrame, by=()) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted means."""
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "rows"))
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f1_1 = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    f1_0 = ratio_or_zero(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = ratio_or_zero(tp + tn, n)

    def weighted(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("row_name"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("row_name"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row_name"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), n.alias("support")),
        F.struct(F.lit("macro avg").alias("row_name"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("row_name"), weighted(p0, p1).alias("precision"),
                 weighted(r0, r1).alias("recall"), weighted(f1_0, f1_1).alias("f1"), n.alias("support")),
    )
    return counts.select(*by, F.inline(rows)).withColumn("support", F.col("support").cast("bigint"))


def business_cost(counts: DataFrame, fn_cost: int = 500, fp_cost: int = 10) -> DataFrame:
    """Cost of decisions: fn x fn_cost + fp x fp_cost, with both parts."""
    return counts.select(
        "*",
        (F.col("fn") * F.lit(fn_cost)).cast("bigint").alias("fn_cost_total"),
        (F.col("fp") * F.lit(fp_cost)).cast("bigint").alias("fp_cost_total"),
    ).withColumn("cost", F.col("fn_cost_total") + F.col("fp_cost_total"))


def cheapest_threshold(scored: DataFrame, by=(), fn_cost: int = 500, fp_cost: int = 10, usual: float = 0.5,
                       label: str = "isFraud", score: str = "score") -> DataFrame:
    """The score from which to flag rows at the least cost per group, and the saving over the ``usual`` threshold.

    Every distinct score is tried, and flagging nothing (a NULL threshold). Of equal costs the one with fewer
    flagged rows wins. Costs are compared up to a constant of the group, so one pass over the counts by score is
    enough: missed positives below the threshold cost, and negatives below it save their false alarm.
    """
    below = running_sums(score_counts(scored, by, label, score), by, score, ["pos", "neg"])

    def cut(missed, cleared, threshold):
        return F.struct((missed * fn_cost - cleared * fp_cost).alias("relative"), (-missed - cleared).alias("flagged"),
                        missed.alias("missed"), cleared.alias("cleared"), threshold.alias("threshold"))

    totals = below.groupBy(*by).agg(
        F.min(cut(F.col("cum_pos") - F.col("pos"), F.col("cum_neg") - F.col("neg"), F.col(score))).alias("_cut"),
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"),
        F.sum(F.when(F.col(score) < usual, F.col("pos") * fn_cost).otherwise(F.col("neg") * fp_cost)).alias("cost_at_half"))
    best = totals.withColumn("_cut", F.least("_cut", cut(F.col("_P"), F.col("_N"), F.lit(None).cast("double"))))
    counts = best.select(*by, "_cut.threshold", F.col("_cut.missed").alias("fn"),
                         (F.col("_N") - F.col("_cut.cleared")).alias("fp"), "cost_at_half")
    cost = F.col("fn") * fn_cost + F.col("fp") * fp_cost
    return counts.select(*by, "threshold", "fn", "fp", cost.alias("cost"), "cost_at_half",
                         (F.col("cost_at_half") - cost).alias("saving"))


def gate(metrics: DataFrame, metric: str = "auc", minimum: float = 0.85, out: str = "passed") -> DataFrame:
    """Release gate: passes when metric >= minimum; a NULL metric fails."""
    return metrics.withColumn(out, F.coalesce(F.col(metric) >= F.lit(minimum), F.lit(False)))


def require_gate(passed: bool, value, minimum: float, metric: str = "auc") -> None:
    """Raises when a gate has failed, so that a pipeline run stops before publishing."""
    if not passed:
        raise RuntimeError(f"gate failed: {metric} {value} is below {minimum}")


def pick_best(df: DataFrame, objective: str, by=(), position: str | None = None, lowest: bool = True,
              out: str = "best") -> DataFrame:
    """Flags the row with the lowest (or highest) objective per group; ties go to the first position."""
    order_value = F.col(objective) if lowest else -F.col(objective)
    tie = F.col(position) if position else F.lit(0)
    w = Window.partitionBy(*by).orderBy(order_value.asc_nulls_last(), tie.asc())
    return df.withColumn(out, F.row_number().over(w) == 1)
