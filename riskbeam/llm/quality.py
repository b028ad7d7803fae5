"""Text quality by a sparse ensemble of rules.

Small trees are grown on simple statistics of labelled texts. Every path in them becomes a rule, a conjunction
of thresholds such as "few distinct words and many symbols". A logistic model with a lasso penalty keeps the
rules that matter, and those are compiled into one column expression, so that scoring is plain Spark SQL.

Training uses a sample of labelled texts of at most ``sample_rows`` rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.llm.corpus import read_documents

SAMPLE_ROWS = 20_000
TREES = 12
TREE_DEPTH = 3
KEEP_SCORE = 0.7

#: A condition is (statistic, threshold, at most); a rule is a tuple of conditions.
Rule = tuple[tuple[str, float, bool], ...]


@dataclass
class RuleEnsemble:
    """Rules with their weights; a text's log-odds are the intercept and the weights of the rules it meets."""

    intercept: float
    weights: dict[Rule, float]


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    length, tokens, lines = F.length(text), F.split(text, " "), F.split(text, "\n")

    def share_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(length, F.lit(1))

    return {
        "log_length": F.log1p(length.cast("double")),
        "word_length": length / F.size(tokens),
        "symbol_share": share_without(r"[\p{L}\p{N}\s.,;:'\"()-]+"),
        "capital_share": share_without(r"[^\p{Lu}]+"),
        "digit_share": share_without("[^0-9]+"),
        "distinct_words": F.size(F.array_distinct(tokens)) / F.size(tokens),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": length / F.size(lines),
    }


STATISTICS = ["log_length", "word_length", "symbol_share", "capital_share", "digit_share", "distinct_words",
              "distinct_lines", "line_length"]


def _paths(node, path: Rule) -> list[Rule]:
    """The path to every node below this one of a fitted tree."""
    if "Internal" not in node.getClass().getSimpleName():
        return []
    split = node.split()
    found = []
    for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
        here = (*path, (STATISTICS[split.featureIndex()], split.threshold(), at_most))
        found += [here, *_paths(child, here)]
    return found


def _holds(rule: Rule) -> Column:
    met = F.lit(True)
    for name, threshold, at_most in rule:
        met = met & ((F.col(name) <= threshold) if at_most else (F.col(name) > threshold))
    return met.cast("double")


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 1) -> RuleEnsemble:
    """Fits the ensemble on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0/1).

    Rows without id or label don't train. If the labels hold one class only, there are no rules and every text
    gets the smoothed share of good labels.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_good")).orderBy(
        F.xxhash64("_id"), "_id", "_good").limit(sample_rows)
    sample = docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(chosen), "_id")  # bounded by sample_rows
    sample = sample.select("_good", *[c.alias(n) for n, c in statistics(F.col("text")).items()]).persist()
    got = sample.agg(F.sum("_good").alias("a"), F.count(F.lit(1)).alias("n")).first()
    good, n = float(got["a"] or 0), float(got["n"])
    if not good or good == n:
        return RuleEnsemble(math.log((good + 0.5) / (n - good + 0.5)), {})
    rows = sample.coalesce(1)  # after all tasks have read the corpus: only the kept sample, so that fits are repeatable
    forest = RandomForestClassifier(labelCol="_good", featuresCol="_x", numTrees=TREES, maxDepth=TREE_DEPTH, seed=seed,
                                    featureSubsetStrategy="0.5").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="_x").transform(rows))
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), ())})
    met = rows.select("_good", array_to_vector(F.array(*map(_holds, rules))).alias("_x")).persist()
    model = LogisticRegression(labelCol="_good", featuresCol="_x", elasticNetParam=1.0, regParam=0.001, maxIter=60).fit(met)
    met.unpersist()
    sample.unpersist()
    return RuleEnsemble(model.intercept, {r: float(w) for r, w in zip(rules, model.coefficients) if w})


def score_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """(doc_id, score) of every row; the score is the chance that the text is good."""
    measured = docs.select("doc_id", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    log_odds = F.lit(ensemble.intercept)
    for rule, weight in ensemble.weights.items():
        log_odds = log_odds + weight * _holds(rule)
    return measured.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels; the rest is marked as held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    ensemble = fit_rules(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out))
    return score_quality(docs, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
