"""Jobs over saved tree ensembles: batch scoring, gain importance, permutation importance and exact
per-row attributions with their summaries.

Attributions of every transaction are computed by generated column expressions (see
``riskbeam.operators.trees``); the summaries are grouped aggregations over the long attribution table,
so none of them samples rows or gathers a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.functions.columns import keyed_hash
from riskbeam.operators import evaluation as ev
from riskbeam.operators import profile
from riskbeam.operators import trees
from riskbeam.operators.ordering import row_index
from riskbeam.session import output_dir
from riskbeam.sources.tables import KEY, LABEL, table_path, transactions, write_table

EXPLAINED_MODEL = "gbt_v2"


def _ensembles(spark: SparkSession, base_dir: str, models=None) -> dict[str, trees.Ensemble]:
    return trees.load_ensembles(spark, table_path(base_dir, "model_trees"), models)


def _model_rows(spark: SparkSession, base_dir: str, ensembles) -> DataFrame:
    features = sorted({f for e in ensembles.values() for f in e.features})
    return transactions(spark, base_dir, [LABEL, *features])


def score_transactions_with_trees(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Margin, probability and class of every transaction under every saved ensemble; written by model."""
    ensembles = _ensembles(spark, base_dir)
    scored = trees.scores(_model_rows(spark, base_dir, ensembles), ensembles, KEY)
    path = write_table(scored, out_path or f"{output_dir(spark, 'score_transactions_with_trees')}/scores",
                       partition_by=["model"])
    written = spark.read.parquet(path)
    return written.select(KEY, "model", "margin", "probability", "prediction", "label")


SCORE_TRANSACTIONS_WITH_TREES_SQL = """
WITH RECURSIVE tx AS (SELECT * FROM card_txn QUALIFY row_number() OVER (PARTITION BY TransactionID) = 1),
feat AS (
  UNPIVOT (SELECT TransactionID, TransactionAmt, card1::DOUBLE AS card1, card2, addr1, C1, C13, C14, D1, D15,
                  V12, V30 FROM tx)
  ON COLUMNS(* EXCLUDE (TransactionID)) INTO NAME feature VALUE v),
nodes AS (SELECT DISTINCT * FROM model_trees),
walk(TransactionID, model, tree_id, node_id) AS (
  SELECT tx.TransactionID, t.model, t.tree_id, 0 FROM tx, (SELECT DISTINCT model, tree_id FROM nodes) t
  UNION ALL
  SELECT w.TransactionID, w.model, w.tree_id,
    CASE WHEN f.v IS NULL OR isnan(f.v) THEN CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END
         WHEN f.v < n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  LEFT JOIN feat f ON f.TransactionID = w.TransactionID AND f.feature = n.feature
  WHERE n.feature IS NOT NULL),
m AS (SELECT w.TransactionID, w.model, max(n.base_margin) + sum(n.leaf_value) AS margin
      FROM walk w JOIN nodes n ON n.model = w.model AND n.tree_id = w.tree_id AND n.node_id = w.node_id
      WHERE n.feature IS NULL GROUP BY w.TransactionID, w.model)
SELECT TransactionID, model, margin, 1 / (1 + exp(-margin)) AS probability,
  (1 / (1 + exp(-margin)) >= 0.5)::INT AS prediction,
  CASE WHEN 1 / (1 + exp(-margin)) >= 0.5 THEN 'fraud' ELSE 'legitimate' END AS label
FROM m
"""


def model_gain_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total split gain per feature of each saved ensemble, normalised, ranked."""
    return trees.gain_importance(spark, table_path(base_dir, "model_trees"))


MODEL_GAIN_IMPORTANCE_SQL = """
WITH n AS (SELECT DISTINCT * FROM model_trees WHERE feature IS NOT NULL),
g AS (SELECT model, feature, sum(gain) AS total_gain FROM n GROUP BY model, feature)
SELECT model, feature, total_gain, total_gain / sum(total_gain) OVER (PARTITION BY model) AS importance,
  row_number() OVER (PARTITION BY model ORDER BY total_gain DESC, feature)::INT AS rank FROM g
"""


def importance_shift(spark: SparkSession, base_dir: str, before: str = "gbt_v1", after: str = "gbt_v2",
                     k: int = 10, limit: int = 12) -> DataFrame:
    """Top-k features of two ensembles side by side, and the scaled importance of their union."""
    imp = model_gain_importance(spark, base_dir).where(F.col("model").isin(before, after)).cache()
    b = imp.where((F.col("model") == before) & (F.col("rank") <= k)).select("rank", F.col("feature").alias("bf"))
    a = imp.where((F.col("model") == after) & (F.col("rank") <= k)).select("rank", F.col("feature").alias("af"))
    ranks = spark.range(1, k + 1).select(F.col("id").cast("int").alias("rank"))
    pairs = ranks.join(b, "rank", "left").join(a, "rank", "left").select(
        F.lit("rank").alias("kind"), "rank", F.col("bf").alias("before_feature"), F.col("af").alias("after_feature"),
        (~F.col("bf").eqNullSafe(F.col("af"))).alias("changed"),
        F.lit(None).cast("double").alias("before_value"), F.lit(None).cast("double").alias("after_value"))
    union = b.select(F.col("bf").alias("feature"), F.col("rank").alias("pos")).unionByName(
        a.select(F.col("af").alias("feature"), (F.col("rank") + k).alias("pos")))
    first = union.groupBy("feature").agg(F.min("pos").alias("pos"))
    top = first.withColumn("rank", F.row_number().over(Window.orderBy("pos")).cast("int")).where(F.col("rank") <= limit)
    scale = imp.groupBy("model").agg(F.max("importance").alias("mx"))
    scaled = imp.join(scale, "model").select("model", "feature", (F.col("importance") / (F.col("mx") + 1e-9)).alias("s"))
    bs = scaled.where(F.col("model") == before).select("feature", F.col("s").alias("before_value"))
    as_ = scaled.where(F.col("model") == after).select("feature", F.col("s").alias("after_value"))
    feats = top.join(bs, "feature", "left").join(as_, "feature", "left").select(
        F.lit("feature").alias("kind"), "rank", F.col("feature").alias("before_feature"),
        F.col("feature").alias("after_feature"), F.lit(None).cast("boolean").alias("changed"),
        F.coalesce("before_value", F.lit(0.0)).alias("before_value"),
        F.coalesce("after_value", F.lit(0.0)).alias("after_value"))
    return pairs.unionByName(feats)


IMPORTANCE_SHIFT_SQL = """
WITH n AS (SELECT DISTINCT * FROM model_trees WHERE feature IS NOT NULL),
g AS (SELECT model, feature, sum(gain) AS total_gain FROM n GROUP BY model, feature),
imp AS (SELECT model, feature, total_gain / sum(total_gain) OVER (PARTITION BY model) AS importance,
          row_number() OVER (PARTITION BY model ORDER BY total_gain DESC, feature) AS rank FROM g),
b AS (SELECT rank, feature AS bf FROM imp WHERE model = 'gbt_v1' AND rank <= 10),
a AS (SELECT rank, feature AS af FROM imp WHERE model = 'gbt_v2' AND rank <= 10),
r AS (SELECT range::INT AS rank FROM range(1, 11)),
u AS (SELECT feature, min(pos) AS pos FROM (SELECT bf AS feature, rank AS pos FROM b
                                             UNION ALL SELECT af, rank + 10 FROM a) GROUP BY feature),
t AS (SELECT feature, row_number() OVER (ORDER BY pos)::INT AS rank FROM u),
s AS (SELECT model, feature, importance / (max(importance) OVER (PARTITION BY model) + 1e-9) AS s FROM imp)
SELECT 'rank' AS kind, r.rank, bf AS before_feature, af AS after_feature, bf IS DISTINCT FROM af AS changed,
  NULL::DOUBLE AS before_value, NULL::DOUBLE AS after_value
FROM r LEFT JOIN b ON r.rank = b.rank LEFT JOIN a ON r.rank = a.rank
UNION ALL
SELECT 'feature', t.rank, t.feature, t.feature, NULL,
  coalesce((SELECT s FROM s WHERE model = 'gbt_v1' AND s.feature = t.feature), 0),
  coalesce((SELECT s FROM s WHERE model = 'gbt_v2' AND s.feature = t.feature), 0)
FROM t WHERE t.rank <= 12
"""


def permuted_aucs(rows: DataFrame, ens: trees.Ensemble, repeats: int = 2, seed: int = 42) -> DataFrame:
    """(feature, repeat, auc) with each feature's values shuffled across all rows; feature '' is without a shuffle.

    For each repeat the rows are put in a random order once, and every row borrows from its successor there. A row is
    scored for all features at once, so that trees without the borrowed feature are evaluated once.
    """
    folder, names = output_dir(rows.sparkSession, "permutation_importance"), ens.features
    spark = rows.sparkSession
    for repeat in range(repeats):
        order = keyed_hash(f"permutation_{repeat}", seed, F.col(KEY))
        row_index(rows.select(KEY, LABEL, *names, order.alias("_order")), ["_order", KEY], out="_pos", total="_n").write.parquet(
            f"{folder}/rows/repeat={repeat}")
    ordered = spark.read.parquet(f"{folder}/rows")
    donors = ordered.select("repeat", F.pmod(F.col("_pos") + 1, "_n").alias("_pos"), *[F.col(f).alias(f"_donor_{f}") for f in names])
    variants = {"": ens} | {f: trees.with_feature_from(ens, f, f"_donor_{f}") for f in names}
    scored = trees.with_margins(ordered.join(donors, ["repeat", "_pos"]), variants).select("repeat", LABEL, *[
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(f"_rb_margin_{f}")))).alias(f"_score_{i}") for i, f in enumerate(variants)])
    scored.write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores").select("repeat", LABEL, F.posexplode(
        F.array(*[f"_score_{i}" for i in range(len(variants))])).alias("_variant", "score"))
    aucs = ev.roc_auc(scores, by=["_variant", "repeat"])
    return aucs.select(F.element_at(F.array(*map(F.lit, variants)), F.col("_variant") + 1).alias("feature"), "repeat", "auc")


def permutation_importance(spark: SparkSession, base_dir: str, model: str = EXPLAINED_MODEL, repeats: int = 2,
                           seed: int = 42) -> DataFrame:
    """Mean AUC loss of a saved ensemble when one feature's values are shuffled across all transactions."""
    ensembles = _ensembles(spark, base_dir, [model])
    aucs = permuted_aucs(_model_rows(spark, base_dir, ensembles), ensembles[model], repeats, seed)
    by_feature = aucs.groupBy("feature").agg(F.avg("auc").alias("permuted_auc"), F.stddev_samp("auc").alias("auc_std"))
    whole = Window.partitionBy()  # one row per feature
    base = F.max(F.when(F.col("feature") == "", F.col("permuted_auc"))).over(whole)
    return by_feature.withColumn("base_auc", base).where("feature != ''").select(
        "feature", "base_auc", "permuted_auc", (F.col("base_auc") - F.col("permuted_auc")).alias("importance"), "auc_std")


def _attr_rows(spark: SparkSession, base_dir: str, model: str = EXPLAINED_MODEL):
    ensembles = _ensembles(spark, base_dir, [model])
    rows = _model_rows(spark, base_dir, ensembles)
    return ensembles[model], rows


def tree_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact Shapley attribution of every transaction, model and feature, with the model's expected value."""
    ensembles = _ensembles(spark, base_dir)
    rows = _model_rows(spark, base_dir, ensembles)
    parts = [trees.attributions(rows, ens, KEY) for _, ens in sorted(ensembles.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attribution_table(spark: SparkSession, base_dir: str, model: str = EXPLAINED_MODEL) -> DataFrame:
    """Long attributions of one ensemble with the label and the raw feature value of each row."""
    ens, rows = _attr_rows(spark, base_dir, model)
    return _long_attributions(rows, ens, [LABEL])


def _long_attributions(rows: DataFrame, ens: trees.Ensemble, keep) -> DataFrame:
    wide, names = trees.with_attribution_columns(rows.select(KEY, *keep, *ens.features), ens)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).alias("attribution"),
                                 F.col(f).cast("double").alias("value")) for f, c in names.items()])
    return wide.select(KEY, *keep, F.inline(entries))


def global_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute attribution per feature over all transactions, ranked."""
    attr = attribution_table(spark, base_dir)
    g = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs").desc(), "feature")).cast("int"))


def class_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute attribution per feature and true class."""
    attr = attribution_table(spark, base_dir)
    return attr.groupBy("feature", LABEL).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs("attribution")).alias("mean_abs"))


def attribution_summary(spark: SparkSession, base_dir: str, k: int = 30, out_path: str | None = None) -> DataFrame:
    """Top features by mean absolute attribution with fraud and legitimate means; written as a headed CSV."""
    attr = attribution_table(spark, base_dir)
    a = F.abs("attribution")
    g = attr.groupBy("feature").agg(
        F.avg(a).alias("mean_abs_shap"),
        F.avg(F.when(F.col(LABEL) == 1, a)).alias("mean_shap_fraud"),
        F.avg(F.when(F.col(LABEL) == 0, a)).alias("mean_shap_legit"))
    top = g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), "feature")).cast("int")) \
        .where(F.col("rank") <= k).select("rank", "feature", "mean_abs_shap", "mean_shap_fraud", "mean_shap_legit")
    path = write_table(top.coalesce(1), out_path or f"{output_dir(spark, 'attribution_summary')}/summary", fmt="csv")
    return spark.read.option("header", True).schema(top.schema).csv(path)


def _top_features(attr: DataFrame, k: int) -> DataFrame:
    g = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"))
    return g.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mean_abs").desc(), "feature"))) \
        .where(F.col("rank") <= k).select("feature", "rank")


def explain_top_case(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The highest-scoring true fraud and its k strongest attributions, with sign and raw value."""
    ensembles = _ensembles(spark, base_dir, [EXPLAINED_MODEL])
    rows = _model_rows(spark, base_dir, ensembles)
    scored = trees.scores(rows.where(F.col(LABEL) == 1), ensembles, KEY)
    # max_by over (probability, -id) is a distributed aggregation: one partial winner per partition.
    top = scored.agg(F.max_by(KEY, F.struct(F.col("probability"), -F.col(KEY))).alias(KEY)).where(
        F.col(KEY).isNotNull())
    case = rows.join(top, KEY, "left_semi")
    long = _long_attributions(case, ensembles[EXPLAINED_MODEL], [])
    w = Window.partitionBy(KEY).orderBy(F.abs("attribution").desc(), "feature")
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        KEY, "rank", "feature", "attribution", "value",
        F.when(F.col("attribution") > 0, F.lit("fraud")).otherwise(F.lit("legitimate")).alias("direction"))


def attribution_spread(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Every transaction's attribution for the top-k features with the min-max scaled feature value."""
    attr = attribution_table(spark, base_dir).cache()
    top = _top_features(attr, k)
    # The top list holds k rows: a broadcast of fixed size.
    chosen = attr.join(F.broadcast(top.select("feature")), "feature")
    bounds = chosen.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return chosen.join(F.broadcast(bounds), "feature").select(
        KEY, "feature", "attribution", ((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo") + 1e-9)).alias("scaled"))


def attribution_histogram(spark: SparkSession, base_dir: str, k: int = 5, bins: int = 40) -> DataFrame:
    """40-bin density of attributions for each of the top-k features."""
    attr = attribution_table(spark, base_dir).cache()
    top = _top_features(attr, k)
    chosen = attr.join(F.broadcast(top.select("feature")), "feature")
    return profile.density_histogram(chosen, "attribution", bins, by=["feature"])


def attribution_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value, attribution and label of every transaction for the most important feature."""
    attr = attribution_table(spark, base_dir).cache()
    top = _top_features(attr, 1)
    return attr.join(F.broadcast(top.select("feature")), "feature").select(KEY, "feature", "value", "attribution", LABEL)
