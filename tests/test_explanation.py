"""Tree scoring and attributions: SQL statements, the additivity law and brute-force Shapley values."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import pytest
from pyspark.sql import functions as F

from riskbeam.operators import trees
from riskbeam.plans import explanation as plans
from tests.conftest import assert_same

CASES = [
    ("score_transactions_with_trees", plans.SCORE_TRANSACTIONS_WITH_TREES_SQL, ["card_txn", "model_trees"]),
    ("model_gain_importance", plans.MODEL_GAIN_IMPORTANCE_SQL, ["model_trees"]),
    ("importance_shift", plans.IMPORTANCE_SHIFT_SQL, ["model_trees"]),
]


@pytest.mark.parametrize("name,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, tables):
    assert_same(getattr(plans, name)(spark, sf001), sql, sf001, tables)


def _fixed_tree():
    # Root splits x0 at 0.5; its right child splits x1 at 0.5. Leaves -1 (cover 60), 0 (30), 2 (10).
    n = trees.Node
    nodes = {
        0: n(0, "x0", 0.5, True, 1, 2, None, 100.0, 1.0),
        1: n(1, None, None, None, None, None, -1.0, 60.0, None),
        2: n(2, "x1", 0.5, True, 3, 4, None, 40.0, 1.0),
        3: n(3, None, None, None, None, None, 0.0, 30.0, None),
        4: n(4, None, None, None, None, None, 2.0, 10.0, None),
    }
    return trees.Ensemble("fixed", 0.0, {0: nodes})


def test_fixed_tree_attributions(spark):
    ens = _fixed_tree()
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 1.0, 0.0), (4, 1.0, 1.0)], "id long, x0 double, x1 double")
    got = {(r["id"], r["feature"]): r["attribution"] for r in trees.attributions(df, ens, "id").collect()}
    want = {(1, "x0"): -0.5, (1, "x1"): -0.1, (2, "x0"): -0.9, (2, "x1"): 0.3,
            (3, "x0"): 0.75, (3, "x1"): -0.35, (4, "x0"): 1.35, (4, "x1"): 1.05}
    assert got == pytest.approx(want)
    assert trees.expected_value(ens) == pytest.approx(-0.4)


def _brute_force(ens, row):
    """Shapley values from the definition: v(S) follows the row on S and averages by cover elsewhere."""
    feats = ens.features

    def v(subset):
        total = ens.base_margin
        for tree in ens.trees.values():
            def walk(nid):
                node = tree[nid]
                if node.is_leaf:
                    return node.leaf_value or 0.0
                if node.feature in subset:
                    x = row.get(node.feature)
                    left = node.missing_left if x is None else x < node.threshold
                    return walk(node.left if left else node.right)
                lw, rw = tree[node.left].cover / node.cover, tree[node.right].cover / node.cover
                return lw * walk(node.left) + rw * walk(node.right)
            total += walk(0)
        return total

    n = len(feats)
    out = {}
    for f in feats:
        others = [g for g in feats if g != f]
        phi = 0.0
        for s in range(n):
            for sub in combinations(others, s):
                w = factorial(s) * factorial(n - s - 1) / factorial(n)
                phi += w * (v(set(sub) | {f}) - v(set(sub)))
        out[f] = phi
    return out


def test_attributions_match_brute_force_and_add_up(spark, sf001):
    ens = trees.load_ensembles(spark, f"{sf001}/model_trees.parquet", ["gbt_v1"])["gbt_v1"]
    tx = spark.read.parquet(f"{sf001}/card_txn.parquet").select("TransactionID", *ens.features).limit(4)
    attr = trees.attributions(tx, ens, "TransactionID").collect()
    margins = {r["TransactionID"]: r["margin"] for r in trees.scores(tx, {"gbt_v1": ens}, "TransactionID").collect()}
    rows = {r["TransactionID"]: r.asDict() for r in tx.collect()}
    for tid, row in rows.items():
        got = {r["feature"]: r["attribution"] for r in attr if r["TransactionID"] == tid}
        clean = {k: (None if v is None or v != v else float(v)) for k, v in row.items()}
        want = _brute_force(ens, clean)
        assert got == pytest.approx(want, abs=1e-9)
        assert trees.expected_value(ens) + sum(got.values()) == pytest.approx(margins[tid], abs=1e-9)


def test_summaries_are_consistent(spark, sf0001):
    g = {r["feature"]: r["mean_abs"] for r in plans.global_attribution(spark, sf0001).collect()}
    c = plans.class_attribution(spark, sf0001).collect()
    n = sum(r["rows"] for r in c) / len(g)
    for f in g:
        weighted = sum(r["rows"] * r["mean_abs"] for r in c if r["feature"] == f) / n
        assert weighted == pytest.approx(g[f])
    top = plans.explain_top_case(spark, sf0001).collect()
    assert 0 < len(top) <= 10 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    hist = plans.attribution_histogram(spark, sf0001).groupBy("feature").agg(F.sum("rows").alias("n")).collect()
    assert len(hist) == 5 and all(r["n"] == n for r in hist)


def test_shuffling_hurts_only_what_ranks_the_rows(spark):
    rows = [(i, i // 2 % 2, float(i // 2 % 2), float(i % 2)) for i in range(400)]
    table = spark.createDataFrame(rows, "TransactionID long, isFraud int, x0 double, x1 double")
    got = {(r["feature"], r["repeat"]): r["auc"] for r in plans.permuted_aucs(table, _fixed_tree()).collect()}
    assert len(got) == 6
    for repeat in (0, 1):
        assert got["", repeat] == got["x1", repeat] == 1.0
        assert 0.35 < got["x0", repeat] < 0.7


def test_models_that_share_trees_evaluate_them_once(spark):
    ens = _fixed_tree()
    ens.trees[1] = {0: trees.Node(0, "x1", 0.5, False, 1, 2, None, 10.0, 1.0),
                    1: trees.Node(1, None, None, None, None, None, 10.0, 5.0, None),
                    2: trees.Node(2, None, None, None, None, None, 20.0, 5.0, None)}
    df = spark.createDataFrame([(0.0, 1.0, 1.0), (1.0, 1.0, None), (float("nan"), None, 1.0)], "x0 double, x1 double, other double")
    scored = trees.with_margins(df, {"own": ens, "swapped": trees.with_feature_from(ens, "x0", "other")})
    assert [(r["_rb_margin_own"], r["_rb_margin_swapped"]) for r in scored.collect()] == [(19.0, 22.0), (22.0, 19.0), (19.0, 20.0)]
    plan = scored._jdf.queryExecution().analyzed().toString()
    assert plan.count("THEN 10.0") == 1 and plan.count("THEN -1.0") == 2
