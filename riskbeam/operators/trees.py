"""Saved tree ensembles: loading, batch scoring and exact Shapley attributions, all as column expressions.

An ensemble is a node table (model, tree_id, node_id, feature, threshold, missing_left, left_child,
right_child, leaf_value, cover, gain, base_margin). Its size is fixed by the model, not by the data, so
it is checked against a limit and read once to the driver, where every tree becomes a nested CASE
expression. Scoring and attribution then run inside Spark's generated code over the scan, with no Python
per row and no join of rows to nodes.

Attributions are exact path-dependent TreeSHAP values (Lundberg, Erion and Lee, 2018). For one tree,
v(S) = sum over leaves L of value(L) x prod over features j on L's path of (o_Lj if j in S else z_Lj),
where o_Lj says whether the row satisfies every split on j along the path and z_Lj is the product of the
cover shares of those splits. Each leaf is a product game over its path's k distinct features, whose
Shapley values depend only on the k bits o_Lj: they are tabulated for all 2^k patterns when the model is
loaded, and each row looks its pattern up.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbeam.functions.columns import nan_to_null

# The largest node table read to the driver; larger ensembles are rejected rather than risk the driver.
MAX_NODES = 2_000_000


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    missing_left: bool | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float
    gain: float | None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None or self.left is None


@dataclass
class Ensemble:
    name: str
    base_margin: float
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        seen = []
        for tid in sorted(self.trees):
            for nid in sorted(self.trees[tid]):
                f = self.trees[tid][nid].feature
                if f is not None and f not in seen:
                    seen.append(f)
        return seen


def load_ensembles(spark: SparkSession, path: str, models=None) -> dict[str, Ensemble]:
    """Reads a node table (Parquet) after checking that its size is bounded."""
    nodes = nan_to_null(spark.read.parquet(path))
    if models:
        nodes = nodes.where(F.col("model").isin(list(models)))
    n = nodes.count()
    if n > MAX_NODES:
        raise ValueError(f"ensemble table has {n} nodes, above the limit of {MAX_NODES}")
    out: dict[str, Ensemble] = {}
    for r in nodes.dropDuplicates(["model", "tree_id", "node_id"]).collect():
        ens = out.setdefault(r["model"], Ensemble(r["model"], float(r["base_margin"])))
        ens.trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
            int(r["node_id"]), r["feature"], r["threshold"], r["missing_left"],
            None if r["left_child"] is None else int(r["left_child"]),
            None if r["right_child"] is None else int(r["right_child"]),
            r["leaf_value"], float(r["cover"]), r["gain"])
    return out


def _num(v: float) -> str:
    """A double literal in SQL text (plain decimals would be parsed as DECIMAL)."""
    text = f"{float(v)!r}D"
    return f"({text})" if text.startswith("-") else text


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def goes_left_sql(node: Node) -> str:
    """A row goes left when its value is below the threshold; NULL (or NaN) follows missing_left."""
    x = f"CAST({_ident(node.feature)} AS DOUBLE)"
    missing = "true" if node.missing_left else "false"
    return f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {missing} ELSE {x} < {_num(node.threshold)} END"


def goes_left(node: Node) -> Column:
    return F.expr(goes_left_sql(node))


def _split_name(ens: Ensemble, tid: int, nid: int) -> str:
    return f"_rb_{ens.name}_s{tid}_{nid}"


def split_columns(ens: Ensemble) -> list[str]:
    """One boolean column per split node (SQL text): does the row go left there."""
    return [f"{goes_left_sql(node)} AS {_ident(_split_name(ens, tid, nid))}"
            for tid in sorted(ens.trees) for nid, node in sorted(ens.trees[tid].items()) if not node.is_leaf]


def _column(found: dict[str, str], expr: str, prefix: str) -> str:
    """The name under which an expression is computed; equal expressions share one."""
    return found.setdefault(expr, f"{prefix}{len(found)}")


def _tree_value(tree: dict[int, Node], inputs: dict[str, str], node_id: int = 0) -> str:
    """The value of the leaf that a row reaches, as nested CASEs: a row is compared only on its own way down."""
    node = tree[node_id]
    if node.is_leaf:
        return _num(node.leaf_value or 0.0)
    x = _column(inputs, f"nanvl(CAST({_ident(node.feature)} AS DOUBLE), CAST(NULL AS DOUBLE))", "_rb_input_")
    left, right = (_tree_value(tree, inputs, child) for child in (node.left, node.right))
    missing = "true" if node.missing_left else "false"
    return f"CASE WHEN coalesce({x} < {_num(node.threshold)}, {missing}) THEN {left} ELSE {right} END"


def with_margins(df: DataFrame, ensembles: dict[str, "Ensemble"], prefix: str = "_rb_margin_") -> DataFrame:
    """Adds ``<prefix><model>``: base_margin plus the leaf value reached in every tree, for each model.

    Inputs, tree values and the sum are separate projections of SQL expressions, so each generated
    method stays small and the plan is built with a handful of calls into the JVM. Trees that several models share are
    evaluated once.
    """
    base = [_ident(c) for c in df.columns]
    inputs, values, sums = {}, {}, []
    for name, ens in ensembles.items():
        terms = [_num(ens.base_margin)] + [
            _column(values, _tree_value(ens.trees[tid], inputs), "_rb_tree_") for tid in sorted(ens.trees)]
        sums.append(f"{' + '.join(terms)} AS {_ident(prefix + name)}")
    staged = df.selectExpr("*", *[f"{expr} AS {name}" for expr, name in inputs.items()])
    return staged.selectExpr(*base, *[f"{expr} AS {name}" for expr, name in values.items()]).selectExpr(*base, *sums)


def with_feature_from(ens: Ensemble, feature: str, column: str) -> Ensemble:
    """The same ensemble, reading one of its features from another column."""
    return Ensemble(ens.name, ens.base_margin, {
        tid: {nid: replace(node, feature=column) if node.feature == feature else node for nid, node in tree.items()}
        for tid, tree in ens.trees.items()})


def scores(df: DataFrame, ensembles: dict[str, Ensemble], key: str) -> DataFrame:
    """(key, model, margin, probability, prediction, label) for every row and model, in one pass."""
    features = sorted({f for e in ensembles.values() for f in e.features})
    wide = with_margins(df.select(key, *features), ensembles)
    per_model = F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"_rb_margin_{name}").alias("margin"))
        for name in sorted(ensembles)])
    out = wide.select(key, F.inline(per_model))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    return out.select(
        key, "model", "margin", prob.alias("probability"),
        (prob >= 0.5).cast("int").alias("prediction"),
        F.when(prob >= 0.5, F.lit("fraud")).otherwise(F.lit("legitimate")).alias("label"))


def _paths(tree: dict[int, Node], node_id: int = 0, path=()):
    """Yields (leaf, path) with path a tuple of (node, went_left, cover_share)."""
    node = tree[node_id]
    if node.is_leaf:
        yield node, path
        return
    for child_id, left in ((node.left, True), (node.right, False)):
        child = tree[child_id]
        share = child.cover / node.cover if node.cover else 0.0
        yield from _paths(tree, child_id, path + ((node, left, share),))


def _shapley_table(z: list[float]) -> list[list[float]]:
    """Shapley values of the product game prod_j (o_j if j in S else z_j) for every 0/1 pattern o."""
    k = len(z)
    weights = [factorial(s) * factorial(k - s - 1) / factorial(k) for s in range(k)]
    table = []
    for pattern in range(2 ** k):
        o = [(pattern >> j) & 1 for j in range(k)]
        phi = []
        for i in range(k):
            coef = [1.0]
            for j in range(k):
                if j == i:
                    continue
                nxt = [0.0] * (len(coef) + 1)
                for s, c in enumerate(coef):
                    nxt[s] += c * z[j]
                    nxt[s + 1] += c * o[j]
                coef = nxt
            phi.append((o[i] - z[i]) * sum(coef[s] * weights[s] for s in range(k)))
        table.append(phi)
    return table


def _leaf_terms(ens: Ensemble, tid: int):
    """Yields (leaf id, leaf value, features, zero fractions, per-feature split sides) for each leaf.

    A split side is (split column name, went_left); the row satisfies a feature's part of the path when
    it goes the same way at every one of those splits.
    """
    for leaf, path in _paths(ens.trees[tid]):
        feats, z, sides = [], {}, {}
        for node, left, share in path:
            side = (_split_name(ens, tid, node.node_id), left)
            if node.feature not in z:
                feats.append(node.feature)
                z[node.feature], sides[node.feature] = share, [side]
            else:
                z[node.feature] *= share
                sides[node.feature].append(side)
        yield leaf.node_id, float(leaf.leaf_value or 0.0), feats, [z[f] for f in feats], [sides[f] for f in feats]


def expected_value(ens: Ensemble) -> float:
    """base_margin plus each tree's cover-weighted mean leaf value."""
    total = ens.base_margin
    for tid in sorted(ens.trees):
        for _, value, _, z, _ in _leaf_terms(ens, tid):
            w = 1.0
            for share in z:
                w *= share
            total += value * w
    return total


def with_attribution_columns(df: DataFrame, ens: Ensemble, prefix: str = "_rb_attr_") -> tuple[DataFrame, dict]:
    """Adds one column per ensemble feature holding its exact Shapley attribution (log-odds units).

    Four narrow projections keep every generated method small: one boolean per split (does the row go
    left), one integer per leaf (the bit pattern of its path features), one column per tree and feature
    (table lookups of that tree's leaves), and the per-feature sums over trees.
    """
    base = [_ident(c) for c in df.columns]
    staged = df.selectExpr("*", *split_columns(ens))
    patterns = []
    partial: dict[tuple[int, str], list] = {}
    for tid in sorted(ens.trees):
        for leaf_id, value, feats, z, sides in _leaf_terms(ens, tid):
            if not feats or value == 0.0:
                continue
            name = f"_rb_{ens.name}_p{tid}_{leaf_id}"
            bits = []
            for j, feature_sides in enumerate(sides):
                cond = " AND ".join(_ident(c) if left else f"NOT {_ident(c)}" for c, left in feature_sides)
                bits.append(f"CASE WHEN {cond} THEN {1 << j} ELSE 0 END")
            patterns.append(f"{' + '.join(bits)} AS {_ident(name)}")
            table = _shapley_table(z)
            for i, f in enumerate(feats):
                partial.setdefault((tid, f), []).append((name, [value * row[i] for row in table]))
    staged = staged.selectExpr(*base, *patterns)
    per_tree = []
    for (tid, f), parts in partial.items():
        terms = [f"element_at(array({', '.join(_num(v) for v in values)}), {_ident(col_name)} + 1)"
                 for col_name, values in parts]
        per_tree.append(f"{' + '.join(terms)} AS {_ident(f'_rb_{ens.name}_a{tid}_{f}')}")
    staged = staged.selectExpr(*base, *per_tree)
    sums, names = [], {}
    for f in ens.features:
        terms = [_ident(f"_rb_{ens.name}_a{tid}_{g}") for (tid, g) in partial if g == f] or ["0.0D"]
        names[f] = f"{prefix}{f}"
        sums.append(f"{' + '.join(terms)} AS {_ident(names[f])}")
    return staged.selectExpr(*base, *sums), names


def attributions(df: DataFrame, ens: Ensemble, key: str, keep=()) -> DataFrame:
    """(key, *keep, model, feature, attribution, expected_value): one row per row and model feature."""
    wide, names = with_attribution_columns(df.select(key, *keep, *ens.features), ens)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(c).alias("attribution")) for f, c in names.items()])
    return wide.select(key, *keep, F.inline(entries)).select(
        key, *keep, F.lit(ens.name).alias("model"), "feature", "attribution",
        F.lit(expected_value(ens)).alias("expected_value"))


def gain_importance(spark: SparkSession, path: str) -> DataFrame:
    """Total split gain per (model, feature), its share of the model's gain, and its rank."""
    from pyspark.sql import Window

    nodes = nan_to_null(spark.read.parquet(path)).where(F.col("feature").isNotNull())
    totals = nodes.groupBy("model", "feature").agg(F.sum("gain").alias("total_gain"))
    per_model = Window.partitionBy("model")
    ranked = Window.partitionBy("model").orderBy(F.col("total_gain").desc(), F.col("feature"))
    return totals.select(
        "model", "feature", "total_gain", (F.col("total_gain") / F.sum("total_gain").over(per_model)).alias("importance"),
        F.row_number().over(ranked).cast("int").alias("rank"))
