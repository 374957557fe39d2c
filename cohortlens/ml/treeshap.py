"""Exact path-dependent tree attributions for MLlib boosted trees.

Attributions are the Shapley values of Lundberg, Erion and Lee (2018,
"Consistent individualized feature attribution for tree ensembles").  What a leaf
gives to each feature only depends on which of its path's features a row agrees
with, at most 64 cases for trees of depth 6.  These are worked out once per leaf;
a row then looks its case up.  Node covers are the hessian sums of the training rows
that are stored with each node.

Attributions are in log-odds: MLlib's boosted classifier predicts
``sigmoid(2 * sum_t w_t * tree_t(x))``, so each tree's values are scaled by
``2 * w_t``.  For every row, ``base + sum(attributions) = logit(p)``.

The trees are read from the saved model (a few hundred nodes per tree) and their
leaves shipped to every task; rows are processed in Arrow batches by
``mapInPandas``.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.ml.common import spread


@dataclass
class Tree:
    left: np.ndarray       # child index or -1 for a leaf
    right: np.ndarray
    feature: np.ndarray    # split feature index (-1 at leaves)
    threshold: np.ndarray  # go left when x <= threshold
    value: np.ndarray      # node prediction
    cover: np.ndarray      # hessian sum of the node's training rows
    weight: float          # tree weight in the ensemble


def load_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Trees of a saved ``GBTClassificationModel`` (its ``data`` and ``treesMetadata``)."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        "nodeData.split.leftCategoriesOrThreshold").collect()
    meta_df = spark.read.parquet(f"{model_path}/treesMetadata")
    # Columns are (tree id, metadata JSON, weight), named or positional.
    tid_col, weight_col = (("treeID", "weights") if "treeID" in meta_df.columns
                           else (meta_df.columns[0], meta_df.columns[2]))
    meta = meta_df.select(tid_col, weight_col).collect()
    weights = {int(r[0]): float(r[1]) for r in meta}
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        size = len(rows)
        left = np.full(size, -1)
        right = np.full(size, -1)
        feature = np.full(size, -1)
        threshold = np.zeros(size)
        value = np.zeros(size)
        cover = np.zeros(size)
        for r in rows:
            i = r["id"]
            left[i], right[i] = r["leftChild"], r["rightChild"]
            value[i] = r["prediction"]
            cover[i] = r["impurityStats"][0]
            if r["leftChild"] >= 0:
                feature[i] = r["featureIndex"]
                threshold[i] = r["leftCategoriesOrThreshold"][0]
        trees.append(Tree(left, right, feature, threshold, value, cover, weights[tid]))
    return trees


def expected_value(tree: Tree) -> float:
    """Cover-weighted mean of the leaf values."""
    leaves = tree.left < 0
    return float(np.sum(tree.cover[leaves] * tree.value[leaves]) / tree.cover[0])


@dataclass
class Leaf:
    """What one leaf gives to the features on its path, for every case of agreement."""

    features: list[int]
    low: np.ndarray     # a row agrees with a feature when low < x <= high
    high: np.ndarray
    cases: np.ndarray   # attributions by case, whose bits are the features agreed with


def leaf_cases(value: float, shares: list[float]) -> np.ndarray:
    """Shapley values of one leaf for every case, by feature.

    ``shares`` are the parts of the training rows that go the leaf's way at the
    splits of each feature.  A product of linear terms counts, for all coalitions
    of one size at once, what the other features contribute.
    """
    count = len(shares)
    agrees = (np.arange(1 << count)[:, None] >> np.arange(count)) & 1
    out = np.zeros((1 << count, count))
    for own in range(count):
        terms = np.zeros((1 << count, count))
        terms[:, 0] = 1.0
        for other in range(count):
            if other != own:
                grown = terms * shares[other]
                grown[:, 1:] += terms[:, :-1] * agrees[:, other, None]
                terms = grown
        weight = [math.factorial(k) * math.factorial(count - 1 - k) / math.factorial(count) for k in range(count)]
        out[:, own] = value * (agrees[:, own] - shares[own]) * (terms @ weight)
    return out


def tree_leaves(tree: Tree) -> list[Leaf]:
    """Every leaf of a tree that lies behind at least one split."""
    leaves = []
    todo = [(0, {})]
    while todo:
        node, path = todo.pop()
        if tree.left[node] < 0:
            if path:
                low, high, shares = zip(*path.values())
                leaves.append(Leaf(list(path), np.array(low), np.array(high), leaf_cases(tree.value[node], list(shares))))
            continue
        feature, cut = int(tree.feature[node]), tree.threshold[node]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, bounds in ((int(tree.left[node]), (low, min(high, cut))), (int(tree.right[node]), (max(low, cut), high))):
            todo.append((child, path | {feature: (*bounds, share * tree.cover[child] / tree.cover[node])}))
    return leaves


def leaf_attributions(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """Sum of what the leaves give to each feature of the rows ``x``."""
    phi = np.zeros(x.shape[::-1])
    columns = np.ascontiguousarray(x.T)
    for leaf in leaves:
        case = np.zeros(len(x), np.int64)
        for bit, feature in enumerate(leaf.features):
            case |= ((columns[feature] > leaf.low[bit]) & (columns[feature] <= leaf.high[bit])).astype(np.int64) << bit
        for bit, feature in enumerate(leaf.features):
            phi[feature] += leaf.cases[case, bit]
    return phi.T


def tree_attributions(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Attributions of one tree (in its own output units) for rows ``x``."""
    return leaf_attributions(tree_leaves(tree), x)


def ensemble_leaves(trees: list[Tree]) -> tuple[list[Leaf], float]:
    """All leaves of a boosted ensemble and its base value, in log-odds."""
    leaves = []
    for tree in trees:
        for leaf in tree_leaves(tree):
            leaf.cases *= 2.0 * tree.weight
            leaves.append(leaf)
    return leaves, sum(2.0 * t.weight * expected_value(t) for t in trees)


def predict_margin(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Log-odds of the ensemble for rows ``x`` (for checks)."""
    out = np.zeros(x.shape[0])
    for t in trees:
        node = np.zeros(x.shape[0], dtype=int)
        for _ in range(64):
            internal = t.left[node] >= 0
            if not internal.any():
                break
            f = np.where(internal, t.feature[node], 0)
            goes_left = x[np.arange(len(node)), f] <= t.threshold[node]
            nxt = np.where(goes_left, t.left[node], t.right[node])
            node = np.where(internal, nxt, node)
        out += 2.0 * t.weight * t.value[node]
    return out


def attributions(df: DataFrame, trees: list[Tree], inputs: list[str],
                 key: str = "Id") -> DataFrame:
    """``key, feature, value, shap, base``: one row per input row and feature."""
    names = list(inputs)
    leaves, base = ensemble_leaves(trees)

    def run(batches):
        import pandas as pd
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[names].to_numpy(dtype=float)
            phi = leaf_attributions(leaves, x)
            n = len(pdf)
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), len(names)),
                "feature": np.tile(np.array(names, dtype=object), n),
                "value": x.reshape(-1),
                "shap": phi.reshape(-1),
                "base": np.full(n * len(names), base),
            })

    # Executors may not have this package installed: serialise this module's
    # code with the task instead of by import path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = f"{key} string, feature string, value double, shap double, base double"
    rows = spread(df.select(key, *[F.col(c).cast("double").alias(c) for c in names]))
    return rows.mapInPandas(run, schema)
