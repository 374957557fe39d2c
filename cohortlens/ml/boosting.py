"""Gradient-boosted trees over rows that stay in Spark's partitions.

Tasks sum gradients and hessians by node, feature and bin; only these sums, whose
size doesn't depend on the rows, reach the driver, which picks the splits.  Every
row counts for every split, save those that the row sampling of a tree leaves out.

Starting a Spark job takes longer than a pass over the rows, so passes are shared:

* Several fits, also to different rows, take their sums in the same pass.
* A tree needs a pass for each of its levels.  Its successors start before it is
  complete, so that a pass serves one level of each.  The gradients of a tree lack
  the trees that are still growing when it starts; ``passes_between_starts`` keeps
  their weights together small, so that later trees make up for it.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

BINS = 32
# A cut that no bin exceeds: all rows go left.
NO_CUT = 255
# Penalty on leaf values and the least hessian sum of a leaf, as gradient boosters have them by default.
LEAF_PENALTY = 1.0
MIN_HESSIAN = 1.0
# Trees that grow at the same time have at most this weight together.
GROWING_WEIGHT = 0.6
# Trees are added to the stored scores of the rows after so many passes.
STORE_PASSES = 10
# Values kept per feature and partition to find the bins.
SKETCH = 1_000


@dataclass(frozen=True)
class Fit:
    """Settings of one fit and the number of its row set."""

    rows: int
    rounds: int
    depth: int
    rate: float
    patience: int
    sampling: float
    seed: int


@dataclass
class Tree:
    """A full binary tree; the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    number: int
    uses: int              # trees whose scores its gradients include
    columns: np.ndarray    # features it may split on
    feature: np.ndarray
    cut: np.ndarray        # rows in higher bins go right
    value: np.ndarray      # by node, already multiplied by the learning rate
    cover: np.ndarray      # hessian sum by node
    gain: np.ndarray
    level: int = 0


@dataclass
class Progress:
    """A fit under way."""

    fit: Fit
    complete: list[Tree] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=list)
    losses: list[float] = field(default_factory=list)
    stored: int = 0        # trees that the stored scores include
    ended: bool = False


def passes_between_starts(depth: int, rate: float) -> int:
    """Passes after which the next tree starts; ``depth`` means one tree at a time."""
    return next((n for n in range(1, depth) if rate * math.ceil(depth / n) <= GROWING_WEIGHT + 1e-9), depth)


def leaf_of(tree: Tree, bins: np.ndarray, levels: int) -> np.ndarray:
    """The node that each row reaches after ``levels`` splits.

    From the bottom up, each split picks between the nodes reached on its two sides:
    a few operations on small integers, which is faster than a look-up per row.
    """
    small = np.uint8 if levels < 7 else np.uint32

    def reached(node: int, below: int):
        if not below:
            return small(node)
        left = reached(2 * node + 1, below - 1)
        if tree.cut[node] == NO_CUT:
            return left
        right = reached(2 * node + 2, below - 1)
        goes_right = (bins[tree.feature[node]] > tree.cut[node]).astype(small)
        return left ^ ((left ^ right) & np.negative(goes_right))

    return np.broadcast_to(reached(0, levels), bins.shape[1]).astype(np.int64)


def level_sums(tree: Tree, bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Gradient and hessian sums by column, node of the tree's lowest level and bin."""
    nodes = 1 << tree.level
    start = (leaf_of(tree, bins, tree.level) - (nodes - 1)) * BINS
    out = np.empty((2, len(tree.columns), nodes, BINS))
    for i, column in enumerate(tree.columns):
        code = start + bins[column]
        for kind, weights in enumerate((gradient, hessian)):
            out[kind, i] = np.bincount(code, weights, nodes * BINS).reshape(nodes, BINS)
    return out


def split_level(tree: Tree, sums: np.ndarray, rate: float) -> None:
    """Split every node of the tree's lowest level where that gains most."""
    def score(g, h):
        return g * g / (h + LEAF_PENALTY)

    nodes = 1 << tree.level
    left = sums.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left
    gains = score(*left) + score(*right) - score(*total)
    gains[(left[1] < MIN_HESSIAN) | (right[1] < MIN_HESSIAN)] = 0.0
    by_node = gains.transpose(1, 0, 2).reshape(nodes, -1)
    for i, best in enumerate(by_node.argmax(axis=1)):
        node, (column, cut) = nodes - 1 + i, divmod(int(best), BINS)
        tree.gain[node] = by_node[i, best]
        split = tree.gain[node] > 1e-6
        tree.feature[node], tree.cut[node] = (tree.columns[column], cut) if split else (0, NO_CUT)
        parts = (left, right) if split else (total, 0 * total)
        for child, part in zip((2 * node + 1, 2 * node + 2), parts):
            g, h = part[:, column, i, cut if split else 0]
            tree.value[child], tree.cover[child] = -rate * g / (h + LEAF_PENALTY), h
        if node == 0:
            tree.cover[0] = total[1, 0, 0, 0]
    tree.level += 1


def new_tree(fit: Fit, number: int, uses: int, features: int) -> Tree:
    columns = np.random.default_rng((fit.seed, number)).permutation(features)[:max(1, round(fit.sampling * features))]
    splits, nodes = (1 << fit.depth) - 1, (2 << fit.depth) - 1
    return Tree(number, uses, np.sort(columns), np.zeros(splits, np.int64), np.full(splits, NO_CUT, np.uint8),
                np.zeros(nodes), np.zeros(nodes), np.zeros(splits))


def add_trees(scores: np.ndarray, trees: list[Tree], bins: np.ndarray) -> np.ndarray:
    for tree in trees:
        scores = scores + tree.value[leaf_of(tree, bins, tree.level)]
    return scores


def one_pass(part: int, blocks: dict, scores: dict, work: list[tuple]) -> list[tuple]:
    """(sums of each growing tree, loss on the validation rows) of every fit, from one partition."""
    out = []
    for key, fit, complete, growing, stored in work:
        if fit.rows not in blocks:
            out.append(None)
            continue
        bins, label, weight, train = blocks[fit.rows]
        fitted = bins[:, :train]
        now, used, sums = scores[key][:train], stored, []
        for tree in growing:
            now, used = add_trees(now, complete[used - stored:tree.uses - stored], fitted), tree.uses
            chance = 1.0 / (1.0 + np.exp(-now))
            drawn = weight * (np.random.default_rng((fit.seed, tree.number, part)).random(train) < fit.sampling)
            sums.append(level_sums(tree, fitted, drawn * (chance - label[:train]), drawn * chance * (1.0 - chance)))
        held_out = add_trees(scores[key][train:], complete, bins[:, train:])
        out.append((sums, float(np.logaddexp(0.0, np.where(label[train:] > 0, -held_out, held_out)).sum())))
    return out


def sketch(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most ``SKETCH`` of the values with the number of rows that each stands for."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    if len(found) > SKETCH:
        upto = counts.cumsum()
        last = np.unique(np.searchsorted(upto, np.linspace(upto[-1] / SKETCH, upto[-1], SKETCH)).clip(max=len(found) - 1))
        found, counts = found[last], np.diff(upto[last], prepend=0)
    return found, counts


def bin_edges(sketches: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Highest value of every bin but the last, so that bins hold about as many rows each."""
    values, counts = (np.concatenate(x) for x in zip(*sketches))
    found, at = np.unique(values, return_inverse=True)
    if len(found) <= BINS:
        return found[:-1]
    upto = np.bincount(at, counts).cumsum()
    edges = np.unique(np.searchsorted(upto, upto[-1] * np.arange(1, BINS) / BINS))
    return found[edges[edges < len(found) - 1]]


def row_blocks(rows: DataFrame, inputs: list[str]) -> RDD:
    """One record per partition: by row set, its features by column, labels and number of training rows."""
    names = list(inputs)

    def pack(part, found):
        table = np.array([tuple(r) for r in found], dtype=float).reshape(-1, len(names) + 3)
        blocks = {}
        for own in np.unique(table[:, 0]):
            mine = table[table[:, 0] == own]
            mine = mine[np.argsort(mine[:, 1], kind="stable")]
            blocks[int(own)] = (np.ascontiguousarray(mine[:, 3:].T), mine[:, 2].copy(), int((mine[:, 1] == 0).sum()))
        yield part, blocks

    return rows.select("rows", "validation", "label", *names).rdd.mapPartitionsWithIndex(pack)


def boost(rows: DataFrame, inputs: list[str], fits: list[Fit]) -> list[tuple[list[Tree], list[float], dict]]:
    """(trees, validation log-loss after each, bin edges by feature) of every fit.

    ``rows`` has the inputs, ``label`` (0 or 1), ``rows`` (the row set) and
    ``validation`` (1 for rows that only decide when to stop).  Positives weigh as
    much as negatives.  A fit ends after ``patience`` trees without a lower loss.
    The trees depend on the partitions, as rows are drawn within them.
    """
    # Executors may not have this package installed: its code travels with the tasks.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sets = sorted({f.rows for f in fits})
    packed = row_blocks(rows, inputs).persist(StorageLevel.MEMORY_AND_DISK)
    found = packed.map(lambda x: {own: ([sketch(v[:n]) for v in values], n, label[:n].sum(), len(label) - n)
                                  for own, (values, label, n) in x[1].items()}).collect()
    edges, weights, held_out = {}, {}, {}
    for own in sets:
        mine = [f[own] for f in found if own in f]
        edges[own] = [bin_edges(list(s)) for s in zip(*(m[0] for m in mine))]
        count, positive, held_out[own] = (sum(m[i] for m in mine) for i in (1, 2, 3))
        weights[own] = (count - positive) / positive if positive else 1.0

    def binned(x):
        part, blocks = x
        out = {own: (np.stack([np.searchsorted(e, v).astype(np.uint8) for e, v in zip(edges[own], values)]), label,
                     np.where(label[:n] > 0, weights[own], 1.0), n) for own, (values, label, n) in blocks.items()}
        return part, out, {i: np.zeros(len(out[f.rows][1])) for i, f in enumerate(fits) if f.rows in out}

    state = packed.map(binned).persist(StorageLevel.MEMORY_AND_DISK)
    runs = [Progress(f) for f in fits]
    step = 0
    while not all(r.ended for r in runs):
        active = [(i, r) for i, r in enumerate(runs) if not r.ended]
        for _, r in active:
            number, waits = divmod(step, passes_between_starts(r.fit.depth, r.fit.rate))
            if not waits and number < r.fit.rounds:
                r.growing.append(new_tree(r.fit, number, len(r.complete), len(inputs)))
        work = [(i, r.fit, r.complete[r.stored:], r.growing, r.stored) for i, r in active]
        parts = state.map(lambda x: one_pass(*x, work)).collect()
        if step == 0:
            packed.unpersist()
        for at, (_, r) in enumerate(active):
            mine = [p[at] for p in parts if p[at] is not None]
            if len(r.complete) > len(r.losses):
                r.losses.append(sum(m[1] for m in mine) / max(1, held_out[r.fit.rows]))
            for i, tree in enumerate(r.growing):
                split_level(tree, sum(m[0][i] for m in mine), r.fit.rate)
            r.complete += [t for t in r.growing if t.level == r.fit.depth]
            r.growing = [t for t in r.growing if t.level < r.fit.depth]
            stalled = held_out[r.fit.rows] and len(r.losses) - 1 - int(np.argmin(r.losses or [0])) >= r.fit.patience
            r.ended = bool(stalled) or len(r.losses) == r.fit.rounds
        step += 1
        if step % STORE_PASSES == 0:
            state = _store_scores(state, active)
    state.unpersist()
    return [(r.complete[:len(r.losses)], r.losses if held_out[r.fit.rows] else [], edges[r.fit.rows]) for r in runs]


def _store_scores(state: RDD, active: list[tuple[int, Progress]]) -> RDD:
    """The rows with scores that include all trees which no growing tree has to do without."""
    ready = {}
    for i, r in active:
        upto = min([t.uses for t in r.growing], default=len(r.complete))
        ready[i], r.stored = (r.fit.rows, r.complete[r.stored:upto]), upto

    def add(x):
        part, blocks, scores = x
        return part, blocks, {i: add_trees(scores[i], trees, blocks[own][0]) for i, (own, trees) in ready.items() if i in scores}

    stored = state.map(add).persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    state.unpersist()
    return stored


def saved_nodes(number: int, tree: Tree, edges: list[np.ndarray], rate: float) -> list[tuple]:
    """The tree's nodes as MLlib stores them, in depth-first order.

    MLlib's boosted classifier doubles the sum of its trees, hence half of each value.
    """
    nodes = []

    def add(node: int) -> int:
        own = len(nodes)
        nodes.append(None)
        value, cover = float(tree.value[node]) / (2 * rate), float(tree.cover[node])
        start = (value, 0.0, [cover, value * cover, value * value * cover], round(cover))
        if node >= len(tree.cut) or tree.cut[node] == NO_CUT:
            # Below a node without a split, its rows all went left.
            while node < len(tree.cut):
                node = 2 * node + 1
            value = float(tree.value[node]) / (2 * rate)
            nodes[own] = (number, (own, value, *start[1:], -1.0, -1, -1, (-1, [], -1)))
            return own
        feature = int(tree.feature[node])
        children = add(2 * node + 1), add(2 * node + 2)
        nodes[own] = (number, (own, *start, float(tree.gain[node]) / cover, *children,
                               (feature, [float(edges[feature][tree.cut[node]])], -1)))
        return own

    add(0)
    return nodes
