"""Nearest neighbours through low-dimensional random projections.

Projecting on a few Gaussian directions keeps distances in distribution: the
squared projected distance over the squared distance follows a chi-square law.
So once ten vectors are known, a vector whose projection lies too far away is, with
the wanted probability, not among the nearest and needn't be looked at.

A kd-tree over the projections cuts all vectors into cells.  Each query first
searches the cell that it lies in and then, with the distance reached there, only
the cells that are still near enough.  Within a cell a second tree hands out points
by growing projected distance, and each is verified on its original vector.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
PROJECTIONS = 16  # even, so that the chi-square law has a closed form
CONFIDENCE = 0.95
LEAF_POINTS = 128
# Vectors and queries that one task searches at a time.
CELL_VECTORS = 10_000
BLOCK_QUERIES = 5_000
# Most vectors of one length that the cells are cut by; all vectors are put into them.
SAMPLE_VECTORS = 20_000


def chi_square_share(x: float, freedom: int) -> float:
    """Probability that a chi-square variable of even ``freedom`` is at most ``x``."""
    half, term, total = x / 2, 1.0, 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total if half < 700 else 1.0


def stopping_ratio(confidence: float, freedom: int = PROJECTIONS) -> float:
    """The squared projected over the squared distance that is exceeded too rarely to matter."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, freedom) < confidence else (low, middle)
    return high


def project(vectors: np.ndarray) -> np.ndarray:
    """The same random directions for all vectors of one length."""
    return vectors @ np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))


def box_distance(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    away = np.maximum(np.maximum(low - point, point - high), 0)
    return (away * away).sum(axis=1)


class KdTree:
    """Splits points at the median of their widest dimension and keeps each node's box."""

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        self.order = np.arange(len(points))
        self.ranges: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self.cuts: list[tuple[int, float]] = []
        lows, highs = [], []
        todo = [(0, len(points), -1)]
        while todo:
            begin, end, parent = todo.pop()
            node = len(self.ranges)
            own = points[self.order[begin:end]]
            lows.append(own.min(axis=0))
            highs.append(own.max(axis=0))
            self.ranges.append((begin, end))
            self.children.append(None)
            self.cuts.append((0, math.inf))
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if end - begin > leaf_points:
                widest = int((highs[-1] - lows[-1]).argmax())
                middle = (end - begin) // 2
                split = np.argpartition(own[:, widest], middle)
                self.cuts[node] = (widest, float(own[split[middle], widest]))
                self.order[begin:end] = self.order[begin:end][split]
                todo += [(begin + middle, end, node), (begin, begin + middle, node)]
        self.low, self.high = np.array(lows), np.array(highs)

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point belongs to, also for points that the tree wasn't built from."""
        below = np.array([c or (i, i) for i, c in enumerate(self.children)])
        dimension, value = np.array([d for d, _ in self.cuts]), np.array([v for _, v in self.cuts])
        node = np.zeros(len(points), np.int64)
        while True:
            right = points[np.arange(len(points)), dimension[node]] >= value[node]
            following = below[node, right.astype(int)]
            if np.array_equal(following, node):
                return node
            node = following

    def leaves(self, point: np.ndarray):
        """Squared distance to each leaf's box and its points, nearest leaf first."""
        distance = box_distance(self.low, self.high, point)
        queue = [(float(distance[0]), 0)]
        while queue:
            reach, node = heapq.heappop(queue)
            if self.children[node] is None:
                begin, end = self.ranges[node]
                yield reach, self.order[begin:end]
            else:
                for child in self.children[node]:
                    heapq.heappush(queue, (float(distance[child]), child))


def search_cell(vectors: np.ndarray, queries: np.ndarray, known: np.ndarray, count: int,
                confidence: float = CONFIDENCE) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """The nearest vectors of every query with their distances, and how many were verified.

    ``known`` is the distance within which each query has enough neighbours already.
    Ties are all kept.
    """
    ratio, points = stopping_ratio(confidence), project(vectors)
    tree = KdTree(points)
    found, verified = [], 0
    for query, point, limit in zip(queries, project(queries), known * known):
        rows, squares = np.zeros(0, np.int64), np.zeros(0)
        for reach, members in tree.leaves(point):
            # A hair more, so that rounding never hides an equal vector.
            far = limit * ratio + 1e-9
            if reach > far:
                break
            apart = points[members] - point
            members = members[np.einsum("ij,ij->i", apart, apart) <= far]
            apart = vectors[members] - query
            verified += len(members)
            rows = np.append(rows, members)
            squares = np.append(squares, np.einsum("ij,ij->i", apart, apart))
            if len(rows) > count:
                limit = min(limit, float(np.partition(squares, count - 1)[count - 1]))
            near = squares <= limit * (1 + 1e-12)
            rows, squares = rows[near], squares[near]
        found.append((rows, np.sqrt(squares)))
    return found, verified


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(rows, -1)


def _in_cells(rows: DataFrame) -> DataFrame:
    """Add each vector's projection, ``point``, and the ``cell`` that it lies in."""
    trees = {}
    for size, total in rows.groupBy("size").count().collect():
        if total > CELL_VECTORS:
            share = min(1.0, SAMPLE_VECTORS / total)
            sample = rows.where((F.col("size") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
            table = sample.select("embedding").toArrow()
            if table.num_rows:
                trees[size] = KdTree(project(_matrix(table.column(0), table.num_rows)), max(32, int(CELL_VECTORS * share)))

    def place(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(vectors.value_lengths())
        points, cells = np.zeros((len(vectors), PROJECTIONS)), np.zeros(len(vectors), np.int64)
        for size in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == size)
            points[own] = project(_matrix(vectors.take(pa.array(own)), len(own)))
            if size in trees:
                cells[own] = trees[size].place(points[own])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * PROJECTIONS, pa.int32()), pa.array(points.reshape(-1)))
        return pa.StructArray.from_arrays([lists, pa.array(cells)], ["point", "cell"])

    placed = F.arrow_udf(place, "point array<double>, cell long").asNondeterministic()
    return rows.withColumn("_p", placed("embedding")).select(*rows.columns, "_p.*")


def _search(stored: DataFrame, asking: DataFrame, count: int, confidence: float) -> DataFrame:
    """Search the ``cell`` that each row of ``asking`` names, for vectors nearer than its ``known`` distance."""
    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            vectors, queries = (_matrix(t.column("embedding"), t.num_rows) for t in (left, right))
            ids = left.column("ids").to_pylist()
            found, _ = search_cell(vectors, queries, right.column("known").to_numpy(), count + 1, confidence)
            for query, (near, distance) in zip(right.column("query_id").to_pylist(), found):
                best = sorted((d, i) for r, d in zip(near.tolist(), distance.tolist()) for i in ids[r] if i != query)[:count]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += [i for _, i in best]
                out["score"] += [d for d, _ in best]
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    # Queries of a much-asked cell are searched in blocks, and a cell that grew too large in parts.
    blocks = asking.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("blocks"))
    parts = stored.groupBy("size", "cell").agg(F.ceil(F.count("*") / (2 * CELL_VECTORS)).alias("parts"))
    plan = blocks.join(parts, ["size", "cell"]).checkpoint()

    def every(n: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    left = stored.join(plan, ["size", "cell"]).withColumn("part", F.pmod(F.xxhash64("embedding"), "parts")).withColumn("block", every("blocks"))
    right = asking.join(plan, ["size", "cell"]).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks")).withColumn("part", every("parts"))
    keys = ["size", "cell", "part", "block"]
    return left.select(*keys, "embedding", "ids").groupBy(*keys).cogroup(
        right.select(*[F.col(c).alias(c) for c in (*keys, "query_id", "embedding", "known")]).groupBy(*keys)) \
        .applyInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query, count: int = NEIGHBOURS,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """The ``count`` nearest other rows of every row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    them.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean
    distance; ties go to the smaller id.  Each neighbour is found with at least
    the given confidence.  Repeated rows count once, and of several vectors under one
    id the smallest stands for it.  Rows without an id, and vectors that are null,
    empty, zero or hold a null or a non-finite value take no part; vectors of
    different lengths are never compared.  Other columns are ignored and an empty
    table gives an empty result.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("embedding"), is_query.alias("asks")) \
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.bool_or("asks").alias("asks")) \
        .withColumn("size", F.size("embedding")).checkpoint()
    placed = _in_cells(rows).checkpoint()

    # Of equal vectors only the smallest ids can be among the nearest, whatever
    # the query; one more is kept because a query isn't its own neighbour.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = placed.select("size", "cell", "embedding", "vec_id").withColumn("copy", F.row_number().over(copies)) \
        .where(F.col("copy") <= count + 1).groupBy("size", "cell", "embedding") \
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    asking = placed.where("asks").select("size", "cell", F.col("vec_id").alias("query_id"), "embedding", "point")
    near = _search(stored, asking.withColumn("known", F.lit(math.inf)), count, confidence).checkpoint()

    # One row per cell: the box around its projections.
    boxes: dict[int, list] = {}
    corners = [f(F.get("point", F.lit(i))) for f in (F.min, F.max) for i in range(PROJECTIONS)]
    for size, cell, *corner in placed.groupBy("size", "cell").agg(*corners).collect():
        boxes.setdefault(size, []).append((cell, *corner))
    tables = {size: np.array(table, float) for size, table in boxes.items()}
    ratio = stopping_ratio(confidence)

    def within_reach(size: pa.Array, cell: pa.Array, point: pa.Array, known: pa.Array) -> pa.Array:
        out = []
        for s, own, p, limit in zip(size.to_pylist(), cell.to_pylist(), _matrix(point, len(point)), known.to_pylist()):
            table = tables[s]
            reached = box_distance(table[:, 1:PROJECTIONS + 1], table[:, PROJECTIONS + 1:], p) <= limit * limit * ratio + 1e-9
            out.append([int(c) for c in table[reached, 0] if c != own])
        return pa.array(out, pa.list_(pa.int64()))

    reached = near.groupBy("query_id").agg(F.sort_array(F.collect_list("score")).alias("scores"))
    known = F.coalesce(F.get("scores", F.lit(count - 1)), F.lit(math.inf))
    further = asking.join(reached, "query_id", "left").withColumn("known", known)
    cells = F.arrow_udf(within_reach, "array<long>")("size", "cell", "point", "known")
    visits = further.select("size", F.explode(cells).alias("cell"), "query_id", "embedding", "known").checkpoint()
    found = near.unionByName(_search(stored, visits, count, confidence))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", "vec_id", "score")
