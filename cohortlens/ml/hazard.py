"""Proportional hazards: how much each input raises or lowers the risk of death.

The partial likelihood compares everyone who dies with all who were at risk on
that day.  Spark adds up the weighted inputs of the rows that leave a group on the
same day; sums over the risk sets are running totals of these from the last day
back.  What reaches the driver in each Newton step is one row per group and day,
however many patients there are.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement, groupby
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 50
TOLERANCE = 1e-9


def day_sums(rows: DataFrame, inputs: tuple[str, ...], weights: np.ndarray, group: str, day: str) -> list[list[np.ndarray]]:
    """Per group, from the last day back: sums of the hazard, and of it times the inputs and their products.

    Rows without a day outlive all others and come first.
    """
    hazard = F.exp(reduce(add, [F.col(c) * float(w) for c, w in zip(inputs, weights)]))
    products = [F.col(a) * F.col(b) for a, b in combinations_with_replacement(inputs, 2)]
    sums = rows.withColumn("_hazard", hazard).groupBy(group, day).agg(
        F.count(day).alias("_deaths"), F.sum("_hazard").alias("_h"),
        *[F.sum(F.col("_hazard") * x).alias(f"_s{i}") for i, x in enumerate([*map(F.col, inputs), *products])])
    ordered = sums.orderBy(group, F.col(day).desc_nulls_first()).collect()
    return [[np.array(r[2:], float) for r in days] for _, days in groupby(ordered, key=lambda r: r[0])]


def likelihood(groups: list[list[np.ndarray]], died: np.ndarray, weights: np.ndarray,
               penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Penalised log partial likelihood with its slope and (negative) curvature."""
    size = len(weights)
    upper = np.triu_indices(size)
    value = weights @ died - penalty / 2 * weights @ weights
    slope, curve = died - penalty * weights, penalty * np.eye(size)
    for days in groups:
        table = np.array(days)
        deaths, at_risk = table[:, 0], np.cumsum(table[:, 1:], axis=0)
        mean = at_risk[:, 1:size + 1] / at_risk[:, :1]
        square = np.zeros((size, size))
        square[upper] = deaths @ (at_risk[:, size + 1:] / at_risk[:, :1])
        square = square + np.triu(square, 1).T
        value -= deaths @ np.log(at_risk[:, 0])
        slope = slope - deaths @ mean
        curve = curve + square - (mean * deaths[:, None]).T @ mean
    return value, slope, curve


def fit_hazard(rows: DataFrame, inputs: tuple[str, ...], group: str, day: str, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of ``inputs`` by Newton's method.

    ``day`` is when a row's patient died, null for those who outlive the others of
    their ``group``.  Deaths of one day share their risk set.  A step that doesn't
    raise the likelihood is halved.
    """
    first = rows.where(F.col(day).isNotNull()).agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in inputs]).first()
    died, weights, step = np.array(first, float), np.zeros(len(inputs)), np.zeros(len(inputs))
    best = -np.inf
    for _ in range(STEPS):
        with np.errstate(all="ignore"):
            value, slope, curve = likelihood(day_sums(rows, inputs, weights + step, group, day), died, weights + step, penalty)
        if not value >= best - 1e-12 * abs(best):
            step = step / 2
            continue
        best, weights = value, weights + step
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
