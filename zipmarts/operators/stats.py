"""Statistics over per-group feature tables: correlation, least squares, k-means.

All sums are distributed aggregates; only fixed-size results reach the driver
(a handful of moments, a 4 x 4 normal matrix, k centers), never rows.
ANSI mode raises on division by zero, so every divisor is guarded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL below two rows or with zero variance."""
    sd = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        (F.count(F.lit(1)) >= 2) & (F.stddev_pop(x) > 0) & (F.stddev_pop(y) > 0),
        F.covar_pop(x, y) / F.nullif(sd, F.lit(0.0)),
    )


def least_squares(df: DataFrame, y: str, xs: list[str]) -> tuple[list[float | None], int]:
    """Ordinary least squares of ``y`` on ``xs`` with an intercept.

    Returns (coefficients, rows used): intercept first, then one per ``xs``;
    all None when there are fewer rows than coefficients or the predictors are
    collinear. The fit uses centred cross-products, gathered in one aggregate,
    so large-valued predictors do not lose precision.
    """
    cols = [y, *xs]
    means = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).first()
    n = int(means["n"])
    p = len(xs) + 1
    if n < p:
        return [None] * p, n
    centred = {c: F.col(c) - F.lit(means[c]) for c in cols}
    prods = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            prods.append(F.sum(centred[a] * centred[b]).alias(f"{a}__{b}"))
    row = df.agg(*prods).first()

    def cp(a: str, b: str) -> float:
        key = f"{a}__{b}" if cols.index(a) <= cols.index(b) else f"{b}__{a}"
        return float(row[key])

    sxx = np.array([[cp(a, b) for b in xs] for a in xs])
    sxy = np.array([cp(a, y) for a in xs])
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale == 0):
        return [None] * p, n
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < len(xs):
        return [None] * p, n
    beta = np.linalg.solve(sxx, sxy)
    intercept = means[y] - float(np.dot(beta, [means[c] for c in xs]))
    return [float(intercept), *[float(b) for b in beta]], n


def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Shift and scale ``cols`` to mean 0 and population deviation 1; a constant becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or s is None or s == 0:
            out = out.withColumn(c, F.lit(0.0))
        else:
            out = out.withColumn(c, (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def _nearest(cols: list[str], centers: list[list[float]]) -> tuple[Column, Column]:
    """Index of the nearest center (ties to the lowest) and the distance to it, as columns."""
    dists = [F.sqrt(sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, center)), F.lit(0.0))) for center in centers]
    best_d, best_i = dists[0], F.lit(0)
    for i, d in enumerate(dists[1:], start=1):
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return best_i, best_d


def kmeans(
    df: DataFrame,
    cols: list[str],
    centers: list[list[float]],
    max_rounds: int = 100,
) -> DataFrame:
    """Lloyd's k-means from given initial centers; adds ``cluster`` and ``distance``.

    Centers are kept on the driver (k x d numbers) and enter each round as
    literals, so assignment needs no join. One aggregate per round gives the
    members' means under the current assignment and how many rows changed
    cluster since the previous round; the loop stops when none did. An empty
    cluster keeps its center.
    """
    centers = [list(map(float, c)) for c in centers]
    previous = None
    for _ in range(max_rounds):
        assign, _ = _nearest(cols, centers)
        changed = F.lit(1) if previous is None else (assign != _nearest(cols, previous)[0]).cast("int")
        stats = (
            df.select(assign.alias("__c"), changed.alias("__changed"), *cols)
            .groupBy("__c")
            .agg(F.sum("__changed").alias("__changed"), *[F.avg(c).alias(c) for c in cols])
            .collect()
        )
        moved = [list(c) for c in centers]
        for r in stats:
            moved[r["__c"]] = [float(r[c]) for c in cols]
        done = previous is not None and sum(r["__changed"] for r in stats) == 0
        previous, centers = centers, moved
        if done:
            break
    assign, dist = _nearest(cols, centers)
    return df.withColumn("cluster", assign.cast("int")).withColumn("distance", dist)
