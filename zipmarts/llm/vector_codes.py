"""Compress vectors to short codes: one codebook entry for each part of a vector.

Components are scaled to whole numbers and each vector is cut into equal parts.
The distinct parts of a block of vectors, in order, are the leaves of a trie
whose levels are the components. A walk over it, depth first, carries the
distances to all codebook entries summed so far, so parts that begin alike
share that work; a leaf takes its nearest entry.

Every pass reads the vectors where they lie. Only sums per codebook entry are
shuffled, and only the codebooks, whose size is fixed, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole components are held to this range, so that no sum of squares exceeds 64 bits.
LARGEST = 1 << 24
# A subtree with at most so many leaves is walked level by level instead of node by node.
SWEPT = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codebook entry of each part and its squared distance; ties go to the lower index.

    ``parts`` are distinct rows in lexicographic order.
    """
    n, depth = parts.shape
    opens = np.ones((n, depth), bool)  # whether a row is the first of its node on each level
    opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    nearest, distance = np.empty(n, np.int64), np.empty(n, np.int64)
    stack = [(0, n, 0, np.zeros((1, len(entries)), np.int64))]
    while stack:
        start, end, level, so_far = stack.pop()
        if end - start > SWEPT and level < depth - 1:
            first = start + np.flatnonzero(opens[start:end, level])
            below = so_far + (parts[first, level, None] - entries[:, level]) ** 2
            children = zip(first, [*first[1:], end], below)
            stack += [(a, b, level + 1, row[None]) for a, b, row in children][::-1]
            continue
        node = np.zeros(end - start, np.int64)
        for k in range(level, depth):
            opened = opens[start:end, k].copy()
            opened[0] = True
            first = np.flatnonzero(opened)
            so_far = so_far[node[first]] + (parts[start + first, k, None] - entries[:, k]) ** 2
            node = np.cumsum(opened) - 1
        nearest[start:end] = so_far.argmin(axis=1)
        distance[start:end] = so_far.min(axis=1)
    return nearest, distance


def _whole(vectors: pd.Series, scale: int) -> np.ndarray:
    """Scaled components, rounded down."""
    scaled = np.floor(np.stack(vectors).astype(np.float64) * scale)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the number of the one in each given row, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    number = np.empty(len(parts), np.int64)
    number[order] = np.cumsum(new) - 1
    return ranked[new], number, np.diff(np.append(np.flatnonzero(new), len(parts)))


def _usable(vectors: DataFrame, id_col: str, vector_col: str, keep: list[str]) -> DataFrame:
    """Rows whose vector is filled and has only finite components."""
    vector = vectors[vector_col]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    return rows.select(rows[id_col].alias("id"), rows[vector_col].alias("vector"), *[rows[c].alias(f"kept_{c}") for c in keep])


def _improved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks with each entry moved to the middle of the parts nearest to it."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            whole = _whole(batch["vector"], scale).reshape(len(batch), parts, width)
            for p in range(parts):
                leaves, _, times = _distinct(whole[:, p])
                entry, _ = nearest_entries(leaves, books[p])
                np.add.at(total[p], entry, np.column_stack((times, leaves * times[:, None])))
        part, entry = np.nonzero(total[:, :, 0])
        found = pd.DataFrame(total[part, entry], columns=["n", *[f"c{k}" for k in range(width)]])
        found.insert(0, "entry", entry)
        found.insert(0, "part", part)
        yield found

    names = ["n", *[f"c{k}" for k in range(width)]]
    found = vectors.select("vector").mapInPandas(sums, "part int, entry int, " + ", ".join(f"{c} long" for c in names))
    better = books.copy()
    for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect():  # at most a row per entry
        better[row["part"], row["entry"]] = np.array(row[3:]) // row["n"]
    return better


def fit(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, component) that start from the vectors with the smallest ids.

    In each of ``rounds`` rounds, every part of every vector goes to its nearest
    entry and each entry becomes the mean of its parts, rounded down; unused
    entries stay. Fewer vectors than ``entries`` give as many entries as there
    are vectors. All vectors must have the same length, a multiple of ``parts``.
    """
    rows = _usable(vectors, id_col, vector_col, [])
    first = rows.orderBy("id", "vector").limit(entries).toPandas()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    if len(first["vector"][0]) % parts:
        raise ValueError(f"vectors of {len(first['vector'][0])} components can't be cut into {parts} equal parts")
    books = _whole(first["vector"], scale).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _improved(rows, books, scale)
    return books


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """id, the columns ``keep``, code and error of every usable vector.

    ``code`` has the entry number of each part in two hexadecimal digits,
    ``error`` is the squared distance between the scaled vector and its code.
    Vectors that are NULL, empty or hold NULL or non-finite components are left
    out. Repeated rows have repeated results.
    """
    rows = _usable(vectors, id_col, vector_col, list(keep))
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("an entry number must fit into two hexadecimal digits")
    others = [c for c in rows.columns if c != "vector"]

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = _whole(batch["vector"], scale).reshape(len(batch), parts, width)
            code = np.empty((len(batch), parts), np.uint8)
            error = np.zeros(len(batch), np.int64)
            for p in range(parts):
                leaves, number, _ = _distinct(whole[:, p])
                entry, distance = nearest_entries(leaves, books[p])
                code[:, p] = entry[number]
                error += distance[number]
            yield batch[others].assign(code=[row.tobytes().hex() for row in code], error=error)

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    found = rows.mapInPandas(codes, f"{kinds}, code string, error long")
    return found.select(F.col("id").alias(id_col), *[F.col(f"kept_{c}").alias(c) for c in keep], "code", "error")


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, in order and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
