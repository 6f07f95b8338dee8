"""Approximate nearest neighbours by inner product over a neighbour graph.

NN-descent builds the graph: neighbours of a vector are likely neighbours of
each other, so every round compares the neighbours that meet at a vector and
keeps the nearest found so far. Queries walk the graph greedily from a vector
close to them. Rounds are Spark joins; tasks only multiply small matrices.

Vectors are compared in the graph as unit vectors with one more dimension that
evens out their lengths, which turns the largest inner product into the
smallest angle. Final scores come from the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEGREE = 28
MEETING = 20  # nearest neighbours of a vector that are compared with each other
PIVOTS = 512
SLICE = 2560
CELLS = 24  # cells in which a node looks for its first neighbours
MOST_ROUNDS = 12
LEAST_NEWS = 0.01
BEAM = 96


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and values (doubles) of vectors that are neither NULL, zero, nor hold NULL or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    found = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("values")).where("id is not null")
    return found.where(F.forall("values", finite) & F.exists("values", lambda x: x != 0))


def _coded(nodes: DataFrame, longest: float) -> DataFrame:
    """Add ``code``: the vector's length as a share of the longest, then its direction, a signed byte per component.

    Each vector has its own scale, so a long one doesn't blur the others.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = []
            for values in batch["values"]:
                x = np.asarray(values) / longest
                codes.append(np.float32(np.sqrt(x @ x)).tobytes() + np.rint(127 * (x / np.abs(x).max())).astype(np.int8).tobytes())
            yield pd.DataFrame({"node": batch["node"], "code": codes})

    return nodes.select("node", "values").mapInPandas(run, "node long, code binary")


def _slices(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal ``by``, at most SLICE rows each, from sorted batches."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        keys = rows[by].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        begin = 0
        for end in cuts:
            for at in range(begin, end, SLICE):
                yield rows.iloc[at : min(end, at + SLICE)]
            begin = end
        while len(rows) - begin > SLICE:
            yield rows.iloc[begin : begin + SLICE]
            begin += SLICE
        rest = rows.iloc[begin:]
    if rest is not None and len(rest):
        yield rest


def _vectors(codes: pd.Series) -> np.ndarray:
    """The coded vectors, the longest of the table having length 1."""
    raw = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    length, x = raw[:, :4].copy().view(np.float32), raw[:, 4:].view(np.int8).astype(np.float32)
    return x * (length / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None])


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, less 1, of all ``a`` and ``b`` as unit vectors with the extra dimension.

    That dimension is 1 - h; with h alone, short vectors keep their full precision.
    """
    square = lambda x: np.einsum("ij,ij->i", x, x)[:, None]
    h, g = (s / (1 + np.sqrt(np.maximum(0, 1 - s))) for s in (square(a), square(b)))
    return np.hstack([a, h, -np.ones_like(h), -h]) @ np.hstack([b, g, g, np.ones_like(g)]).T


def _meet(rows: DataFrame, by: list[str], most: int) -> DataFrame:
    """Compare the nodes that share ``by``: node, near, likeness for the ``most`` nearest above each node's ``least``.

    Large groups are compared in slices, so no task holds a whole group.
    """
    dealt = rows.repartition(*by).sortWithinPartitions(*by)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for rows in _slices(batches, by):
            if len(rows) > 1:
                ids, points = rows["node"].to_numpy(), _vectors(rows["code"])
                like = _alike(points, points)
                like[ids[:, None] == ids[None, :]] = -3
                top = np.argpartition(-like, min(most, len(ids) - 1) - 1, axis=1)[:, :most]
                value = np.take_along_axis(like, top, axis=1)
                i, j = np.nonzero(value > rows["least"].to_numpy()[:, None])
                out.append((ids[i], ids[top[i, j]], value[i, j]))
            if len(out) >= 2000:
                yield pd.DataFrame(dict(zip(("node", "near", "likeness"), map(np.concatenate, zip(*out)))))
                out = []
        if out:
            yield pd.DataFrame(dict(zip(("node", "near", "likeness"), map(np.concatenate, zip(*out)))))

    return dealt.mapInPandas(run, "node long, near long, likeness float")


def _nearest_edges(edges: DataFrame) -> DataFrame:
    """The DEGREE nearest of each node with their rank; ``fresh`` if the edge is new."""
    single = edges.groupBy("node", "near").agg(F.max("likeness").alias("likeness"), F.min("fresh").alias("fresh"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("likeness"), "near"))
    return single.withColumn("rank", rank).where(F.col("rank") <= DEGREE).checkpoint()


def build_graph(codes: DataFrame) -> DataFrame:
    """NN-descent over ``codes`` (node, code): node, near, likeness and rank of each edge.

    Starts from neighbours within cells around at most PIVOTS random nodes, and
    ends when few edges are new.
    """
    n = codes.count()
    centres = _vectors(pd.Series([bytes(r["code"]) for r in codes.orderBy(F.xxhash64("node")).limit(min(PIVOTS, n // 64 + 1)).collect()]))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                close = np.argsort(-_alike(_vectors(batch["code"]), centres), axis=1)[:, :CELLS]
                for cell in close.T:
                    yield batch.assign(cell=cell)

    placed = codes.mapInPandas(cells, "node long, code binary, cell int").withColumn("least", F.lit(-3.0))
    parts = F.pmod(F.xxhash64("node"), F.lit(max(1, n // (PIVOTS * SLICE)))).cast("int")
    edges = _nearest_edges(_meet(placed.withColumn("part", parts), ["cell", "part"], DEGREE).withColumn("fresh", F.lit(1)))
    for _ in range(MOST_ROUNDS):
        close = edges.where(F.col("rank") <= MEETING).select("node", "near")
        meeting = close.toDF("at", "node").unionAll(close.toDF("node", "at").select("at", "node")).distinct()
        least = edges.groupBy("node").agg(F.when(F.count("*") < DEGREE, -3.0).otherwise(F.min("likeness")).alias("least"))
        found = _meet(meeting.join(codes.join(least, "node"), "node"), ["at"], 10)
        edges = _nearest_edges(edges.select("node", "near", "likeness", F.lit(0).alias("fresh")).unionAll(found.withColumn("fresh", F.lit(1))))
        if edges.agg(F.avg("fresh")).first()[0] < LEAST_NEWS:
            break
    return edges


def search(starts: DataFrame, edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Greedy search: query, node and likeness of the BEAM nearest nodes found for each query.

    ``starts`` has query, its code and the node where it enters the graph. Each
    step visits the neighbours of all nodes in the beam that are new to it,
    until no beam gains a node.
    """
    both = edges.select("node", "near").unionAll(edges.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct()
    queries = starts.select("query", F.col("code").alias("asked"))
    beam = starts.select("query", "node", F.lit(-1.0).cast("float").alias("likeness"), F.lit(True).alias("fresh"))
    gained = True
    while gained:
        seen = beam.select("query", "node")
        reached = beam.where("fresh").join(both, "node").select("query", F.col("near").alias("node")).distinct()
        reached = reached.join(seen, ["query", "node"], "left_anti").join(codes, "node").join(queries, "query")
        new = reached.select("query", "node", _likeness("asked", "code").alias("likeness"), F.lit(True).alias("fresh"))
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("likeness"), "node"))
        beam = beam.withColumn("fresh", F.lit(False)).unionAll(new).withColumn("rank", rank).where(F.col("rank") <= BEAM).drop("rank").checkpoint()
        gained = not beam.where("fresh").isEmpty()
    return beam.select("query", "node", "likeness")


def _likeness(a: str, b: str) -> Column:
    @F.pandas_udf("float")
    def dot(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(np.einsum("ij,ij->i", _vectors(x), _vectors(y)) if len(x) else np.zeros(0, np.float32))

    return dot(a, b)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of each query among all other rows: query_id, rank, vec_id, score.

    Unusable vectors take no part (see ``usable_vectors``), nor do those of a
    length other than the most common one. Equal vectors are one node of the
    graph, and its smallest ids stand for it. Ties go to the smaller id. A
    repeated id with the same vector counts once.
    """
    asked = vectors.where(is_query).select(F.col(id_col).alias("id")).distinct()
    rows = usable_vectors(vectors, id_col, vector_col).distinct()
    facts = rows.groupBy(F.size("values").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("values", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    )
    common = facts.orderBy(F.desc("n"), "size").first()
    if common is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.where(F.size("values") == common["size"]).withColumn("node", F.xxhash64("values")).checkpoint()
    nodes = rows.groupBy("node").agg(F.first("values").alias("values"))
    codes = _coded(nodes, common["square"] ** 0.5).checkpoint()
    edges = build_graph(codes)

    queries = rows.join(asked, "id", "left_semi")
    starts = queries.select("node").distinct().join(codes, "node").select(F.col("node").alias("query"), "node", "code")
    found = search(starts, edges, codes)
    # More than k members of one node can't all be among the k nearest, the query itself aside.
    order = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    members = rows.withColumn("order", order).where(F.col("order") <= k + 1).select("node", F.col("id").alias("vec_id"), F.col("values").alias("other"))
    pairs = queries.select(F.col("id").alias("query_id"), F.col("node").alias("query"), "values").join(found, "query").join(members, "node")
    score = F.aggregate(F.zip_with("values", "other", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    scored = pairs.where("vec_id <> query_id").select("query_id", "vec_id", score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
