"""Near-duplicate documents by a Hamming join over b-bit MinHash signatures.

A document is the set of its distinct five-word shingles. Its signature has 32
symbols of 16 bits in eight chunks of four. Two signatures that differ in at
most 15 symbols differ in at most one symbol of some chunk, so they share one
of the four keys that leave out a symbol of that chunk: no such pair is missed,
and of those with a similarity of 0.75 all but one in 45,000.

Links are confirmed on the full sets. Only groups are wanted, so a bucket of
like documents is first linked to one of its members, a few times with
different ones; after that, pairs are formed only across what is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipmarts.llm.components import extended_components, gathered, shuffled

SHINGLE = 5
CHUNKS = 8
LANES = 4
STAR_ROUNDS = 2
PARITIES = 512
SIGNATURE = [f"s{i}" for i in range(CHUNKS)]

_BLOCK = 250_000
_PART = 1000  # texts whose sets are held at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(8)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_SCALE = _random.integers(1, 1 << 63, CHUNKS * LANES, dtype=np.uint64) | np.uint64(1)
_SHIFT = _random.integers(1, 1 << 63, CHUNKS * LANES, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(n, base, np.uint64)))) for base in (_ODD, inverse))


def _word_hashes(raw: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word and a hash of its bytes, from one running sum over the text."""
    inside = np.concatenate(([False], ~_SPACE[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[raw] * powers[0][: len(raw)], dtype=np.uint64)))
    return starts, _mix((total[ends] - total[starts]) * powers[1][starts])


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """For each text the ascending distinct 64-bit hashes of its shingles.

    A-Z count as a-z. A text of one to four words has its whole sequence as the
    only shingle; a text without words has none.
    """
    blocks: list[list[bytes]] = [[]]
    room = _BLOCK
    for text in texts:
        raw = (text or "").encode().lower() + b"\n"
        if len(raw) > room and blocks[-1]:
            blocks.append([])
            room = _BLOCK
        blocks[-1].append(raw)
        room -= len(raw)
    powers = _powers(_BLOCK)
    for block in blocks:
        raw = np.frombuffer(b"".join(block), np.uint8)
        if len(raw) >= len(powers[0]):
            powers = _powers(len(raw))
        starts, words = _word_hashes(raw, powers)
        ends = np.searchsorted(starts, np.cumsum([len(t) for t in block]))
        n = max(0, len(words) - SHINGLE + 1)
        shingles = np.zeros(n, np.uint64)
        for j in range(SHINGLE):
            shingles += words[j : j + n] * _STEP[j]
        shingles = _mix(shingles)
        begin = 0
        for end in ends:
            size = end - begin
            if size >= SHINGLE:
                yield np.unique(shingles[begin : end - SHINGLE + 1])
            elif size:
                yield _mix((words[begin:end] * _STEP[:size]).sum(keepdims=True) + np.uint64(size))
            else:
                yield np.zeros(0, np.uint64)
            begin = end


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of packed chunks for each non-empty set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    every = np.concatenate(sets)
    packed = np.zeros((len(sets), CHUNKS), np.uint64)
    for k in range(CHUNKS * LANES):
        low = np.minimum.reduceat(every * _SCALE[k] + _SHIFT[k], starts)
        packed[:, k // LANES] |= (_mix(low) >> np.uint64(48)) << np.uint64(16 * (k % LANES))
    return packed.view(np.int64)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, _PART at a time, so that a batch of long texts needs no more memory than a few."""
    for batch in batches:
        for first in range(0, len(batch), _PART):
            yield batch.iloc[first : first + _PART]


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal sets) and the signature of every whole text.

    A text without words has set_id NULL.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            sets = list(shingle_sets(batch["text"].tolist()))
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            out = pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "n_shingles": sizes})
            out["set_id"] = pd.array([pd.NA] * len(sets), dtype="Int64")
            packed = np.zeros((len(sets), CHUNKS), np.int64)
            if len(some):
                # The sum of scattered hashes doesn't depend on their order.
                own = np.array([_mix(sets[i] ^ _ODD).sum() for i in some], np.uint64)
                out.loc[some, "set_id"] = _mix(own + sizes[some].astype(np.uint64)).view(np.int64)
                for part in np.array_split(some, max(1, len(some) // 500)):
                    packed[part] = _signatures([sets[i] for i in part])
            for name, column in zip(SIGNATURE, packed.T):
                out[name] = column
            yield out

    columns = ", ".join(f"{s} long" for s in SIGNATURE)
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, n_shingles long, set_id long, {columns}")


def _keys() -> Column:
    """The four keys of each chunk: the chunk without one of its symbols."""
    keys = []
    for c, name in enumerate(SIGNATURE):
        for lane in range(LANES):
            mask = ~(0xFFFF << (16 * lane)) & (1 << 64) - 1
            mask -= (mask >> 63) << 64
            keys.append(F.xxhash64(F.lit(c * LANES + lane), F.col(name).bitwiseAND(F.lit(mask).cast("long"))))
    return F.explode(F.array(*keys))


def _least_different(a: str, b: str) -> Column:
    """A lower bound for the number of shingles that only one of two sets has: each of those flips one parity."""
    return F.aggregate(F.zip_with(f"{a}.odd", f"{b}.odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def _shingles_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """set_id, shingles and parities of the given sets, taken again from one document of each.

    Shingles are dealt into PARITIES cells; ``odd`` has a bit for each cell with
    an odd number of them.

    A repeated doc_id may bring other texts along; their sets are left out. A
    set that only rows without an id have is found among all of those.
    """
    some = docs.join(shuffled(nodes.select("doc_id").distinct()), "doc_id", "left_semi").select("text")
    if not nodes.where("doc_id is null").isEmpty():
        some = some.unionAll(docs.where("doc_id is null").select("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            sets = [s for s in shingle_sets(batch["text"].tolist()) if len(s)]
            ids = np.array([_mix(s ^ _ODD).sum() + np.uint64(0) for s in sets], np.uint64)
            ids = _mix(ids + np.array([len(s) for s in sets], np.uint64)).view(np.int64)
            odd = [np.packbits(np.bincount((s >> np.uint64(55)).astype(np.int64), minlength=PARITIES) & 1).view(np.int64) for s in sets]
            yield pd.DataFrame({"set_id": ids, "shingles": [s.view(np.int64) for s in sets], "odd": odd})

    found = some.mapInPandas(run, "set_id long, shingles array<long>, odd array<long>")
    return found.join(shuffled(nodes.select("set_id")), "set_id", "left_semi").dropDuplicates(["set_id"])


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    n_a, n_b = F.size("of_a"), F.size("of_b")
    alike = (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
    common = F.size(F.array_intersect("of_a", "of_b"))
    sized = pairs.join(shuffled(right), "b").join(shuffled(left), "a").where(alike).select("a", "b", common.alias("common"), (n_a + n_b).alias("both"))
    return sized.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether it is the document's own). Equal sets are compared
    once, however many documents have them. A document without words stands
    alone. A row with a NULL doc_id takes part and is never kept.
    """
    sketched = sketches(docs).checkpoint()
    signature = [F.min(s).alias(s) for s in SIGNATURE]
    sets = sketched.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), *signature).checkpoint()

    keyed = sets.select("set_id", _keys().alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    buckets = keyed.join(shuffled(shared.select("key")), "key").checkpoint()
    nodes = sets.join(shuffled(buckets.select("set_id").distinct()), "set_id", "left_semi")
    shingles = _shingles_of(docs, nodes).checkpoint()

    components = None
    apart = buckets.withColumn("component", F.col("set_id"))
    for turn in range(STAR_ROUNDS):
        order = F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "component")
        centre = apart.groupBy("key").agg(F.min(order).alias("c")).select("key", "c.set_id", "c.component").toDF("key", "centre", "own")
        pairs = apart.join(shuffled(centre), "key").where("component <> own")
        pairs = pairs.select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct()
        components = extended_components(components, gathered(_confirmed(pairs, shingles, percent).checkpoint()))
        apart = _still_apart(buckets, components).checkpoint()

    pairs = _pairs_across(apart.select("set_id", "component").distinct(), shingles, percent).distinct()
    components = extended_components(components, gathered(_confirmed(pairs, shingles, percent).checkpoint()))

    grouped = sets.select("set_id", "doc_id").join(shuffled(components.withColumnRenamed("node", "set_id")), "set_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = grouped.join(shuffled(smallest), "component").select("set_id", "component_id")
    return sketched.select("doc_id", "n_shingles", "set_id").join(shuffled(by_set), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(False)).alias("kept"),
    )


def _pairs_across(apart: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can be similar enough; no others are ruled out.

    Similar sets share one of their rarest shingles, even if each leaves out as
    many of the commonest as a link may have in common at least. So documents
    that have no more than a widespread passage in common are never paired.
    """
    found = apart.join(shuffled(shingles), "set_id").select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    repeated = found.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("set_id")
    ranked = found.join(shuffled(repeated), "shingle").withColumns(
        {"rank": F.row_number().over(own.orderBy("n", "shingle")), "repeated": F.count("*").over(own)}
    )
    place = F.col("size") - F.col("repeated") + F.col("rank")  # shingles found once come first
    rare = ranked.withColumn("place", place).where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    marked = rare.select("set_id", "shingle", "size", "place").join(shuffled(apart), "set_id").join(shuffled(shingles.select("set_id", "odd")), "set_id")
    a, b = marked.alias("a"), marked.alias("b")
    across = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component"))
    # At their first common shingle, two sets have at most this one and those behind it in common.
    most = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    both = F.col("a.size") + F.col("b.size")
    alike = (most * (100 + percent) >= both * percent) & (_least_different("a", "b") * (100 + percent) <= both * (100 - percent))
    near = a.join(shuffled(b), across & alike)
    return near.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b"))


def _still_apart(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of buckets that hold more than one component, with their component."""
    labelled = buckets.join(shuffled(components.withColumnRenamed("node", "set_id")), "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return labelled.join(shuffled(mixed.select("key")), "key")
