"""Pack tokenized documents into sequences of a fixed length.

Only documents longer than a sequence are cut. The plan works on the histogram
of piece lengths, which has at most one entry per length, whatever the number
of documents: patterns of a few lengths that fill a sequence get repeat counts
by non-negative least squares, the counts are rounded down to what is there,
and the pieces left over are packed best-fit, longest first. Each piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zipmarts.llm.chunks import WordEncoder

END_ID = 0


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return WordEncoder(tokenizer)


def _slices(batch: pa.RecordBatch, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``most`` bytes of text, to bound a worker's memory."""
    size = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ends = [*(np.flatnonzero(np.diff(size // most)) + 1).tolist(), batch.num_rows]
    for start, end in zip([0, *ends], ends):
        if start < end:
            yield batch.slice(start, end - start)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Each document's ids followed by id 0, cut into pieces of ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids_crc32, the checksum
    of the piece's ids as little-endian unsigned 32-bit integers. A NULL text
    counts as empty and gives one piece that holds the end id alone.
    """

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = END_ID.to_bytes(4, "little")
        for rows in (part for batch in batches for part in _slices(batch)):
            out = []
            for doc_id, found in zip(rows["doc_id"].to_pylist(), encoder(rows["text"])):
                ids = found.as_py() + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            pa.default_memory_pool().release_unused()
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def filling_patterns(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Patterns of two to four of the given lengths that fill a sequence as far as possible.

    For each length as the longest, the rest of the sequence is filled by one
    piece, by two and by three, the last being the longest that still fits.
    """
    ascending = sorted(lengths)
    fit = lambda room: ascending[i - 1] if (i := bisect_right(ascending, room)) else 0
    found = set()
    for longest in ascending:
        room = capacity - longest
        for parts in (1, 2, 3):
            for share in (0.35, 0.5, 0.65, 0.8) if parts > 1 else (1,):
                pattern, left = [longest], room
                for k in range(parts):
                    size = fit(min(left if k == parts - 1 else int(left * share), longest))
                    if size:
                        pattern.append(size)
                        left -= size
                found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(found, reverse=True)


def repeat_counts(patterns: list[tuple[int, ...]], histogram: dict[int, int], rounds: int = 400) -> np.ndarray:
    """Non-negative repeats x that minimise the squared error of A x against the histogram.

    A has a column per pattern with the number of pieces of each length that it
    uses. Accelerated projected gradient steps need only sums over the few
    entries of each column.
    """
    order = {length: i for i, length in enumerate(histogram)}
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    row = np.array([order[x] for p in patterns for x in p], dtype=np.int64)
    want = np.array(list(histogram.values()), dtype=np.float64)
    apply = lambda x: np.bincount(row, weights=x[column], minlength=len(want))
    transpose = lambda y: np.bincount(column, weights=y[row], minlength=len(patterns))
    probe = np.ones(len(patterns))
    for _ in range(30):  # the largest eigenvalue bounds the step
        probe = transpose(apply(probe))
        probe /= np.linalg.norm(probe)
    step = 0.9 / np.linalg.norm(transpose(apply(probe)))
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * transpose(apply(ahead) - want))
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / grown * (new - x)
        x, momentum = new, grown
    return x


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and their repeats that together use every piece exactly once.

    Works on counts, so its time depends on the number of lengths and not on
    the number of pieces.
    """
    left = Counter({k: v for k, v in histogram.items() if v > 0})
    plan: list[tuple[tuple[int, ...], int]] = []
    if full := left.pop(capacity, 0):
        plan.append(((capacity,), full))
    if left:
        patterns = filling_patterns(list(left), capacity)
        repeats = repeat_counts(patterns, dict(left))
        for i in sorted(range(len(patterns)), key=lambda i: (-sum(patterns[i]), patterns[i])):
            pattern, uses = patterns[i], Counter(patterns[i])
            times = min(int(repeats[i]), *(left[k] // n for k, n in uses.items()))
            # A loose pattern would waste room that the pieces left over can fill.
            if times > 0 and sum(pattern) >= capacity - capacity // 256:
                plan.append((pattern, times))
                for k, n in uses.items():
                    left[k] -= times * n
    return plan + _best_fit(+left, capacity)


def _best_fit(left: Counter, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest sequence with room for it.

    Equal open sequences are held as one entry with a count, and as many equal
    pieces as possible are placed at once.
    """
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(pattern: tuple[int, ...], room: int, times: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((pattern, times))

    for length in sorted(left, reverse=True):
        wait = left[length]
        while wait:
            at = bisect_right(rooms, length - 1)
            if at == len(rooms):
                each = capacity // length
                if wait >= each:
                    put((length,) * each, capacity - each * length, wait // each)
                if wait % each:
                    put((length,) * (wait % each), capacity - wait % each * length, 1)
                break
            room = rooms[at]
            pattern, times = open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            each = min(room // length, wait)
            used = min(times, wait // each)
            if used < times:
                put(pattern, room, times - used)
            put(pattern + (length,) * each, room - each * length, used)
            wait -= used * each
    return [entry for entries in open_.values() for entry in entries]


def place(pieces: DataFrame, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """Give each piece its sequence_id and offset by its rank among pieces of its length."""
    spark = pieces.sparkSession
    taken: Counter = Counter()
    slots, first_sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + times, first_sequence, offset))
            taken[length] += times
            offset += length
        first_sequence += times
    table = spark.createDataFrame(slots, "length long, low long, high long, first long, offset long")
    by_length = table.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("low", "high", "first", "offset"))).alias("slots"))

    ranked = _rank_within_length(pieces)
    # At most one row per length: no larger than the sequence length.
    joined = ranked.join(F.broadcast(by_length), "length")
    slot = F.element_at(F.filter("slots", lambda s: (s["low"] <= F.col("rank")) & (F.col("rank") < s["high"])), 1)
    return joined.withColumn("slot", slot).select(
        *pieces.columns,
        (F.col("slot.first") + F.col("rank") - F.col("slot.low")).alias("sequence_id"),
        F.col("slot.offset").alias("offset"),
    )


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Ranks from 0 within each length. A common length is ranked in many groups at once."""
    by_group = Window.partitionBy("length", "part")
    numbered = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(64)).cast("int")).withColumn(
        "own", F.row_number().over(by_group.orderBy("doc_id", "piece", "ids_crc32")) - 1
    )
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("length", "part")
        .agg(F.count("*").alias("n"))
        .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    )
    # At most 64 rows per length.
    return numbered.join(F.broadcast(offsets), ["length", "part"]).withColumn("rank", F.col("own") + F.col("ahead"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document: the columns of ``token_pieces``, sequence_id and offset.

    The pieces are checkpointed first, so that tokenizing happens once. No rows
    give no sequences.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity).checkpoint()
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    return place(pieces, plan_sequences(histogram, capacity))
