"""Fingerprints that stay alike when a text is edited.

A random walk that all texts share embeds edit distance into Hamming distance:
at each step the walk writes the character under its pointer, and a random bit
that depends on the step and the character decides whether the pointer moves
on. After an insertion or deletion two walks soon fall into step again.

A fingerprint samples positions of the embedded text. Each of its places holds
the sampled position with the lowest random priority that the text reaches and
what stands there, so that texts of any length are comparable.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 64
_PERIOD = 1024  # steps after which the shared randomness repeats
_CLASSES = 61
_CONTEXT = 8  # characters read at a sampled position
_BLOCK = 1 << 16


@lru_cache(maxsize=1)
def _walk() -> list[list]:
    """A state for each step; indexed by a character class it gives the state in which the next character begins.

    The last entry of a state is the number of its step.
    """
    moves = np.random.default_rng(20).integers(0, 2, (_PERIOD, _CLASSES), dtype=np.uint8).astype(bool)
    moves[-1] = True  # no character is written for longer than a period
    steps = np.arange(_PERIOD)[:, None]
    stop = np.where(moves, steps, _PERIOD)
    stop = np.minimum.accumulate(stop[::-1], axis=0)[::-1]
    states: list[list] = [[] for _ in range(_PERIOD)]
    for step, state in enumerate(states):
        state.extend(map(states.__getitem__, ((stop[step] + 1) % _PERIOD).tolist()))
        state.append(step)
    return states


def char_classes(text: str) -> np.ndarray:
    """One byte per character, its code point modulo a prime."""
    return (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) % _CLASSES).astype(np.uint8)


def embed(classes: np.ndarray, start: int = 0) -> np.ndarray:
    """First embedded position of each character, and the one after the last."""
    states = _walk()
    path = accumulate(classes.tobytes(), getitem, initial=states[start % _PERIOD])
    steps = np.fromiter(map(itemgetter(-1), path), np.int64, len(classes) + 1)
    rounds = np.diff(steps, prepend=steps[:1]) <= 0
    rounds[0] = False
    return steps + start - start % _PERIOD + _PERIOD * np.cumsum(rounds)


class _Samples:
    """For each place, the positions that have the lowest priority of all up to them."""

    def __init__(self) -> None:
        self.reach = 0
        self.lowest = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
        self.records: list[list[int]] = [[] for _ in range(PLACES)]

    def before(self, end: int) -> np.ndarray:
        while self.reach < end:
            self._extend()
        return self.table[np.arange(PLACES), (self.table < end).sum(axis=1) - 1]

    def _extend(self) -> None:
        at = np.arange(self.reach, self.reach + _BLOCK, dtype=np.uint64)
        for place in range(PLACES):
            rank = mix(at * np.uint64(PLACES) + np.uint64(place))
            low = np.minimum(np.minimum.accumulate(rank), self.lowest[place])
            new = np.flatnonzero(low < np.concatenate((self.lowest[place : place + 1], low[:-1])))
            self.records[place].extend((new + self.reach).tolist())
            self.lowest[place] = low[-1]
        self.reach += _BLOCK
        self.table = np.full((PLACES, max(map(len, self.records))), np.iinfo(np.int64).max)
        for row, records in zip(self.table, self.records):
            row[: len(records)] = records


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers; distinct ones stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_samples = lru_cache(maxsize=1)(_Samples)


def fingerprint(classes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """A 16-bit value for each place; ``positions`` come from ``embed``."""
    if not len(classes):
        return np.zeros(PLACES, np.uint16)
    sampled = _samples().before(int(positions[-1]))
    char = np.searchsorted(positions, sampled, side="right") - 1
    around = char[:, None] + np.arange(_CONTEXT)
    read = np.where(around < len(classes), classes[np.minimum(around, len(classes) - 1)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    value = mix(sampled.astype(np.uint64) ^ mix(read @ (np.uint64(257) ** np.arange(_CONTEXT, dtype=np.uint64))))
    return (value >> np.uint64(48)).astype(np.uint16) | np.uint16(1)  # 0 stands for an empty text


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places, from 0 to 1."""
    return float((a == b).mean())


def _text_hex(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of every whole text: id and fingerprint, 4 hexadecimal digits for each place.

    Equal texts have equal fingerprints. A NULL text counts as empty.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            classes = (char_classes(t or "") for t in batch["text"])
            yield pd.DataFrame({"id": batch["id"], "fingerprint": [_text_hex(fingerprint(c, embed(c))) for c in classes]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def near_pairs(docs: DataFrame, max_edits: int, band: int = 4) -> DataFrame:
    """Pairs of different texts of ``docs`` within ``max_edits`` single-character edits.

    Returns text_a < text_b, their distance and the smallest doc_id of each.
    Fingerprints are cut into bands of ``band`` places; texts that agree in a
    band are compared by their true edit distance. Equal texts count once.
    Empty and NULL texts have no partners.
    """
    texts = docs.where("length(text) > 0").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    marked = fingerprints(texts.withColumn("key", F.struct("doc_id", "text")), "key").select("key.*", "fingerprint")
    digits = 4 * band
    bands = F.transform(F.sequence(F.lit(0), F.lit(PLACES // band - 1)), lambda i: F.struct(i, F.substring(F.col("fingerprint"), i * digits + 1, F.lit(digits))))
    keyed = marked.select("doc_id", "text", F.explode(bands).alias("band"))
    a, b = keyed.alias("a"), keyed.alias("b")
    room = F.abs(F.length("a.text") - F.length("b.text")) <= max_edits
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.text") < F.col("b.text")) & room)
    pairs = pairs.select(
        F.col("a.doc_id").alias("doc_a"), F.col("b.doc_id").alias("doc_b"), F.col("a.text").alias("text_a"), F.col("b.text").alias("text_b")
    ).distinct()
    return pairs.withColumn("edits", F.levenshtein("text_a", "text_b", max_edits)).where("edits >= 0")


def edited(text: str, after: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``after``."""
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def compare_with_edited(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint each text, an edited form of it and the next text, and compare them.

    The next text is that of the next row by doc_id, then text; the last row is
    followed by the first. Rows are dealt out by ranges of doc_id, and the first
    row of each range also goes to the range before it, so that a single shuffle
    brings all neighbours together. A row with a NULL doc_id has no place in that
    order: it gets n_chars and fingerprint, and NULL for what needs a next text.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.
    """
    spark = docs.sparkSession
    every = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = every.where("doc_id is not null")
    n = ranges or max(2, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n)
    # As many values as ranges, whatever the number of rows.
    range_of = F.lit(0)
    bounds = sorted({int(c) for c in cuts})
    if bounds:
        table = F.array(*[F.lit(c) for c in bounds])
        range_of = F.size(F.filter(table, lambda c: c <= F.col("doc_id")))
    heads = rows.select("doc_id", range_of.alias("part")).groupBy("part").agg(F.min("doc_id").alias("head")).orderBy("part").collect()
    before = {row["head"]: heads[i - 1]["part"] for i, row in enumerate(heads)}

    own = F.struct(range_of.alias("part"), F.lit(False).alias("guest"))
    places = F.array(own)
    if before:
        previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        guest = F.struct(F.element_at(previous, F.col("doc_id")).alias("part"), F.lit(True).alias("guest"))
        places = F.when(F.col("doc_id").isin(list(before)), F.array(own, guest)).otherwise(places)
    dealt = (
        rows.withColumn("place", F.explode(places))
        .select("doc_id", "text", "place.*")
        .repartition(n, "part")
        .sortWithinPartitions("part", "guest", "doc_id", "text")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for doc_id, text, part, guest in zip(batch["doc_id"], batch["text"], batch["part"], batch["guest"]):
                now = None
                if last is None or last[0] != part or not last[1]:
                    classes = char_classes(text)
                    positions = embed(classes)
                    now = (doc_id, text, classes, positions, fingerprint(classes, positions))
                    if last is not None and last[0] == part:
                        out.append(_compared(last[2], now))
                last = (part, guest, now)
            yield pd.DataFrame(out, columns=_COLUMNS)

    return dealt.mapInPandas(run, _SCHEMA).unionAll(every.where("doc_id is null").mapInPandas(_alone, _SCHEMA))


def _alone(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Length and fingerprint of texts without a place among the others."""
    for batch in batches:
        classes = [char_classes(text) for text in batch["text"]]
        prints = [_text_hex(fingerprint(c, embed(c))) for c in classes]
        rows = [(None, len(text), None, own, None, None, None) for text, own in zip(batch["text"], prints)]
        yield pd.DataFrame(rows, columns=_COLUMNS)


_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)
_COLUMNS = [column.split()[0] for column in _SCHEMA.split(", ")]


def _compared(row: tuple, after: tuple) -> tuple:
    doc_id, text, classes, positions, own = row
    changed = edited(text, after[1])
    kept = len(text) - len(text) // 2
    new = np.concatenate((classes[:kept], after[2][: len(changed) - kept]))
    # The walk over the kept half is known already.
    tail = embed(new[kept:], int(positions[kept]))
    other = fingerprint(new, np.concatenate((positions[:kept], tail)))
    digest = hashlib.sha256(changed.encode()).hexdigest()
    return doc_id, len(text), digest, _text_hex(own), _text_hex(other), likeness(own, other), likeness(own, after[4])
