"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is itself in the vocabulary is found by a minimal perfect
hash: as many slots as tokens, one probe and one comparison. Any other
pre-token is a linked list of bytes whose adjacent pairs wait in a heap; the
pair of lowest rank merges first, the leftmost on ties.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame

from zipmarts.llm.chunks import SPLIT_PATTERN, ChunkEncoder, read_ranks

_KEYS_PER_BUCKET = 2
_MERGED_WORDS = 200_000


class PerfectHash:
    """Maps each of n distinct byte strings to its own slot in 0..n-1.

    Keys are dealt into small buckets; each bucket, largest first, gets the
    first seed that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.n_buckets = max(1, self.size // _KEYS_PER_BUCKET)
        buckets: list[list[bytes]] = [[] for _ in range(self.n_buckets)]
        for key in keys:
            buckets[xxhash.xxh3_64_intdigest(key) % self.n_buckets].append(key)
        self.seeds = [0] * self.n_buckets
        free = bytearray(b"\1") * self.size
        order = sorted(range(self.n_buckets), key=lambda b: -len(buckets[b]))
        singles = [b for b in order if len(buckets[b]) == 1]
        for b in order:
            bucket = buckets[b]
            if len(bucket) < 2:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(key, seed) % self.size for key in bucket}
                if len(slots) == len(bucket) and all(free[s] for s in slots):
                    break
                seed += 1
            for s in slots:
                free[s] = 0
            self.seeds[b] = seed
        # A lone key takes any free slot, stored directly as a negative number.
        left = (s for s in range(self.size) if free[s])
        for b, slot in zip(singles, left):
            self.seeds[b] = -slot - 1

    def slot(self, key: bytes) -> int:
        """The slot of ``key``; an arbitrary one if it isn't among the keys."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.n_buckets]
        return -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size


class ByteBpe:
    """Encoder and decoder for a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pre_tokens = regex.compile(pattern).findall
        self.hash = PerfectHash(list(ranks))
        self.tokens = [b""] * len(ranks)
        self.ids = [b""] * len(ranks)
        for token, rank in ranks.items():
            slot = self.hash.slot(token)
            self.tokens[slot] = token
            self.ids[slot] = rank.to_bytes(4, "little")
        self.merged = lru_cache(_MERGED_WORDS)(self.merge)
        self.by_id = {rank: token for token, rank in ranks.items()}

    def encode_pre_token(self, word: bytes) -> bytes:
        """Ids of one pre-token as little-endian unsigned 32-bit integers."""
        slot = self.hash.slot(word)
        if self.tokens[slot] == word:
            return self.ids[slot]
        return self.merged(word)

    def merge(self, word: bytes) -> bytes:
        """Ids after all merges. Node i starts at byte i; ``end[i]`` is where the next one starts."""
        rank, n = self.ranks.get, len(word)
        end = list(range(1, n + 2))
        before = list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            # Stale once either half has merged with something else.
            if not middle or middle >= stop or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank(word[i : end[stop]])) is not None:
                    heappush(heap, (r, i, end[stop]))
            if i and (r := rank(word[before[i] : stop])) is not None:
                heappush(heap, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[word[i : end[i]]].to_bytes(4, "little"))
            i = end[i]
        return b"".join(ids)

    def encode_chunks(self, texts: list[str]) -> list[bytes]:
        one = self.encode_pre_token
        return [b"".join([one(p.encode()) for p in self.pre_tokens(text)]) for text in texts]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.by_id.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _codec(path: str) -> tuple[ByteBpe, ChunkEncoder]:
    bpe = ByteBpe(read_ranks(path))
    return bpe, ChunkEncoder(bpe.encode_chunks)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: id, ids binary (little-endian uint32).

    A NULL text counts as empty and has no ids. ``ranks_path`` is a rank file
    that every executor can open.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, encoder = _codec(ranks_path)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "ids": [encoder(t) if t else b"" for t in batch["text"]]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The bytes that the ids of each row stand for: id, decoded binary."""
    rows = encoded.select(encoded[id_col].alias("id"), "ids")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, _ = _codec(ranks_path)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "decoded": [bpe.decode(bytes(x or b"")) for x in batch["ids"]]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, decoded binary").withColumnRenamed("id", id_col)


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    Returns id, n_tokens, ids_sha256 and decoded_sha256, in one pass so that
    neither ids nor bytes leave the worker.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, encoder = _codec(ranks_path)
        for batch in batches:
            out = []
            for text in batch["text"]:
                ids = encoder(text) if text else b""
                out.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            found = pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            found.insert(0, "id", batch["id"].to_numpy())
            yield found

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)
