"""Token counts per section of a document, from one encoding of the whole text.

Each document is encoded once. The byte lengths of its tokens add up to token
spans, and those spans are joined to the spans of its sections. A section is a
line with the line break that ends it. A token that crosses a boundary belongs
to one section alone, so the counts of a document add up to its total.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

from zipmarts.llm.chunks import SPLIT_PATTERN, ChunkEncoder, read_ranks

RULES = ("largest", "start")


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[ChunkEncoder, np.ndarray]:
    ranks = read_ranks(path)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)

    def encode_many(texts: list[str]) -> list[bytes]:
        return [np.array(encoding.encode_ordinary(t), "<u4").tobytes() for t in texts]

    return ChunkEncoder(encode_many), lengths


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens of each section; both arguments are ascending byte ends.

    ``start`` gives a token to the section where it begins, ``largest`` to the
    section that holds most of its bytes, the earlier one on ties.
    """
    starts = np.concatenate(([0], token_ends[:-1]))
    section = np.searchsorted(section_ends, starts, side="right")
    if rule == "largest":
        last = np.searchsorted(section_ends, token_ends, side="left")
        for i in np.flatnonzero(last > section):
            inner = section_ends[section[i] : last[i]]
            shares = np.diff(np.concatenate(([starts[i]], inner, [token_ends[i]])))
            section[i] += int(shares.argmax())
    return np.bincount(section, minlength=len(section_ends))


def section_tokens(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "largest"
) -> DataFrame:
    """One row per section: id, section (from 0), start and length in bytes, n_tokens.

    ``rule`` is one of RULES. A NULL or empty text has no sections and no rows.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, lengths = _encoder(ranks_path)
        for batch in batches:
            ids, parts = [], []
            for doc_id, text in zip(batch["id"], batch["text"]):
                if not text:
                    continue
                tokens = np.frombuffer(encoder(text), "<u4")
                breaks = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 10) + 1
                token_ends = lengths[tokens].cumsum()
                ends = breaks if len(breaks) and breaks[-1] == token_ends[-1] else np.append(breaks, token_ends[-1])
                ids.append(doc_id)
                parts.append((np.arange(len(ends)), np.diff(ends, prepend=0), ends, attribute(token_ends, ends, rule)))
            if parts:
                section, length, end, n = map(np.concatenate, zip(*parts))
                owner = np.repeat(pd.Series(ids).to_numpy(), [len(p[0]) for p in parts])
                yield pd.DataFrame({"id": owner, "section": section, "start": end - length, "length": length, "n_tokens": n})

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, section long, start long, length long, n_tokens long"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)
