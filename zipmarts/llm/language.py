"""Language identification by words, for texts that may mix languages.

Script ranges narrow the candidate languages of each word, character trigrams
score it in each of them, and a Viterbi pass with a switching penalty turns
the word scores into spans of one language each.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# First and last code point of the larger Unicode scripts.
SCRIPT_RANGES = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
}
FRAME_SHARE = 0.15
_BUCKETS = 1 << 16
_BLOCK = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: 0 for no letter, else 1 + the number of its script (the last for any other)."""
    scripts = np.zeros(0x110000, np.uint8)
    letter = np.fromiter((unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)), bool, 0x110000)
    scripts[letter] = len(SCRIPT_RANGES) + 1
    for number, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1][letter[first : last + 1]] = number
    return scripts


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a text's words (runs of letters): starts, ends and scripts; trigram buckets and where each word's begin."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    scripts = _letters()[codes]
    inside = np.concatenate(([False], scripts > 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # One trigram ends at each letter and one behind each word; what is outside of the word counts as 0.
    own = np.concatenate((np.where(scripts > 0, codes, 0), [0])).astype(np.uint32)
    before = np.roll(own, 1)  # the last one is 0
    second = np.where(before > 0, np.roll(before, 1), np.uint32(0))
    used = np.flatnonzero((own > 0) | (before > 0))
    grams = (second * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77) ^ own * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    first_gram = starts + np.arange(len(starts))  # each earlier word has one trigram more than letters
    return starts, ends, scripts[starts], (grams[used] >> np.uint32(16)).astype(np.int64), first_gram - _gaps(starts, ends)


def _gaps(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of characters outside of words before each word."""
    return starts - np.concatenate(([0], np.cumsum(ends - starts)[:-1])) if len(starts) else starts


@dataclass
class LanguageModel:
    """Trigram log-probabilities per language and the languages seen in each script."""

    languages: list[str]
    weights: np.ndarray  # language x bucket
    usable: np.ndarray  # script x language
    penalty: float = field(default=6.0)

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and their log-likelihood in each language."""
        starts, ends, scripts, grams, first = _words(text)
        if not len(starts):
            return starts, ends, np.zeros((0, len(self.languages)), np.float32)
        scores = np.stack([np.add.reduceat(w[grams], first) for w in self.weights], axis=1)
        return starts, ends, np.where(self.usable[scripts], scores, scores.min(axis=1, keepdims=True) - 20)

    def label(self, texts: list[str]) -> Iterator[tuple[str, float, list[tuple[int, int, str]]]]:
        """Of each text: its main language, that language's share of the letters, and the spans.

        Texts are labelled in blocks of about _BLOCK characters, one after the
        other, so that many texts need no more memory than a few.
        """
        block, size = [], 0
        for text in texts:
            if block and size + len(text) >= _BLOCK:
                yield from self._label_block(block)
                block, size = [], 0
            block.append(text)
            size += len(text) + 1
        if block:
            yield from self._label_block(block)

    def _label_block(self, texts: list[str]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
        start, end, score = self.word_scores("\n".join(texts))
        owner = np.searchsorted(offsets, start, side="right") - 1
        start, end, size = start - offsets[owner], end - offsets[owner], np.bincount(owner, minlength=len(texts))
        path = best_path(score, size, self.penalty)
        first = np.concatenate(([0], np.cumsum(size)))
        letters = np.zeros((len(texts), len(self.languages)))
        np.add.at(letters, (np.repeat(np.arange(len(texts)), size), path), end - start)
        main, whole = letters.argmax(axis=1), letters.sum(axis=1)
        # A text that opens and closes in one language quotes what stands between, however long.
        some = np.flatnonzero(size)
        opens, closes = path[first[some]], path[first[some + 1] - 1]
        frames = (opens == closes) & (letters[some, opens] >= FRAME_SHARE * whole[some])
        main[some[frames]] = opens[frames]
        # A span begins with each document and wherever the language changes.
        turns = np.ones(len(path) + 1, bool)
        turns[1:-1] = path[1:] != path[:-1]
        turns[first] = True
        cuts = np.flatnonzero(turns)
        at = np.searchsorted(cuts, first)
        found = []
        for i in range(len(texts)):
            if not size[i]:
                found.append((UNDETERMINED, 0.0, []))
                continue
            spans = cuts[at[i] : at[i + 1] + 1]
            parts = [(int(start[j]), int(end[k - 1]), self.languages[path[j]]) for j, k in zip(spans[:-1], spans[1:])]
            found.append((self.languages[main[i]], float(letters[i, main[i]] / whole[i]), parts))
        return found


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word, for many documents at once.

    ``scores`` has the words of all documents in a row, ``sizes`` the number of
    words of each document. A change of language costs ``penalty``.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")  # documents with more than t words
    path = np.zeros(len(scores), np.int64)
    if not longest:
        return path
    came = np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    value = scores[first[: active[0]]].astype(np.float64)
    ends = value.copy()
    for t in range(1, longest):
        n = active[t]
        value = value[:n]
        best = value.argmax(axis=1)
        change = value[np.arange(n), best][:, None] - penalty
        stay = value >= change
        word = first[:n] + t
        came[word] = np.where(stay, own, best[:, None])
        value = np.where(stay, value, change) + scores[word]
        ends[:n] = value
    state = ends.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        word = first[:n] + t
        now = state[:n]
        path[word] = now
        if t:
            state[:n] = came[word, now]
    return path


def train(texts: list[str], langs: list[str], penalty: float = 6.0) -> LanguageModel:
    """Smoothed trigram probabilities and scripts of each language in the labelled texts."""
    names = sorted(set(langs))
    counts = np.full((len(names), _BUCKETS), 0.0)
    usable = np.zeros((len(SCRIPT_RANGES) + 2, len(names)))
    for i, name in enumerate(names):
        _, _, scripts, grams, _ = _words("\n".join(t for t, x in zip(texts, langs) if x == name))
        counts[i] = np.bincount(grams, minlength=_BUCKETS)
        usable[:, i] = np.bincount(scripts, minlength=len(usable))
    known = counts.sum(axis=0) > 0
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * known.sum() + 1)
    # A language may use a script in which at least one of a hundred of its words is written.
    fits = usable >= 0.01 * usable.sum(axis=0, keepdims=True)
    return LanguageModel(names, np.log(np.where(known, share, share.mean())).astype(np.float32), fits | ~fits.any(axis=1, keepdims=True), penalty)


def fit(docs: DataFrame, sample: int = 4000, longest: int = 20_000) -> LanguageModel | None:
    """Train on about ``sample`` labelled documents, as many of each language.

    Documents with more than ``longest`` characters aren't used for training,
    which bounds what reaches the driver. None if no document has a language.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & (F.length("text") <= longest)).select("text", "lang")
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(200).collect()
    if not sizes:
        return None
    parts = F.lit(0.0)
    for row in sizes:
        parts = F.when(F.col("lang") == row["lang"], min(1.0, sample / len(sizes) / row["count"])).otherwise(parts)
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < parts * 1_000_000)
    rows = picked.orderBy(F.xxhash64("text"), "lang").limit(2 * sample).toPandas()
    return train(rows.text.tolist(), rows.lang.tolist()) if len(rows) else None


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label every whole text: id, lang_pred, score and spans.

    ``score`` is the main language's share of the letters. Spans are character
    offsets. A text that is NULL or has no letters is ``und`` with score 0 and
    no spans, as is every text without a model.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            found = list(model.label(texts)) if model else [(UNDETERMINED, 0.0, [])] * len(texts)
            out = pd.DataFrame(found, columns=["lang_pred", "score", "spans"])
            out["spans"] = [[{"start": a, "end": b, "lang": x} for a, b, x in spans] for spans in out["spans"]]
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel | None, least_share: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with a language that holds ``least_share`` of the letters.

    Without a model every row stays.
    """
    if model is None:
        return docs

    @F.pandas_udf("double")
    def share(texts: pd.Series) -> pd.Series:
        return pd.Series([score for _, score, _ in model.label([t or "" for t in texts])], dtype="float64")

    return docs.where(share(docs[text_col]) >= least_share)
