"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled documents: one holds the
words that mark toxic documents, the other those that mark ordinary ones. Each
text is compressed window by window with either dictionary; a window that gets
shorter with the toxic one speaks for toxicity. A logistic curve fitted on
training documents turns these savings into a score.

Words are compressed as codes of equal length, so that only whole words match:
of letters, ordinary words would match the syllables they share with toxic ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORDS = re.compile(r"[^\W\d_]+").findall
_CODE = 8  # bytes of a word's code
WINDOW = 64 * _CODE
FOLDS = 3
RATIOS = (6, 12, 25, 50)  # how many times more frequent a telling word is; the training folds choose


@lru_cache(1 << 16)
def _code(word: str) -> bytes:
    return blake2b(word.encode(), digest_size=_CODE).digest()


def coded(text: str | None) -> bytes:
    """The codes of the lower-case words of a text."""
    return b"".join(map(_code, _WORDS(text.lower()))) if text else b""


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights of the calibrated score; a few kilobytes."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list:
        # Literals stay uncompressed, so a difference comes from dictionary matches alone.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=_CODE - 1, window_log=18, hash_log=17, chain_log=17,
            search_log=1, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        made = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=params)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=params).compress)
        return made

    def savings(self, body: bytes) -> tuple[float, float, float, float]:
        """What the toxic dictionary saves on a coded text: over the windows it shortens, at most, the share of these, and on average."""
        ordinary, toxic = self._compressors
        parts = [body[i : i + WINDOW] for i in range(0, len(body), WINDOW)] or [b""]
        gains = np.array([len(ordinary(p)) - len(toxic(p)) for p in parts], dtype=np.float64)
        won = np.maximum(gains - 1, 0)
        windows = max(len(body) / WINDOW, 1)
        return float(np.sqrt(won.sum() / windows)), float(np.sqrt(won.max())), float((won > 2).mean()), float(gains.sum() / windows / 5)

    def features(self, bodies: Iterable[bytes]) -> np.ndarray:
        return np.array([(1.0, *self.savings(body)) for body in bodies]).reshape(-1, 5)

    def scores(self, texts) -> np.ndarray:
        x = self.features(map(coded, texts))  # one coded text at a time
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _in_documents(docs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The codes that occur in ``docs``, sorted, and in how many documents each does."""
    found = [np.unique(np.frombuffer(body, np.int64)) for body in docs]
    return np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)


@dataclass
class _WordCounts:
    """In how many of ``n`` toxic and ``m`` ordinary documents each code occurs."""

    codes: np.ndarray
    toxic: np.ndarray
    ordinary: np.ndarray
    n: int
    m: int

    def marks(self, ratio: float) -> tuple[bytes, bytes]:
        """Codes of all words found in over ``ratio`` times more of the toxic documents, and of the ordinary ones; the clearest last."""
        share = (self.toxic + self.ordinary) / (self.n + self.m)
        spread = np.sqrt(share * (1 - share) * (1 / self.n + 1 / self.m) + 1e-9)
        found = []
        for here, n, there, m in ((self.toxic, self.n, self.ordinary, self.m), (self.ordinary, self.m, self.toxic, self.n)):
            deviation = (here / n - there / m) / spread
            clear = (here >= 3) & (here / n > ratio * (there + 0.5) / m) & (deviation > 4)
            found.append(self.codes[clear][np.argsort(deviation[clear], kind="stable")].tobytes())
        return found[0], found[1]


def _count(bad: list[bytes], good: list[bytes]) -> _WordCounts:
    (a, in_bad), (b, in_good) = _in_documents(bad), _in_documents(good)
    codes = np.union1d(a, b)
    toxic, ordinary = np.zeros(len(codes)), np.zeros(len(codes))
    toxic[np.searchsorted(codes, a)], ordinary[np.searchsorted(codes, b)] = in_bad, in_good
    return _WordCounts(codes, toxic, ordinary, max(1, len(bad)), max(1, len(good)))


def _calibrate(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a logistic curve through weighted points, and its loss."""
    beta = np.zeros(5)
    penalty = np.diag([1e-3, 0.1, 0.1, 0.1, 0.1])
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (w * (y - p)) - penalty @ beta
        beta = beta + np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + penalty, slope)
    margin = np.clip(x @ beta, -30, 30) * (2 * y - 1)
    return beta, float((w * np.log1p(np.exp(-margin))).sum())


def train(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Fit the dictionaries and the score on labelled texts.

    ``toxic_share`` is the share of toxic documents among all labelled ones;
    the score is calibrated to it whatever the mix of the given texts. It is
    calibrated on texts that took no part in the dictionaries they are
    compressed with, and the same texts choose among RATIOS.
    """
    bad, good = [coded(t) for t in toxic], [coded(t) for t in ordinary]
    folds = []
    for fold in range(FOLDS):
        counts = _count(*([b for i, b in enumerate(docs) if i % FOLDS != fold] for docs in (bad, good)))
        folds.append((counts, bad[fold::FOLDS], good[fold::FOLDS]))
    y = np.concatenate([np.repeat([1.0, 0.0], [len(b), len(g)]) for _, b, g in folds])
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    w = np.where(y == 1, share / max(1, len(toxic)), (1 - share) / max(1, len(ordinary))) * len(y)
    tried = []
    for ratio in RATIOS:
        x = np.concatenate([ToxicityModel(*counts.marks(ratio), np.zeros(5)).features([*b, *g]) for counts, b, g in folds])
        weights, loss = _calibrate(x, y, w)
        tried.append((loss, ratio, weights))
    _, ratio, weights = min(tried, key=lambda t: t[:2])
    return ToxicityModel(*_count(bad, good).marks(ratio), weights)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500, longest: int = 20_000) -> ToxicityModel:
    """Train on a random sample of labelled documents.

    At most ``per_class`` documents of each class are used, and none longer
    than ``longest`` characters; that bounds what reaches the driver. Rows with
    a NULL id or label take no part. ``labels`` has doc_id and toxic.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)").distinct()
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = None
    for label in (0, 1):
        own = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = own if sample is None else sample.unionAll(own)
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= longest)
        .join(F.broadcast(sample), "doc_id")  # at most 2 * per_class rows
        .select("doc_id", "toxic", "text")
        .orderBy("doc_id", "text")
        .limit(4 * per_class)
        .toPandas()
    )
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return train(rows.text[rows.toxic == 1].tolist(), rows.text[rows.toxic == 0].tolist(), share)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: id, score (0 to 1) and predicted (1 from 0.5 on).

    NULL and empty texts score as texts in which nothing toxic was found.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.scores(batch["text"])})

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInPandas(run, f"id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text isn't predicted to be toxic."""

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.where(toxic(docs[text_col]) < 0.5)
