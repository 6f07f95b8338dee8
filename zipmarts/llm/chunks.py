"""Tokenize long texts quickly by remembering the ids of their chunks or words.

A byte-pair tokenizer never merges across the gap before a space that stands
alone between two words. A text can therefore be cut there, and each distinct
chunk needs to be encoded only once per worker. Where the tokenizer drops white
space, whole columns of texts are cut into words at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_RARE_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\0]")
_SAFE_GAP = re.compile(r"(?<=\S)(?= \S)")


def chunks(text: str) -> list[str]:
    """``text`` cut before every space that has a non-space on both sides."""
    if "  " in text or " \n" in text or "\n " in text or text[0] == " " or text[-1] == " " or _RARE_SPACE.search(text):
        return _SAFE_GAP.split(text)
    return text.replace(" ", "\0 ").split("\0")


# Only letters whose lower case is a single letter: a combining mark would share a token with the punctuation behind it.
_MARK_AFTER_WORD = r"([0-9A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])([!-/:-@\[-`{-~])"


def word_lists(texts: pa.Array) -> pa.ListArray:
    """The words of each text, for tokenizers that lower-case and drop white space.

    A punctuation mark behind a letter or digit begins a new piece, as no token
    holds both. Letters beyond A to Z keep their case, which the tokenizer changes.
    """
    return pc.ascii_split_whitespace(pc.ascii_lower(pc.replace_substring_regex(texts, _MARK_AFTER_WORD, r"\1 \2")))


def lower_words(text: str) -> list[str]:
    """``word_lists`` for a single text."""
    return word_lists(pa.array([text]))[0].as_py()


class WordEncoder:
    """Encodes columns of texts to token ids as little-endian unsigned 32-bit bytes.

    Each distinct word of a column is encoded once, and words of earlier columns
    are remembered. When they and their ids take more than ``remembered`` bytes,
    all but the words of the last column are forgotten; that bounds a worker's
    memory and never changes a result.
    """

    def __init__(self, tokenizer: Tokenizer, remembered: int = 1 << 25):
        self.tokenizer = tokenizer
        self.remembered = remembered
        (self.gap,) = self._ids_of(["\0"])[0]
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. A NULL text counts as empty."""
        lists = word_lists(texts.cast(pa.large_string()).fill_null(""))
        offsets, words = lists.offsets, lists.flatten().dictionary_encode()
        del lists  # the words themselves take several times the memory of their texts
        ids = self._word_ids(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), pa.scalar(b"", pa.large_binary()))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        at = pc.index_in(words, self.words)
        unseen = pc.is_null(at)
        new = words.filter(unseen)
        at = pc.replace_with_mask(at, unseen, pa.array(np.arange(len(new), dtype=np.int32) + len(self.words)))
        self.words = pa.concat_arrays([self.words, new])
        self.ids = pa.concat_arrays([self.ids, self._encode(new)])
        ids = self.ids.take(at)
        if self.words.nbytes + self.ids.nbytes > self.remembered:
            self.words, self.ids = words, ids
        return ids

    def _encode(self, words: pa.Array) -> pa.Array:
        """The ids of each word. A thousand are encoded as one text, parted by a character with an id of its own."""
        found = []
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000].to_pylist()
            ids = self._ids_of([" \0 ".join(some)])[0]
            gaps = (4 * np.flatnonzero(ids == self.gap)).tolist()
            if len(gaps) == len(some) - 1:
                joined = ids.tobytes()
                found += [joined[a + 4 : b] for a, b in zip([-4, *gaps], [*gaps, len(joined)])]
            else:  # a word holds that character
                found += [x.tobytes() for x in self._ids_of(some)]
        return pa.array(found, pa.large_binary())

    def _ids_of(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class ChunkEncoder:
    """Encodes texts to token ids as little-endian unsigned 32-bit bytes.

    ``encode_many`` maps a list of chunks to a list of such byte strings. At most
    ``remembered`` of the last distinct chunks are kept in memory; that bounds a
    worker's memory and never changes a result.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], remembered: int = 400_000):
        self.encode_many = encode_many
        self.half = remembered // 2
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        parts = chunks(text)
        found = list(map(self.recent.get, parts))
        if None in found:
            missing = {part for part, ids in zip(parts, found) if ids is None}
            older, new = self.older, {}
            unseen = [part for part in missing if part not in older]
            for part in missing.difference(unseen):
                new[part] = older[part]
            new.update(zip(unseen, self.encode_many(unseen)))
            found = [new[part] if ids is None else ids for part, ids in zip(parts, found)]
            if len(self.recent) + len(new) > self.half:
                self.older, self.recent = self.recent, {}
            self.recent.update(new)
        return b"".join(found)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
