"""Fill-in-the-middle training texts: a document's middle is moved behind its suffix.

A text is cut into units, lines by default. One full match of the repeated unit
keeps every repetition of its group, so the ends of the group give the number
of units and both cut offsets. What is random depends only on a document's id
and the seed, so every run gives the same texts.
"""

from __future__ import annotations

import re

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = r"[^\n]*+\n|[^\n]++"
MARKS = ("<P>", "<S>", "<M>")


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the digest of seed and id; a NULL id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _cuts(unit: str):
    """A function of texts and two draws: the number of units and both cuts in code points."""
    units = regex.compile(f"({unit})*+")

    @F.pandas_udf("n long, first int, second int")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for text, a, b in zip(texts, one, other):
            match = units.fullmatch(text)
            if match is None:
                raise ValueError(f"{unit!r} doesn't cover a whole text")
            ends = match.ends(1)
            first, second = sorted((a % (len(ends) + 1), b % (len(ends) + 1)))
            found.append((len(ends), ends[first - 1] if first else 0, ends[second - 1] if second else 0))
        return pd.DataFrame(found, columns=["n", "first", "second"])

    return cuts


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks that overlap could not be found again in a text."""
    overlap = any(a[i:] and b.startswith(a[i:]) for a in marks for b in marks for i in range(a == b, len(a)))
    if not all(marks) or overlap or any(a != b and a in b for a in marks for b in marks):
        raise ValueError(f"marks {marks} must be filled and must not overlap")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    unit: str = LINES,
    marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange every whole text; returns id, n, form, prefix_chars, middle_chars and output.

    ``n`` is the number of units. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle; ``suffix_first`` percent of the rearranged
    texts) or ``plain``, the unchanged text. Plain are empty texts, texts that
    contain a mark and all but ``percent`` percent of the others; their numbers
    of characters are NULL. A NULL text counts as empty. Rows with equal ids
    and texts have equal results.
    """
    _check_marks(marks)
    p, s, m = map(F.lit, marks)
    h = _draws(docs[id_col], seed)
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), *[c.alias(f"h{i}") for i, c in enumerate(h, 1)])
    rows = rows.withColumn("cut", _cuts(unit)("text", "h1", "h2"))
    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    output = (
        F.when(form == "plain", text)
        .when(form == "spm", F.concat(s, suffix, p, prefix, m, middle))
        .otherwise(F.concat(p, prefix, s, suffix, m, middle))
    )
    return rows.select(
        F.col("id").alias(id_col),
        F.col("cut.n").alias("n"),
        form.alias("form"),
        F.when(form != "plain", first.cast("long")).alias("prefix_chars"),
        F.when(form != "plain", (second - first).cast("long")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column | str = "output", form: Column | str = "form", marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks))  # nothing stands before the first mark
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )
