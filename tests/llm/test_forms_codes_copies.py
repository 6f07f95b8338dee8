"""Fill-in-the-middle texts, vector codes and exact copies against plain versions of each."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from zipmarts.llm import exact_copies, fill_in_middle, vector_codes

ODD_TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\n", "a\r\nb", "has <S> inside\nx", "é́\n中文\n🙂 end", "tie", "tie", "l\n" * 30_000, "x" * 200_000]


def _docs(spark, rows):
    """Rows with columns whose names an operator may use itself."""
    return spark.createDataFrame([(i, t, "old", 1, "z") for i, t in rows], "doc_id long, text string, form string, n int, id string")


def _rearranged(doc_id, text):
    """A plain version for one document."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_a_plain_version_and_can_be_restored(spark):
    rng = random.Random(11)
    made_up = ["".join(rng.choice("ab é\n\n<P>🙂") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts = dict(enumerate(ODD_TEXTS + made_up))
    found = fill_in_middle.fill_in_middle(_docs(spark, texts.items())).withColumn("back", fill_in_middle.restored())
    rows = found.collect()
    assert len(rows) == len(texts) and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == _rearranged(r["doc_id"], texts[r["doc_id"]]), texts[r["doc_id"]]
        assert r["back"] == (texts[r["doc_id"]] or "")
    assert fill_in_middle.fill_in_middle(_docs(spark, [(1, "a")]).limit(0)).count() == 0


def test_share_of_plain_texts_and_other_units(spark):
    docs = _docs(spark, [(i, "some words here") for i in range(200)] + [(None, "a b")])
    forms = [r["form"] for r in fill_in_middle.fill_in_middle(docs, percent=30).collect()]
    assert 30 < len(forms) - forms.count("plain") < 90
    assert {r["n"] for r in fill_in_middle.fill_in_middle(docs, unit=r"\S++\s*+|\s++").collect()} == {3, 2}
    with pytest.raises(ValueError):
        fill_in_middle.fill_in_middle(docs, marks=("<P>", "P><", "<M>"))


def _plain_codes(vectors, parts, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    whole = np.floor(256 * np.array([v for _, v in sorted(vectors)], np.float64)).astype(np.int64)
    cut = whole.reshape(len(whole), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        far = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if turn < rounds:
            for p in range(parts):
                for e in set(code[:, p]):
                    mine = cut[code[:, p] == e, p]
                    books[p, e] = mine.sum(axis=0) // len(mine)
    return books, code, far.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("n", [3, 700])
def test_codes_match_a_comparison_with_every_entry(spark, n, monkeypatch):
    monkeypatch.setattr(vector_codes, "SWEPT", 50)
    rng = np.random.default_rng(12)
    points = np.round(rng.normal(size=(n, 8)), 2)  # coarse values, so that parts repeat and distances tie
    points[n // 2] = points[0]
    good = [(7 * i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1, None), (2, []), (3, [None] * 8), (4, [float("nan")] * 8), (5, [float("inf")] + [0.0] * 7)]
    rows = spark.createDataFrame([(i, v, "x", None) for i, v in good + odd], "vec_id long, embedding array<double>, code string, id int").repartition(3)
    books = vector_codes.fit(rows, parts=4, entries=16)
    found = {r["vec_id"]: r for r in vector_codes.encode(rows, books, keep=("id",)).collect()}
    want, code, error = _plain_codes(good, 4, 16, 2)
    assert (books == want).all()
    assert sorted(found) == [i for i, _ in good]
    for (i, _), c, e in zip(good, code, error):
        assert (found[i]["code"], found[i]["error"]) == (bytes(c.tolist()).hex(), e)


def test_a_table_without_vectors_has_no_codes(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.encode(rows, vector_codes.fit(rows)).count() == 0


def test_only_ascii_letters_lose_their_case(spark):
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(every[i : i + 97]) for i in range(0, len(every), 97)] + ["Straße DER", "ÉCOLE Abc", "Σ ΑΣ İI"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    for r in df.select("t", exact_copies.lower_ascii(df["t"]).alias("low")).collect():
        assert r["low"] == r["t"].translate(plain)


def test_copies_match_a_plain_grouping(spark):
    rng = random.Random(13)
    texts = [*ODD_TEXTS, "TIE", "É", "é", *(rng.choice(["Hot text", "hot TEXT"]) for _ in range(500)), *(f"text {rng.randint(0, 300)}" for _ in range(500))]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    low = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in rows}
    groups = {}
    for i, t in low.items():
        groups.setdefault(t, []).append(i)
    found = exact_copies.exact_copies(_docs(spark, rows).repartition(5)).collect()
    assert len(found) == len(rows)
    for r in found:
        group = groups[low[r["doc_id"]]]
        assert tuple(r)[1:] == (max(group), len(group), r["doc_id"] == max(group), hashlib.sha256(low[r["doc_id"]].encode()).hexdigest())


def test_repeated_and_missing_ids_lose_no_text(spark):
    rows = [(None, "a"), (None, "A"), (5, "b"), (5, "b"), (2, "B"), (None, "b")]
    found = exact_copies.exact_copies(_docs(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 5, 4, False), (2, 5, 4, False), (5, 5, 4, True), (5, 5, 4, True),
    ]
    assert exact_copies.exact_copies(_docs(spark, rows).limit(0)).count() == 0


def test_an_overfull_bucket_is_split_and_texts_with_one_hash_are_chained(spark, tmp_path, monkeypatch):
    deep = exact_copies.DEEPEST
    assert exact_copies.split_buckets({}, 5) == [0]
    assert exact_copies.split_buckets({0: 6}, 5) == [0, *(n for n in range(1, deep + 1) for _ in range(1 << (n - 1)))]
    half = 1 << (deep - 1)
    assert exact_copies.split_buckets({0: 3, half: 3, half + half // 2: 3}, 5) == [0, 0, 1, 2]
    docs = _docs(spark, [(i, f"text {i % 40}") for i in range(100)])
    # Made-up collisions: every text gets one of five hashes.
    hashed = exact_copies._hashed
    monkeypatch.setattr(exact_copies, "_hashed", lambda *a: hashed(*a).withColumn("hash", F.pmod("hash", F.lit(5))))
    index = exact_copies.build_index(docs, str(tmp_path / "index"), capacity=3)
    assert index.count() == 40 and index.agg({"link": "max"}).first()[0] >= 8
    found = exact_copies.look_up(docs, index).collect()
    largest = {i % 40: i for i in range(100)}
    assert sorted((r["doc_id"], r["keep_id"]) for r in found) == [(i, largest[i % 40]) for i in range(100)]

