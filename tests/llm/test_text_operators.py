"""Text operators on small rows that the tests make up, odd ones included."""

from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from zipmarts.llm import byte_bpe, edit_fingerprints, language, near_duplicates, packing, token_sections, toxicity
from zipmarts.llm.chunks import SPLIT_PATTERN, ChunkEncoder, WordEncoder, lower_words, read_ranks, tokenizer_file

ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two three", "x  y\t z\0", "é́ ߐ 数据 1234", "word " * 5000]


def _docs(spark, texts):
    """Rows with repeated and NULL values and a column that no operator knows."""
    rows = [(i, t, None, i % 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")


@pytest.fixture(scope="module")
def ranks() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


def test_byte_bpe_encodes_like_the_tokenizer_library_and_decodes_back(ranks):
    bpe = byte_bpe.ByteBpe(read_ranks(ranks))
    known = tiktoken.Encoding("known", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    encoder = ChunkEncoder(bpe.encode_chunks, remembered=200)
    rng = random.Random(3)
    made_up = ["".join(rng.choice("ab 'sé1٣中\n\t.!\0") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text in [t for t in ODD_TEXTS if t is not None] + made_up:
        ids = known.encode_ordinary(text)
        assert encoder(text) == struct.pack(f"<{len(ids)}I", *ids)
        assert bpe.decode(encoder(text)) == text.encode()


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slot(k) for k in keys) == list(range(5000))


def test_section_tokens_add_up_to_the_document(spark, ranks):
    docs = _docs(spark, [*ODD_TEXTS, "First line.\nSecond line\n\n\nlast"])
    whole = {r["doc_id"]: r["n_tokens"] for r in byte_bpe.round_trip_digests(docs, ranks).collect()}
    for rule in token_sections.RULES:
        parts = {}
        for r in token_sections.section_tokens(docs, ranks, rule=rule).collect():
            parts[r["doc_id"]] = parts.get(r["doc_id"], 0) + r["n_tokens"]
        assert parts == {k: n for k, n in whole.items() if n}


def test_packing_places_every_token_once_without_gaps(spark):
    path = tokenizer_file("word_bpe_49k.json")
    docs = _docs(spark, ODD_TEXTS * 3)
    rows = packing.pack(docs, path, capacity=64).collect()
    assert {r["doc_id"] for r in rows} == set(range(3 * len(ODD_TEXTS)))
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 64) + 1
    assert packing.pack(docs.limit(0), path).count() == 0


def test_words_cut_from_a_text_have_the_tokens_of_the_whole():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    rng = random.Random(6)
    letters = "aAbsStTrReEvVmMlLdDJİßª²½éÉ«·×ˇ'\"-_.,&<|>@09  \n\t\r"
    made_up = ["".join(rng.choices(letters + extra, k=rng.randint(1, 14))) for extra in ("", "\x1c\x85\xa0\u0301Σς—中") for _ in range(2000)]
    for text in ["don't I'LL it's, 'stuff''s", "a.<|endoftext|>b", *made_up]:
        assert [i for word in lower_words(text) for i in ids(word)] == ids(text)


class _CountingTokenizer:
    """Counts the texts that the tokenizer library is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_columns_of_texts_are_encoded_by_distinct_words_in_few_calls():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(8)
    made_up = ["".join(rng.choices("abcdé ", k=200)) for _ in range(300)]
    counting = _CountingTokenizer(tokenizer)
    encoder = WordEncoder(counting)
    small = WordEncoder(tokenizer, remembered=2000)
    for texts in (made_up[:150], made_up[100:], [*ODD_TEXTS, "a\0b \0 \0\0 c.\0", "İ. É, 3.5 <|endoftext|>."], made_up[:50]):
        column = pa.array(["not in the slice", *texts])[1:]
        ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
        expected = [struct.pack(f"<{len(x)}I", *x) for x in ids]
        assert encoder(column).to_pylist() == expected
        assert small(column).to_pylist() == expected
    assert len({word for text in made_up for word in text.split()}) > 4000
    assert counting.texts < 100


def test_a_plan_uses_each_piece_once():
    rng = random.Random(5)
    histogram = {rng.randint(1, 512): rng.randint(1, 400) for _ in range(150)}
    plan = packing.plan_sequences(histogram, 512)
    used = {}
    for pattern, times in plan:
        assert sum(pattern) <= 512
        for length in pattern:
            used[length] = used.get(length, 0) + times
    assert used == histogram
    # Pieces longer than half a sequence can't share one, whatever the plan.
    least = max(sum(k * n for k, n in histogram.items()) / 512, sum(n for k, n in histogram.items() if k > 256))
    assert sum(n for _, n in plan) <= 1.01 * least + 1


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    texts = [*ODD_TEXTS[:6]]
    for _ in range(12):
        base = [f"w{rng.randint(0, 500)}" for _ in range(60)]
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(60)] = f"n{rng.randint(0, 999)}"
            texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(_docs(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_languages_of_mixed_and_odd_texts(spark):
    # Made-up samples of two languages.
    english, german = "the house and the garden with this thing", "das haus und der garten mit einem ding"
    model = language.train([english] * 20 + [german] * 20, ["en"] * 20 + ["de"] * 20)
    mixed = " ".join([english] * 5 + [german] * 4 + [english])
    (name, share, spans), *_ = model.label([mixed])
    assert name == "en" and 0.5 < share < 0.8 and [s[2] for s in spans] == ["en", "de", "en"]
    rows = {r["doc_id"]: r for r in language.identify(_docs(spark, [*ODD_TEXTS, german]), model).collect()}
    assert rows[0]["lang_pred"] == rows[1]["lang_pred"] == rows[3]["lang_pred"] == "und"
    assert rows[len(ODD_TEXTS)]["lang_pred"] == "de"


def test_toxicity_of_held_out_texts():
    # Made-up insults in made-up prose.
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdeiorstn") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    text = lambda bad: " ".join(rng.choice(["numbskull", "dunderhead"]) if bad and rng.random() < 0.05 else rng.choice(words) for _ in range(150))
    model = toxicity.train([text(True) for _ in range(80)], [text(False) for _ in range(300)], 0.2)
    assert (model.scores([text(True) for _ in range(40)]) >= 0.5).mean() > 0.9
    assert (model.scores([text(False) for _ in range(40)]) < 0.5).mean() > 0.9
    assert (model.scores(ODD_TEXTS) < 0.5).all()
    assert toxicity.train([], [], 0.0).scores([None, "a"]).shape == (2,)


def test_toxic_words_that_differ_from_ordinary_ones_only_in_their_endings():
    # Made-up words: every syllable also occurs in ordinary texts.
    rng = random.Random(2)
    syllables = ["ach", "lich", "keit", "ung", "ver", "ein", "pf", "schaft"]
    toxic = ["achlichpf", "achlichung", "verkeitpf", "einlichpf"]
    words = [w for a in syllables for b in syllables for c in syllables if (w := a + b + c) not in toxic]
    text = lambda bad: " ".join(rng.choice(toxic) if bad and rng.random() < 0.05 else rng.choice(words) for _ in range(150))
    model = toxicity.train([text(True) for _ in range(80)], [text(False) for _ in range(300)], 0.2)
    assert (model.scores([text(True) for _ in range(40)]) >= 0.5).mean() > 0.9
    assert (model.scores([text(False) for _ in range(40)]) < 0.5).mean() > 0.9


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(600)) for _ in range(6)]
    docs = _docs(spark, [None, "", *texts, texts[0]])
    rows = sorted(edit_fingerprints.compare_with_edited(docs, ranges=3).collect())
    assert [r["doc_id"] for r in rows] == list(range(9))
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] and rows[2]["fingerprint"] == rows[8]["fingerprint"]
    assert all(r["near_edited"] > 0.25 > r["near_next"] for r in rows[2:8])
    near = texts[1][:300] + "x" + texts[1][301:]
    pairs = edit_fingerprints.near_pairs(_docs(spark, [*texts, near, None]), max_edits=3).collect()
    assert [sorted((p["doc_a"], p["doc_b"])) for p in pairs] == [[1, 6]]


def test_documents_linked_by_one_without_an_id_form_a_group(spark):
    # Made-up words: the middle text is near both others, which are not near each other.
    words = [f"w{i}" for i in range(80)]
    middle = " ".join(words)
    first, last = (" ".join("new" if i in changed else w for i, w in enumerate(words)) for changed in ((10, 20), (50, 60)))
    sets = [_shingles(t) for t in (first, middle, last)]
    like = lambda a, b: len(a & b) / len(a | b)
    assert like(sets[0], sets[1]) >= 0.75 <= like(sets[1], sets[2]) and like(sets[0], sets[2]) < 0.75
    rows = [(1, first), (None, middle), (2, last), (3, "nothing like them")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 1), (1, 1), (2, 1), (3, 3)]


def test_many_texts_are_labelled_a_few_at_a_time(monkeypatch):
    # Made-up samples of two languages.
    texts = ["the house and the garden with this thing", "das haus und der garten mit einem ding"] * 40
    model = language.train(texts, ["en", "de"] * 40)
    whole = list(model.label([*texts, "", "1 2"]))
    monkeypatch.setattr(language, "_BLOCK", 200)
    sizes = []
    label = language.LanguageModel._label_block
    monkeypatch.setattr(language.LanguageModel, "_label_block", lambda self, block: sizes.append(sum(map(len, block))) or label(self, block))
    assert list(model.label([*texts, "", "1 2"])) == whole
    assert len(sizes) > 10 and max(sizes) <= 200


def test_edited_texts_take_from_the_next_document(spark):
    # Made-up texts: empty, NULL, longer and shorter than the half that is replaced, beyond the BMP, and rows without an id.
    texts = {7: "abcdefghij", 2: "", 30: None, 11: "xy", 12: "\U0001f600 fünf Zeichen \U0001f600", 50: "a longer text than the one before it"}
    docs = spark.createDataFrame([*texts.items(), (None, "abcdefghij"), (None, None)], "doc_id long, text string")
    rows = edit_fingerprints.compare_with_edited(docs, ranges=3).collect()
    found = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    ids = sorted(texts)
    assert sorted(found) == ids
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[doc_id] or "", texts[after] or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + following[:half]
        assert (found[doc_id]["n_chars"], found[doc_id]["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
    alone = sorted((r["n_chars"], r["fingerprint"], r["edited_sha256"], r["near_next"]) for r in rows if r["doc_id"] is None)
    assert alone == [(0, found[2]["fingerprint"], None, None), (10, found[7]["fingerprint"], None, None)]
