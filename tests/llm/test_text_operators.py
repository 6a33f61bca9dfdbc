"""Operators on documents against plain versions over small rows made up for
the tests: odd ids, null, empty and long texts, copies and near copies."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillstar.llm.bpe import encode_texts
from tillstar.llm.exact_dedup import exact_duplicates
from tillstar.llm.near_dedup import near_duplicates
from tillstar.llm.packing import plan
from tillstar.llm.queries import pack_table, tokenizer_file
from tillstar.llm.repeats import without_repeats
from tillstar.llm.suffixes import suffix_array
from tillstar.llm.toxicity import toxicity

SCHEMA = "doc_id long, text string, n_bytes string, _id string, key int"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgäß", k=pick.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, shared = words(1, 300), words(2, 60)
    texts = [base, base.replace(" ", "\t\n "), base + " end", None, "", "one", "ONE", words(3, 20_000), "a" * 2000,
             words(4, 90) + shared + words(5, 90), shared + words(6, 10), shared.upper(), " <|endoftext|> x\x1cy"]
    near = words(7, 200).split()
    for i in range(12):  # a group of near copies, all different
        near[i * 3] = f"changed{i}"
        texts.append(" ".join(near))
    return [(i, t, "other", "other", 1) for i, t in enumerate(texts)] + [(0, base, "other", "other", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_duplicates(docs, rows):
    groups: dict[str, list[int]] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want


def test_near_duplicates(docs, rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_repeated_passages(docs, rows):
    texts = [(t or "").encode() for _, t, *_ in rows]
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    want = []
    for (doc, *_), t in zip(rows, texts):
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i + 1:i + 201] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        want.append((doc, len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, without_repeats(docs).collect())) == sorted(want)
    assert without_repeats(docs, with_text=True).columns == docs.columns


def test_suffix_array():
    pick = random.Random(5)
    for _ in range(500):
        s = [pick.randint(1, pick.choice([1, 2, 5])) for _ in range(pick.randint(0, 30))] + [0]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_word_encoding_equals_the_tokenizers_library(docs, rows):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc, text, *_ in rows:
        ids = coder.encode(text or "", add_special_tokens=False).ids
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want.append((doc, len(ids), digest(" ".join(map(str, ids))), digest(coder.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, encode_texts(docs, tokenizer_file("word_bpe_49k.json").decode()).collect())) == sorted(want)


def test_packing_places_every_token_once(docs, rows):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_table(docs).collect()
    total = sum(len(coder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    assert sum(p["length"] for p in pieces) == total
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    gaps: list[int] = []  # best fit, one piece at a time
    for length in sorted((p["length"] for p in pieces), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 1024) - length)
    assert len(sequences) == len(gaps)


def test_packing_plan_is_best_fit():
    # Longest first: 7, 5, 5, 3, 2 into sequences of 10.
    assert plan({7: 1, 5: 2, 3: 1, 2: 1}, 10) == [(0, 1, 0, 0), (1, 1, 1, 0), (2, 1, 1, 5), (3, 1, 0, 7), (4, 1, 2, 0)]


def test_toxicity_learns_only_from_labels_in_use(spark):
    # Made up: harmless words stand for insults.
    rows = [(i, words(i, 60) + (" Grumble, snarl" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5, None)], "doc_id long, toxic int")
    out = {r["doc_id"]: r for r in toxicity(docs, labels).collect()}
    assert len(out) == 402 and any(r["held_out"] for r in out.values())
    assert all(out[i]["predicted"] == int(i % 4 == 0) for i in range(400))
    assert out[1000]["predicted"] == out[1001]["predicted"] == 0 and 0 <= out[1000]["score"] <= 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (exact_duplicates(none), near_duplicates(none), without_repeats(none), pack_table(none), toxicity(none, labels),
                encode_texts(none, tokenizer_file("word_bpe_49k.json").decode())):
        assert out.count() == 0
