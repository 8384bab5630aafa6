from __future__ import annotations

import random
import re

import numpy as np
import pytest

from roadflow.llm import near_dedup
from roadflow.llm.components import components
from roadflow.llm.near_dedup import drop_near_copies, near_copies, superminhash


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(texts):
    sets, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    root = lambda i: i if parent[i] == i else root(parent[i])
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


@pytest.mark.parametrize("tile", [1_000_000, 3_000])
def test_matches_brute_force(make_docs, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", tile)
    rng = random.Random(7)
    texts = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE\ttwo", 5: "one two three", 6: "É a b c d", 7: "é a b c d"}
    for family in range(8):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 60, 400]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5, 20])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            texts[len(texts)] = " ".join(copy)
    docs = make_docs([(i, t, "en", None) for i, t in texts.items()])
    got = {r[0]: tuple(r[1:]) for r in near_copies(docs).collect()}
    assert got == brute(texts)


def test_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    for shared in (100, 200):
        a, b = items[:200], np.r_[items[200 - shared:200], rng.integers(0, 2 ** 63, 200 - shared).astype(np.uint64)]
        agree = (superminhash(a) == superminhash(b)).mean()
        assert abs(agree - shared / (400 - shared)) < 0.12
    assert np.isfinite(superminhash(items[:1])).all() and len(set(superminhash(items[:1]) // 1)) == 252


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r[0]: r[1] for r in components(edges).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_rows_without_an_id_stay(make_docs):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_docs([(1, text, "en", None), (2, text + " end", "en", None), (None, "other words", "en", None), (None, None, "en", None)])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in kept.where("text is not null").collect()) == [("1", text), ("None", "other words")]
    assert kept.count() == 3


def test_empty_table(make_docs):
    assert near_copies(make_docs([])).count() == 0


def test_template_lines_are_not_compared_with_each_other():
    # sets of two shingles, one of which all share: 50,000 of them would make 1.25 billion pairs
    sets = [np.array([7, 100 + i], np.uint64) for i in range(50_000)] + [np.array([7, 200], np.uint64)]
    everything = np.ones(len(sets), bool)
    assert list(near_dedup.similar_pairs(sets, everything, everything, 85)) == [(100, 50_000)]
