from __future__ import annotations

import random
import re
from collections import Counter

from roadflow.llm.mixture import mix_sources, mixed_rows


def water_level(sizes, weights, most):
    """Targets by sharing again and again what exceeds a cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, list(names), float(sum(sizes.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if weight[s] * share > most * sizes[s]]
        if not over:
            return target | {s: weight[s] * share for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            open_.remove(s)
    return target


def test_targets_and_taken_words(make_docs):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 60)), "en", rng.choice(["a", "a", "a", "B", "é", None, "tiny"]))
            for i in range(900)]
    rows += [(1000, None, None, "a"), (1001, "one word two\x0bthree", None, "only")]
    docs = make_docs(rows)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    sizes = {}
    for i, _, _, s in rows:
        sizes[s] = sizes.get(s, 0) + words[i]
    want = water_level(sizes, (5, 2, 1), 3)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert (r["size"], r["source_size"]) == (words[r["doc_id"]], sizes[r["source"]])
        assert abs(r["target"] - want[r["source"]]) < 1e-6
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 120 for s in sizes), (taken, want)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5)).collect()), key=str)


def test_rows_enter_the_mix_as_often_as_decided(make_docs):
    rows = [(i // 2, "w " * (i % 7 + 1), "en", "ab"[i % 3 > 0]) for i in range(60)]
    rows += [(100, "same text", "en", "b")] * 5 + [(None, "no id", "en", "a"), (None, "no id or source", "en", None)]
    docs = make_docs(rows)
    want = Counter()
    for r in mix_sources(docs).collect():
        want[r["doc_id"], r["source"], r["size"]] += r["copies"]
    mixed = mixed_rows(docs)
    assert mixed.columns == docs.columns
    got = Counter((r["doc_id"], r["source"], len(r["text"].split())) for r in mixed.collect())
    assert got == +want and any(i is None for i, _, _ in got)


def test_empty_table_and_empty_texts(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    assert [r["taken"] for r in mix_sources(make_docs([(1, None, None, None), (2, "", None, "a")])).collect()] == [0, 0]
