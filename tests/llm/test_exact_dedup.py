from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from roadflow.llm.exact_dedup import drop_copies, exact_groups, sha256

TEXTS = ["a", "b", None, "", "a", "a ", "long " * 30000, "long " * 30000, "é", "é"] + ["hot"] * 40


def expected(texts):
    out = {}
    for i, t in enumerate(texts):
        group = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        out[i] = (max(group), len(group), max(group) == i, hashlib.sha256((t or "").encode()).hexdigest())
    return out


@pytest.mark.parametrize("digest", [sha256, lambda t: F.substring(F.sha2(t, 256), 1, 1)])
def test_groups_match_brute_force(make_docs, digest):
    """The second digest is one character long, so different texts share it."""
    docs = make_docs([(i, t, "en", None) for i, t in enumerate(TEXTS)])
    got = {r[0]: tuple(r[1:]) for r in exact_groups(docs, digest=digest).collect()}
    assert got == expected(TEXTS)


def test_drop_copies_keeps_whole_rows(make_docs):
    docs = make_docs([(i, t, "en", None) for i, t in enumerate(TEXTS)])
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected(TEXTS).items() if e[2]}


def test_drop_copies_with_repeated_and_missing_ids(make_docs):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, None), (3, ""), (None, "c"), (None, "c"), (None, "d"), (None, "a")]
    kept = drop_copies(make_docs([(i, t, "en", None) for i, t in rows]))
    assert sorted(((r.doc_id, r.text or "") for r in kept.collect()), key=str) == [
        (1, "a"), (2, "b"), (3, ""), (None, "c"), (None, "d")]


def test_empty_table(make_docs):
    assert exact_groups(make_docs([])).count() == 0
