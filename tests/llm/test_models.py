"""Language identification and quality rating on made-up languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from roadflow.llm.kneser_ney import order_tables
from roadflow.llm.language_id import identify_languages
from roadflow.llm.quality import drop_low_quality, rate_quality

SYLLABLES = {"aa": ["ka", "lo", "mi", "tek", "ra"], "bb": ["straß", "ung", "schö", "keit", "ver"], "cc": ["ción", "ado", "que", "ñe", "las"]}


def words(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(make_docs):
    rng = random.Random(1)
    rows = [(i, words(rng, lang, rng.randint(5, 60)), lang, "s") for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    odd = [(900, None, "aa", None), (901, "", "bb", None), (902, "12 3!", "cc", None), (903, words(rng, "bb", 30), None, None)]
    got = {r["doc_id"]: r for r in identify_languages(make_docs(rows + odd)).collect()}
    assert len(got) == 304
    held_out = [i for i, *_ in rows if got[i]["held_out"]]
    assert 30 < len(held_out) < 90
    assert np.mean([got[i]["lang_pred"] == rows[i][2] for i in held_out]) > 0.98
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_languages_without_anything_to_learn_from(make_docs):
    assert identify_languages(make_docs([])).count() == 0
    assert {r["lang_pred"] for r in identify_languages(make_docs([(i, "text", None, None) for i in range(9)])).collect()} == {"und"}


@pytest.mark.parametrize("modified", [False, True])
def test_probabilities_of_a_context_sum_to_one(modified):
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 3000)
    every = np.array([(a << 24) | (b << 16) | (c << 8) | d for a in range(4) for b in range(4) for c in range(4) for d in range(256)])
    seen = (text[:-3] << 24) | (text[1:-2] << 16) | (text[2:-1] << 8) | text[3:]
    counts = np.array([(seen == g).sum() for g in every], float)[:, None]
    probability = order_tables(every, counts, 4, modified=modified)[0][1][:, 0]
    assert np.allclose(probability.reshape(-1, 256).sum(1), 1)


def test_quality_keeps_clean_text(spark, make_docs):
    rng = random.Random(2)
    rows = [(i, words(rng, lang, 80), lang, "s") for i, lang in enumerate(["aa", "bb"] * 100)]
    junk = [(500 + i, "".join(chr(rng.randint(33, 126)) for _ in range(400)), "aa", "s") for i in range(10)]
    odd = [(900, None, "aa", None), (901, "", None, None), (902, words(rng, "aa", 50), None, None)]
    labels = spark.createDataFrame([(i, 1, None) for i in range(0, 200, 2)] + [(i, 1, 0) for i in range(1, 200, 4)]
                                   + [(500, 0, 0), (501, None, 1)], "doc_id long, quality int, toxic int")
    docs = make_docs(rows + junk + odd)
    got = {r["doc_id"]: r for r in rate_quality(docs, labels).collect()}
    assert len(got) == 213 and all(got[i]["accepted"] for i in [*range(200), 900, 901, 902])
    assert not any(got[i]["accepted"] for i in range(500, 510))
    assert got[900]["perplexity"] is None
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 203
    assert rate_quality(make_docs([]), labels).count() == 0
    assert all(r["accepted"] for r in rate_quality(docs, labels.where("false")).collect())


def test_short_texts_do_not_loosen_the_limit_of_long_ones(spark, make_docs):
    """Made-up junk: every third word is spelled backwards."""
    rng = random.Random(6)
    rows = [(i, words(rng, "aa", 200), "aa", "s") for i in range(300)]
    short = [(300 + i, rng.choice(["Kalo.", "Mi!", "Tek ra?", "Lo."]), "aa", "s") for i in range(12)]
    junk = [(400 + i, " ".join(w if n % 3 else w[::-1] for n, w in enumerate(words(rng, "aa", 200).split())), "aa", "s")
            for i in range(10)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(312)], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["accepted"] for r in rate_quality(make_docs(rows + short + junk), labels).collect()}
    assert all(got[i] for i in range(312))
    assert not any(got[i] for i in range(400, 410))
