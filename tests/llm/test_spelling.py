from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from roadflow.llm.spelling import spelling_forms, text_words


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words):
    """Every pair of words compared."""
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 5).items() if n >= 3}
    found = {w: [v for v in counts if near(v, w)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in found.items() if v}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(found[w]), counts.get(form.get(w))))
    return out


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = []
    for base in ("aabba", "babab", "aaaaaa", "köln-x"[:4] + "er"):
        for _ in range(60):
            w = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(w))
                w[at:at + 1] = rng.choice([[], [rng.choice("abö")], [w[at], rng.choice("ab")]])
            words += ["".join(w)] * rng.choice([1, 3, 3, 4, 9, 30])
    words += ["chain"] * 3 + ["chains"] * 6 + ["chainss"] * 12 + ["xchainss"] * 24 + ["xxchainss"] * 48 + [None, "", "alone"] + ["aloof"] * 3
    got = spelling_forms(spark.createDataFrame([(w, "x", 1) for w in words], "word string, stem string, n long").repartition(3))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(words)


def test_words_of_texts(make_docs):
    texts = [None, "", "Été ÉTÉ x2y don't", "LINE\nline", "word " * 100_000]
    got = Counter(r["word"] for r in text_words(make_docs([(i, t, "en", None) for i, t in enumerate(texts)])).collect())
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert got == Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def test_no_words_and_no_end(spark):
    none = spark.createDataFrame([], "word string")
    assert spelling_forms(none).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(none, ratio=1)
