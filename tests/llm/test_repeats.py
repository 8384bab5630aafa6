"""Repeated passages and strings against a search with a plain dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest

from roadflow.llm import passage_dedup, repeats
from roadflow.llm.passage_dedup import remove_repeated_passages
from roadflow.llm.substring_dedup import remove_repeated_strings


def removed(sequences, length):
    """Per id, which items lie in a window that was seen before."""
    seen, out = set(), {}
    for i in sorted(sequences):
        items, gone = sequences[i], [False] * len(sequences[i])
        for p in range(len(items) - length + 1):
            window = items[p:p + length]
            if window in seen:
                gone[p:p + length] = [True] * length
            seen.add(window)
        out[i] = gone
    return out


def texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    draw = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [draw(n) for n in (19, 20, 21, 45, 120)]
    out = [None, "", "  \n", draw(300), "same " * 90, "same " * 60, "ab" * 150, "é" * 130, "x" * 99, "x" * 100, "x" * 101, "ß" * 400]
    for _ in range(60):
        out.append("\n".join(rng.choice([draw(rng.randint(0, 40)), rng.choice(passages)]) for _ in range(5)))
    return dict(enumerate(out + out[20:30] + [out[20].replace("w", "v"), out[21] + " end", "new " + out[22]]))


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_passages(make_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = texts()
    got = {r["doc_id"]: r for r in remove_repeated_passages(make_docs([(i, t, None, None) for i, t in rows.items()])).collect()}
    words = {i: tuple((t or "").encode().split()) for i, t in rows.items()}
    for i, gone in removed(words, 20).items():
        kept = b" ".join(w for w, g in zip(words[i], gone) if not g)
        want = (len(words[i]), sum(gone), hashlib.sha256(kept).hexdigest())
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == want, i


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_passages_that_differ_in_white_space(make_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", 500)
    words = [f"w{i}" for i in range(30)]
    rows = []
    for i, space in enumerate([" ", "\n", "  ", "\t", " \r\n", "\x0b", "\x0c "] * 2):
        wrapped = words[:i + 5] + [space + words[i + 5]] + words[i + 6:]
        rows.append((i, f"only{i} " + (space if i < 7 else " ").join(wrapped), None, None))
    got = {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(make_docs(rows)).collect()}
    assert got == {0: (0, " ".join(["only0", *words]))} | {i: (30, f"only{i}") for i in range(1, 14)}


@pytest.mark.parametrize("crowded", [2_000, 3])
def test_strings(make_docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rows = texts()
    got = {r["doc_id"]: r for r in remove_repeated_strings(make_docs([(i, t, None, None) for i, t in rows.items()])).collect()}
    data = {i: (t or "").encode() for i, t in rows.items()}
    for i, gone in removed(data, 100).items():
        kept = bytes(b for b, g in zip(data[i], gone) if not g)
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        want = (len(data[i]), sum(gone), spans, hashlib.sha256(kept).hexdigest())
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == want, i


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).count() == 0
    assert remove_repeated_strings(make_docs([])).count() == 0


def test_search_with_small_buckets(monkeypatch):
    import random

    from roadflow.llm import substring_dedup

    monkeypatch.setattr(substring_dedup, "BUCKET", 64)
    rng, seen = random.Random(5), set()
    texts = ["".join(rng.choices("abcdz", [9, 9, 1, 1, 1], k=60)).encode() for _ in range(30)]
    pieces = [rng.choice(texts)[rng.randrange(20):] for _ in range(60)]
    for piece, found in zip(pieces, substring_dedup.search(20)(pieces)):
        for start, again in enumerate(found):
            window = piece[start:start + 20]
            assert again == (window in seen)
            seen.add(window)
