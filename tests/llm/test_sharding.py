from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from roadflow.llm.sharding import SLOTS, edited_map, shard_documents


def test_shards_are_even_and_hold_equal_texts(make_docs):
    rng = random.Random(5)
    rows = [(i, "x" * rng.randint(0, 400) + str(i % 300), "en", None) for i in range(1500)] + [(2000, None, None, None)]
    got = shard_documents(make_docs(rows), shards=4).collect()
    assert len(got) == len(rows)
    texts, loads, places, shard_of = {r[0]: r[1] or "" for r in rows}, Counter(), defaultdict(list), {}
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        loads[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
        assert shard_of.setdefault(text, r["shard"]) == r["shard"]
    assert max(loads.values()) - min(loads.values()) <= 500
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_a_giant_group_of_copies_is_spread(make_docs):
    rows = [(i, "same text" if i % 2 else f"text {i}", "en", None) for i in range(2000)]
    loads = Counter()
    for r in shard_documents(make_docs(rows), shards=4).collect():
        loads[r["shard"]] += r["size"]
    assert max(loads.values()) - min(loads.values()) <= 50


def test_editing_moves_few_slots():
    sizes = {slot: 100 for slot in range(SLOTS)} | {0: 5000}
    first = [slot % 8 for slot in range(SLOTS)]
    second = edited_map(sizes, first, 8)
    assert sum(a != b for a, b in zip(first, second)) < 60


def test_empty_table(make_docs):
    assert shard_documents(make_docs([])).count() == 0


def test_a_group_that_fits_a_shard_stays_whole(make_docs):
    rows = [(i, "the same text" if i < 235 else f"other text {i:>2}"[:13], "en", None) for i in range(1000)]
    shards = {r["shard"] for r in shard_documents(make_docs(rows), shards=4).collect() if r["doc_id"] < 235}
    assert len(shards) == 1


def test_a_later_run_edits_the_newest_map(make_docs, scratch_dir):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randint(0, 400) + str(i), "en", None) for i in range(3000)]
    runs = []
    for docs, shards in ((rows[:2000], 4), (rows, 4), (rows, 5), (rows, 3)):
        got = shard_documents(make_docs(docs), shards=shards, map_folder=f"{scratch_dir}/map").collect()
        runs.append({r["doc_id"]: r["shard"] for r in got})
        loads = Counter()
        for r in got:
            loads[r["shard"]] += r["size"]
        assert len(loads) == shards and max(loads.values()) - min(loads.values()) <= 800
        assert {r["map_version"] for r in got} == {len(runs) + 1}
    assert sum(runs[1][i] != s for i, s in runs[0].items()) < 300
    assert sum(runs[2][i] != s for i, s in runs[1].items()) < 1000  # about a fifth goes to the new shard
