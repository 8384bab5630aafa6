from __future__ import annotations

import numpy as np

from roadflow.llm.embedding_dedup import near_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 64))
    vectors = [c + rng.standard_normal(64) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.25, 0.3)]
    vectors += list(rng.standard_normal((300, 64)))
    x = np.array(vectors, np.float32)
    odd = [None, [], [0.0] * 64, [float("nan")] + [1.0] * 63, [float("inf")] * 64, [None] * 64, [1.0, 2.0], [2.0, 4.0], [3.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(1000 + i, v, "y") for i, v in enumerate(odd)]
    got = {r[0]: tuple(r[1:]) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, copies string")).collect()}

    y = x.astype(np.float64)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    linked = y @ y.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    want = {i: (int(linked[i].sum()) - 1, int(np.argmax(reach[i])), int(np.argmax(reach[i])) == i) for i in range(len(x))}
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(odd))} | {1006: (1, 1006, True), 1007: (1, 1006, False)}
    assert got == want


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
