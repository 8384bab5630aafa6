"""Ordered history operators against brute-force Python on made-up minute histories.

The histories span several UTC days with congestion runs and silences that cross
midnight, so the day-chunked scans have to carry state across chunks.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from roadflow.operators import history as H

START = dt.datetime(2026, 3, 4, 22, 0)
# a jam on one monitor that runs through midnight
MIDNIGHT_JAM = (dt.datetime(2026, 3, 4, 23, 50), dt.datetime(2026, 3, 5, 0, 10))


def _made_up_history(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for monitor in ("0001", "0003", "10042"):
        t = START
        slow = False
        while t < START + dt.timedelta(days=3):
            if rng.random() < 0.02 and not (MIDNIGHT_JAM[0] <= t <= MIDNIGHT_JAM[1]):
                t += dt.timedelta(minutes=rng.choice([2, 5, 6, 30, 200, 1500]))  # silences, some over midnight
                continue
            if rng.random() < 0.1:
                slow = not slow
            forced = monitor == "0003" and MIDNIGHT_JAM[0] <= t <= MIDNIGHT_JAM[1]
            count = rng.randint(1, 8)
            speed = rng.randint(0, 25) if (slow or forced) else rng.randint(30, 90)
            rows.append((monitor, t, speed * count + rng.randint(0, count - 1), count))
            t += dt.timedelta(minutes=1)
    return rows


@pytest.fixture(scope="module")
def rows():
    return _made_up_history()


@pytest.fixture(scope="module")
def history(spark, rows):
    return spark.createDataFrame(rows, "monitor_id string, bucket_start timestamp, speed_sum long, "
                                       "vehicle_count long")


def _cls(s, c):
    return min(int((s / c) // 10), 6)


def _by_monitor(rows):
    out = {}
    for m, t, s, c in sorted(rows):
        out.setdefault(m, []).append((t, s, c))
    return out


def test_episodes(history, rows):
    expected = set()
    for m, seq in _by_monitor(rows).items():
        run = []
        for t, s, c in seq + [(None, None, None)]:
            congested = t is not None and _cls(s, c) < 3
            if congested and run and t - run[-1][0] == dt.timedelta(minutes=1):
                run.append((t, s / c))
                continue
            if run:
                expected.add((m, run[0][0], run[-1][0] + dt.timedelta(minutes=1), len(run),
                               round(min(x for _, x in run), 9)))
            run = [(t, s / c)] if congested else []
    got = {(r.monitor_id, r.start_minute, r.end_minute, r.minutes, round(r.min_mean_speed, 9))
           for r in H.congestion_episodes(history).collect()}
    assert got == expected
    assert any(e[2].date() != e[1].date() for e in expected)  # some episode crosses midnight


def test_gaps(history, rows):
    expected = set()
    for m, seq in _by_monitor(rows).items():
        for (a, _, _), (b, _, _) in zip(seq, seq[1:]):
            if b - a > dt.timedelta(minutes=5):
                expected.add((m, a + dt.timedelta(minutes=1), b, int((b - a).total_seconds() // 60) - 1))
    got = {(r.monitor_id, r.gap_start, r.gap_end, r.missing_minutes) for r in H.monitor_gaps(history).collect()}
    assert got == expected
    assert any((g[2] - g[1]) > dt.timedelta(days=1) for g in expected)


def test_rolling_mean(history, rows):
    index = {(m, t): (s, c) for m, t, s, c in rows}
    got = {(r.monitor_id, r.bucket_start): (r.minutes5, r.vehicles5, r.mean5)
           for r in H.rolling_mean(history, 5).collect()}
    assert len(got) == len(rows)
    for m, t, _, _ in rows:
        window = [index[(m, t - dt.timedelta(minutes=k))] for k in range(5) if (m, t - dt.timedelta(minutes=k)) in index]
        n, v = len(window), sum(c for _, c in window)
        assert got[(m, t)][:2] == (n, v)
        assert abs(got[(m, t)][2] - sum(s for s, _ in window) / v) < 1e-9


def test_transitions(history, rows):
    index = {(m, t): _cls(s, c) for m, t, s, c in rows}
    expected = Counter()
    for (m, t), c in index.items():
        nxt = index.get((m, t + dt.timedelta(minutes=1)))
        if nxt is not None:
            expected[(m, c, nxt)] += 1
    got = {(r.monitor_id, r.from_class, r.to_class): r.transitions for r in H.class_transitions(history).collect()}
    assert got == dict(expected)


def test_merge_prefers_feed_and_is_idempotent(spark):
    legacy = spark.createDataFrame([("0001", START, 100, 2), ("0002", START, 30, 1)],
                                   "monitor_id string, bucket_start timestamp, speed_sum long, vehicle_count long")
    feed = spark.createDataFrame([("0001", START, 50, 1)],
                                 "monitor_id string, bucket_start timestamp, speed_sum long, vehicle_count long")
    merged = H.merge_buckets(legacy, feed)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [("0001", START, 50, 1), ("0002", START, 30, 1)]
    again = sorted(tuple(r) for r in H.merge_buckets(merged, feed).collect())
    assert again == got
