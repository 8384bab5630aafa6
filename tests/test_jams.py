"""Jam waves on a small made-up set of congestion episodes."""

from __future__ import annotations

import datetime as dt

from roadflow.operators.jams import jam_waves

START = dt.datetime(2026, 3, 4, 23, 50)


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def waves(spark, episodes, links):
    episodes = spark.createDataFrame([(m, at(a), at(b)) for m, a, b in episodes],
                                     "monitor_id string, start_minute timestamp, end_minute timestamp")
    links = spark.createDataFrame(links, "target_id string, position int, neighbor_id string")
    return {(r.monitor_id, r.start_minute): (r.episodes, r.monitors, r.end_minute, r.longest_chain)
            for r in jam_waves(episodes, links).collect()}


def test_chain_over_midnight_between_two_monitors(spark):
    # a and b hand the jam to each other every two minutes; the list names b twice, and a itself
    episodes = [("ab"[i % 2], 2 * i, 2 * i + 1) for i in range(21)]
    links = [("a", 0, "a"), ("a", 1, "b"), ("a", 2, "b")]
    assert waves(spark, episodes, links) == {("a", at(0)): (21, 2, at(41), 20)}


def test_choice_of_source(spark):
    links = [("x", 0, "p"), ("x", 1, "q"), ("r", 0, "x"), ("y", 0, "y")]
    episodes = [("p", 0, 9), ("q", 1, 5), ("r", 1, 4), ("x", 3, 6),  # latest start, then smallest id: q
                ("p", 20, 21), ("x", 24, 25),                          # four minutes are too many
                ("x", 40, 41), ("q", 40, 42),                          # the same minute is no source
                ("y", 60, 61), ("y", 62, 63)]                          # nor is the monitor itself
    alone = {(m, at(a)): (1, 1, at(b), 0) for m, a, b in episodes if (m, a) not in {("q", 1), ("x", 3)}}
    assert waves(spark, episodes, links) == alone | {("q", at(1)): (2, 2, at(6), 1)}


def test_no_episodes(spark):
    assert waves(spark, [], [("a", 0, "b")]) == {}
