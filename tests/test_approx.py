"""Approximate feed statistics against brute-force answers on the smallest tables."""

from __future__ import annotations

import math

import pandas as pd

from roadflow.plans import feed_jobs


def _readings(spark, small_dir) -> pd.DataFrame:
    r = feed_jobs.parse_messages(spark, small_dir).toPandas()
    r["hour_start"] = r["ts"].dt.floor("h")
    return r


def test_quantiles_within_rank_tolerance(spark, small_dir):
    r = _readings(spark, small_dir)
    groups = {k: g["speed"].to_numpy() for k, g in r.groupby(["monitor_id", "hour_start"])}
    got = feed_jobs.approx_speed_quantiles(spark, small_dir).toPandas()
    assert len(got) == len(groups)
    for row in got.itertuples():
        speeds = groups[(row.monitor_id, row.hour_start)]
        n = len(speeds)
        assert row.readings == n
        for q, v in ((0.5, row.p50_speed), (0.85, row.p85_speed)):
            assert v in speeds
            lo, hi = (speeds < v).sum() + 1, (speeds <= v).sum()
            target = math.ceil(q * n)
            dist = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= math.ceil(0.01 * n)


def test_distinct_monitors_within_five_percent(spark, small_dir):
    r = _readings(spark, small_dir)
    exact = r.groupby("hour_start")["monitor_id"].nunique()
    got = feed_jobs.approx_distinct_monitors_hourly(spark, small_dir).toPandas()
    assert len(got) == len(exact)
    for row in got.itertuples():
        assert abs(row.monitors - exact[row.hour_start]) <= round(0.05 * exact[row.hour_start])
        assert row.readings == (r["hour_start"] == row.hour_start).sum()


def test_heavy_monitors(spark, small_dir):
    r = _readings(spark, small_dir)
    counts = r.groupby("monitor_id").size()
    n = counts.sum()
    got = {row.monitor_id: row.readings for row in feed_jobs.approx_heavy_monitors(spark, small_dir).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    assert all(counts[m] >= 0.009 * n and abs(got[m] - counts[m]) <= 0.001 * n for m in got)
