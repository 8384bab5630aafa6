"""Proposed neighbour lists against plain pandas, and the whole way of new monitors into the registry."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from roadflow.operators import related
from roadflow.plans import onboarding_jobs
from roadflow.sources import tables as TB

T0 = dt.datetime(2021, 3, 1, 22, 0, tzinfo=dt.timezone.utc)


def expected(wide: pd.DataFrame, others: int, min_pairs: int) -> dict:
    """Lists by position, from correlations of shifted columns."""
    lists = {}
    for m in wide:
        scores = []
        for n in wide.columns.drop(m):
            found = []
            for lag in (1, 2, 3):
                pairs = pd.concat([wide[m], wide[n].shift(lag)], axis=1).dropna().to_numpy()
                if len(pairs) >= min_pairs and (np.ptp(pairs, axis=0) > 0).all():
                    found.append((-np.corrcoef(pairs.T)[0, 1], lag))
            if found:
                r, lag = min(found)
                scores.append((r, n, lag))
        if len(scores) >= others:
            entries = [(n, lag, round(-r, 9)) for r, n, lag in sorted(scores)[:others]] + [(m, None, None)]
            lists |= {(m, p): entry for p, entry in enumerate(sorted(entries, key=lambda entry: entry[0]))}
    return lists


def test_lists_equal_plain_correlations(spark, monkeypatch):
    # made-up speeds over two days with gaps, a constant monitor, one with too few minutes and one hour without any
    monkeypatch.setattr(related, "BLOCK", 2)
    monkeypatch.setattr(related, "MIN_BLOCKS", 3)
    random = np.random.default_rng(5)
    minutes = pd.date_range(T0, periods=1500, freq="min")
    base = np.cumsum(random.normal(0, 2, 1510))
    wide = pd.DataFrame({f"{m:04d}": np.round(60 + base[10 - m:1510 - m] + random.normal(0, 1 + m, 1500)) for m in range(1, 8)},
                        index=minutes)
    wide["0008"] = 50.0
    wide["0009"] = wide["0001"].where(np.arange(1500) < 25)
    wide = wide.mask(random.random(wide.shape) < 0.2)
    wide.iloc[300:600] = np.nan
    rows = wide.melt(ignore_index=False, var_name="monitor_id", value_name="speed").dropna().reset_index(names="at")
    history = spark.createDataFrame(rows).select("monitor_id", F.col("at").alias("bucket_start"),
                                                 (F.col("speed") * 2).cast("long").alias("speed_sum"), F.lit(2).cast("long").alias("vehicle_count"))
    got = {(r.target_id, r.position): (r.neighbor_id, r.lag, r.correlation and round(r.correlation, 9))
           for r in related.related_monitors(history).collect()}
    assert got == expected(wide, 4, 30)
    assert {target for target, _ in got} == {f"{m:04d}" for m in range(1, 8)}


def test_no_history_gives_no_lists(spark):
    nothing = spark.createDataFrame([], "monitor_id string, bucket_start timestamp, speed_sum long, vehicle_count long")
    assert related.related_monitors(nothing).collect() == []


def test_onboarding_adds_targets_once(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    links, registry = TB.monitor_links(spark, folder), TB.model_versions(spark, folder)
    before = {r.target_id for r in links.select("target_id").distinct().collect()}
    proposed = {r.target_id for r in onboarding_jobs.propose_monitor_links(spark, folder).collect()}
    rows = onboarding_jobs.onboard_monitors(spark, folder, scratch_dir).collect()
    assert {r.target_id for r in rows} == proposed - before
    published = {r.target_id: r for r in rows if r.published}
    assert published
    assert all((r.predicted_class is not None) == r.published == (r.note == "ok") for r in rows)

    after = onboarding_jobs.onboarded_links(spark, links, scratch_dir)
    assert after.join(links, ["target_id", "position", "neighbor_id"], "left_anti").count() == 5 * len(published)
    models = {r.target_id: r for r in onboarding_jobs.onboarded_registry(spark, registry, scratch_dir)
              .join(links, "target_id", "left_anti").collect()}
    assert {t: (m.accuracy, m.neighbors) for t, m in models.items() if t in published} == {
        t: (r.accuracy, r.neighbors) for t, r in published.items()}
    again = onboarding_jobs.onboard_monitors(spark, folder, scratch_dir).collect()
    assert {r.target_id for r in again} == {r.target_id for r in rows if not r.published}
