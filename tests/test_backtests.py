"""Counts of the backtest jobs against plain pandas over the same examples; accuracy against bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from roadflow.plans import backtest_jobs, feature_jobs

MINUTE = pd.Timedelta(minutes=1)


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    rows = feature_jobs.training_examples(spark, small_dir).toPandas()
    rows["known"] = 1
    return rows


def classes(examples):
    return {(r.target_id, r.bucket_start): r.label for r in examples.itertuples()}


def test_hourly_retraining_backtest(spark, small_dir, examples):
    got = {(r.target_id, pd.Timestamp(r.as_of)): r for r in backtest_jobs.hourly_retraining_backtest(spark, small_dir).collect()}
    known, want = classes(examples), {}
    for (target, as_of), rows in examples.groupby(["target_id", (examples.bucket_start - MINUTE).dt.floor("h")]):
        train = examples[(examples.target_id == target) & (examples.bucket_start >= as_of - 57 * MINUTE) & (examples.bucket_start <= as_of)]
        repeat = sum(known.get((target, r.bucket_start - MINUTE), 6) == r.label for r in rows.itertuples())
        want[target, as_of] = (len(train), len(rows), repeat)
    assert {k: (r.n_train, r.n_test, r.repeat_correct) for k, r in got.items()} == want
    for r in got.values():
        assert (r.correct is None) == (r.accuracy is None) == (r.status_correct is None) == (r.n_train == 0)
        assert r.correct is None or 0 <= r.correct <= r.status_correct <= r.n_test and r.accuracy == r.correct / r.n_test


def test_forecast_lead_times(spark, small_dir, examples):
    split = {(r.target_id, r.bucket_start): r.is_train for r in feature_jobs.train_test_split(spark, small_dir).toPandas().itertuples()}
    known, want = classes(examples), {}
    for lead in (1, 5, 10, 15, 30):
        for target, rows in examples.groupby("target_id"):
            test = [(r.label, known.get((target, r.bucket_start - lead * MINUTE), 6)) for r in rows.itertuples()
                    if not split[target, r.bucket_start]]
            want[target, lead] = (len(rows) - len(test), len(test), sum(a == b for a, b in test), sum(a < 3 <= b for a, b in test))
    got = {(r.target_id, r.lead_minutes): r for r in backtest_jobs.forecast_lead_times(spark, small_dir).collect()}
    assert {k: (r.n_train, r.n_test, r.repeat_correct, r.jam_starts) for k, r in got.items()} == want
    assert all(r.jams_warned <= r.jam_starts and r.correct <= r.n_test for r in got.values())


def test_tune_model_settings(spark, small_dir, examples):
    got = backtest_jobs.tune_model_settings(spark, small_dir).collect()
    as_of = pd.Timestamp(feature_jobs.TRAIN_AS_OF).tz_localize(None)
    for r in got:
        rows = examples[examples.target_id == r.target_id].bucket_start
        assert r.n_test == (rows > as_of).sum()
        assert r.n_train == ((rows <= as_of) & (rows >= as_of - (60 * r.hours - r.lags) * MINUTE)).sum()
    by_target = pd.DataFrame([r.asDict() for r in got]).groupby("target_id")
    for _, rows in by_target:
        assert len(rows) == 12
        best = rows.dropna(subset="correct").sort_values(["correct", "hours", "lags"], ascending=[False, True, True])
        assert rows[rows.chosen].index.tolist() == best.index[:1].tolist()
