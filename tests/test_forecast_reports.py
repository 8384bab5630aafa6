"""Forecast reports against plain pandas over answered requests and the history."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from roadflow.operators import features as FT
from roadflow.plans import feed_jobs, forecast_jobs, history_jobs, training_jobs
from roadflow.sources import tables as TB

MINUTE = pd.Timedelta(minutes=1)


@pytest.fixture(scope="module")
def answers(spark, small_dir):
    rows = forecast_jobs.forecast_congestion(spark, small_dir).toPandas()
    return rows[rows.note == "ok"]


@pytest.fixture(scope="module")
def observed(spark, small_dir):
    rows = history_jobs.mean_speed_class(spark, small_dir).toPandas()
    return {(r.monitor_id, r.bucket_start): (r.speed_class, r.status) for r in rows.itertuples()}


def test_prediction_backtest(spark, small_dir, answers, observed):
    want = {}
    for r in answers.drop_duplicates(["target_id", "bucket_start"]).itertuples():
        seen = observed.get((r.target_id, r.bucket_start))
        if seen:
            n = want.setdefault(r.target_id, [0, 0, 0])
            n[0] += 1
            n[1] += seen[0] == r.predicted_class
            n[2] += seen[1] == r.status
    got = {r.target_id: [r.forecasts, r.correct, r.status_correct] for r in forecast_jobs.prediction_backtest(spark, small_dir).collect()}
    assert got == want and want


def test_forecast_horizon_accuracy(spark, small_dir, answers, observed):
    submitted = {r.request_id: r.submitted_at for r in TB.forecast_requests(spark, small_dir).toPandas().itertuples()}
    want = {}
    for r in answers.itertuples():
        seen = observed.get((r.target_id, r.bucket_start))
        if seen:
            n = want.setdefault((submitted[r.request_id] - r.bucket_start) // MINUTE, [0, 0, 0])
            n[0] += 1
            n[1] += seen[0] == r.predicted_class
            n[2] += seen[1] == r.status
    got = {r.minutes_after: [r.forecasts, r.correct, r.status_correct] for r in forecast_jobs.forecast_horizon_accuracy(spark, small_dir).collect()}
    assert got == want and want


def test_forecast_probabilities(spark, small_dir, answers):
    rows = forecast_jobs.forecast_probabilities(spark, small_dir).toPandas().groupby("request_id")
    chosen = dict(zip(answers.request_id, answers.predicted_class))
    assert set(rows.groups) == set(chosen)
    for request, part in rows:
        assert sorted(part.speed_class) == list(range(7)) and math.isclose(part.probability.sum(), 1)
        assert part.set_index("speed_class").probability[chosen[request]] == part.probability.max()


def test_model_drift(spark, small_dir):
    """The current version's accuracy is the one that the holdout report gives."""
    drift = forecast_jobs.model_drift(spark, small_dir).toPandas()
    assert len(drift) == len(forecast_jobs.model_version_history(spark, small_dir).collect())
    newest = drift.sort_values("version").groupby("target_id").last()
    for r in forecast_jobs.holdout_accuracy(spark, small_dir).collect():
        assert newest.n_test[r.target_id] == r.n_test and math.isclose(newest.accuracy[r.target_id], r.accuracy)
    assert (drift.hour_n_test <= drift.n_test).all()


def test_drift_joins_weights_after_features(spark, small_dir):
    """A minute is shuffled to its features without the weights of its model, which are far larger."""
    plan = forecast_jobs.model_drift(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "LeftOuter" in line and "_model" in line)
    assert "label" in plan[join + 1] and "weights" not in plan[join + 1]


def test_late_reading_impact(spark, small_dir):
    impact = feed_jobs.late_reading_impact(spark, small_dir)
    assert impact.count() > 0
    buckets = {(r.monitor_id, r.bucket_start) for r in feed_jobs.minute_buckets(spark, small_dir).collect()}
    assert {(r.monitor_id, r.bucket_start) for r in impact.collect()} <= buckets


def test_named_targets_only(spark, small_dir):
    names = sorted(r.target_id for r in TB.monitor_links(spark, small_dir).select("target_id").distinct().collect())[:2]
    full = {r.target_id: r for r in training_jobs.train_speed_models(spark, small_dir).collect()}
    some = {r.target_id: r for r in training_jobs.train_speed_models(spark, small_dir, targets=names).collect()}
    assert set(some) == set(names) and all(some[t] == full[t] for t in names)
    answered = forecast_jobs.forecast_congestion(spark, small_dir, targets=names).collect()
    assert {r.target_id for r in answered} == set(names)
    lists = TB.monitor_links(spark, small_dir)
    assert FT.select_targets(lists, None).count() == lists.count()


def test_training_variants(spark, small_dir):
    examples = {r.target_id: r.n_train for r in training_jobs.train_models_full_history(spark, small_dir).collect()}
    hour = {r.target_id: r for r in training_jobs.seeded_random_split_training(spark, small_dir).collect()}
    fixed = {r.target_id: r for r in training_jobs.train_speed_models(spark, small_dir).collect()}
    assert set(hour) == set(fixed) <= set(examples)
    for target, r in hour.items():
        assert r.n_train + r.n_test == fixed[target].n_train + fixed[target].n_test < 60
        assert r.n_train <= examples[target] and r.published == (r.note == "ok")
