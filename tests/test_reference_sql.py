"""Every job with reference SQL against DuckDB on the smallest tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_result
from roadflow.plans import feature_jobs, feed_jobs, forecast_jobs, history_jobs, onboarding_jobs
from roadflow.plans.reference_sql import SQL

JOBS = {}
for module in (feed_jobs, history_jobs, feature_jobs, forecast_jobs, onboarding_jobs):
    for name in SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

# jobs most exposed to nulls, repeated rows and repeated keys
ODD = ["parse_messages", "reject_messages", "minute_buckets", "legacy_import", "legacy_rejects", "bucket_history",
       "training_examples", "features_at_requests", "forecast_congestion", "forecast_point_in_time",
       "duplicate_requests", "link_validation", "congestion_episodes", "late_records_report",
       "propose_monitor_links", "reprocess_quarantine"]


def _check(spark, data_dir, name):
    got = JOBS[name](spark, data_dir).toPandas()
    ref = duckdb_result(data_dir, SQL[name])
    assert compare(got, ref) == []


@pytest.mark.parametrize("name", sorted(SQL))
def test_small(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD)
def test_odd(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)
