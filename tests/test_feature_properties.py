"""Properties of the feature builders on a made-up random minute history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadflow.operators import features as FT

T0 = dt.datetime(2026, 3, 4, 23, 30)
MONITORS = ["0003", "0004", "0005", "0006", "0007", "0013"]
LISTS = {"0005": ["0003", "0004", "0005", "0006", "0003"], "0013": ["0006", "0007", "0013", "0099", "0004"]}


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(3)
    rows = [(m, T0 + dt.timedelta(minutes=i), rng.randint(0, 600), rng.randint(1, 10))
            for m in MONITORS for i in range(90) if rng.random() < 0.6]
    return spark.createDataFrame(rows, "monitor_id string, bucket_start timestamp, speed_sum long, "
                                       "vehicle_count long")


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame([(t, p, n) for t, ns in LISTS.items() for p, n in enumerate(ns)],
                                 "target_id string, position int, neighbor_id string")


def _examples(history, links):
    return {(r.target_id, r.bucket_start): (r.features, r.label)
            for r in FT.labelled_examples(history, links).collect()}


def test_examples_equal_point_features(spark, history, links):
    ex = _examples(history, links)
    points = spark.createDataFrame([(i, t, b) for i, (t, b) in enumerate(ex)],
                                   "request_id long, target_id string, bucket_start timestamp")
    got = {(r.target_id, r.bucket_start): r.features
           for r in FT.point_features(points, links, history, ["request_id"]).collect()}
    assert got == {k: v[0] for k, v in ex.items()}


def test_later_data_never_changes_features(spark, history, links):
    cut = T0 + dt.timedelta(minutes=45)
    before = {k: v for k, v in _examples(history.where(F.col("bucket_start") < cut), links).items()}
    full = _examples(history, links)
    for key, value in before.items():
        assert full[key] == value


def test_repartitioning_changes_nothing(history, links):
    assert _examples(history.repartition(7), links) == _examples(history.coalesce(1), links)
