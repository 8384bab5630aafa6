"""Lagged features, labels and fixed-model scoring on a hand-built minute history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.operators import features as FT
from roadflow.operators import feed as FD
from roadflow.operators import models as MD

DAY = dt.datetime(2020, 5, 12)

# made-up readings: (monitor, "HH:MM:SS.fff", speed)
READINGS = [
    ("0004", "20:08:30", 0),
    ("0005", "20:07:00", 40), ("0005", "20:07:59.999", 53),
    ("0005", "20:08:00", 10), ("0005", "20:08:20", 12), ("0005", "20:08:40", 11),
    ("0005", "20:10:05", 29), ("0005", "20:10:45", 30),
    ("0007", "20:09:10", 35), ("0013", "20:09:00", 5), ("0014", "20:09:00", 50), ("0015", "20:10:00", 60),
]
LISTS = {"0005": ["0003", "0004", "0005", "0006", "0007"], "0015": ["0013", "0014", "0015", "0016", "0017"]}
# fixed weights: w[c][j] = ((7c + 3j) mod 11 - 5) / 64
WEIGHTS = [[((7 * c + 3 * j) % 11 - 5) / 64 for j in range(15)] for c in range(7)]
EXPECTED = {
    ("0005", "20:07"): ([60.0] * 15, 4, 3),
    ("0005", "20:08"): ([60.0] * 10 + [60, 60, 46.5, 60, 60], 1, 3),
    ("0005", "20:10"): ([60, 60, 46.5, 60, 60, 60, 0, 11, 60, 60, 60, 60, 60, 60, 35], 2, 1),
    ("0015", "20:10"): ([60.0] * 10 + [5, 50, 60, 60, 60], 6, 1),
}


def _ts(hms: str, shift: dt.timedelta = dt.timedelta(0)) -> dt.datetime:
    fmt = "%H:%M:%S.%f" if "." in hms else "%H:%M:%S"
    t = dt.datetime.strptime(hms, fmt)
    return DAY.replace(hour=t.hour, minute=t.minute, second=t.second, microsecond=t.microsecond) + shift


def _history(spark, shift=dt.timedelta(0)):
    rows = [(i, 0, m, s, _ts(h, shift)) for i, (m, h, s) in enumerate(READINGS)]
    readings = spark.createDataFrame(rows, "msg_offset long, msg_partition int, monitor_id string, speed int, "
                                           "ts timestamp")
    return FD.aggregate_speeds(readings)


def _links(spark, lists=LISTS):
    rows = [(t, p, n) for t, ns in lists.items() for p, n in enumerate(ns)]
    return spark.createDataFrame(rows, "target_id string, position int, neighbor_id string")


def _examples(spark, shift=dt.timedelta(0), lists=LISTS):
    ex = FT.labelled_examples(_history(spark, shift), _links(spark, lists)).collect()
    return {(r.target_id, (r.bucket_start - shift).strftime("%H:%M")): r for r in ex}


def test_buckets(spark):
    got = {(r.monitor_id, r.bucket_start.strftime("%H:%M")): (r.speed_sum, r.vehicle_count)
           for r in _history(spark).collect()}
    assert got[("0005", "20:07")] == (93, 2)
    assert got[("0005", "20:08")] == (33, 3)
    assert got[("0004", "20:08")] == (0, 1)
    assert len(got) == 8


def test_examples_and_labels(spark):
    ex = _examples(spark)
    assert set(ex) == set(EXPECTED)
    for key, (features, label, _) in EXPECTED.items():
        assert ex[key].features == [float(f) for f in features], key
        assert ex[key].label == label


def test_lags_cross_midnight(spark):
    shift = dt.timedelta(hours=3, minutes=51)  # 20:10 becomes 00:01 the next day
    ex = _examples(spark, shift)
    assert set(ex) == set(EXPECTED)
    for key, (features, label, _) in EXPECTED.items():
        assert ex[key].features == [float(f) for f in features]


def test_repeated_neighbour(spark):
    lists = dict(LISTS, **{"0015": ["0014", "0014", "0015", "0016", "0017"]})
    ex = _examples(spark, lists=lists)
    assert ex[("0015", "20:10")].features[10:] == [50.0, 50.0, 60.0, 60.0, 60.0]


def test_fixed_model_scoring(spark):
    ex = FT.labelled_examples(_history(spark), _links(spark))
    w = F.array(*[F.array(*[F.lit(v) for v in row]) for row in WEIGHTS])
    scored = MD.score(ex.withColumn("weights", w)).collect()
    for r in scored:
        key = (r.target_id, r.bucket_start.strftime("%H:%M"))
        z = np.array(WEIGHTS) @ np.array(r.features)
        assert r.predicted_class == int(np.argmax(z)) == EXPECTED[key][2]
        assert r.status == ("free_flowing" if r.predicted_class >= 3 else "congested")


def test_point_features_without_history(spark):
    points = spark.createDataFrame([(1, "0005", DAY.replace(hour=20, minute=9)),
                                    (2, "0005", DAY.replace(hour=3, minute=0))],
                                   "request_id long, target_id string, bucket_start timestamp")
    got = {r.request_id: r.features for r in
           FT.point_features(points, _links(spark), _history(spark), ["request_id"]).collect()}
    assert got[2] == [60.0] * 15
    assert got[1] == [60.0] * 5 + [60, 60, 46.5, 60, 60] + [60, 0, 11, 60, 60]


@pytest.mark.parametrize("as_of,count", [(DAY.replace(hour=20, minute=10), 4), (DAY.replace(hour=20, minute=8), 2)])
def test_lookback(spark, as_of, count):
    ex = FT.labelled_examples(_history(spark), _links(spark))
    assert FT.lookback(ex, as_of).count() == count


def test_lagged_speeds_law(spark):
    ex = FT.labelled_examples(_history(spark), _links(spark))
    lagged = FT.lagged_speeds(ex, _links(spark)).collect()
    by_ex = {}
    for r in lagged:
        by_ex.setdefault((r.target_id, r.bucket_start), {})[(r.lag, r.position)] = r.mean_speed
    for r in ex.collect():
        slots = by_ex[(r.target_id, r.bucket_start)]
        rebuilt = [60.0 if slots[(lag, p)] is None else slots[(lag, p)] for lag in (3, 2, 1) for p in range(5)]
        assert rebuilt == r.features
