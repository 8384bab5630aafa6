"""Column functions: speed classes, key-value layout, requested minutes, split, scoring, text."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadflow.functions import kv as KV
from roadflow.functions import requests as Q
from roadflow.functions import scoring as SC
from roadflow.functions import speed as S
from roadflow.functions import split as SP
from roadflow.functions.text import shortest_text

UTC = dt.timezone.utc


def test_class_edges(spark):
    means = [0.0, 9.99, 10.0, 29.99, 30.0, 59.99, 60.0, 120.0, None]
    classes = [0, 0, 1, 2, 3, 5, 6, 6, None]
    status = ["congested"] * 4 + ["free_flowing"] * 4 + [None]
    df = spark.createDataFrame([(m,) for m in means], "mean double")
    out = df.select(S.speed_class("mean").alias("c")).select("c", S.status("c").alias("s")).collect()
    assert [r.c for r in out] == classes
    assert [r.s for r in out] == status


# made-up writes of the older store, including deliberately broken ones
@pytest.mark.parametrize("key,field,value,reason", [
    ("20260302_0001", "0254", "309_6", None),
    ("20260302_0001", "2359", "0_1", None),
    ("20260302_0001", "0254", "0_0", "empty_bucket"),
    ("20260302_0001", "0254", "271-6", "bad_value"),
    ("20260302_0001", "0254", "_6", "bad_value"),
    ("20260302_0001", "0254", "271.0_6", "bad_value"),
    ("20260302_0001", "0254", "271_6_1", "bad_value"),
    ("20260302_0001", "0254", "", "bad_value"),
    ("20260302_0001", "0254", "99999999999999999999_1", "bad_value"),
    ("20260302_0001", "2417", "1_1", "bad_field"),
    ("20260302_0001", "1260", "1_1", "bad_field"),
    ("20260302_0001", "254", "1_1", "bad_field"),
    ("20260230_0001", "0100", "1_1", "bad_key"),
    ("20260302_", "0100", "1_1", "bad_key"),
    ("2026030_0001", "0100", "1_1", "bad_key"),
    ("20260302_0001", "0254", "309_6 ", "bad_value"),
])
def test_kv_unpack(spark, key, field, value, reason):
    df = spark.createDataFrame([(key, field, value)], "key string, field string, value string")
    fields = KV.unpack()
    row = df.select(*[c.alias(n) for n, c in fields.items()]).collect()[0]
    assert row["reason"] == reason
    if reason is None:
        assert row["monitor_id"] == key[9:]
        day = dt.datetime.strptime(key[:8] + field, "%Y%m%d%H%M")
        assert row["bucket_start"] == day


def test_kv_round_trip(spark):
    rows = [("0005", dt.datetime(2020, 5, 12, 20, 7), 93, 2), ("10042", dt.datetime(2020, 5, 13, 0, 1), 5, 1)]
    df = spark.createDataFrame(rows, "monitor_id string, bucket_start timestamp, speed_sum long, vehicle_count long")
    packed = df.select(KV.storage_key("monitor_id", "bucket_start").alias("key"),
                       KV.minute_field("bucket_start").alias("field"), KV.pack_value().alias("value"))
    assert sorted(tuple(r) for r in packed.collect()) == [("20200512_0005", "2007", "93_2"),
                                                         ("20200513_10042", "0001", "5_1")]
    fields = KV.unpack()
    back = packed.select(*[c.alias(n) for n, c in fields.items()]).collect()
    assert sorted((r.monitor_id, r.bucket_start, r.speed_sum, r.vehicle_count) for r in back) == sorted(rows)


@pytest.mark.parametrize("text,expected", [
    ("2026-03-05 06:00", dt.datetime(2026, 3, 5, 6, 0)),
    ("  2026-03-05 06:00 ", dt.datetime(2026, 3, 5, 6, 0)),
    ("2026-03-05T06:00", None),
    ("2026/03/05 06:00", None),
    ("2026-03-05 06:00:00", None),
    ("2026-03-05 6:00", None),
    ("2026-03-05 24:00", None),
    ("2026-02-30 06:00", None),
    ("2026-03-05 06:60", None),
    ("", None),
    (None, None),
])
def test_parse_minute(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(Q.parse_minute("t").alias("m")).collect()[0].m == expected


def test_split_matches_md5(spark):
    rows = [("0005", dt.datetime(2026, 3, 5, 17, m, tzinfo=UTC)) for m in range(60)]
    df = spark.createDataFrame(rows, "target_id string, bucket_start timestamp")
    got = {(r.target_id, r.bucket_start.minute): r.f for r in
           df.select("target_id", "bucket_start", SP.is_train().alias("f")).collect()}
    for t, b in rows:
        digest = hashlib.md5(f"11|{t}|{int(b.timestamp())}".encode()).hexdigest()
        assert got[(t, b.minute)] == (int(digest[:8], 16) % 100 < 60)


def test_scores_and_ties(spark):
    weights = [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]]
    rows = [([2.0, 1.0],), ([1.0, 3.0],), ([0.0, 0.0],)]
    df = spark.createDataFrame(rows, "features array<double>").withColumn(
        "weights", F.array(*[F.array(*[F.lit(v) for v in r]) for r in weights]))
    out = df.select(SC.predicted_class(SC.class_scores("weights", "features")).alias("p"),
                    SC.class_probabilities(SC.class_scores("weights", "features")).alias("q")).collect()
    assert [r.p for r in out] == [0, 1, 0]
    for r in out:
        assert abs(sum(r.q) - 1.0) < 1e-12
        assert int(np.argmax(r.q)) == r.p


@pytest.mark.parametrize("x,text", [
    (60.0, "60.0"), (52.25, "52.25"), (0.0, "0.0"), (100 / 3, "33.333333333333336"),
    (2147483647.0, "2147483647.0"), (1e-05, "0.00001"), (0.1 + 0.2, "0.30000000000000004"),
    (12345678.5, "12345678.5"),
])
def test_shortest_text(x, text):
    assert shortest_text(x) == text
    assert float(shortest_text(x)) == x


def test_writes_that_almost_fit_the_older_layout(spark):
    """Made-up writes; none may be accepted or stop the job."""
    from roadflow.functions import kv
    rows = [("20260302_0003", "12:3", "10_1"), ("20260302_0003", "0254\n", "10_1"), ("20260302_0003", "0254", "309_6\n"),
            ("20260302_0003", "0254", "309_6")]
    df = spark.createDataFrame(rows, "key string, field string, value string").select(*[c.alias(n) for n, c in kv.unpack().items()])
    assert [r["reason"] for r in df.collect()] == ["bad_field", "bad_field", "bad_value", None]
