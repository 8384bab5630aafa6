"""The model that was current at a requested minute."""

from __future__ import annotations

import datetime as dt

from roadflow.operators.models import models_as_of
from roadflow.sources.tables import MODEL_VERSIONS_SCHEMA


def test_newest_version_at_or_before_the_minute(spark):
    at = lambda hour: dt.datetime(2026, 3, 4, hour, tzinfo=dt.timezone.utc)
    models = spark.createDataFrame([("0001", at(h), f"m{h}", 0.5, ["0001"] * 5, 3, 60, [[0.0] * 15] * 7) for h in (6, 9)],
                                   MODEL_VERSIONS_SCHEMA)
    points = [(1, "0001", at(5)), (2, "0001", at(6)), (3, "0001", at(8)), (4, "0001", at(9)), (5, "0002", at(9)),
              (6, "0001", dt.datetime(9999, 12, 30, 23, 59, tzinfo=dt.timezone.utc)), (7, "0001", None)]
    got = models_as_of(spark.createDataFrame(points, "request_id long, target_id string, bucket_start timestamp"), models)
    assert {r["request_id"]: r["path"] for r in got.collect()} == {2: "m6", 3: "m6", 4: "m9", 6: "m9"}
