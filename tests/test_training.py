"""Per-target training on a learnable pattern; the registry's weights reproduce its accuracy."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadflow.operators import features as FT
from roadflow.operators import models as MD
from roadflow.operators import training as TR
from roadflow.functions import split as SP
from roadflow.plans import forecast_jobs, training_jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2020, 5, 12, 0, 0, tzinfo=UTC)


def _pattern(spark):
    """Made-up history: a jam that moves one monitor per minute, so neighbours predict the target."""
    rows = []
    for t in range(120):
        for m in range(3, 8):
            jam = (t + m) % 10 >= 5
            rows.append((f"{m:04d}", T0 + dt.timedelta(minutes=t), 210 if jam else 1365, 30))
    return spark.createDataFrame(rows, "monitor_id string, bucket_start timestamp, speed_sum long, "
                                       "vehicle_count long")


def _links(spark):
    return spark.createDataFrame([("0005", p, f"{p + 3:04d}") for p in range(5)],
                                 "target_id string, position int, neighbor_id string")


def test_learns_pattern_and_registers(spark, scratch_dir):
    history, links = _pattern(spark), _links(spark)
    ex = FT.labelled_examples(history, links).select("target_id", "bucket_start", "features", "label")
    assert ex.count() == 120  # every minute the target reports, the first three with fill values
    assert {r.label for r in ex.select("label").distinct().collect()} == {0, 4}
    cut = T0 + dt.timedelta(minutes=73)
    ex = ex.withColumn("is_train", F.col("bucket_start") < F.lit(cut))
    version = dt.datetime(2020, 5, 12, 2, 0, tzinfo=UTC)
    metrics = TR.train_targets(spark, ex, FT.ordered_lists(links), scratch_dir, version, 3, 60).collect()
    assert len(metrics) == 1
    m = metrics[0]
    assert (m.n_train, m.n_test) == (73, 47)
    assert m.accuracy >= 0.95 and m.published and m.note == "ok"

    registry = spark.read.parquet(os.path.join(scratch_dir, "registry"))
    reg = registry.collect()[0]
    assert reg.path.endswith("models/0005_20200512020000")
    assert reg.neighbors == ["0003", "0004", "0005", "0006", "0007"]
    assert len(reg.weights) == 7 and all(len(r) == 15 for r in reg.weights)
    # the registered weights reproduce the reported holdout accuracy
    test = ex.where(~F.col("is_train")).withColumn("target_id", F.lit("0005"))
    scored = MD.score(test.join(registry.select("target_id", "weights"), "target_id"))
    acc = scored.select(F.avg((F.col("predicted_class") == F.col("label")).cast("double"))).first()[0]
    assert abs(acc - reg.accuracy) < 1e-12
    # the saved model loads back and agrees with weight-matrix scoring
    model = LogisticRegressionModel.load(reg.path)
    assert model.numClasses == 7
    native = model.transform(test.select(array_to_vector("features").alias("features"), "bucket_start"))
    native_pred = {r.bucket_start: int(r.prediction) for r in native.collect()}
    ours = {r.bucket_start: r.predicted_class for r in scored.collect()}
    assert native_pred == ours


def test_repeated_run_adds_no_rows(spark, scratch_dir):
    links = _links(spark)
    ex = (FT.labelled_examples(_pattern(spark), links).select("target_id", "bucket_start", "features", "label")
          .withColumn("is_train", F.minute("bucket_start") % 2 == 0))
    for _ in range(2):
        TR.train_targets(spark, ex, FT.ordered_lists(links), scratch_dir, dt.datetime(2020, 5, 12, 4, 0, tzinfo=UTC), 3, 60)
    for name in ("metrics", "registry"):
        assert spark.read.parquet(os.path.join(scratch_dir, name)).count() == 1


def test_retrained_models_answer_requests(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    new = {r.request_id: r for r in training_jobs.retrain_and_forecast(spark, folder).collect()}
    old = {r.request_id: r for r in forecast_jobs.forecast_congestion(spark, folder).collect()}
    due = {r.target_id for r in forecast_jobs.model_staleness(spark, folder).where("retrain_due").collect()}
    retrained = {r.target_id for r in new.values() if (r.model_path or "").endswith("_20260306000000")}
    assert set(new) == set(old) and retrained and retrained <= due
    for request, row in new.items():
        if row.target_id not in retrained:
            assert row == old[request]
        elif row.bucket_start is not None:
            assert row.note == "ok" and row.model_path == f"models/{row.target_id}_20260306000000"


def test_skips_targets_without_holdout(spark, scratch_dir):
    history, links = _pattern(spark), _links(spark)
    ex = (FT.labelled_examples(history, links).select("target_id", "bucket_start", "features", "label")
          .withColumn("is_train", F.lit(True)))
    version = dt.datetime(2020, 5, 12, 3, 0, tzinfo=UTC)
    m = TR.train_targets(spark, ex, FT.ordered_lists(links), scratch_dir, version, 3, 60).collect()[0]
    assert m.note == "no_test" and m.accuracy is None and not m.published
    assert not os.path.exists(os.path.join(scratch_dir, "registry"))


def test_hash_split_share(spark):
    history, links = _pattern(spark), _links(spark)
    ex = FT.labelled_examples(history, links).withColumn("f", SP.is_train())
    share = ex.select(F.avg(F.col("f").cast("double"))).first()[0]
    assert 0.4 < share < 0.8
