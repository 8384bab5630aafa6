"""Registry, scoring and forecast jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import split as SP
from roadflow.functions.scoring import class_probabilities
from roadflow.functions.speed import FILL_SPEED
from roadflow.operators import features as FT
from roadflow.operators import history as H
from roadflow.operators import models as MD
from roadflow.plans.common import history, merged_history, prepare
from roadflow.plans.feature_jobs import request_span
from roadflow.session import run_folder
from roadflow.sources import tables as TB

UTC = dt.timezone.utc
# The moment the registry is judged at: the end of the recorded data.
REGISTRY_NOW = dt.datetime(2026, 3, 6, 0, 0, tzinfo=UTC)

FORECAST_COLS = ["request_id", "target_id", "bucket_start", "model_path", "predicted_class", "status", "note"]


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return TB.model_versions(spark, data_dir)


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.latest_models(registry(spark, data_dir)).select(
        "target_id", "version", "path", "accuracy", "neighbors")


def model_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.version_history(registry(spark, data_dir))


def model_staleness(spark: SparkSession, data_dir: str, now: dt.datetime = REGISTRY_NOW) -> DataFrame:
    return MD.staleness(TB.monitor_links(spark, data_dir), registry(spark, data_dir), now)


def _forecasts(spark: SparkSession, data_dir: str, hist: DataFrame | None = None, targets: list[str] | None = None) -> DataFrame:
    reqs = FT.select_targets(MD.valid_requests(TB.forecast_requests(spark, data_dir)), targets)
    models = MD.latest_models(registry(spark, data_dir))
    if hist is None:
        hist = merged_history(spark, data_dir, *request_span(reqs))
    return MD.forecasts(reqs.select("request_id", "target_id", "bucket_start"), models, hist)


def forecast_congestion(spark: SparkSession, data_dir: str, targets: list[str] | None = None) -> DataFrame:
    """Answer every request, or those for the named targets, with the current model; write answers and rejects.

    Answered requests go to ``outcome=predictions`` and unanswerable ones (with their note) to
    ``outcome=rejected_requests`` under a run folder; the returned frame is read back from them.
    """
    out = run_folder(spark, "forecast")
    fc = _forecasts(spark, data_dir, targets=targets).select(*FORECAST_COLS)
    answered = F.when(F.col("note") == MD.OK, F.lit("predictions")).otherwise(F.lit("rejected_requests"))
    fc.withColumn("outcome", answered).write.partitionBy("outcome").parquet(out)
    return spark.read.schema(fc.schema).parquet(out).select(*FORECAST_COLS)


def forecast_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request with the model version current at the requested minute."""
    reqs = MD.valid_requests(TB.forecast_requests(spark, data_dir)).select(
        "request_id", "target_id", "bucket_start")
    as_of = MD.models_as_of(reqs, registry(spark, data_dir))
    hist = merged_history(spark, data_dir, *request_span(reqs))
    return MD.forecasts(reqs, as_of, hist, model_key=["request_id"]).select(*FORECAST_COLS)


def forecast_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax class probabilities behind each answered forecast, one row per class."""
    fc = _forecasts(spark, data_dir).where(F.col("note") == MD.OK)
    return fc.select("request_id", F.posexplode(class_probabilities("scores")).alias("speed_class", "probability")) \
        .select("request_id", F.col("speed_class").cast("int"), "probability")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be answered: an invalid minute, or a target without a model."""
    prepare(spark)
    reqs = MD.valid_requests(TB.forecast_requests(spark, data_dir))
    modelled = registry(spark, data_dir).select("target_id").distinct().withColumn("_has_model", F.lit(True))
    reason = (F.when(F.col("bucket_start").isNull(), F.lit(MD.BAD_MINUTE))
              .when(F.col("_has_model").isNull(), F.lit(MD.NO_MODEL)))
    return (reqs.join(modelled, "target_id", "left")
            .select("request_id", "target_id", "requested_minute", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests asking for the same target and minute, with the earliest submitter."""
    prepare(spark)
    reqs = MD.valid_requests(TB.forecast_requests(spark, data_dir)).where(F.col("bucket_start").isNotNull())
    return (reqs.groupBy("target_id", "bucket_start")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min(F.struct("submitted_at", "request_id")).alias("_first"))
            .where(F.col("requests") >= 2)
            .select("target_id", "bucket_start", "requests", F.col("_first.request_id").alias("first_request_id")))


def scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every example minute of modelled targets, built from the model's own list and scored."""
    models = MD.latest_models(registry(spark, data_dir))
    lists = FT.lists_from_models(models)
    ex = FT.labelled_examples(history(spark, data_dir), lists)
    return (MD.score(ex.join(models.select("target_id", "weights"), "target_id"))
            .select("target_id", "bucket_start", "label", "predicted_class",
                    (F.col("predicted_class") == F.col("label")).alias("correct")))


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_examples(spark, data_dir)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_examples(spark, data_dir).where(~SP.is_train())
    return (scored.groupBy("target_id")
            .agg(F.count(F.lit(1)).alias("n_test"), F.count(F.when(F.col("correct"), True)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n_test"))
            .withColumn("passes_gate", F.col("accuracy") > 0.0))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return (scored_examples(spark, data_dir).groupBy("target_id", "label", "predicted_class")
            .agg(F.count(F.lit(1)).alias("examples")))


def prediction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered forecasts compared with the class later observed at the forecast minute."""
    hist = history(spark, data_dir)
    fc = (_forecasts(spark, data_dir, hist).where(F.col("note") == MD.OK)
          .select("target_id", "bucket_start", "predicted_class", "status")
          .dropDuplicates(["target_id", "bucket_start"]))
    observed = H.with_classes(hist).select(F.col("monitor_id").alias("target_id"), "bucket_start",
                                           F.col("speed_class").alias("_obs_class"),
                                           F.col("status").alias("_obs_status"))
    return (fc.join(observed, ["target_id", "bucket_start"])
            .groupBy("target_id")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.count(F.when(F.col("predicted_class") == F.col("_obs_class"), True)).alias("correct"),
                 F.count(F.when(F.col("status") == F.col("_obs_status"), True)).alias("status_correct"))
            .select("target_id", "forecasts", "correct", (F.col("correct") / F.col("forecasts")).alias("accuracy"),
                    "status_correct"))



def forecast_horizon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of answered requests by the whole minutes from the forecast minute to their submission."""
    hist = history(spark, data_dir)
    submitted = TB.forecast_requests(spark, data_dir).select("request_id", "submitted_at")
    observed = H.with_classes(hist).select(F.col("monitor_id").alias("target_id"), "bucket_start", "speed_class",
                                           F.col("status").alias("_status"))
    after = F.floor((F.unix_micros("submitted_at") - F.unix_micros("bucket_start")) / F.lit(60_000_000))
    return (_forecasts(spark, data_dir, hist).where(F.col("note") == MD.OK)
            .join(submitted, "request_id").join(observed, ["target_id", "bucket_start"])
            .groupBy(after.cast("long").alias("minutes_after"))
            .agg(F.count("*").alias("forecasts"), F.count(F.when(F.col("predicted_class") == F.col("speed_class"), True)).alias("correct"),
                 F.count(F.when(F.col("status") == F.col("_status"), True)).alias("status_correct"))
            .select("minutes_after", "forecasts", "correct", (F.col("correct") / F.col("forecasts")).alias("accuracy"), "status_correct"))


def model_drift(spark: SparkSession, data_dir: str, hour_start: dt.datetime = REGISTRY_NOW - dt.timedelta(minutes=57),
                hour_end: dt.datetime = REGISTRY_NOW) -> DataFrame:
    """Accuracy of every registered version on its target's holdout, overall and in the latest hour.

    All versions of a target are scored on the same minutes, each with its own neighbour list.
    """
    hist = history(spark, data_dir)
    models = (registry(spark, data_dir).select("target_id", "version", "neighbors", "weights").dropDuplicates(["target_id", "version"])
              .withColumn("_model", F.concat_ws("@", "target_id", F.unix_micros("version"))))
    lists = models.select(F.col("_model").alias("target_id"), F.posexplode("neighbors").alias("position", "neighbor_id"))
    features = FT.unlabelled_features(hist, lists).select(F.col("target_id").alias("_model"), "bucket_start", "features")
    minutes = (H.with_classes(hist).select(F.col("monitor_id").alias("target_id"), "bucket_start", F.col("speed_class").alias("label"))
               .where(~SP.is_train()))
    fill = F.array_repeat(F.lit(FILL_SPEED), FT.slot_count())
    # weights are many times the size of a minute, so they join last and are not shuffled with each one
    rows = (models.select("target_id", "version", "_model").join(minutes, "target_id").join(features, ["_model", "bucket_start"], "left")
            .join(models.select("_model", "weights"), "_model").withColumn("features", F.coalesce("features", fill)))
    scored = MD.score(rows).withColumn("correct", F.col("predicted_class") == F.col("label"))
    in_hour = F.col("bucket_start").between(F.lit(hour_start), F.lit(hour_end))
    counts = scored.groupBy("target_id", "version").agg(
        F.count("*").alias("n_test"), F.avg(F.col("correct").cast("int")).alias("accuracy"),
        F.count(F.when(in_hour, True)).alias("hour_n_test"), F.avg(F.when(in_hour, F.col("correct").cast("int"))).alias("hour_accuracy"))
    return (models.select("target_id", "version").join(counts, ["target_id", "version"], "left")
            .select("target_id", "version", F.coalesce("n_test", F.lit(0)).alias("n_test"), "accuracy",
                    F.coalesce("hour_n_test", F.lit(0)).alias("hour_n_test"), "hour_accuracy"))
