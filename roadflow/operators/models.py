"""Model registry operators and scoring with registered weights.

The registry holds one row per saved model version: target, version time, storage path,
holdout accuracy, the neighbour list it was trained on, lags, bucket width and the
class-by-feature weight matrix (no intercept). The newest version is current.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import requests as Q
from roadflow.functions import scoring as SC
from roadflow.functions import speed as S
from roadflow.functions import time as T
from roadflow.operators import features as FT
from roadflow.operators.common import carry_forward

MODEL_COLS = ["target_id", "version", "path", "accuracy", "neighbors", "lags", "width_seconds", "weights"]
OK, BAD_MINUTE, NO_MODEL = "ok", "bad_minute", "no_model"


def latest_models(registry: DataFrame) -> DataFrame:
    """The newest version of every target, via a map-side-combined ``max_by`` aggregate."""
    others = [c for c in MODEL_COLS if c not in ("target_id", "version")]
    latest = F.max_by(F.struct(*others), F.col("version")).alias("_m")
    return (registry.groupBy("target_id").agg(F.max("version").alias("version"), latest)
            .select("target_id", "version", *[F.col(f"_m.{c}").alias(c) for c in others]))


def with_saved_weights(registry: DataFrame, root: str = "") -> DataFrame:
    """Registry rows with the weights of the models saved at their paths, relative ones under ``root``.

    Tasks read the models; the driver only names their folders, so pass only the versions that are needed.
    """
    spark = registry.sparkSession
    folders = [os.path.join(root, r["path"], "data") for r in registry.select("path").distinct().collect()]
    if not folders:
        return registry.select(*MODEL_COLS)
    rows = F.udf(lambda matrix: matrix.toArray().tolist(), "array<array<double>>")
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/data/[^/]*$", 1)
    saved = spark.read.parquet(*folders).select(F.url_decode(name).alias("_name"), rows("coefficientMatrix").alias("weights"))
    return (registry.drop("weights").withColumn("_name", F.substring_index("path", "/", -1))
            .join(saved, "_name").select(*MODEL_COLS))


def register(registry: DataFrame, published: DataFrame) -> DataFrame:
    """The registry with ``published`` rows, which replace those of the same target and version."""
    kept = registry.join(published.select("target_id", "version"), ["target_id", "version"], "left_anti")
    return kept.select(*MODEL_COLS).unionByName(published.select(*MODEL_COLS))


def version_history(registry: DataFrame) -> DataFrame:
    """Rank each target's versions (1 = newest) with the change from the next older one.

    The window is per target over its versions, which number one per training run.
    """
    versions = registry.select("target_id", "version", "accuracy", "neighbors").dropDuplicates(
        ["target_id", "version"])
    w = Window.partitionBy("target_id").orderBy(F.col("version").desc())
    prev_version = F.lead("version").over(w)
    prev_acc = F.lead("accuracy").over(w)
    prev_neighbors = F.lead("neighbors").over(w)
    return versions.select(
        "target_id", "version", F.row_number().over(w).alias("version_rank"),
        prev_version.alias("previous_version"), (F.col("accuracy") - prev_acc).alias("accuracy_change"),
        F.when(prev_version.isNull(), F.lit(False))
        .otherwise(~F.coalesce(F.col("neighbors") == prev_neighbors, F.lit(False))).alias("neighbors_changed"))


def staleness(links: DataFrame, registry: DataFrame, now, max_age_hours: float = 24.0) -> DataFrame:
    """Targets whose model is missing, older than ``max_age_hours`` or built on another list."""
    lists = FT.ordered_lists(links)
    latest = latest_models(registry).select("target_id", "version", F.col("neighbors").alias("_model_list"))
    age = T.seconds_between(F.lit(now).cast("timestamp"), F.col("version")) / 3600.0
    matches = F.coalesce(F.col("_model_list") == F.col("neighbors"), F.lit(False))
    return (lists.join(latest, "target_id", "left")
            .select("target_id", "version", age.alias("age_hours"), matches.alias("list_matches"))
            .withColumn("retrain_due", F.col("version").isNull() | (F.col("age_hours") > max_age_hours)
                        | ~F.col("list_matches")))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with their parsed minute (null when the text is not a valid minute)."""
    return requests.withColumn("bucket_start", Q.parse_minute("requested_minute"))


def score(df: DataFrame, weights: str = "weights", features: str = "features") -> DataFrame:
    """Add ``scores``, ``predicted_class`` and ``status`` from a weight matrix and features."""
    return (df.withColumn("scores", SC.class_scores(weights, features))
            .withColumn("predicted_class", SC.predicted_class("scores"))
            .withColumn("status", S.status("predicted_class")))


def forecasts(requests: DataFrame, models: DataFrame, history: DataFrame,
              model_key: list[str] | None = None) -> DataFrame:
    """Score requests with per-request models.

    ``requests`` has request_id, target_id, bucket_start (null = bad minute); ``models``
    has the model for each request keyed by ``model_key`` (default: target_id) with
    path, neighbors, lags and weights. Features come from the model's own neighbour list and lags.
    Columns: request_id, target_id, bucket_start, model_path, predicted_class, status,
    note, scores.
    """
    key = model_key or ["target_id"]
    m = models.select(*key, F.col("path").alias("model_path"), "neighbors", "lags", "weights")
    joined = requests.join(m, key, "left")
    note = (F.when(F.col("bucket_start").isNull(), F.lit(BAD_MINUTE))
            .when(F.col("model_path").isNull(), F.lit(NO_MODEL)).otherwise(F.lit(OK)))
    joined = joined.withColumn("note", note)
    ok = joined.where(F.col("note") == OK)
    slots = models.select(F.max(F.col("lags") * F.size("neighbors"))).first()[0] or 1  # without any model, nothing is looked up
    feats = _request_features(ok.select(F.col("request_id").alias("_rid"), "bucket_start", "neighbors", "lags"), history, slots)
    scored = score(ok.join(feats.select("_rid", "features"), ok["request_id"] == feats["_rid"], "left")
                   .drop("_rid"))
    answered = scored.select("request_id", "target_id", "bucket_start", "model_path", "predicted_class",
                             "status", "note", "scores")
    rejected = joined.where(F.col("note") != OK).select(
        "request_id", "target_id", "bucket_start", F.lit(None).cast("string").alias("model_path"),
        F.lit(None).cast("int").alias("predicted_class"), F.lit(None).cast("string").alias("status"),
        "note", F.lit(None).cast("array<double>").alias("scores"))
    return answered.unionByName(rejected)


def _request_features(points: DataFrame, history: DataFrame, slots: int) -> DataFrame:
    """Feature vectors of requests, each with its own model's ``neighbors`` and ``lags``; none needs more than ``slots``."""
    width = F.size("neighbors")
    lookups = (points.select("*", F.posexplode("neighbors").alias("_position", "neighbor_id"))
               .select("*", F.explode(F.sequence(F.lit(1), F.col("lags"))).alias("_k"))
               .select("_rid", "neighbor_id", ((F.col("lags") - F.col("_k")) * width + F.col("_position")).alias("_slot"),
                       T.shift_minutes("bucket_start", -F.col("_k")).alias("_at")))
    hist = history.select(F.col("monitor_id").alias("neighbor_id"), F.col("bucket_start").alias("_at"),
                          S.mean_speed().alias("mean_speed"))
    grouped = (lookups.join(hist, ["neighbor_id", "_at"], "left")
               .groupBy("_rid").agg(*FT.slot_aggregates(1, slots)))
    full = points.select("_rid", (F.col("lags") * width).alias("_n")).join(grouped, "_rid", "left")
    return FT.assemble_features(full, 1, slots, S.FILL_SPEED).withColumn("features", F.slice("features", 1, F.col("_n")))


def models_as_of(points: DataFrame, registry: DataFrame, time_col: str = "bucket_start") -> DataFrame:
    """For each point (request_id, target_id, time), the target's newest version at or before the time.

    Versions and points are put in order of time, and each point takes the version carried forward
    to it, so it never meets another one. Points without a time or version are left out.
    """
    versions = registry.select(*MODEL_COLS).dropDuplicates(["target_id", "version"])
    none = F.lit(None)
    events = (versions.select("target_id", F.col("version").alias("_at"), F.lit(0).alias("_kind"), none.cast("long").alias("request_id"),
                              F.col("version").alias("_own"))
              .unionByName(points.select("target_id", F.col(time_col).alias("_at"), F.lit(1).alias("_kind"), "request_id",
                                         none.cast("timestamp").alias("_own")).where(F.col("_at").isNotNull())))
    chosen = (carry_forward(events, ["target_id"], ["_at", "_kind", "request_id"], "_own", "version")
              .where((F.col("_kind") == 1) & F.col("version").isNotNull()).select("request_id", "target_id", "version"))
    return (chosen.join(versions, ["target_id", "version"])
            .select("request_id", *[c for c in MODEL_COLS if c != "target_id"]))
