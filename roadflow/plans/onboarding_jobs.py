"""Jobs that make new monitors forecastable. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import features as FT
from roadflow.operators import history as H
from roadflow.operators import models as MD
from roadflow.operators import training as TR
from roadflow.operators.related import related_monitors
from roadflow.plans.common import history, materialize
from roadflow.plans.training_jobs import FULL_HISTORY_VERSION, RESULT_COLS, train_models
from roadflow.session import path_exists, run_folder
from roadflow.sources import tables as TB

LINKS_SCHEMA = "target_id string, position int, neighbor_id string"
PLAIN_ID = r"^[0-9]{4,}\z"


def propose_monitor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """A neighbour list for every monitor with a plain numeric id, found in the history."""
    return related_monitors(history(spark, data_dir).where(F.col("monitor_id").rlike(PLAIN_ID)))


def onboarded_links(spark: SparkSession, links: DataFrame, root: str) -> DataFrame:
    """``links`` and the lists of the targets that :func:`onboard_monitors` has added under ``root``."""
    path = os.path.join(root, "links")
    if not path_exists(spark, path):
        return links
    added = spark.read.schema(LINKS_SCHEMA).parquet(path).distinct()
    return links.select("target_id", "position", "neighbor_id").unionByName(added)


def onboarded_registry(spark: SparkSession, registry: DataFrame, root: str) -> DataFrame:
    """``registry`` and the models that :func:`onboard_monitors` has published under ``root``."""
    path = os.path.join(root, "registry")
    return MD.register(registry, spark.read.schema(TR.REGISTRY_SCHEMA).parquet(path)) if path_exists(spark, path) else registry


def onboard_monitors(spark: SparkSession, data_dir: str, root: str | None = None,
                     now: dt.datetime = FULL_HISTORY_VERSION) -> DataFrame:
    """Take every monitor that is not a forecast target yet, and propose, train, publish and forecast it.

    Models are trained on the whole history with the proposed neighbour lists. What passes the gate
    is saved and registered under ``root`` and its list joins the links there, so that a later run with
    the same ``root`` tries only the monitors that were not published. Models and lists of
    other targets stay as they are.

    One row per monitor tried: its list, the training result and, if published, the speed class
    forecast for the minute ``now``.
    """
    root = root or run_folder(spark, "onboarding")
    past = history(spark, data_dir)
    known = onboarded_links(spark, TB.monitor_links(spark, data_dir), root).select("target_id").distinct()
    proposed = related_monitors(past.where(F.col("monitor_id").rlike(PLAIN_ID))).select("target_id", "position", "neighbor_id")
    proposed = materialize(spark, proposed.join(known, "target_id", "left_anti"))
    lists = FT.ordered_lists(proposed)
    trained = train_models(spark, past, proposed, root, now, export=False).join(lists, "target_id")

    published = trained.where("published").select("target_id")
    models = onboarded_registry(spark, TB.model_versions(spark, data_dir), root).join(published, "target_id", "left_semi")
    requests = published.select(F.col("target_id").alias("request_id"), "target_id", F.lit(now).alias("bucket_start"))
    recent = H.scan(past, now - dt.timedelta(minutes=FT.LAGS), now)
    answers = MD.forecasts(requests, MD.latest_models(models), recent).select("target_id", "predicted_class")
    result = materialize(spark, trained.join(answers, "target_id", "left")
                         .select("target_id", "neighbors", *RESULT_COLS[1:], "predicted_class"))
    # last, so that a run that was stopped is done again
    (proposed.join(result.where("published"), "target_id", "left_semi")
     .write.mode("append").parquet(os.path.join(root, "links")))
    return result
