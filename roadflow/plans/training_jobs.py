"""Training jobs: fit, evaluate, gate, save and register one model per target."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import split as SP
from roadflow.operators import features as FT
from roadflow.operators import models as MD
from roadflow.operators import training as TR
from roadflow.plans.common import history, merged_history, prepare
from roadflow.plans.feature_jobs import TRAIN_AS_OF, example_history, example_lines, request_span
from roadflow.session import path_exists, run_folder
from roadflow.sources import sinks
from roadflow.sources import tables as TB

UTC = dt.timezone.utc
# Version stamped on models retrained over the whole recorded history.
FULL_HISTORY_VERSION = dt.datetime(2026, 3, 6, 0, 0, tzinfo=UTC)
WIDTH_SECONDS = 60
RESULT_COLS = ["target_id", "n_train", "n_test", "accuracy", "published", "note"]


def train_models(spark: SparkSession, history_df: DataFrame, links: DataFrame, root: str,
                 version: dt.datetime, start: dt.datetime | None = None, end: dt.datetime | None = None,
                 export: bool = True, split: str = "hash", seed: int = SP.SEED) -> DataFrame:
    """Build examples (optionally for label minutes in [start, end]), split, export, train.

    ``split="hash"`` uses the reproducible md5 split; ``split="random"`` uses a seeded
    ``randomSplit`` 60/40, as models trained with such a split were (its assignment
    depends on how the rows are partitioned).
    """
    ex = FT.labelled_examples(history_df, links, start=start, end=end).select(
        "target_id", "bucket_start", "features", "label")
    if split == "random":
        ex = _random_split(ex, seed)
    else:
        ex = ex.withColumn("is_train", SP.is_train(seed=seed))
    if export:
        sinks.export_examples(example_lines(ex), os.path.join(root, "examples", version.strftime("%Y%m%d%H%M%S")))
    lists = FT.ordered_lists(links)
    return TR.train_targets(spark, ex, lists, root, version, FT.LAGS, WIDTH_SECONDS).select(*RESULT_COLS)


def _random_split(ex: DataFrame, seed: int) -> DataFrame:
    """Seeded 60/40 ``randomSplit`` of the examples taken in (target, minute) order."""
    train, _ = ex.orderBy("target_id", "bucket_start").randomSplit([0.6, 0.4], seed=seed)
    flags = train.select("target_id", "bucket_start", F.lit(True).alias("_tr"))
    return (ex.join(flags, ["target_id", "bucket_start"], "left")
            .withColumn("is_train", F.coalesce("_tr", F.lit(False))).drop("_tr"))


def train_speed_models(spark: SparkSession, data_dir: str, as_of: dt.datetime = TRAIN_AS_OF,
                       hours: int = 1, targets: list[str] | None = None) -> DataFrame:
    """Whole training job on the last ``hours`` before ``as_of``, of all targets or those named; version = ``as_of``."""
    prepare(spark)
    start, end = FT.lookback_bounds(as_of, hours)
    root = run_folder(spark, "train")
    return train_models(spark, example_history(spark, data_dir, start, end),
                        FT.select_targets(TB.monitor_links(spark, data_dir), targets), root, as_of, start=start, end=end)


def train_models_full_history(spark: SparkSession, data_dir: str, version: dt.datetime = FULL_HISTORY_VERSION,
                              targets: list[str] | None = None) -> DataFrame:
    """Retrain every target, or those named, on all their examples instead of the last hour."""
    prepare(spark)
    root = run_folder(spark, "train_full")
    return train_models(spark, history(spark, data_dir), FT.select_targets(TB.monitor_links(spark, data_dir), targets), root,
                        version, export=False)


def seeded_random_split_training(spark: SparkSession, data_dir: str, as_of: dt.datetime = TRAIN_AS_OF,
                                 hours: int = 1, targets: list[str] | None = None) -> DataFrame:
    """The training job with a seeded ``randomSplit`` 60/40 (seed 11) instead of the hash split,
    for reproducing models that were trained with such a split."""
    prepare(spark)
    start, end = FT.lookback_bounds(as_of, hours)
    root = run_folder(spark, "train_random_split")
    return train_models(spark, example_history(spark, data_dir, start, end),
                        FT.select_targets(TB.monitor_links(spark, data_dir), targets), root, as_of, start=start, end=end,
                        export=False, split="random")


def retrain_and_forecast(spark: SparkSession, data_dir: str, now: dt.datetime = FULL_HISTORY_VERSION) -> DataFrame:
    """The whole model cycle: retrain the targets that are due, then answer all forecast requests.

    Due are targets without a model, with one older than a day, or with a changed neighbour list.
    They train on the last hour before ``now``. What passes the gate joins the registry as
    ``models/<target>_<version>`` and answers the target's requests; other targets keep their model.
    """
    prepare(spark)
    links, registry = TB.monitor_links(spark, data_dir), TB.model_versions(spark, data_dir)
    due = FT.select_targets(links, MD.staleness(links, registry, now).where("retrain_due").select("target_id"))
    start, end = FT.lookback_bounds(now)
    root = run_folder(spark, "retrain")
    train_models(spark, example_history(spark, data_dir, start, end), due, root, now, start=start, end=end)
    if path_exists(spark, os.path.join(root, "registry")):
        published = spark.read.schema(TR.REGISTRY_SCHEMA).parquet(os.path.join(root, "registry"))
        published = published.withColumn("path", F.concat(F.lit("models/"), F.substring_index("path", "/", -1)))
        registry = MD.register(registry, MD.with_saved_weights(published, root))
    requests = MD.valid_requests(TB.forecast_requests(spark, data_dir)).select("request_id", "target_id", "bucket_start")
    past = merged_history(spark, data_dir, *request_span(requests))
    return MD.forecasts(requests, MD.latest_models(registry), past).drop("scores")
