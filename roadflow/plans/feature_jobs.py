"""Feature and example jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import split as SP
from roadflow.functions import text as TX
from roadflow.operators import features as FT
from roadflow.operators import models as MD
from roadflow.plans.common import history, merged_history, prepare
from roadflow.session import run_folder
from roadflow.sources import sinks
from roadflow.sources import tables as TB

UTC = dt.timezone.utc
# Time of the training job's lookback in the recorded data.
TRAIN_AS_OF = dt.datetime(2026, 3, 5, 18, 0, tzinfo=UTC)


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return TB.monitor_links(spark, data_dir)


def example_history(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                    end: dt.datetime | None = None) -> DataFrame:
    """The history that the examples of the minutes from ``start`` to ``end`` look at."""
    return history(spark, data_dir, start and start - dt.timedelta(minutes=FT.LAGS), end and end + dt.timedelta(minutes=1))


def request_span(requests: DataFrame) -> tuple[Column, Column]:
    """From the first minute that requests look back on to the last requested one."""
    second = F.unix_seconds("bucket_start")
    first, last = requests.agg(F.min(second), F.max(second)).first()
    return F.timestamp_seconds(F.lit((first or 0) - 60 * FT.LAGS)), F.timestamp_seconds(F.lit(last or 0))


def examples(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Labelled examples of every target from the merged history."""
    return FT.labelled_examples(example_history(spark, data_dir, start, end), links(spark, data_dir), start=start, end=end)


def neighbor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.neighbor_history(history(spark, data_dir), links(spark, data_dir))


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(spark, data_dir).select("target_id", "bucket_start", "features", "label")


def lagged_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.lagged_speeds(examples(spark, data_dir), links(spark, data_dir))


def training_lookback(spark: SparkSession, data_dir: str, as_of: dt.datetime = TRAIN_AS_OF,
                      hours: int = 1) -> DataFrame:
    """Examples of the last ``hours`` before ``as_of``; the history read is pruned to that span."""
    start, end = FT.lookback_bounds(as_of, hours)
    return examples(spark, data_dir, start=start, end=end).select(
        "target_id", "bucket_start", "features", "label")


def features_at_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time feature vectors for valid requests of targets that have a list."""
    prepare(spark)
    reqs = MD.valid_requests(TB.forecast_requests(spark, data_dir)).where(F.col("bucket_start").isNotNull())
    lk = links(spark, data_dir)
    known = reqs.join(lk.select("target_id").distinct(), "target_id", "left_semi")
    feats = FT.point_features(known, lk, merged_history(spark, data_dir, *request_span(reqs)), ["request_id"])
    return feats.select("request_id", "target_id", "bucket_start", "features")


def example_lines(ex: DataFrame) -> DataFrame:
    return ex.select("target_id", "bucket_start", TX.example_line("label", "features").alias("line"))


def examples_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples as ``(label,[f1,...])`` text lines, written under one folder per target."""
    lines = example_lines(examples(spark, data_dir))
    out = os.path.join(run_folder(spark, "examples_export"), "lines")
    staged = out + "_rows"
    lines.write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    sinks.export_examples(written, out)
    return written


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(spark, data_dir).select("target_id", "bucket_start", SP.is_train().alias("is_train"))


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    n = FT.slot_count()
    return (examples(spark, data_dir).groupBy("target_id")
            .agg(F.count(F.lit(1)).alias("examples"), F.sum("observed").cast("long").alias("observed"))
            .withColumn("observed_share", F.col("observed") / (F.col("examples") * n)))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = examples(spark, data_dir).withColumn("is_train", SP.is_train())
    return (flagged.groupBy("target_id", "label")
            .agg(F.count(F.lit(1)).alias("examples"),
                 F.count(F.when(F.col("is_train"), True)).alias("train"),
                 F.count(F.when(~F.col("is_train"), True)).alias("test")))
