"""Batch jobs over the raw feed. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import feed as FD
from roadflow.plans.common import prepare, readings
from roadflow.session import run_folder
from roadflow.sources import sinks
from roadflow.sources import tables as TB

# End of the recorded feed and the silence after which a monitor counts as stale.
FEED_END = dt.datetime(2026, 3, 6, 0, 0, tzinfo=dt.timezone.utc)
SILENCE_MINUTES = 30


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings: one row per distinct record whose value decodes to (monitor_id, speed)."""
    return readings(spark, data_dir)


def reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid records, once each, with the raw value and the first failing reason."""
    prepare(spark)
    return FD.rejected_messages(TB.messages(spark, data_dir))


def minute_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed sum and vehicle count per monitor and UTC clock minute of the whole feed."""
    return FD.aggregate_speeds(readings(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return FD.redelivery_report(TB.messages(spark, data_dir))


def late_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return FD.late_records_report(TB.messages(spark, data_dir))


def encode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings re-encoded as canonical keyless feed messages, also written as text."""
    encoded = FD.encode_readings(readings(spark, data_dir))
    out = run_folder(spark, "encoded_readings")
    sinks.publish_messages(encoded, os.path.join(out, "messages"))
    return spark.read.schema(sinks.PUBLISHED_SCHEMA).parquet(os.path.join(out, "messages"))


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return FD.retry_candidates(TB.messages(spark, data_dir))


def ingest_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return FD.ingest_quality_daily(TB.messages(spark, data_dir))


def irregular_monitor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.irregular_monitor_ids(readings(spark, data_dir))


def monitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.monitor_activity(readings(spark, data_dir)).select(
        "monitor_id", "first_ts", "last_ts", "readings", "active_minutes", "share")


def busiest_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.busiest_monitors(FD.monitor_activity(readings(spark, data_dir)))


def speed_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.speed_band_histogram(readings(spark, data_dir))


def exact_speed_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.exact_speed_percentiles_daily(readings(spark, data_dir)).select(
        "monitor_id", "day", "readings", F.col("p50_speed").cast("int"), F.col("p85_speed").cast("int"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.approx_speed_quantiles(readings(spark, data_dir))


def approx_distinct_monitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.approx_distinct_monitors_hourly(readings(spark, data_dir))


def approx_heavy_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.heavy_monitors(readings(spark, data_dir))


def stale_monitors(spark: SparkSession, data_dir: str, end: dt.datetime = FEED_END,
                   silence_minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Monitors some target depends on (targets and neighbours) that went silent before
    ``end - silence`` or never reported."""
    prepare(spark)
    links = TB.monitor_links(spark, data_dir)
    monitors = (links.select(F.col("target_id").alias("monitor_id"), F.lit(True).alias("_t"))
                .unionByName(links.select(F.col("neighbor_id").alias("monitor_id"), F.lit(False).alias("_t")))
                .groupBy("monitor_id").agg(F.max("_t").alias("is_target")))
    last = FD.last_reading(readings(spark, data_dir))
    cutoff = F.lit(end - dt.timedelta(minutes=silence_minutes)).cast("timestamp")
    return (monitors.join(last, "monitor_id", "left")
            .where(F.col("last_ts").isNull() | (F.col("last_ts") < cutoff))
            .select("monitor_id", "last_ts", "is_target"))



def late_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How readings more than two minutes late change a minute's speed class."""
    prepare(spark)
    return FD.late_reading_impact(TB.messages(spark, data_dir))
