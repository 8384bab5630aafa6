"""Batch readers for the roadflow tables.

Each table is Parquet at ``<data_dir>/<name>.parquet`` (a file or a folder of files).
Readers select the declared columns only, so Parquet column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from roadflow.functions import time as T

MESSAGES_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("msg_partition", IntegerType()),
    StructField("arrival_ts", TimestampType()),
    StructField("value", StringType()),
])

BUCKET_LOG_SCHEMA = StructType([
    StructField("write_seq", LongType()),
    StructField("key", StringType()),
    StructField("field", StringType()),
    StructField("value", StringType()),
    StructField("written_at", TimestampType()),
])

LINKS_SCHEMA = StructType([
    StructField("target_id", StringType()),
    StructField("position", IntegerType()),
    StructField("neighbor_id", StringType()),
])

MODEL_VERSIONS_SCHEMA = StructType([
    StructField("target_id", StringType()),
    StructField("version", TimestampType()),
    StructField("path", StringType()),
    StructField("accuracy", DoubleType()),
    StructField("neighbors", ArrayType(StringType())),
    StructField("lags", IntegerType()),
    StructField("width_seconds", IntegerType()),
    StructField("weights", ArrayType(ArrayType(DoubleType()))),
])

REQUESTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("target_id", StringType()),
    StructField("requested_minute", StringType()),
    StructField("submitted_at", TimestampType()),
])

BUCKETS_SCHEMA = StructType([
    StructField("monitor_id", StringType()),
    StructField("bucket_start", TimestampType()),
    StructField("speed_sum", LongType()),
    StructField("vehicle_count", LongType()),
])

SCHEMAS = {
    "traffic_messages": MESSAGES_SCHEMA,
    "bucket_log": BUCKET_LOG_SCHEMA,
    "monitor_links": LINKS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "forecast_requests": REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table and project its declared columns in declared order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan whose splits would use a quarter of the cluster's cores or less.

    A large table arrives as many files and splits, and is left alone; a small table
    stored as one unsplittable row group would otherwise run all per-row work (such as
    JSON decoding) in a single task.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() <= want:
        return df.repartition(want)
    return df


def messages(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The feed table, spread over the cores when it is stored as too few splits.

    With ``start`` and ``end``, only the records that can fall into a minute that starts in
    ``[start, end)``; the scan skips row groups without any.
    """
    df = read_table(spark, data_dir, "traffic_messages")
    if start is not None:
        df = df.where(F.col("arrival_ts") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("arrival_ts") < T.shift_minutes(F.lit(end), 1))
    return spread(df)


def bucket_log(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The older store's write log, or its writes to the days from ``start`` to ``end``.

    Keys begin with their day, and a backquote sorts behind the underscore that follows it.
    """
    df = read_table(spark, data_dir, "bucket_log")
    if start is not None:
        df = df.where(F.col("key") >= F.date_format(T.utc_date(F.lit(start)), "yyyyMMdd"))
    if end is not None:
        df = df.where(F.col("key") < F.concat(F.date_format(T.utc_date(F.lit(end)), "yyyyMMdd"), F.lit("`")))
    return df


def monitor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_links")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")
