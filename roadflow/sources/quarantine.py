"""Readings recovered from the quarantine once the decoder knows another message format.

Rejected feed records lie in a quarantine folder as Parquet: ``msg_partition, msg_offset, arrival_ts,
value, reason``. Recovered ones are logged as readings under ``<released>/run=<n>/`` and no longer count
as quarantined; the quarantine's own files stay as they are.

A run logs first and then corrects the bucket store from the log, under the run's number. Each
run also repeats the correction of the run before it, which rewrites the same rows. So a run that was
stopped at any point is completed by the next one, and no reading counts twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import time as T
from roadflow.operators.feed import RECORD_KEY
from roadflow.operators.history import KEY
from roadflow.session import checkpoint_root, path_exists
from roadflow.sources.store import BucketStore

REJECTED_SCHEMA = "msg_partition int, msg_offset bigint, arrival_ts timestamp, value string, reason string"
RELEASED_SCHEMA = "msg_partition int, msg_offset bigint, monitor_id string, speed int, ts timestamp, run bigint"

_PLAIN = r"^monitor_id=([A-Za-z0-9]+) speed=([0-9]+)\z"


def plain_reading(value: Column) -> tuple[Column, Column]:
    """Monitor id and speed of a message like ``monitor_id=0042 speed=057``; the speed is null for any other text."""
    return F.regexp_extract(value, _PLAIN, 1), F.when(value.rlike(_PLAIN), F.regexp_extract(value, _PLAIN, 2).try_cast("int"))


def released_readings(spark: SparkSession, released: str) -> DataFrame:
    """The readings recovered so far, with the number of their run."""
    if not path_exists(spark, released):
        return spark.createDataFrame([], RELEASED_SCHEMA)
    return spark.read.schema(RELEASED_SCHEMA).parquet(released)


def quarantined(spark: SparkSession, quarantine: str, released: str) -> DataFrame:
    """The rejected records that have not been recovered."""
    rejected = spark.read.schema(REJECTED_SCHEMA).parquet(quarantine)
    return rejected.join(released_readings(spark, released).select(*RECORD_KEY), RECORD_KEY, "left_anti")


def reprocess(spark: SparkSession, store: BucketStore, quarantine: str, released: str,
              decode: Callable[[Column], tuple[Column, Column]] = plain_reading) -> DataFrame:
    """Recover what ``decode`` can read from the quarantine and add it to the bucket store.

    ``decode`` gives the monitor id and speed of a value, the speed null where it is no reading.
    Recovered readings fall into the minute of their ``arrival_ts``. A record quarantined twice
    counts once. Only one run may work on a quarantine at a time.

    Returns the minutes that are new or have changed: monitor_id, bucket_start, old_speed_sum and
    old_vehicle_count (null when new), speed_sum and vehicle_count.
    """
    last = released_readings(spark, released).agg(F.max("run")).first()[0] or 0
    monitor_id, speed = decode(F.col("value"))
    (quarantined(spark, quarantine, released)
     .select(*RECORD_KEY, monitor_id.alias("monitor_id"), speed.alias("speed"), F.col("arrival_ts").alias("ts"))
     .where(F.col("speed").isNotNull()).distinct().withColumn("run", F.lit(last + 1).cast("long"))
     .write.mode("append").partitionBy("run").parquet(released))

    checkpoint_root(spark)
    totals = (released_readings(spark, released).where(F.col("run") >= last)
              .groupBy("monitor_id", T.minute_start("ts").alias("bucket_start"), "run")
              .agg(F.sum("speed").alias("speed_sum"), F.count("*").alias("vehicle_count")).checkpoint())
    hours = [r[0] for r in totals.select(T.epoch_hour("bucket_start")).distinct().collect()]
    touched = totals.select(*KEY).distinct()
    old = (store.current(spark, hours=hours).join(touched, KEY, "left_semi")
           .select(*KEY, F.col("speed_sum").alias("old_speed_sum"), F.col("vehicle_count").alias("old_vehicle_count")).checkpoint())
    store.correct(totals)
    new = store.current(spark, hours=hours).join(touched, KEY, "left_semi")
    same = F.col("speed_sum").eqNullSafe(F.col("old_speed_sum")) & F.col("vehicle_count").eqNullSafe(F.col("old_vehicle_count"))
    return (new.join(old, KEY, "left").where(~same)
            .select(*KEY, "old_speed_sum", "old_vehicle_count", "speed_sum", "vehicle_count").checkpoint())
