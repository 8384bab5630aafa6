"""Jobs over the older store and the merged minute history. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.functions import time as T
from roadflow.operators import feed as FD
from roadflow.operators import history as H
from roadflow.operators import jams
from roadflow.operators import legacy as LG
from roadflow.plans.common import feed_buckets, history, legacy_buckets, merged_history, prepare
from roadflow.session import run_folder
from roadflow.sources import store as ST
from roadflow.sources import tables as TB
from roadflow.sources.quarantine import reprocess

UTC = dt.timezone.utc
LEGACY_BUCKETS_SCHEMA = "monitor_id string, bucket_start timestamp, speed_sum bigint, vehicle_count bigint, day date"
# Default window of the history scan job: a morning peak of the recorded data.
SCAN_START = dt.datetime(2026, 3, 5, 6, 0, tzinfo=UTC)
SCAN_END = dt.datetime(2026, 3, 5, 9, 0, tzinfo=UTC)


def legacy_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted write of every monitor-minute of the older store, as buckets.

    The latest writes are classified once and written to a run folder: accepted ones as
    ``buckets`` (partitioned by UTC day), rejected ones with their reason as
    ``quarantine``. The returned frame reads the accepted buckets back.
    """
    prepare(spark)
    folder = run_folder(spark, "legacy_import")
    classified = LG.classify_writes(LG.latest_writes(TB.bucket_log(spark, data_dir)))
    staged = os.path.join(folder, "classified")
    classified.write.mode("overwrite").parquet(staged)
    written = spark.read.parquet(staged)
    (written.where(F.col("reason").isNotNull())
     .select("write_seq", "key", "field", "value", "written_at", "reason")
     .write.mode("overwrite").parquet(os.path.join(folder, "quarantine")))
    (written.where(F.col("reason").isNull())
     .select("monitor_id", "bucket_start", "speed_sum", "vehicle_count", T.utc_date("bucket_start").alias("day"))
     .write.mode("overwrite").partitionBy("day").parquet(os.path.join(folder, "buckets")))
    return (spark.read.schema(LEGACY_BUCKETS_SCHEMA).parquet(os.path.join(folder, "buckets"))
            .select("monitor_id", "bucket_start", "speed_sum", "vehicle_count"))


def legacy_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest writes of the older store that cannot be imported, with a reason."""
    prepare(spark)
    return LG.legacy_rejects(TB.bucket_log(spark, data_dir))


def bucket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged history, written as a store partitioned by UTC day and read back."""
    prepare(spark)
    folder = run_folder(spark, "bucket_history")
    store = ST.BucketStore(os.path.join(folder, "store"))
    store.backfill(legacy_buckets(spark, data_dir))
    store.upsert(feed_buckets(spark, data_dir), batch_id=0)
    return store.current()


def kv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history in the older store's key-value layout."""
    return LG.to_kv(merged_history(spark, data_dir))


def history_scan(spark: SparkSession, data_dir: str, start=SCAN_START, end=SCAN_END) -> DataFrame:
    """History of ``[start, end)`` for every monitor some target lists as a neighbour."""
    links = TB.monitor_links(spark, data_dir)
    return H.scan(merged_history(spark, data_dir, start, end), start, end, links.select("neighbor_id"))


def mean_speed_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.mean_speed_class(merged_history(spark, data_dir))


def hourly_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hourly_congestion(merged_history(spark, data_dir))


def bucket_rollup_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.bucket_rollup(merged_history(spark, data_dir), 15)


def daily_monitor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_monitor_summary(merged_history(spark, data_dir))


def top_congested_monitors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.top_congested_daily(H.daily_monitor_summary(merged_history(spark, data_dir)), 10)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hour_of_day_profile(merged_history(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.speed_anomalies(history(spark, data_dir))


def network_congestion_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.network_congestion_by_minute(history(spark, data_dir))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.class_transitions(history(spark, data_dir))


def rolling_mean_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.rolling_mean(history(spark, data_dir), 5)


def monitor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.monitor_gaps(history(spark, data_dir), 5)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.congestion_episodes(history(spark, data_dir))


def daily_episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.daily_episode_summary(H.congestion_episodes(history(spark, data_dir)))


def jam_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each jam began, and how far and how long it spread over related monitors."""
    return jams.jam_waves(H.congestion_episodes(history(spark, data_dir)), TB.monitor_links(spark, data_dir))


def congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-flowing to congested turns between consecutive minutes of the feed's buckets."""
    return H.congestion_alerts(feed_buckets(spark, data_dir))


def jam_lead_lag(spark: SparkSession, data_dir: str, max_lag: int = 3) -> DataFrame:
    """How often a listed neighbour's congestion precedes the target's, at lags 1..max_lag.

    Target congested minutes are joined to the neighbours' rows shifted forward by the
    lag on (target, minute); Spark broadcasts the pair table while it is small.
    """
    links = TB.monitor_links(spark, data_dir)
    classed = H.with_classes(history(spark, data_dir)).select("monitor_id", "bucket_start", "speed_class")
    pairs = (links.where(F.col("neighbor_id") != F.col("target_id"))
             .select("target_id", "neighbor_id").distinct()
             .withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(max_lag)))))
    targets = links.select("target_id").distinct()
    target_jams = (classed.where(F.col("speed_class") < 3)
                   .join(targets, classed["monitor_id"] == targets["target_id"])
                   .select("target_id", "bucket_start"))
    neighbor_rows = (classed.join(pairs, classed["monitor_id"] == pairs["neighbor_id"])
                     .select("target_id", "neighbor_id", "lag",
                             T.shift_minutes("bucket_start", F.col("lag")).alias("bucket_start"),
                             (F.col("speed_class") < 3).alias("_congested")))
    counted = (target_jams.join(neighbor_rows, ["target_id", "bucket_start"])
               .groupBy("target_id", "neighbor_id", "lag")
               .agg(F.count(F.lit(1)).alias("pairs"),
                    F.count(F.when(F.col("_congested"), True)).alias("both_congested")))
    return (pairs.join(counted, ["target_id", "neighbor_id", "lag"], "left")
            .select("target_id", "neighbor_id", F.col("lag").cast("int"),
                    F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
                    F.coalesce("both_congested", F.lit(0)).cast("long").alias("both_congested"))
            .withColumn("share", F.when(F.col("pairs") > 0, F.col("both_congested") / F.col("pairs"))))


def link_validation(spark: SparkSession, data_dir: str, list_size: int = 5) -> DataFrame:
    """Check each target's neighbour list: size, positions 0..N-1, repeats, self entry and
    neighbours that never appear in the history."""
    links = TB.monitor_links(spark, data_dir)
    reporting = history(spark, data_dir).select(F.col("monitor_id").alias("neighbor_id")).distinct()
    distinct_neighbors = links.select("target_id", "neighbor_id").distinct()
    silent = (distinct_neighbors.join(reporting, "neighbor_id", "left_anti")
              .groupBy("target_id").agg(F.count(F.lit(1)).alias("_silent")))
    summary = links.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("neighbor_id").alias("distinct_neighbors"),
        F.max((F.col("neighbor_id") == F.col("target_id")).cast("int")).alias("_self"),
        F.sort_array(F.collect_list("position")).alias("_positions"))
    expected = F.sequence(F.lit(0), F.lit(list_size - 1))
    out = (summary.join(silent, "target_id", "left")
           .select("target_id", "entries", "distinct_neighbors", (F.col("_self") == 1).alias("self_included"),
                   F.coalesce("_silent", F.lit(0)).cast("long").alias("silent_neighbors"), "_positions"))
    ok = ((F.col("entries") == list_size) & (F.col("_positions") == expected)
          & (F.col("distinct_neighbors") == list_size) & F.col("self_included")
          & (F.col("silent_neighbors") == 0))
    return out.withColumn("ok", ok).drop("_positions")


def legacy_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the older store and the feed agree on the minutes both hold, per monitor.

    The merged history trusts the feed where both have a minute; this report shows how
    often that choice changes anything: overlapping minutes, minutes whose totals agree
    exactly, and the mean absolute difference of their mean speeds.
    """
    legacy = legacy_buckets(spark, data_dir)
    feed = feed_buckets(spark, data_dir)
    both = legacy.alias("l").join(feed.alias("f"), ["monitor_id", "bucket_start"])
    same = ((F.col("l.speed_sum") == F.col("f.speed_sum"))
            & (F.col("l.vehicle_count") == F.col("f.vehicle_count")))
    diff = F.abs(F.col("l.speed_sum") / F.col("l.vehicle_count") - F.col("f.speed_sum") / F.col("f.vehicle_count"))
    return (both.groupBy("monitor_id")
            .agg(F.count(F.lit(1)).alias("overlap_minutes"),
                 F.count(F.when(same, True)).alias("agreeing_minutes"),
                 F.avg(diff).alias("mean_abs_speed_diff")))


def neighbor_speed_correlation(spark: SparkSession, data_dir: str, max_lag: int = 3) -> DataFrame:
    """How closely each listed neighbour's mean speed tracks its target's, at lags 0..max_lag.

    For every distinct (target, neighbour) pair of the lists (the target itself left out)
    and lag k, the minutes t where the target has a row and the neighbour has one at
    t - k are paired on (target, minute) after shifting the neighbour's rows forward; the
    Pearson correlation is a map-side-combined aggregate. Null below two pairs or without
    variance.
    """
    links = TB.monitor_links(spark, data_dir)
    classed = H.with_classes(history(spark, data_dir)).select("monitor_id", "bucket_start", "mean_speed")
    pairs = (links.where(F.col("neighbor_id") != F.col("target_id"))
             .select("target_id", "neighbor_id").distinct()
             .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))))
    targets = links.select("target_id").distinct()
    target_rows = (classed.join(targets, classed["monitor_id"] == targets["target_id"])
                   .select("target_id", "bucket_start", F.col("mean_speed").alias("_t")))
    neighbor_rows = (classed.join(pairs, classed["monitor_id"] == pairs["neighbor_id"])
                     .select("target_id", "neighbor_id", "lag",
                             T.shift_minutes("bucket_start", F.col("lag")).alias("bucket_start"),
                             F.col("mean_speed").alias("_n")))
    paired = (target_rows.join(neighbor_rows, ["target_id", "bucket_start"])
              .groupBy("target_id", "neighbor_id", "lag")
              .agg(F.count(F.lit(1)).alias("pairs"), F.corr("_t", "_n").alias("_r")))
    corr = F.when((F.col("pairs") >= 2) & ~F.isnan("_r"), F.col("_r"))
    return (pairs.join(paired, ["target_id", "neighbor_id", "lag"], "left")
            .select("target_id", "neighbor_id", F.col("lag").cast("int"),
                    F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), corr.alias("correlation")))


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover ``monitor_id=<id> speed=<digits>`` messages from the quarantine; the minutes this corrects.

    The store and the quarantine are first built from the tables, in a run folder.
    """
    prepare(spark)
    folder = run_folder(spark, "reprocess")
    quarantine, store = os.path.join(folder, "quarantine"), ST.BucketStore(os.path.join(folder, "store"))
    store.backfill(legacy_buckets(spark, data_dir))
    store.upsert(feed_buckets(spark, data_dir), batch_id=0)
    FD.rejected_messages(TB.messages(spark, data_dir), "arrival_ts").write.parquet(quarantine)
    return reprocess(spark, store, quarantine, os.path.join(folder, "released"))
