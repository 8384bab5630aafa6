"""The minute history: legacy buckets merged with feed buckets, and reports over it.

The history holds one row per (monitor_id, bucket_start). Where the feed and the older
store both have a minute, the feed's row replaces the legacy row entirely. A monitor's
history has at most one row per minute, so its size grows with the time span covered,
not with feed volume: per-monitor work below is bounded by that, and ordered scans are
further cut into one-day chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import speed as S
from roadflow.functions import time as T
from roadflow.operators.common import carry_forward

KEY = ["monitor_id", "bucket_start"]
BUCKET_COLS = ["monitor_id", "bucket_start", "speed_sum", "vehicle_count"]


def merge_buckets(legacy: DataFrame, feed: DataFrame) -> DataFrame:
    """Union of legacy and feed buckets, one row per key, the feed winning on overlap.

    One aggregation over the tagged union replaces an anti-join plus union, so the merge
    costs a single shuffle on the bucket key. Re-running it on its own output changes
    nothing.
    """
    tagged = (legacy.select(*BUCKET_COLS, F.lit(0).alias("_src"))
              .unionByName(feed.select(*BUCKET_COLS, F.lit(1).alias("_src"))))
    return merge_tagged(tagged)


def merge_tagged(tagged: DataFrame) -> DataFrame:
    """Merge rows tagged ``_src`` (1 feed, 0 legacy); feed rows of one key are summed."""
    is_feed = F.col("_src") == 1
    merged = tagged.groupBy(*KEY).agg(
        F.sum(F.when(is_feed, F.col("speed_sum"))).alias("_fs"),
        F.sum(F.when(is_feed, F.col("vehicle_count"))).alias("_fc"),
        F.max(F.when(~is_feed, F.col("speed_sum"))).alias("_ls"),
        F.max(F.when(~is_feed, F.col("vehicle_count"))).alias("_lc"),
        F.max(is_feed.cast("int")).alias("_has_feed"))
    feed_wins = F.col("_has_feed") == 1
    return merged.select(
        *KEY,
        F.when(feed_wins, F.col("_fs")).otherwise(F.col("_ls")).cast("long").alias("speed_sum"),
        F.when(feed_wins, F.col("_fc")).otherwise(F.col("_lc")).cast("long").alias("vehicle_count"))


def non_empty(buckets: DataFrame) -> DataFrame:
    """Buckets with at least one vehicle (always true for feed buckets; guards imports)."""
    return buckets.where(F.col("vehicle_count") > 0)


def scan(history: DataFrame, start=None, end=None, monitors: DataFrame | None = None) -> DataFrame:
    """History rows with ``start <= bucket_start < end`` for the given monitors (exact ids).

    ``monitors`` is a one-column frame of ids; repeats are removed before the semi-join,
    so a monitor listed many times gives its rows once.
    """
    out = history
    if start is not None:
        out = out.where(F.col("bucket_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col("bucket_start") < F.lit(end).cast("timestamp"))
    if monitors is not None:
        ids = monitors.select(F.col(monitors.columns[0]).alias("monitor_id")).distinct()
        out = out.join(ids, "monitor_id", "left_semi")
    return out


def with_classes(history: DataFrame) -> DataFrame:
    """Mean speed, speed class and status of each history row."""
    mean = S.mean_speed()
    return history.select("*", mean.alias("mean_speed")) \
        .withColumn("speed_class", S.speed_class("mean_speed")) \
        .withColumn("status", S.status("speed_class"))


def mean_speed_class(history: DataFrame) -> DataFrame:
    return with_classes(history).select(*KEY, "mean_speed", "speed_class", "status")


def rollup(history: DataFrame, width_seconds: int, start_name: str) -> DataFrame:
    """Sums per monitor and clock-aligned window; the mean comes from the summed totals."""
    return (history.groupBy("monitor_id", T.floor_to("bucket_start", width_seconds).alias(start_name))
            .agg(F.count(F.lit(1)).alias("minutes"),
                 F.sum("speed_sum").cast("long").alias("speed_sum"),
                 F.sum("vehicle_count").cast("long").alias("vehicle_count"))
            .withColumn("mean_speed", S.mean_speed()))


def hourly_congestion(history: DataFrame) -> DataFrame:
    hourly = rollup(history, T.HOUR, "hour_start")
    return (hourly.withColumn("speed_class", S.speed_class("mean_speed"))
            .withColumn("status", S.status("speed_class"))
            .select("monitor_id", "hour_start", "speed_sum", "vehicle_count", "mean_speed",
                    "speed_class", "status"))


def bucket_rollup(history: DataFrame, minutes: int = 15) -> DataFrame:
    return rollup(history, minutes * T.MINUTE, "window_start").select(
        "monitor_id", "window_start", "minutes", "speed_sum", "vehicle_count", "mean_speed")


def daily_monitor_summary(history: DataFrame) -> DataFrame:
    classed = with_classes(history)
    return (classed.groupBy("monitor_id", T.utc_date("bucket_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("minutes"),
                 F.sum("vehicle_count").cast("long").alias("vehicles"),
                 F.sum("speed_sum").alias("_speed"),
                 F.count(F.when(S.is_congested("speed_class"), True)).alias("congested_minutes"))
            .select("monitor_id", "day", "minutes", "vehicles",
                    S.mean_speed("_speed", "vehicles").alias("mean_speed"), "congested_minutes",
                    (F.col("congested_minutes") / F.col("minutes")).alias("congested_share")))


def top_congested_daily(summary: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the ``top`` monitors by congested minutes (ties by id); a top-k report.

    The ranking window is per day, whose size is bounded by the number of monitors.
    """
    w = Window.partitionBy("day").orderBy(F.col("congested_minutes").desc(), F.col("monitor_id").asc())
    return (summary.select("day", "monitor_id", "congested_minutes", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= top)
            .select("day", "rank", "monitor_id", "congested_minutes"))


def hour_of_day_profile(history: DataFrame) -> DataFrame:
    classed = with_classes(history)
    return (classed.groupBy("monitor_id", T.utc_hour("bucket_start").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("minutes"), F.sum("speed_sum").alias("_s"),
                 F.sum("vehicle_count").alias("_c"),
                 F.count(F.when(S.is_congested("speed_class"), True)).alias("_congested"))
            .select("monitor_id", "hour_of_day", "minutes", S.mean_speed("_s", "_c").alias("mean_speed"),
                    (F.col("_congested") / F.col("minutes")).alias("congested_share")))


def speed_anomalies(history: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Minutes whose mean speed is more than ``z_limit`` population standard deviations
    from the monitor's mean at that UTC hour of day (each minute weighted equally)."""
    classed = with_classes(history).withColumn("_hod", T.utc_hour("bucket_start"))
    baseline = (classed.groupBy("monitor_id", "_hod")
                .agg(F.avg("mean_speed").alias("baseline_mean"),
                     F.stddev_pop("mean_speed").alias("baseline_std")))
    z = (F.col("mean_speed") - F.col("baseline_mean")) / F.col("baseline_std")
    return (classed.join(baseline, ["monitor_id", "_hod"])
            .where(F.col("baseline_std") > 0)
            .select(*KEY, "mean_speed", "baseline_mean", "baseline_std", z.alias("z"))
            .where(F.abs(F.col("z")) > z_limit))


def network_congestion_by_minute(history: DataFrame) -> DataFrame:
    classed = with_classes(history)
    return (classed.groupBy("bucket_start")
            .agg(F.count(F.lit(1)).alias("monitors"),
                 F.count(F.when(F.col("status") == S.CONGESTED, True)).alias("congested"))
            .withColumn("congested_share", F.col("congested") / F.col("monitors")))


def shifted(df: DataFrame, minutes: int, ts: str = "bucket_start") -> DataFrame:
    return df.withColumn(ts, T.shift_minutes(ts, minutes))


def class_transitions(history: DataFrame) -> DataFrame:
    """Counts of (class at t, class at t + 1 minute) per monitor, both minutes present.

    An equi-join on (monitor, minute) against the history shifted by one minute; it
    hashes on the minute too, so no monitor's rows meet in one task.
    """
    classes = with_classes(history).select(*KEY, "speed_class")
    prev = shifted(classes, 1).withColumnRenamed("speed_class", "from_class")
    return (classes.withColumnRenamed("speed_class", "to_class").join(prev, KEY)
            .groupBy("monitor_id", "from_class", "to_class")
            .agg(F.count(F.lit(1)).alias("transitions")))


def rolling_mean(history: DataFrame, minutes: int = 5) -> DataFrame:
    """Trailing time-range mean over [t - (minutes-1), t] for every history row.

    Each row is sent to the ``minutes`` windows it belongs to and summed per (monitor,
    window end): a map-side-combined aggregation instead of a per-monitor ordered window.
    """
    fan = (history.select("monitor_id", "bucket_start", "speed_sum", "vehicle_count",
                          F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("_k"))
           .withColumn("bucket_start", T.shift_minutes("bucket_start", F.col("_k"))))
    return (fan.groupBy(*KEY)
            .agg(F.max((F.col("_k") == 0).cast("int")).alias("_present"),
                 F.count(F.lit(1)).alias(f"minutes{minutes}"),
                 F.sum("vehicle_count").cast("long").alias(f"vehicles{minutes}"),
                 F.sum("speed_sum").alias("_s"))
            .where(F.col("_present") == 1)
            .select(*KEY, f"minutes{minutes}", f"vehicles{minutes}",
                    S.mean_speed("_s", f"vehicles{minutes}").alias(f"mean{minutes}")))


def monitor_gaps(history: DataFrame, min_missing: int = 5) -> DataFrame:
    """Stretches of at least ``min_missing`` missing minutes between consecutive rows."""
    rows = history.select(*KEY)
    prev = carry_forward(rows.withColumn("_t", F.col("bucket_start")), ["monitor_id"], ["bucket_start"],
                         "_t", "_prev", include_current=False)
    gap = F.unix_seconds("bucket_start") - F.unix_seconds("_prev")
    return (prev.where(gap > min_missing * T.MINUTE)
            .select("monitor_id", T.shift_minutes("_prev", 1).alias("gap_start"),
                    F.col("bucket_start").alias("gap_end"),
                    ((gap / T.MINUTE) - 1).cast("long").alias("missing_minutes")))


def congestion_episodes(history: DataFrame) -> DataFrame:
    """Maximal runs of congested rows at consecutive minutes, per monitor.

    A congested row starts an episode when the minute before it is not a congested row
    (an equi-join on the shifted key). Each row then takes the latest start at or before
    it -- a forward fill done in day chunks -- and rows are grouped per episode.
    """
    classed = with_classes(history)
    congested = classed.where(S.is_congested("speed_class")).select(*KEY, "mean_speed")
    before = shifted(congested.select(*KEY), 1).withColumn("_prev_congested", F.lit(True))
    flagged = (congested.join(before, KEY, "left")
               .withColumn("_start", F.when(F.col("_prev_congested").isNull(), F.col("bucket_start"))))
    filled = carry_forward(flagged, ["monitor_id"], ["bucket_start"], "_start", "start_minute")
    return (filled.groupBy("monitor_id", "start_minute")
            .agg(F.max("bucket_start").alias("_last"), F.count(F.lit(1)).alias("minutes"),
                 F.min("mean_speed").alias("min_mean_speed"))
            .select("monitor_id", "start_minute", T.shift_minutes("_last", 1).alias("end_minute"),
                    "minutes", "min_mean_speed"))


def daily_episode_summary(episodes: DataFrame) -> DataFrame:
    return (episodes.groupBy("monitor_id", T.utc_date("start_minute").alias("day"))
            .agg(F.count(F.lit(1)).alias("episodes"),
                 F.sum("minutes").cast("long").alias("congested_minutes"),
                 F.max("minutes").alias("longest_minutes")))


def congestion_alerts(buckets: DataFrame) -> DataFrame:
    """Minutes where a monitor turns congested right after a free-flowing minute."""
    classed = with_classes(buckets).select(*KEY, "mean_speed", "speed_class")
    prev = shifted(classed.select(*KEY, F.col("speed_class").alias("previous_class")), 1)
    return (classed.join(prev, KEY)
            .where(S.is_congested("speed_class") & ~S.is_congested("previous_class"))
            .select(*KEY, "mean_speed", "previous_class", "speed_class"))
