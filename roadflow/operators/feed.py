"""Feed operators: decode, validate, de-duplicate and bucket raw feed records.

A feed record is ``(msg_partition, msg_offset, arrival_ts, value)``. The same record
may be delivered twice (same partition and offset, identical row); such copies count
once. Sender retries repeat a reading under a new offset and count as separate readings.

Plans decode before de-duplicating so the shuffle on ``(msg_partition, msg_offset)``
carries the narrow decoded columns, not raw values that can be kilobytes long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import readings as R
from roadflow.functions import speed as S
from roadflow.functions import time as T
from roadflow.operators.common import total_of

RECORD_KEY = ["msg_partition", "msg_offset"]


def decode(df: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus ``monitor_id``, ``speed`` and ``reason_code`` decoded from ``value``.

    Canonical values are cut apart with string functions and plain ones with patterns; only the others are
    parsed as JSON, which takes many times longer, once each. The fields are computed in a projection of their own, which Spark compiles although the parsing
    itself is interpreted. They come out of a generator, so that no filter on them decodes again.
    """
    value = F.col("value")
    canonical = F.struct(R.canonical_monitor_id(value).alias("monitor_id"), R.canonical_speed(value).alias("speed"),
                         F.lit(0).alias("reason_code"))
    plain = F.struct(R.plain_monitor_id(value).alias("monitor_id"), R.plain_speed(value).alias("speed"), F.lit(0).alias("reason_code"))
    fields = F.when(R.is_canonical(value), canonical).when(R.is_plain(value), plain).otherwise(R.decoded_fields(value))
    return df.select(*keep, fields.alias("_fields")).select(*keep, F.inline_outer(F.array("_fields")))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``monitor_id``, ``speed``, ``reason_code`` and ``reason`` (null for valid readings)."""
    keep = [c for c in messages.columns]
    return decode(messages, keep).withColumn("reason", R.reason_name("reason_code"))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (msg_partition, msg_offset).

    Copies of a record are identical rows, so a plain ``distinct`` over the selected
    record columns removes them; it plans as a hash aggregate on those columns (string
    keys included), where a keyed ``dropDuplicates`` would carry strings in aggregation
    buffers and fall back to sorting.
    """
    return df.distinct()


def decoded_records(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records with their decoded reading and reason code.

    Copies of a record are identical, so grouping on the record's columns de-duplicates
    it in a hash aggregate (combined map-side) that carries the code as a fixed-width
    maximum. Filters on the code sit above that aggregate, so they never pull the
    decoding below it or repeat it.
    """
    keys = [*RECORD_KEY, "arrival_ts", *extra]
    decoded = decode(messages, keys)
    return (decoded.groupBy(*keys, "monitor_id", "speed")
            .agg(F.max("reason_code").alias("reason_code")))


def valid_readings(messages: DataFrame) -> DataFrame:
    """Valid readings, one per distinct record: partition, offset, monitor_id, speed, ts."""
    return (decoded_records(messages).where(F.col("reason_code") == 0)
            .select("msg_partition", "msg_offset", "monitor_id", "speed", F.col("arrival_ts").alias("ts")))


def parse_readings(messages: DataFrame, on_error: str = "reject") -> DataFrame:
    """Valid readings; ``on_error="fail"`` makes any invalid record fail the job instead.

    With ``"reject"`` invalid records are left out (see :func:`rejected_messages` for the
    quarantine); with ``"fail"`` the first invalid record raises with its reason.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    records = decoded_records(messages)
    if on_error == "fail":
        records = records.withColumn(
            "reason_code",
            F.when(F.col("reason_code") > 0,
                   F.raise_error(F.concat(F.lit("invalid feed record: "), R.reason_name("reason_code"))))
            .otherwise(F.col("reason_code")))
    return (records.where(F.col("reason_code") == 0)
            .select("msg_partition", "msg_offset", "monitor_id", "speed", F.col("arrival_ts").alias("ts")))


def rejected_messages(messages: DataFrame, *more: str) -> DataFrame:
    """Invalid records, one per distinct record, with the raw value, the reason and the record's columns in ``more``."""
    rejected = decode(messages, [*RECORD_KEY, "arrival_ts", "value"]).where(F.col("reason_code") > 0)
    return (distinct_records(rejected.drop("monitor_id", "speed"))
            .select("msg_partition", "msg_offset", "value", R.reason_name("reason_code").alias("reason"), *more))


def aggregate_speeds(readings: DataFrame, width_seconds: int = T.MINUTE) -> DataFrame:
    """Speed sum and vehicle count per monitor and clock-aligned window of ``width_seconds``.

    A reading falls in the window of its own ``ts`` however late it arrived. The hash
    aggregate combines map-side, so the shuffle carries at most one row per monitor and
    window per task, even for a monitor that holds a large share of the feed.
    """
    return (readings
            .groupBy("monitor_id", T.floor_to("ts", width_seconds).alias("bucket_start"))
            .agg(F.sum("speed").cast("long").alias("speed_sum"),
                 F.count(F.lit(1)).alias("vehicle_count")))


def minute_buckets(messages: DataFrame) -> DataFrame:
    return aggregate_speeds(valid_readings(messages))


def encode_readings(readings: DataFrame) -> DataFrame:
    """Valid readings back as canonical feed records (keyless string messages)."""
    return readings.select("msg_partition", "msg_offset",
                           R.encode_reading("monitor_id", "speed").alias("value"),
                           F.col("ts").alias("arrival_ts"))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per feed partition: records, distinct offsets and how many were delivered again."""
    per_offset = messages.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (per_offset.groupBy("msg_partition")
            .agg(F.sum("n").cast("long").alias("records"),
                 F.count(F.lit(1)).alias("distinct_offsets"),
                 F.sum(F.col("n") - 1).cast("long").alias("redelivered"),
                 F.count(F.when(F.col("n") > 1, True)).alias("redelivered_offsets")))


def lateness(messages: DataFrame, offset_chunk: int = 1_000_000) -> DataFrame:
    """Per distinct record, how far its arrival_ts lags the records delivered before it.

    ``lateness_seconds`` = max(0, largest arrival_ts among smaller offsets of the same
    partition - own arrival_ts); 0 for the first record. The running maximum is computed
    in two levels -- within ranges of ``offset_chunk`` offsets, then across the small
    per-range table -- so a feed partition of any size never lands in one task.
    """
    records = distinct_records(messages.select(*RECORD_KEY, "arrival_ts"))
    chunked = records.withColumn("_chunk", F.floor(F.col("msg_offset") / offset_chunk))
    w_local = (Window.partitionBy("msg_partition", "_chunk").orderBy("msg_offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = chunked.withColumn("_local_max", F.max("arrival_ts").over(w_local))
    per_chunk = chunked.groupBy("msg_partition", "_chunk").agg(F.max("arrival_ts").alias("_chunk_max"))
    w_chunks = (Window.partitionBy("msg_partition").orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_chunk.select("msg_partition", "_chunk",
                               F.max("_chunk_max").over(w_chunks).alias("_before"))
    joined = local.join(carried, ["msg_partition", "_chunk"], "left")
    prior = F.greatest(F.col("_local_max"), F.col("_before"))
    late = F.coalesce(F.greatest(T.seconds_between(prior, F.col("arrival_ts")), F.lit(0.0)), F.lit(0.0))
    return joined.select(*RECORD_KEY, "arrival_ts", late.alias("lateness_seconds"))


def late_records_report(messages: DataFrame, late_after_seconds: float = 120.0) -> DataFrame:
    return (lateness(messages).groupBy("msg_partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("lateness_seconds") > late_after_seconds, True)).alias("late_records"),
                 F.max("lateness_seconds").alias("max_lateness_seconds")))


def late_reading_impact(messages: DataFrame, late_after_seconds: float = 120.0) -> DataFrame:
    """Minutes that hold late readings, with their speed class with and without these.

    ``prompt_class`` is null where every reading of the minute was late.
    """
    late = lateness(messages).select(*RECORD_KEY, (F.col("lateness_seconds") > late_after_seconds).alias("_late"))
    prompt = F.when(~F.col("_late"), F.col("speed"))
    totals = (valid_readings(messages).join(late, RECORD_KEY)
              .groupBy("monitor_id", T.minute_start("ts").alias("bucket_start"))
              .agg(F.count("*").alias("vehicle_count"), F.count(F.when(F.col("_late"), True)).alias("late_count"),
                   F.sum(prompt).alias("_prompt_sum"), F.count(prompt).alias("_prompt_count"), F.sum("speed").alias("_sum")))
    return (totals.where("late_count > 0")
            .select("monitor_id", "bucket_start", "vehicle_count", "late_count",
                    S.speed_class(S.mean_speed("_prompt_sum", "_prompt_count")).alias("prompt_class"),
                    S.speed_class(S.mean_speed("_sum", "vehicle_count")).alias("speed_class")))


def retry_candidates(messages: DataFrame) -> DataFrame:
    """(value, arrival_ts) pairs held by two or more distinct records: likely sender retries."""
    records = distinct_records(messages.where(F.col("value").isNotNull())
                               .select(*RECORD_KEY, "value", "arrival_ts"))
    return (records.groupBy("value", "arrival_ts")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("msg_partition", "msg_offset")).alias("_first"))
            .where(F.col("copies") >= 2)
            .select("value", "arrival_ts", "copies",
                    F.col("_first.msg_partition").alias("first_partition"),
                    F.col("_first.msg_offset").alias("first_offset")))


def ingest_quality_daily(messages: DataFrame) -> DataFrame:
    """Per UTC day of arrival: records, valid ones and rejections by reason."""
    records = decoded_records(messages)
    counts = [F.count(F.when(F.col("reason_code") == i + 1, True)).alias(r) for i, r in enumerate(R.REASONS)]
    return (records.groupBy(T.utc_date("arrival_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("reason_code") == 0, True)).alias("valid"), *counts))


def irregular_monitor_ids(readings: DataFrame) -> DataFrame:
    """Ids that are not four or more ASCII digits, taken verbatim, with their reading counts."""
    return (readings.where(~F.col("monitor_id").rlike(r"^[0-9]{4,}\z"))
            .groupBy("monitor_id").agg(F.count(F.lit(1)).alias("readings")))


def monitor_activity(readings: DataFrame) -> DataFrame:
    """Per monitor: first and last reading, count, distinct active minutes and feed share."""
    per_minute = (readings.groupBy("monitor_id", T.minute_start("ts").alias("minute"))
                  .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                       F.count(F.lit(1)).alias("n")))
    per_monitor = (per_minute.groupBy("monitor_id")
                   .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                        F.sum("n").cast("long").alias("readings"),
                        F.count(F.lit(1)).alias("active_minutes")))
    return per_monitor.withColumn("share", F.col("readings") / total_of(per_monitor, "readings"))


def busiest_monitors(activity: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` monitors by reading count (ties by id); a top-k report."""
    ranked = activity.orderBy(F.col("readings").desc(), F.col("monitor_id").asc()).limit(top)
    w = Window.orderBy(F.col("readings").desc(), F.col("monitor_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "monitor_id", "readings", "share")


def speed_band_histogram(readings: DataFrame, band: int = 10) -> DataFrame:
    """Readings per monitor in bands of ``band`` km/h; glitch speeds keep their own bands."""
    band_start = (F.floor(F.col("speed") / band) * band).cast("int")
    return readings.groupBy("monitor_id", band_start.alias("band_start")).agg(
        F.count(F.lit(1)).alias("readings"))


def exact_percentiles(readings: DataFrame, group_cols: list[str], quantiles: dict[str, int]) -> DataFrame:
    """Exact lower percentiles per group: the smallest speed v with at least
    ceil(q * n) readings <= v, for q given in percent.

    Readings are first counted per (group, speed), so the ordered pass per group walks
    distinct speeds only, never the readings themselves.
    """
    per_speed = readings.groupBy(*group_cols, "speed").agg(F.count(F.lit(1)).alias("n"))
    keys = list(group_cols)
    w_all = Window.partitionBy(*keys)
    w_cum = w_all.orderBy("speed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (per_speed.withColumn("_cum", F.sum("n").over(w_cum))
           .withColumn("_total", F.sum("n").over(w_all)))
    aggs = [F.count(F.lit(1)).alias("_speeds"), F.max("_total").cast("long").alias("readings")]
    for name, pct in quantiles.items():
        need = F.floor((F.col("_total") * pct + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("speed"))).alias(name))
    return cum.groupBy(*keys).agg(*aggs).drop("_speeds")


def exact_speed_percentiles_daily(readings: DataFrame) -> DataFrame:
    with_day = readings.withColumn("day", T.utc_date("ts"))
    return exact_percentiles(with_day, ["monitor_id", "day"], {"p50_speed": 50, "p85_speed": 85})


def approx_speed_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 85th percentile per monitor and hour (rank error 1/accuracy)."""
    q = F.percentile_approx("speed", F.array(F.lit(0.5), F.lit(0.85)), accuracy)
    return (readings.groupBy("monitor_id", T.hour_start("ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("monitor_id", "hour_start", "readings",
                    F.col("_q")[0].cast("int").alias("p50_speed"),
                    F.col("_q")[1].cast("int").alias("p85_speed")))


def approx_distinct_monitors_hourly(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and an HyperLogLog++ estimate of distinct monitors per UTC hour."""
    return (readings.groupBy(T.hour_start("ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("monitor_id", rsd).alias("monitors")))


def heavy_monitors(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Monitors carrying at least ``min_share`` of all readings.

    A per-monitor count combines map-side into one row per monitor and task, so it costs
    one scan like a sketch would, and its counts are exact.
    """
    per_monitor = readings.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("readings"))
    total = total_of(per_monitor, "readings")
    return (per_monitor.where(F.col("readings") >= total * min_share)
            .select("monitor_id", "readings", (F.col("readings") / total).alias("share")))


def last_reading(readings: DataFrame) -> DataFrame:
    return readings.groupBy("monitor_id").agg(F.max("ts").alias("last_ts"))
