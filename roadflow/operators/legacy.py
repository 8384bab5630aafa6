"""Import of the older key-value minute store.

The store's write log holds ``(write_seq, key, field, value, written_at)``. For each
(key, field) only the latest write counts -- greatest ``written_at``, ties by greatest
``write_seq`` -- even when that write is bad. Accepted writes become buckets; the rest
are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import kv as KV


def latest_writes(log: DataFrame) -> DataFrame:
    """The latest write of every (key, field), via a map-side-combined ``max`` of a struct."""
    latest = F.max(F.struct("written_at", "write_seq", "value")).alias("_w")
    return (log.groupBy("key", "field").agg(latest)
            .select(F.col("_w.write_seq").alias("write_seq"), "key", "field",
                    F.col("_w.value").alias("value"), F.col("_w.written_at").alias("written_at")))


def classify_writes(latest: DataFrame) -> DataFrame:
    fields = KV.unpack("key", "field", "value")
    return latest.select("*", *[c.alias(n) for n, c in fields.items() if n != "monitor_id"],
                         fields["monitor_id"].alias("monitor_id"))


def legacy_import(log: DataFrame) -> DataFrame:
    """Accepted latest writes as buckets (monitor_id, bucket_start, speed_sum, vehicle_count)."""
    return (classify_writes(latest_writes(log)).where(F.col("reason").isNull())
            .select("monitor_id", "bucket_start", "speed_sum", "vehicle_count"))


def legacy_rejects(log: DataFrame) -> DataFrame:
    """Latest writes that cannot be imported, copied whole, with the first failing reason."""
    return (classify_writes(latest_writes(log)).where(F.col("reason").isNotNull())
            .select("write_seq", "key", "field", "value", "written_at", "reason"))


def to_kv(buckets: DataFrame) -> DataFrame:
    """Buckets in the key-value layout: key ``yyyyMMdd_<id>``, field ``HHmm``, value ``sum_count``."""
    return buckets.select(KV.storage_key("monitor_id", "bucket_start").alias("key"),
                          KV.minute_field("bucket_start").alias("field"),
                          KV.pack_value().alias("value"))
