"""The live forecast service: every minute is forecast with what was known before it.

A reading is known from its delivery on: the latest time stamped on any record of its feed partition
up to its own. For a forecast of minute ``t`` it counts only if that lies before ``t``. So totals are
kept per minute and per number of minutes after it, ``after=1`` for those that the next minute's
forecast may use, and so on; ``after=0`` holds all readings, for the class observed in the end.

All totals only add up, so the result does not depend on how the feed is cut into batches, and a
reading delivered late changes no forecast of a minute before its delivery.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadflow.functions import speed as S
from roadflow.functions import time as T
from roadflow.operators import features as FT
from roadflow.operators import models as MD
from roadflow.operators.feed import aggregate_speeds
from roadflow.session import adaptive, path_exists
from roadflow.sources.store import BucketStore
from roadflow.streaming import feed as SF
from roadflow.streaming.derived import hours_around, latest_per_key, write_batch

OFFSETS = 100_000


def with_delivery(records: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add ``delivered``: the latest ``arrival_ts`` of the record's partition up to its offset, earlier batches included.

    ``clocks`` has the latest one of each partition so far. Records are ordered in runs of offsets,
    and a small table carries the latest time from run to run.
    """
    rows = records.withColumn("_run", F.floor(F.col("msg_offset") / OFFSETS))
    runs = (rows.groupBy("msg_partition", "_run").agg(F.max("arrival_ts").alias("_latest"))
            .join(clocks, "msg_partition", "left"))
    earlier = Window.partitionBy("msg_partition").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("msg_partition", "_run", F.greatest(F.max("_latest").over(earlier), "clock").alias("_before"))
    within = Window.partitionBy("msg_partition", "_run").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_latest", F.max("arrival_ts").over(within)).join(runs, ["msg_partition", "_run"])
            .withColumn("delivered", F.greatest("_latest", "_before")).drop("_run", "_latest", "_before"))


class LiveForecasts:
    """Forecasts of all targets with a model, kept under ``root`` while the feed runs.

    ``registry`` is a function that reads the model versions. It is called for every batch, so a new
    model answers without a restart, for minutes from its version time on.
    """

    def __init__(self, root: str, registry: Callable[[SparkSession], DataFrame], lags: int = FT.LAGS,
                 neighbors: int = FT.NEIGHBORS, compact_every: int = 720):
        self.clocks, self.path, self.checkpoint = (os.path.join(root, x) for x in ("clocks", "forecasts", "checkpoint"))
        self.stores = [BucketStore(os.path.join(root, f"after={k}")) for k in range(lags + 1)]
        self.registry, self.lags, self.neighbors, self.compact_every = registry, lags, neighbors, compact_every

    def _clocks(self, spark: SparkSession, batch_id: int) -> DataFrame:
        path, schema = f"{self.clocks}/{batch_id}", "msg_partition int, clock timestamp"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the times of runs and for the records; the stream computes it once
        try:
            with adaptive(batch.sparkSession):
                self._update(batch, batch_id)
        finally:
            batch.unpersist()

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = self._clocks(spark, batch_id - 1)
        records = with_delivery(batch, known).select("msg_partition", "arrival_ts", "delivered", "monitor_id", "speed",
                                                     "reason_code").persist()
        latest = records.select("msg_partition", F.col("delivered").alias("clock")).unionByName(known)
        latest.groupBy("msg_partition").agg(F.max("clock").alias("clock")).write.mode("overwrite").parquet(f"{self.clocks}/{batch_id}")
        readings = records.where("reason_code = 0").withColumnRenamed("arrival_ts", "ts")
        for after, store in enumerate(self.stores):
            minute = T.shift_minutes(T.minute_start(F.col("ts")), after)
            totals = aggregate_speeds(readings.where(F.col("delivered") < minute) if after else readings)
            store.upsert(totals, batch_id)
        touched = readings.select("monitor_id", T.minute_start(F.col("ts")).alias("bucket_start")).distinct()
        touched = touched.coalesce(spark.sparkContext.defaultParallelism).persist()  # small, and read for every lag
        hours = hours_around(touched, self.lags)
        if hours:
            write_batch(self._forecasts(spark, touched, hours), self.path, batch_id)
            if batch_id and batch_id % self.compact_every == 0:
                for store in self.stores:
                    store.compact_days(spark, batch_id)
        touched.unpersist()
        records.unpersist()

    def _forecasts(self, spark: SparkSession, touched: DataFrame, hours: list[int]) -> DataFrame:
        """Forecasts of the minutes that look back on touched ones, each with the model of its time."""
        own = Window.partitionBy("target_id").orderBy("version")
        models = (self.registry(spark).select("target_id", "version", "neighbors", "weights").dropDuplicates(["target_id", "version"])
                  .withColumn("until", F.lead("version").over(own)))
        entries = models.select("target_id", "version", "until", F.posexplode("neighbors").alias("_position", "monitor_id"))
        current = (F.col("version") <= F.col("bucket_start")) & (F.col("until").isNull() | (F.col("bucket_start") < F.col("until")))

        def at(rows: DataFrame, after: int) -> DataFrame:
            return (rows.withColumn("bucket_start", T.shift_minutes("bucket_start", after)).join(entries, "monitor_id").where(current)
                    .withColumn("_slot", (self.lags - after) * self.neighbors + F.col("_position")))

        key = ["target_id", "version", "bucket_start"]
        slots = affected = None
        for after, store in list(enumerate(self.stores))[1:]:
            speeds = store.current(spark, hours=hours).select("monitor_id", "bucket_start", S.mean_speed().alias("mean_speed"))
            found, keys = at(speeds, after).select(*key, "_slot", "mean_speed"), at(touched, after).select(*key)
            slots = found if slots is None else slots.unionByName(found)
            affected = keys if affected is None else affected.unionByName(keys)
        grouped = (slots.join(affected.distinct(), key, "left_semi").groupBy(*key)
                   .agg(*FT.slot_aggregates(self.lags, self.neighbors)))
        features = FT.assemble_features(grouped, self.lags, self.neighbors, S.FILL_SPEED)
        return (MD.score(features.join(models.select("target_id", "version", "weights"), ["target_id", "version"]))
                .select("target_id", "bucket_start", "version", "predicted_class", "status"))

    def start(self, messages: DataFrame, available_now: bool = False, every: str = "5 seconds") -> StreamingQuery:
        """Start the service; a restart resumes from its checkpoint."""
        writer = (SF.decoded_stream(messages).writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", self.checkpoint))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()

    def view(self, spark: SparkSession) -> DataFrame:
        """All forecasts so far with the class observed in their minute, null where the target has no readings."""
        observed = self.stores[0].current(spark).select(F.col("monitor_id").alias("target_id"), "bucket_start",
                                                        S.speed_class(S.mean_speed()).alias("observed_class"))
        return latest_per_key(spark.read.parquet(self.path), ["target_id", "bucket_start"]).join(
            observed, ["target_id", "bucket_start"], "left")
