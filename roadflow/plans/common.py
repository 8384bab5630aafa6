"""Shared inputs of the jobs: tables read from a data folder and the minute history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.operators import feed as FD
from roadflow.operators import history as H
from roadflow.operators import legacy as LG
from roadflow.session import checkpoint_root, use_utc
from roadflow.sources import tables as TB


def prepare(spark: SparkSession) -> None:
    use_utc(spark)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated feed readings."""
    prepare(spark)
    return FD.valid_readings(TB.messages(spark, data_dir))


def feed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return FD.minute_buckets(TB.messages(spark, data_dir))


def legacy_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return LG.legacy_import(TB.bucket_log(spark, data_dir))


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Jobs that read an intermediate in several branches (self-joins, window plus
    aggregate) then scan the checkpoint instead of recomputing it per branch, and a
    lost executor costs a re-read, not a recomputation from the raw feed.
    """
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def merged_history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The merged minute history: legacy import and feed buckets, the feed winning.

    ``start`` and ``end`` (datetimes or constant columns) restrict it to the minutes that start in
    ``[start, end)``, and both scans to the records that can belong to them.
    """
    prepare(spark)
    legacy = LG.legacy_import(TB.bucket_log(spark, data_dir, start, end))
    feed = FD.minute_buckets(TB.messages(spark, data_dir, start, end))
    return H.scan(H.merge_buckets(legacy, feed), start, end)


def history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """:func:`merged_history`, computed once for jobs that read it in more than one branch."""
    return materialize(spark, merged_history(spark, data_dir, start, end))
