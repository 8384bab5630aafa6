"""Jams that spread between related monitors, traced back to where each began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import time as T
from roadflow.session import checkpoint_root

EPISODE = ["monitor_id", "start_minute"]


def related_monitors(links: DataFrame) -> DataFrame:
    """``monitor_id, other``: pairs of different monitors, in both directions, of which one lists the other."""
    pairs = links.where("target_id != neighbor_id")
    return (pairs.select(F.col("target_id").alias("monitor_id"), F.col("neighbor_id").alias("other"))
            .union(pairs.select("neighbor_id", "target_id")).distinct())


def episode_sources(episodes: DataFrame, links: DataFrame, max_lag: int = 3) -> DataFrame:
    """Each episode with the related monitor's episode it follows (``to_monitor, to_minute``).

    A source started 1 to ``max_lag`` minutes earlier; the latest one counts, then the smallest
    monitor id. Episodes without a source are left out. Candidates are looked up by monitor and
    minute, so a monitor with many episodes is spread over its minutes.
    """
    starts = episodes.select(F.col("monitor_id").alias("to_monitor"), F.col("start_minute").alias("to_minute"))
    lag = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag")
    return (episodes.select(*EPISODE).join(related_monitors(links), "monitor_id")
            .select(*EPISODE, F.col("other").alias("to_monitor"), lag)
            .withColumn("to_minute", T.shift_minutes("start_minute", -F.col("lag")))
            .join(starts, ["to_monitor", "to_minute"])
            .groupBy(*EPISODE).agg(F.min(F.struct("lag", "to_monitor", "to_minute")).alias("source"))
            .select(*EPISODE, "source.to_monitor", "source.to_minute"))


def jam_waves(episodes: DataFrame, links: DataFrame, max_lag: int = 3) -> DataFrame:
    """One row per episode that follows no other, with all the episodes that lead back to it.

    Every episode points at its source. Each step replaces a pointer by the pointer of the
    episode it leads to, which doubles its reach, so a chain of n links takes about log2(n)
    steps. Episodes that have reached their origin are not joined again.
    """
    checkpoint_root(episodes.sparkSession)
    episodes = episodes.select(*EPISODE, "end_minute").checkpoint()
    sources = episode_sources(episodes, links, max_lag)
    follows = F.col("to_monitor").isNotNull()
    paths = (episodes.join(sources, EPISODE, "left")
             .select(*EPISODE, "end_minute", F.coalesce("to_monitor", "monitor_id").alias("to_monitor"),
                     F.coalesce("to_minute", "start_minute").alias("to_minute"),
                     follows.cast("long").alias("links"), (~follows).alias("settled"))
             .checkpoint())
    while not paths.where("not settled").isEmpty():
        ahead = paths.select(F.col("monitor_id").alias("to_monitor"), F.col("start_minute").alias("to_minute"),
                             F.col("to_monitor").alias("next_monitor"), F.col("to_minute").alias("next_minute"),
                             F.col("links").alias("more"), F.col("settled").alias("reached"))
        moved = (paths.where("not settled").join(ahead, ["to_monitor", "to_minute"])
                 .select(*EPISODE, "end_minute", F.col("next_monitor").alias("to_monitor"),
                         F.col("next_minute").alias("to_minute"), (F.col("links") + F.col("more")).alias("links"),
                         F.col("reached").alias("settled")))
        paths = paths.where("settled").union(moved).checkpoint()
    return (paths.groupBy(F.col("to_monitor").alias("monitor_id"), F.col("to_minute").alias("start_minute"))
            .agg(F.count("*").alias("episodes"), F.countDistinct(paths["monitor_id"]).alias("monitors"),
                 F.max("end_minute").alias("end_minute"), F.max("links").alias("longest_chain")))
