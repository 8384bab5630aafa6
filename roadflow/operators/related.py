"""Related monitors found in the history: whose speeds run ahead of a monitor's own.

Every monitor is compared with every other at several lags, so the work grows with the square of
their number. Monitors are dealt into blocks, and one task compares one block with another: it reads
their speeds in order of time, a few hours at a time, and adds up matrix products. What it holds
depends on the size of a block, not on the length of the history, and no pair of speeds is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import speed as S
from roadflow.functions import time as T
from roadflow.session import checkpoint_root

BLOCK = 512  # monitors
MIN_BLOCKS = 8  # so that a few monitors with a long history are shared out as well
SPAN = 240  # minutes that a row of packed speeds covers
MIN_PAIRS = 30
PACKED = ["monitor_id", "span", "minutes", "speeds"]


def packed_speeds(history: DataFrame) -> DataFrame:
    """``monitor_id, span, minutes, speeds``: mean speeds of four hours in one row, minutes counted from the span's start."""
    minute = F.floor(T.epoch_seconds("bucket_start") / T.MINUTE)
    rows = history.select("monitor_id", F.floor(minute / SPAN).alias("span"),
                          F.struct(F.pmod(minute, F.lit(SPAN)).cast("int").alias("minute"), S.mean_speed().alias("speed")).alias("_at"))
    return (rows.where("_at.speed is not null").groupBy("monitor_id", "span").agg(F.collect_list("_at").alias("_all"))
            .select("monitor_id", "span", F.col("_all.minute").alias("minutes"), F.col("_all.speed").alias("speeds")))


def _make_comparison(lags: int, top: int, min_pairs: int, span_minutes: int):
    """The comparison of two blocks, shipped to tasks by value: they need NumPy, not this package."""

    class Side:
        """The monitors of one block met so far. Speeds are told from each monitor's first one, which keeps sums small."""

        def __init__(self):
            self.places, self.first = {}, []

        def matrix(self, rows: list) -> tuple[np.ndarray, np.ndarray]:
            for row in rows:
                if row.monitor_id not in self.places:
                    self.places[row.monitor_id] = len(self.places)
                    self.first.append(row.speeds[0])
            speeds, known = np.zeros((2, len(self.places), span_minutes))
            for row in rows:
                place = self.places[row.monitor_id]
                speeds[place, row.minutes] = row.speeds - self.first[place]
                known[place, row.minutes] = 1.0
            return speeds, known

    def best(sums: np.ndarray, late: Side, early: Side) -> pd.DataFrame:
        n, x, y, xx, yy, xy = sums
        with np.errstate(divide="ignore", invalid="ignore"):
            spread_x, spread_y = xx - x * x / n, yy - y * y / n
            r = (xy - x * y / n) / np.sqrt(spread_x * spread_y)
        # what rounding leaves of a constant side is no spread
        r[(n < min_pairs) | ~(spread_x > 1e-11 * xx) | ~(spread_y > 1e-11 * yy)] = -np.inf
        ids, others = np.array(list(late.places), object), np.array(list(early.places), object)
        order = np.argsort(others)
        score, lag = r.max(axis=0)[:, order], r.argmax(axis=0)[:, order] + 1
        score[ids[:, None] == others[order]] = -np.inf
        chosen = np.argsort(-score, axis=1, kind="stable")[:, :top]
        rows = np.repeat(np.arange(len(ids)), chosen.shape[1])
        found = pd.DataFrame({"target_id": ids[rows], "neighbor_id": others[order][chosen.ravel()],
                              "lag": lag[rows, chosen.ravel()], "correlation": score[rows, chosen.ravel()]})
        found["correlation"] = found["correlation"].clip(upper=1.0)
        return found[found["correlation"] > -np.inf]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, tile in groupby(rows, key=lambda row: (row.late_block, row.early_block)):
            late, early, before = Side(), Side(), None
            sums = np.zeros((6, lags, 0, 0))
            for span, part in groupby(tile, key=lambda row: row.span):
                part = list(part)
                x, has_x = late.matrix([row for row in part if row.is_late])
                y, has_y = early.matrix([row for row in part if not row.is_late])
                grown = [(0, 0), (0, 0), (0, len(x) - sums.shape[2]), (0, len(y) - sums.shape[3])]
                sums = np.pad(sums, grown) if any(more for _, more in grown) else sums
                # the last minutes of the span before, for the first ones of this
                tail = np.zeros((2, len(y), lags))
                if before is not None and before[0] == span - 1:
                    tail[:, :before[1].shape[1]] = before[1]
                before = span, np.stack([y, has_y])[:, :, -lags:]
                y, has_y = np.hstack([tail[0], y]), np.hstack([tail[1], has_y])
                for k in range(1, lags + 1):
                    at = slice(lags - k, lags - k + span_minutes)
                    b, has_b = y[:, at].T, has_y[:, at].T
                    for total, left, right in zip(sums[:, k - 1], (has_x, x, has_x, x * x, has_x, x),
                                                  (has_b, has_b, b, has_b, b * b, b)):
                        total += left @ right
            if sums.size:
                yield best(sums, late, early)

    return compare


def related_monitors(history: DataFrame, lags: int = 3, others: int = 4, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Each monitor's neighbour list: itself and the ``others`` monitors whose earlier speeds correlate best with its own.

    For a lag of 1 to ``lags`` minutes, the monitor's mean speed at each minute is paired with the
    other's that many minutes before, where both exist. The score is the largest Pearson correlation
    of any lag with at least ``min_pairs`` pairs and no constant side; equal scores go to the smaller
    lag and monitor. Monitors with fewer than ``others`` scored ones get no list.

    Columns: target_id, position (by neighbor_id), neighbor_id, lag, correlation; the last two are
    null for the monitor itself.
    """
    checkpoint_root(history.sparkSession)
    packed = packed_speeds(history).checkpoint()
    blocks = max(MIN_BLOCKS, -(-packed.select("monitor_id").distinct().count() // BLOCK))
    dealt = packed.withColumn("_own", F.pmod(F.xxhash64("monitor_id"), F.lit(blocks)).cast("int"))
    sides = (dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("is_late", F.explode(F.array(F.lit(True), F.lit(False))))
             .select(F.when(F.col("is_late"), F.col("_own")).otherwise(F.col("_other")).alias("late_block"),
                     F.when(F.col("is_late"), F.col("_other")).otherwise(F.col("_own")).alias("early_block"),
                     "is_late", *PACKED))
    scored = (sides.repartition("late_block", "early_block").sortWithinPartitions("late_block", "early_block", "span")
              .mapInPandas(_make_comparison(lags, others, min_pairs, SPAN),
                           "target_id string, neighbor_id string, lag int, correlation double"))
    # at most ``others`` rows of each block reach a monitor's list
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("correlation")).alias("_rank"), "neighbor_id", "lag", "correlation")))
    entry = "array<struct<neighbor_id: string, lag: int, correlation: double>>"
    chosen = F.transform(F.slice("_ranked", 1, others), lambda x: F.struct(x["neighbor_id"], x["lag"], x["correlation"])).cast(entry)
    own = F.array(F.struct("target_id", F.lit(None), F.lit(None))).cast(entry)
    return (scored.groupBy("target_id").agg(ranked.alias("_ranked")).where(F.size("_ranked") >= others)
            .select("target_id", F.posexplode(F.array_sort(F.concat(chosen, own))).alias("position", "_entry"))
            .select("target_id", "position", "_entry.neighbor_id", "_entry.lag", "_entry.correlation"))
