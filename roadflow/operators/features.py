"""Lagged neighbour features for speed-class models.

A forecast target has an ordered list of related monitors (positions 0..N-1, repeats
allowed). The feature vector for minute ``t`` holds the mean speed of list entry ``p``
at minute ``t - k`` in slot ``(L - k) * N + p`` for ``k = 1..L``: oldest minute first,
then position. A minute without a history row contributes the fill speed (60.0, a clear
road); an observed mean of 0 stays 0. Minutes are full timestamps, so lags cross
midnight, and data at or after ``t`` never enters the features of ``t``.

History is sparse in time, so lags are not previous rows. Each history row is instead
shifted forward by 1..L minutes and grouped on the shifted minute: the cost follows the
observed rows, needs no dense calendar, and every group holds at most L * N + 1 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions import speed as S
from roadflow.functions import time as T

LAGS = 3
NEIGHBORS = 5


def slot_count(lags: int = LAGS, neighbors: int = NEIGHBORS) -> int:
    return lags * neighbors


def neighbor_history(history: DataFrame, lists: DataFrame) -> DataFrame:
    """Every list row (target, position, neighbour) paired with the neighbour's history rows.

    Spark broadcasts the lists when they are small, and splits a busy neighbour's rows otherwise.
    """
    entries = lists.select("target_id", "position", "neighbor_id")
    return (history.join(entries, history["monitor_id"] == entries["neighbor_id"])
            .select("target_id", "position", "neighbor_id", "bucket_start", "speed_sum", "vehicle_count",
                    S.mean_speed().alias("mean_speed")))


def lag_slot_rows(history: DataFrame, lists: DataFrame, lags: int = LAGS,
                  neighbors: int = NEIGHBORS) -> DataFrame:
    """(target_id, bucket_start = t, slot, mean_speed) for every observed lagged value."""
    nh = neighbor_history(history, lists).where(
        (F.col("position") >= 0) & (F.col("position") < neighbors))
    k = F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("_k")
    return (nh.select("target_id", "position", "bucket_start", "mean_speed", k)
            .select("target_id", T.shift_minutes("bucket_start", F.col("_k")).alias("bucket_start"),
                    ((lags - F.col("_k")) * neighbors + F.col("position")).alias("_slot"),
                    "mean_speed"))


def slot_aggregates(lags: int, neighbors: int) -> list:
    """One ``max`` per feature slot over rows tagged ``_slot``: a fixed-width pivot that
    combines map-side (each slot has at most one value per group)."""
    return [F.max(F.when(F.col("_slot") == j, F.col("mean_speed"))).alias(f"_s{j}")
            for j in range(slot_count(lags, neighbors))]


def assemble_features(grouped: DataFrame, lags: int, neighbors: int, fill: float) -> DataFrame:
    """Slot columns into ``slots`` (nulls kept), ``features`` (fill for nulls) and ``observed``."""
    n = slot_count(lags, neighbors)
    raw = F.array(*[F.col(f"_s{j}") for j in range(n)])
    return (grouped.withColumn("slots", raw)
            .withColumn("features", F.transform("slots", lambda x: F.coalesce(x, F.lit(fill))))
            .withColumn("observed", F.size(F.filter("slots", lambda x: x.isNotNull())).cast("long"))
            .drop(*[f"_s{j}" for j in range(n)]))


def labelled_examples(history: DataFrame, lists: DataFrame, lags: int = LAGS, neighbors: int = NEIGHBORS,
                      fill: float = S.FILL_SPEED, start=None, end=None) -> DataFrame:
    """One example per target and minute ``t`` at which the target itself has a history row.

    The label is that minute's speed class, looked up by target id whether or not the
    target is in its own list. Label rows and lagged rows are unioned and grouped once on
    (target, t), so the whole build is one shuffle. ``start``/``end`` (inclusive) restrict
    the example minutes and prune the history read to ``[start - lags, end]``.

    Columns: target_id, bucket_start, features, label, slots (nulls where unobserved),
    observed (count of observed slots).
    """
    hist = history
    if start is not None:
        hist = hist.where(F.col("bucket_start") >= T.shift_minutes(F.lit(start).cast("timestamp"), -lags))
    if end is not None:
        hist = hist.where(F.col("bucket_start") <= F.lit(end).cast("timestamp"))
    targets = lists.select("target_id").distinct()
    labels = (hist.join(targets, hist["monitor_id"] == targets["target_id"])
              .select("target_id", "bucket_start", F.lit(-1).alias("_slot"),
                      S.speed_class(S.mean_speed()).alias("mean_speed")))
    slots = lag_slot_rows(hist, lists, lags, neighbors)
    both = (labels.select("target_id", "bucket_start", "_slot", F.col("mean_speed").cast("double"))
            .unionByName(slots))
    if start is not None:
        both = both.where(F.col("bucket_start") >= F.lit(start).cast("timestamp"))
    if end is not None:
        both = both.where(F.col("bucket_start") <= F.lit(end).cast("timestamp"))
    grouped = (both.groupBy("target_id", "bucket_start")
               .agg(F.max(F.when(F.col("_slot") == -1, F.col("mean_speed"))).cast("int").alias("label"),
                    *slot_aggregates(lags, neighbors))
               .where(F.col("label").isNotNull()))
    return assemble_features(grouped, lags, neighbors, fill).select(
        "target_id", "bucket_start", "features", "label", "slots", "observed")


def unlabelled_features(history: DataFrame, lists: DataFrame, lags: int = LAGS, neighbors: int = NEIGHBORS,
                        fill: float = S.FILL_SPEED) -> DataFrame:
    """Feature vectors for every (target, t) where some list entry has a row in t-L..t-1."""
    slots = lag_slot_rows(history, lists, lags, neighbors)
    grouped = slots.groupBy("target_id", "bucket_start").agg(*slot_aggregates(lags, neighbors))
    return assemble_features(grouped, lags, neighbors, fill).select("target_id", "bucket_start", "features", "observed")


def point_features(points: DataFrame, lists: DataFrame, history: DataFrame, id_cols: list[str],
                   lags: int = LAGS, neighbors: int = NEIGHBORS, fill: float = S.FILL_SPEED) -> DataFrame:
    """Feature vectors for requested points ``(id_cols..., target_id, bucket_start)``.

    Each point expands into its L * N lookups (list entry, minute), which are left-joined
    to the history on (monitor, minute) -- a key spread over all minutes, so busy monitors
    do not skew it -- and folded back per point. A point with no history still gets a
    vector of fill values.
    """
    entries = (lists.select("target_id", "position", "neighbor_id")
               .where((F.col("position") >= 0) & (F.col("position") < neighbors)))
    k = F.explode(F.sequence(F.lit(1), F.lit(lags))).alias("_k")
    lookups = (points.select(*id_cols, "target_id", "bucket_start")
               .join(entries, "target_id")
               .select(*id_cols, "target_id", "bucket_start", "position", "neighbor_id", k)
               .withColumn("_slot", (lags - F.col("_k")) * neighbors + F.col("position"))
               .withColumn("_at", T.shift_minutes("bucket_start", -F.col("_k"))))
    hist = history.select(F.col("monitor_id").alias("neighbor_id"), F.col("bucket_start").alias("_at"),
                          S.mean_speed().alias("mean_speed"))
    joined = lookups.join(hist, ["neighbor_id", "_at"], "left")
    grouped = (joined.groupBy(*id_cols).agg(*slot_aggregates(lags, neighbors)))
    base = points.select(*id_cols, "target_id", "bucket_start")
    with_feats = base.join(grouped, id_cols, "left")
    return assemble_features(with_feats, lags, neighbors, fill)


def lagged_speeds(examples: DataFrame, lists: DataFrame, lags: int = LAGS,
                  neighbors: int = NEIGHBORS) -> DataFrame:
    """One row per example, list position and lag, with the mean speed at exactly t - lag
    (null when that minute has no row), read back from the example's raw slots."""
    entries = lists.select("target_id", "position", "neighbor_id")
    slot = F.explode(F.sequence(F.lit(0), F.lit(slot_count(lags, neighbors) - 1))).alias("_slot")
    exploded = examples.select("target_id", "bucket_start", "slots", slot)
    return (exploded
            .select("target_id", "bucket_start",
                    (F.col("_slot") % neighbors).cast("int").alias("position"),
                    (F.lit(lags) - (F.col("_slot") / neighbors).cast("int")).cast("int").alias("lag"),
                    F.element_at("slots", F.col("_slot") + 1).alias("mean_speed"))
            .join(entries, ["target_id", "position"])
            .select("target_id", "bucket_start", "position", "lag", "neighbor_id", "mean_speed"))


def lookback(examples: DataFrame, as_of, hours: int = 1, lags: int = LAGS) -> DataFrame:
    """Examples of the last ``hours`` before ``as_of`` (floored to its minute): label minutes
    from ``as_of - (60 * hours - lags)`` minutes to ``as_of``, both ends included."""
    end = T.minute_start(F.lit(as_of).cast("timestamp"))
    start = T.shift_minutes(end, -(60 * hours - lags))
    return examples.where((F.col("bucket_start") >= start) & (F.col("bucket_start") <= end))


def lookback_bounds(as_of, hours: int = 1, lags: int = LAGS):
    """The (start, end) label minutes of :func:`lookback` as Python datetimes."""
    import datetime as dt
    ts = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    end = ts.replace(second=0, microsecond=0)
    return end - dt.timedelta(minutes=60 * hours - lags), end


def select_targets(rows: DataFrame, targets: DataFrame | list[str] | None) -> DataFrame:
    """Rows of the targets named in a list or a one-column frame; all rows for None."""
    if targets is None:
        return rows
    if not isinstance(targets, DataFrame):
        return rows.where(F.col("target_id").isin(list(targets)))
    ids = targets.select(F.col(targets.columns[0]).alias("target_id")).distinct()
    return rows.join(ids, "target_id", "left_semi")


def ordered_lists(links: DataFrame) -> DataFrame:
    """Each target's neighbour ids as an array ordered by position (repeats kept)."""
    return (links.groupBy("target_id")
            .agg(F.sort_array(F.collect_list(F.struct("position", "neighbor_id"))).alias("_l"))
            .select("target_id", F.col("_l.neighbor_id").alias("neighbors")))


def lists_from_models(models: DataFrame) -> DataFrame:
    """(target_id, position, neighbor_id) rows from a model table's ``neighbors`` arrays."""
    return models.select("target_id", F.posexplode("neighbors").alias("position", "neighbor_id"))
