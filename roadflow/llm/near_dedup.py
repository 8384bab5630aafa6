"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

Texts with equal shingle sets form one class. Classes that agree in a band of their signature
fall into one bucket; chains of buckets form families, and only within a family are full
shingle sets compared. Confirmed links are joined up to groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import saved
from roadflow.llm.components import components
from roadflow.llm.texts import BASE, mixed, shingle_sets

BANDS, ROWS = 36, 7
# Shingles that one comparison task holds on each of its two sides.
TILE_SHINGLES = 1_000_000


def superminhash(items: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of 64-bit hashes.

    Each item deals the values ``level + random`` to the places of its own random permutation,
    level by level; each place keeps its minimum. Once every place holds a value of the current
    level, later levels cannot lower any, so the work stops there.
    """
    signature = np.full(size, np.inf)
    order = None
    for level in range(size):
        draw = mixed(items + np.uint64((BASE * (level + 1)) % (1 << 64)))
        place = level + ((draw >> np.uint64(32)) % np.uint64(size - level)).astype(np.int64)
        if level:
            if order is None:
                order = np.tile(np.arange(size, dtype=np.int16), (len(items), 1))
                rows = np.arange(len(items))
                order[rows, last], order[:, 0] = 0, last
            chosen = order[rows, place]
            order[rows, place] = order[:, level]
            place = chosen
        last = place
        np.minimum.at(signature, place, level + (draw & np.uint64(0xFFFFFFFF)) / 2.0 ** 32)
        if signature.max() < level + 1:
            break
    return signature


def profiles(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands``: a digest of each document's shingle set and its band hashes."""
    weights = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for items in shingle_sets(batch.column(1), words, lower=True):
                sizes.append(len(items))
                keys.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                if len(items):
                    values = superminhash(items).view(np.uint64).reshape(BANDS, ROWS)
                    bands.append(mixed((mixed(values) * weights).sum(1, dtype=np.uint64)).view(np.int64))
            ends = np.r_[0, np.cumsum(np.array(sizes) > 0) * BANDS].astype(np.int32)
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(ends, values)], ["doc_id", "n_shingles", "set_key", "bands"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(profile, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                  threshold: int) -> Iterator[tuple[int, int]]:
    """Index pairs (one in ``left``, one in ``right``) with 100 * intersection >= threshold * union.

    Pairs already joined through earlier ones may be left out. With the shingles of all sets in one
    order, the rarest first, two such sets share one of their first few: more than that many cannot
    be missing from either. Only sets that share one of these are compared, and in full.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, found, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    items = rank[found]
    items = items[np.lexsort((items, owner))]
    start = np.cumsum(sizes) - sizes
    leading = sizes - -(-threshold * sizes // 100) + 1
    first = (np.arange(len(items)) - start[owner] < leading[owner]) & right[owner]
    order = np.argsort(items[first], kind="stable")
    keys, holder = items[first][order], owner[first][order]
    group, members, mine = np.arange(len(sets)), {}, np.zeros(len(counts), bool)
    for i in np.flatnonzero(left):
        own = items[start[i]:start[i] + sizes[i]]
        low, high = (np.searchsorted(keys, own[:leading[i]], side) for side in ("left", "right"))
        near = np.unique(np.concatenate([holder[a:b][group[holder[a:b]] != group[i]] for a, b in zip(low, high)]))
        near = near[(100 * sizes[near] >= threshold * sizes[i]) & (100 * sizes[i] >= threshold * sizes[near])]
        near = near[(near > i) | ~(left[near] & right[i])]  # the others were compared from their side
        mine[own] = True
        for part in np.split(near, np.flatnonzero(np.diff(np.cumsum(sizes[near]) // 2_000_000)) + 1):
            part = part[group[part] != group[i]]
            if not len(part):
                continue
            ends = np.cumsum(sizes[part])
            theirs = items[np.arange(ends[-1]) + np.repeat(start[part] - ends + sizes[part], sizes[part])]
            both = np.add.reduceat(mine[theirs], ends - sizes[part], dtype=np.int64)
            for j in part[100 * both >= threshold * (sizes[i] + sizes[part] - both)]:
                a, b = group[i], group[j]
                if a != b:
                    # the smaller group takes the name of the larger one
                    ours, others = members.pop(a, [a]), members.pop(b, [b])
                    if len(ours) < len(others):
                        a, ours, others = b, others, ours
                    group[others] = a
                    ours.extend(others)
                    members[a] = ours
                    yield int(i), int(j)
        mine[own] = False


def confirmed_links(members: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links between members (``family, doc_id, text, n_shingles``) that hold on full shingle sets.

    A family larger than one task's share is dealt into tiles, and each pair of tiles is
    compared by one task. Links that earlier ones of the task imply are left out.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("tiles"))
    tiled = (members.join(sizes, "family").withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("family", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                     "tile", "doc_id", "text"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        sets = list(shingle_sets(pa.array(group["text"], pa.string()), words, lower=True))
        ids, tile = group["doc_id"].to_numpy(), group["tile"].to_numpy()
        pairs = list(similar_pairs(sets, tile == group["low"].iloc[0], tile == group["high"].iloc[0], threshold))
        return pd.DataFrame([(ids[i], ids[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    return tiled.groupBy("family", "low", "high").applyInPandas(compare, "a long, b long")


def near_copies(docs: DataFrame, words: int = 5, threshold: int = 85, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` percent or more.

    Returns ``doc_id, n_shingles, component_id, kept`` per input row: the distinct runs of
    ``words`` words (A-Z in lower case), the smallest id reachable through links, and whether
    that is the row's own id. A text with fewer words is one run; a text that is null or has no
    words links with nothing. Rows that repeat an id count as one document.

    With 36 bands of 7 values, a pair at 85 percent is missed with a probability of about one in
    a million, and one at 80 percent of two in 10,000. Every pair that is linked was compared in full.
    """
    found = saved(profiles(docs, words, id_col, text_col))
    classes = (found.where("n_shingles > 0").groupBy("set_key")
               .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"),
                    F.first("n_shingles").alias("n_shingles")))
    classes = saved(classes)
    buckets = classes.select("class_id", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("class_id").alias("hub"), F.max("class_id").alias("top")).where("hub < top")
    families = components(buckets.join(hubs, "bucket").where("class_id != hub").select("class_id", "hub"))
    families = families.union(families.select("component", "component").distinct())
    members = (families.toDF("doc_id", "family")
               .join(classes.select(F.col("class_id").alias("doc_id"), "n_shingles"), "doc_id")
               .join(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id"))
    groups = components(confirmed_links(members, words, threshold)).toDF("class_id", "component_id")
    named = classes.select("set_key", "class_id").join(groups, "class_id", "left")
    return (found.drop("bands").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, threshold: int = 85, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay: one document of each group, with all columns.

    Rows without an id stay, as no group can name them.
    """
    gone = near_copies(docs, words, threshold, id_col, text_col).where("not kept")
    return docs.join(gone.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti").select(*docs.columns)
