"""Near-duplicate embeddings by spherical-cap filters.

Vectors are rotated and cut into blocks; every combination of one codeword per block is a
filter direction. A vector is listed under each filter whose direction it exceeds a threshold
for, which is decoded block by block without visiting all filters. Vectors that share a filter
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import saved
from roadflow.llm.components import components

BLOCKS = 4
# Filters a vector is listed under at least, in each of the independent rotations.
LISTED = 32
ROTATIONS = 2


def codes(dims: int, words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation of ``dims`` values and ``words`` unit codewords for each block."""
    rng = np.random.default_rng([seed, dims])
    rotation, _ = np.linalg.qr(rng.standard_normal((dims, dims)))
    book = rng.standard_normal((BLOCKS, words, -(-dims // BLOCKS)))
    return rotation, book / np.linalg.norm(book, axis=2, keepdims=True)


def listed_filters(vectors: np.ndarray, words: int, seed: int) -> list[np.ndarray]:
    """For each unit vector, the numbers of all filters it exceeds the threshold for.

    Filters built from blocks do not cover the sphere evenly. Where fewer than ``LISTED``
    filters reach a vector, its threshold drops to that of its ``LISTED`` best ones.
    """
    count, dims = vectors.shape
    rotation, book = codes(dims, words, seed)
    width = book.shape[2]
    parts = np.zeros((count, BLOCKS * width))
    parts[:, :dims] = vectors @ rotation
    parts = np.einsum("nbd,bwd->nbw", parts.reshape(count, BLOCKS, width), book)
    least = NormalDist(0, width ** -0.5).inv_cdf(1 - min(0.5, LISTED / words ** BLOCKS))
    out = []
    for a, b, c, d in parts:
        left, right = np.add.outer(a, b).ravel(), np.add.outer(c, d).ravel()
        best = np.add.outer(np.partition(left, -LISTED)[-LISTED:], np.partition(right, -LISTED)[-LISTED:])
        bound = min(least, np.partition(best, -LISTED, axis=None)[-LISTED])
        i, j = np.flatnonzero(left >= bound - right.max()), np.flatnonzero(right >= bound - left.max())
        x, y = np.nonzero(np.add.outer(left[i], right[j]) >= bound)
        out.append(i[x].astype(np.int64) * words ** 2 + j[y])
    return out


def listings(vectors: DataFrame, words: int) -> DataFrame:
    """``class_id, filter``: one row for each filter a vector (``class_id, embedding``) is listed under."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            ends, values = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy().astype(np.float64)
            for dims in np.unique(np.diff(ends)):
                rows = np.flatnonzero(np.diff(ends) == dims)
                block = values[ends[rows][:, None] + np.arange(dims)]
                block /= np.abs(block).max(1, keepdims=True)
                block /= np.linalg.norm(block, axis=1, keepdims=True)
                for seed in range(ROTATIONS):
                    found = listed_filters(block, words, seed)
                    keys = np.concatenate(found) * ROTATIONS + seed
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids[rows], [len(f) for f in found])), pa.array(keys),
                         pa.array(np.full(len(keys), dims, np.int32))], ["class_id", "filter", "dims"])

    return vectors.mapInArrow(decode, "class_id long, filter long, dims int")


def cosines(pairs: DataFrame) -> DataFrame:
    """``a, b, cosine`` in double precision for rows of ``a, b, x, y`` with vectors of equal length."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (batch.column(k).flatten().to_numpy().astype(np.float64) for k in (2, 3))
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            starts = np.r_[0, np.cumsum(lengths)[:-1]]
            for v in (x, y):
                v /= np.repeat(np.maximum.reduceat(np.abs(v), starts), lengths)
            dot, xx, yy = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(dot / np.sqrt(xx * yy))],
                                             ["a", "b", "cosine"])

    return pairs.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long, cosine double")


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group them.

    Returns ``vec_id, n_links, component_id, kept`` per input row: how many other rows it links
    with, the smallest id reachable through links, and whether that is its own. Vectors that are
    null, empty, all zero or hold null or non-finite values link with nothing; vectors of
    different lengths never link. Equal vectors are searched once and counted as often as they
    occur. The number of filters follows the number of vectors, so candidates per vector do not
    grow with the table.
    """
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"))
    usable = rows.where(x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0))
    classes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")))
    words = max(8, int(np.ceil((100 * classes.count()) ** (1 / BLOCKS))))
    lists = saved(listings(classes.select("class_id", "embedding"), words))
    shared = (lists.toDF("a", "filter", "dims").join(lists.toDF("b", "filter", "dims"), ["filter", "dims"])
              .where("a < b").select("a", "b").distinct())
    pairs = (shared.join(classes.select(F.col("class_id").alias("a"), F.col("embedding").alias("x")), "a")
             .join(classes.select(F.col("class_id").alias("b"), F.col("embedding").alias("y")), "b"))
    links = saved(cosines(pairs).where(F.col("cosine") >= threshold).select("a", "b"))
    both = links.union(links.select("b", "a")).toDF("class_id", "other")
    counts = (both.join(classes.select(F.col("class_id").alias("other"), F.col("copies").alias("others")), "other")
              .groupBy("class_id").agg(F.sum("others").alias("others")))
    groups = components(links).toDF("class_id", "component")
    named = classes.join(counts, "class_id", "left").join(groups, "class_id", "left")
    linked = usable.join(named, "embedding").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "class_id").alias("component_id"))
    single = (rows.where(x.isNull() | bad | ~F.exists(x, lambda v: v != 0))
              .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return linked.union(single).withColumn("kept", F.col("vec_id") == F.col("component_id"))
