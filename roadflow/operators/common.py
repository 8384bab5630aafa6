"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions import time as T

def total_of(df: DataFrame, column: str) -> Column:
    """The sum of ``column`` over all rows of ``df`` as a scalar subquery.

    Spark runs the global aggregate once (combined map-side) and uses its single value as
    a constant in the outer plan -- no join, no single-partition window.
    """
    return df.select(F.sum(column)).scalar()


def carry_forward(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                  include_current: bool = True, chunk_seconds: int = T.DAY) -> DataFrame:
    """Per key, the last non-null ``value`` in ``order`` up to each row (a forward fill).

    Ordered scans are done in two levels so no task ever holds a whole key: rows are
    windowed within (key, time chunk) -- by default one UTC day -- and each chunk's last
    value is carried across chunks by a window over the small per-chunk table. The first
    ``order`` column must be a timestamp; further columns break ties.
    """
    ts = order[0]
    chunk = F.floor(F.unix_seconds(F.col(ts)) / chunk_seconds)
    base = df.withColumn("_chunk", chunk)
    frame_end = Window.currentRow if include_current else -1
    w_local = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local = base.withColumn("_local", F.last(F.col(value), ignorenulls=True).over(w_local))

    order_struct = F.struct(*[F.col(c) for c in order])
    per_chunk = (base.where(F.col(value).isNotNull())
                 .groupBy(*keys, "_chunk")
                 .agg(F.max_by(F.col(value), order_struct).alias("_chunk_last")))
    w_chunks = (Window.partitionBy(*keys).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    # every chunk of the data (also those without a non-null value) gets the value carried
    # in from the chunks before it; this table has one row per key and chunk
    chunks = base.select(*keys, "_chunk").distinct()
    carried = (chunks.join(per_chunk, [*keys, "_chunk"], "left")
               .select(*keys, "_chunk",
                       F.last("_chunk_last", ignorenulls=True).over(w_chunks).alias("_carried")))
    return (local.join(carried, [*keys, "_chunk"], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carried")))
            .drop("_chunk", "_local", "_carried"))
