"""Mixing sources to target weights by systematic sampling.

Every document of a source gets the same expected number of copies (its source's target
divided by its source's size). Expected copies are summed along the documents of a source,
one random offset is added, and a document is emitted once for each whole number its stretch
of the sum crosses. Documents are lined up by size, so the words taken differ from the target
by little more than the longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import saved, word_count

BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Targets per source (``source_key, source_size``): shares of the total by weight.

    Sources in code-point order (null last) take the weights in turn. No target exceeds
    ``max_repeat`` times its source's size; what is cut off goes to the others by weight. The
    level at which the remaining sources share is the largest one met when sources are
    filled up in order of the level they can take. One row per source passes through.
    """
    total = F.sum("source_size").over(Window.partitionBy())
    place = F.row_number().over(Window.orderBy(F.col("source_key"))) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.withColumn("weight", F.get(choices, F.pmod(place, F.lit(len(weights)))))
             .withColumn("cap", F.col("source_size") * F.lit(float(max_repeat)))
             .withColumn("total", total))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_key").rowsBetween(*BEFORE)
    rest = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(by_level), F.lit(0.0))
    level = (F.col("total") - F.coalesce(F.sum("cap").over(by_level), F.lit(0.0))) / rest
    return (table.withColumn("level", level)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(Window.partitionBy())))
            .select("source_key", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: float = 3,
                seed: int = 17, slots: int = 64, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` per input row, where
    sizes count words, ``copies`` is at most ``max_repeat`` rounded up and ``taken`` is
    ``copies * size``. Null text has size 0; null sources form one source. Equal seeds give
    equal results. An empty table gives an empty result.

    The order within a source is (size class, hash slot, size, id). Only counts per class and
    slot are summed across tasks, so a source of any size spreads over many tasks.
    """
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(text_col).alias("size")))
    # "0" + name sorts named sources by code point, "1" puts the null source last
    rows = (rows.withColumn("source_key", F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")))
            .withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1)))
            .withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots))))
    blocks = rows.groupBy("source_key", "size_class", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights, max_repeat)
    along = Window.partitionBy("source_key").orderBy("size_class", "slot").rowsBetween(*BEFORE)
    starts = (blocks.withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
              .join(targets, "source_key")
              .select("source_key", "size_class", "slot", "before", "source_size", "target"))
    key = ["source_key", "size_class", "slot"]
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy("size", "doc_id")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("before") + F.col("rank")
    copies = F.floor(offset + rate * place) - F.floor(offset + rate * (place - 1))
    return (ranked.join(starts, key)
            .withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` says, with all its columns.

    Rows that agree in id, source and size take the numbers of copies found for them in turn.
    """
    found = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    times = (found.groupBy(F.struct("doc_id", "source", "size").alias("key"))
             .agg(F.sort_array(F.collect_list("copies")).alias("copies")).where("array_max(copies) > 0"))
    # a struct is never null itself, so keys with a null id or source match too
    key = F.struct(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row")).join(times, "key")
    turn = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (rows.select("row", F.get("copies", turn - 1).alias("copies")).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*"))
