"""Exact de-duplication of documents by their full text, safe for very large groups of copies.

Copies are combined in three steps that all compare whole texts: within each task (Spark's
partial aggregation), within salted groups of one digest, and across the salts of a digest.
However many copies a text has, no task receives more than one row per map task and salt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import saved, text_of


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 32,
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group equal texts; the row with the largest id of each group stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. Null
    text counts as empty. Rows that repeat an id each count in ``group_size`` and share one
    decision. An empty table gives an empty result; other input columns are ignored.

    ``digest`` only routes texts. Texts that differ but share a digest stay apart.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    rows = rows.select("*", digest(F.col("text")).alias("digest"), sha256(F.col("text")).alias("text_sha256"))
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("digest", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")))
    winners = (salted.groupBy("digest", "text")
               .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")))
    groups = saved(winners.select("digest", "keep_id", "group_size"))
    if groups.groupBy("digest").count().where("count > 1").isEmpty():
        found = rows.drop("text").join(groups, "digest")
    else:  # a digest stands for several texts: match rows by their whole text
        found = rows.join(winners, ["digest", "text"])
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Of rows that repeat both id and text, one stays. A null id is an id like any other.
    """
    keep = exact_groups(docs, id_col, text_col).where("kept").select(F.struct("doc_id", "text_sha256").alias("key"))
    # a struct is never null itself, so keys with a null id match too
    rows = docs.select(F.struct(F.col(id_col).alias("doc_id"), sha256(text_of(text_col)).alias("text_sha256")).alias("key"),
                       F.struct("*").alias("row"))
    return rows.dropDuplicates(["key"]).join(keep.distinct(), "key", "left_semi").select("row.*")
