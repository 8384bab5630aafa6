"""Helpers shared by the corpus operators: table readers, checkpoints and text measures."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import checkpoint_root

# A word is a maximal run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose tasks import it, unless it was sent before."""
    context = spark.sparkContext
    if "roadflow.zip" not in context._python_includes:
        top = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        target = os.path.join(tempfile.mkdtemp(prefix="roadflow-code-"), "roadflow")
        context.addPyFile(shutil.make_archive(target, "zip", top, "roadflow"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, in a session whose tasks can import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_of(column: str) -> Column:
    """The text, where null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str) -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")
