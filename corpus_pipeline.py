"""From raw documents to SentencePiece ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadflow.llm.common import read_table, ship_package
from roadflow.llm.exact_dedup import drop_copies
from roadflow.llm.mixture import mixed_rows
from roadflow.llm.near_dedup import drop_near_copies
from roadflow.llm.pieces import encode_pieces
from roadflow.llm.quality import drop_low_quality
from roadflow.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 percent of its five-word runs."""
    ship_package(spark)
    return drop_near_copies(docs, threshold=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    return mixed_rows(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn texts into SentencePiece ids with the model in TOKENIZER_DIR."""
    ship_package(spark)
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("source mixture", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
