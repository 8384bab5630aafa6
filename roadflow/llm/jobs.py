"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)``, reads its whole table and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import (embedding_dedup, exact_dedup, fill_in_middle, language_id, mixture, near_dedup, passage_dedup, pieces,
                          quality, sharding, substring_dedup, word_pieces)
from roadflow.llm.common import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of all sources at weights 5, 2, 1."""
    return mixture.mix_sources(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, with shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word runs."""
    return near_dedup.near_copies(read_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that start earlier in the corpus."""
    return substring_dedup.remove_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 20-word passages that start earlier in the corpus."""
    return passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text they decode to.

    The model file ``piece_bpe_32k.model`` is read from the folder in TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_pieces(read_table(spark, data_dir, "documents"), model)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is accepted."""
    return quality.rate_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's word-based BPE ids and of the text they decode to.

    The file ``word_bpe_49k.json`` is read from the folder in TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (word_pieces.encode_words(read_table(spark, data_dir, "documents"), model)
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def middles_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document with its middle put last, and of the text restored from that."""
    return (fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                    F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256")))
