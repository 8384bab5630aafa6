"""Language identification with one Kneser-Ney character model per language.

The models share sorted arrays of hashed grams of four characters, with one column of log
probabilities per language. A text gets the language under which it takes the fewest bits per
character. Texts are compared in UTF-16, so a character is one unit in every script in use; rare
ones outside the basic plane, such as emoji, are two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.kneser_ney import log_probabilities, order_tables
from roadflow.llm.texts import four_grams, text_chunks

UNKNOWN = "und"
START = "   "  # put before every text, so that its first characters have a context
FOLDS = 5
CHARACTER_BITS = 16


def characters(column: str) -> Column:
    """``START`` and the text in UTF-16."""
    return F.encode(F.concat(F.lit(START), column), "UTF-16LE")


def character_grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grams and each text's first gram, chunk by chunk, of a column made by ``characters``."""
    for _, _, data, ends in text_chunks(column):
        yield four_grams(data.view(np.uint16), ends // 2)


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` for rows of ``lang, text``, summed within chunks."""
    for batch in batches:
        for lang in batch.column(0).unique():
            for found, _ in character_grams(batch.column(1).filter(pc.equal(batch.column(0), lang))):
                grams, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                    ["lang", "gram", "n"])


class LanguageModel:
    """Character models of several languages and the sharpness of their comparison."""

    def __init__(self, langs: list[str], grams: np.ndarray, counts: np.ndarray):
        self.langs, self.sharpness = langs, 1.0
        self.tables = [(g, np.log2(p).astype(np.float32), c, np.log2(r).astype(np.float32))
                       for g, p, c, r in order_tables(grams, counts, 4, bits=CHARACTER_BITS)]

    def bits(self, column: pa.Array) -> np.ndarray:
        """Bits per character of each text (at least one after ``START``) under each language."""
        out = []
        for grams, first in character_grams(column):
            sums = np.zeros((len(grams) + 1, len(self.langs)))
            np.cumsum(log_probabilities(self.tables, grams, CHARACTER_BITS), 0, out=sums[1:])
            out.append((sums[first[:-1]] - sums[first[1:]]) / np.diff(first)[:, None])
        return np.concatenate(out) if out else np.zeros((0, len(self.langs)))

    def chances(self, bits: np.ndarray) -> np.ndarray:
        x = np.exp2(self.sharpness * (bits.min(1, keepdims=True) - bits))
        return x / x.sum(1, keepdims=True)

    def calibrate(self, column: pa.Array, langs: list[str]) -> None:
        """Choose the sharpness under which known languages are most likely."""
        bits, known = self.bits(column), np.array([self.langs.index(x) for x in langs], int)

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            return -np.log(self.chances(bits)[np.arange(len(known)), known] + 1e-9).mean()

        self.sharpness = min(2.0 ** np.arange(-1, 9), key=loss) if len(known) else 8.0


def train(labelled: DataFrame, train_bytes: int) -> LanguageModel | None:
    """Fit models on ``doc_id, text, lang, fold`` rows; fold 1 only calibrates.

    Of each language, whole documents of about ``train_bytes`` bytes are drawn by their id.
    """
    size = F.octet_length("text")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.sum(size)).collect() if r[1]}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, train_bytes / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    drawn = drawn.where("text != ''").select("lang", characters("text").alias("text"), "fold")
    grams = (drawn.where("fold != 1").select("lang", "text").mapInArrow(count_grams, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    if not grams.num_rows:
        return None
    langs = sorted(set(grams["lang"].to_pylist()))
    keys, place = np.unique(grams["gram"].to_numpy().view(np.uint64), return_inverse=True)
    counts = np.zeros((len(keys), len(langs)))
    column = pc.index_in(grams["lang"], pa.array(langs)).to_numpy()
    counts[place, column] = grams["n"].to_numpy()
    model = LanguageModel(langs, keys, counts)
    check = (drawn.where(F.col("fold") == 1).where(F.col("lang").isin(langs))
             .where(F.pmod(F.xxhash64("text"), F.lit(8)) == 0).select("text", "lang").toArrow())
    model.calibrate(check["text"].combine_chunks() if check.num_rows else pa.array([], pa.binary()), check["lang"].to_pylist())
    return model


def identify_languages(docs: DataFrame, train_bytes: int = 8_000_000, accept: float = 0.5, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, held_out, lang_pred, score, accepted`` per input row. Models learn from
    rows that have text and language and are not held out (``crc32(id) mod 5`` is 0), from about
    ``train_bytes`` bytes of each language. ``lang_pred`` is ``und`` with score 0 where the text
    is null or has no letter. ``score`` is the calibrated chance of the language, and
    ``accepted`` tells whether it reaches ``accept``. Ties go to the first language by name.
    """
    fold = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(FOLDS))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"), fold.alias("fold"))
    model = train(rows.where("fold != 0 and text is not null and lang is not null"), train_bytes)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            langs, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
            known = np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False)) if model else []
            if len(known):
                chances = model.chances(model.bits(batch.column(1).take(pa.array(known))))
                langs[known], scores[known] = np.array(model.langs, object)[chances.argmax(1)], chances.max(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(langs, pa.string()), pa.array(scores), pa.array(scores >= accept)],
                ["doc_id", "held_out", "lang_pred", "score", "accepted"])

    texts = rows.select("doc_id", characters("text").alias("text"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                        F.coalesce(F.col("fold") == 0, F.lit(False)).alias("held_out"))
    return texts.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double, accepted boolean")
