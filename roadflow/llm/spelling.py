"""Grouping spelling variants of words with rotated words (a permuterm index).

Every word gets an end mark and is rotated to start behind each of its letters in turn, so that
this letter comes last. In the sorted rotations, words that differ in one letter stand side by
side: they share all but the last one. A word with one letter less is there as a whole, just
before them. One scan of each such range finds the neighbours of all its words.

A range holds at most one word per letter of the alphabet, however large the vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import saved, text_of

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\0"


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, word``: every run of letters of whole texts, with A-Z in lower case. Null text has none."""
    text = F.translate(text_of(text_col), CAPITALS, SMALL)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """``stem, letter, opens, word, rank``: the rotations of ``word, n`` rows.

    ``letter`` is the one that may be edited, and empty where the stem is the whole word. Removing
    any letter of a run of equal ones gives the same word; only the one that ``opens`` the run counts.
    ``rank`` orders words by falling count, then by code points.
    """
    place = F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("place")
    rows = words.select("word", F.struct((-F.col("n")).alias("n"), "word").alias("rank"), place)
    before, behind = F.substring("word", F.lit(1), F.col("place")), F.substring("word", F.col("place") + 1, F.char_length("word"))
    whole = rows.select(F.concat(behind, F.lit(END), before).alias("stem"), F.lit("").alias("letter"),
                        F.lit(False).alias("opens"), "word", "rank")
    letter = F.substring("word", F.col("place") + 1, F.lit(1))
    edited = (rows.where(F.col("place") < F.char_length("word"))
              .select(F.concat(F.substring("word", F.col("place") + 2, F.char_length("word")), F.lit(END), before).alias("stem"),
                      letter.alias("letter"),
                      ((F.col("place") == 0) | (F.substring("word", F.col("place"), F.lit(1)) != letter)).alias("opens"),
                      "word", "rank"))
    return whole.unionByName(edited)


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words are one edit away, and the one of first rank. Only words that have any."""
    along = Window.partitionBy("stem").orderBy("letter")
    back, ahead = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    rank, whole = F.col("rank"), F.col("letter") == ""
    replaced, longer = F.when(~whole, rank), F.when(F.col("opens"), rank)
    shorter = F.when(F.col("opens"), F.min(F.when(whole, rank)).over(back))
    found = rotations(words).select(
        "word",
        F.when(whole, F.count(longer).over(ahead))
        .otherwise(F.count(replaced).over(back) + F.count(replaced).over(ahead) + shorter.isNotNull().cast("int")).alias("n_near"),
        F.when(whole, F.min(longer).over(ahead))
        .otherwise(F.least(F.min(replaced).over(back), F.min(replaced).over(ahead), shorter)).alias("best"))
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word of ``word, form`` ends.

    Every pass doubles the steps that are taken, and forms at least double in count, so a chain of
    any corpus takes a handful of passes.
    """
    found = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = saved(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_forms(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Give each word the much more frequent word that it is probably a variant of.

    ``words`` has one row per occurrence, in a column ``word``. Words of at least ``min_length``
    letters and ``min_count`` occurrences take part; null words don't. Two words are near if one inserted, deleted or
    replaced letter makes them equal. A word's form is its most frequent near word (of equally
    frequent ones, the first by code points) if that occurs at least ``ratio`` times as often.

    Returns ``word, form, root, n, n_near, form_n`` per word; ``root`` is the end of the chain of
    forms, or the word itself. ``ratio`` must be above 1, so that chains have an end.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counts = saved(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= min_count))
    found = neighbours(counts)
    best = F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    formed = saved(counts.join(found, "word", "left")
                   .select("word", best["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           (-best["n"]).alias("form_n")))
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
