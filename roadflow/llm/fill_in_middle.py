"""Rewriting texts so that a model learns to fill in their middle.

A text of n lines is cut into a prefix, a middle and a suffix at two line ends that its id draws.
One match does the cutting: each row has its own pattern, whose counted groups take the lines of
the prefix and of the middle. The counts are possessive, so the matcher keeps no way back and
needs no memory for it, however many lines a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.common import text_of

LINE = r"(?:[^\n]*+\n|[^\n]++)"
MARKS = "<[PSM]>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def drawn(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the id and the seed alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut whole texts in three and put the middle last, behind marks.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output`` per input row; ``n`` counts lines.

    - ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle.
    - ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first_percent`` of the rows.
    - ``plain``: the text as it is, with null lengths: empty and null texts, texts that hold a mark
      themselves, and all but ``percent`` of the others.

    Prefix, middle and suffix may each be empty. Rows of one id are cut after the same share of lines.
    """
    first, second, chosen, order = drawn(id_col, seed)
    rows = (docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"), first.alias("first"),
                        second.alias("second"), chosen.alias("chosen"), order.alias("order"))
            .withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long")))
    ends = [F.col(c) % (F.col("n") + 1) for c in ("first", "second")]
    plain = (F.col("n") == 0) | F.col("text").rlike(MARKS) | (F.col("chosen") % 100 >= percent)
    form = (F.when(plain, PLAIN).when(F.col("order") % 100 < suffix_first_percent, SUFFIX_FIRST)
            .otherwise(PREFIX_FIRST))
    rows = rows.select("doc_id", "text", "n", F.least(*ends).alias("a"), F.greatest(*ends).alias("b"), form.alias("form"))
    pattern = F.concat(F.lit(rf"(?s)\A({LINE}{{"), "a", F.lit(rf"}}+)({LINE}{{"), F.col("b") - F.col("a"), F.lit("}+)(.*+)"))
    order = F.when(F.col("form") == PREFIX_FIRST, "<P>$1<S>$3<M>$2").otherwise("<S>$3<P>$1<M>$2")
    rows = rows.select("doc_id", "n", "form", F.when(F.col("form") == PLAIN, F.col("text"))
                       .otherwise(F.regexp_replace("text", pattern, order)).alias("output"))
    prefix, middle, _ = parts("output", "form")
    return rows.select("doc_id", "n", "form", F.char_length(prefix).cast("long").alias("prefix_chars"),
                       F.char_length(middle).cast("long").alias("middle_chars"), "output")


def parts(output: str, form: str) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of an output; all null for a plain one."""
    cut = F.when(F.col(form) != PLAIN, F.split(output, MARKS))
    first = F.col(form) == PREFIX_FIRST
    return F.when(first, cut[1]).otherwise(cut[2]), cut[3], F.when(first, cut[2]).otherwise(cut[1])


def restored(output: str, form: str) -> Column:
    """The text that an output was made from."""
    return F.coalesce(F.concat(*parts(output, form)), F.col(output))
