"""Rows the corpus tests share; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, salt string, size string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (id, text, lang, source) rows, with extra columns whose names
    operators use themselves."""
    def make(rows):
        full = [(i, t, lang, source, None if t is None else len(t), "x", "y", "z") for i, t, lang, source in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make
