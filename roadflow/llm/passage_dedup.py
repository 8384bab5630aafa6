"""Removing passages that repeat word for word, by suffix automata of reference shards.

A shard's texts are read in corpus order. Each is streamed through the suffix automaton of the
texts before it, which gives the length of the longest match that ends at each word, and is
then added to the automaton. Words inside matches of at least the window length are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.repeats import NO_ID, Windows, covered, keyed_texts, repeated_windows

SHARD_BYTES = 2 << 20


class SuffixAutomaton:
    """Recognises every run of words of the texts added to it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest run that ends as ``state`` does, continued with ``word``."""
        target, size = self.next[state][word], self.length[state] + 1
        if self.length[target] == size:
            return target
        clone = len(self.next)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(size)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            new, state = len(self.next), last
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word)
            last = new

    def matches(self, words: list[bytes]) -> list[int]:
        """Per word, the length of the longest known run that ends there."""
        out, state, size = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            out.append(size)
        return out


def search(length: int):
    def run(pieces: list[bytes]) -> Iterator[np.ndarray]:
        automaton = SuffixAutomaton()
        for piece in pieces:
            words = piece.split()
            sizes = automaton.matches(words)
            if sizes[-1] < len(words):
                automaton.add(words)
            yield np.array(sizes[length - 1:]) >= length
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also starts earlier.

    Earlier is a smaller id, or a smaller start in one document; windows are judged on the input.
    Returns ``doc_id, n_words, n_removed, kept_text, kept_sha256`` per input row; kept words are
    joined by one space. Null text counts as empty. Rows that repeat an id count as one document.
    """
    rows = keyed_texts(docs, id_col, text_col)
    found = repeated_windows(rows, Windows(length, min(8, length), words=True), search(length), SHARD_BYTES)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    words = text.encode().split()
                    gone = covered(runs, len(words), length)
                    kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if runs else b" ".join(words)
                    out.append((len(words), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*out))],
                                                 ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return (rows.join(found, "doc_id", "left").select("doc_id", "text", "found")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
