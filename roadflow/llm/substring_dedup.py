"""Removing byte strings that repeat, by suffix arrays built block by block.

The suffixes of a shard's texts are sorted one bucket at a time. A difference cover bounds what
that takes: the suffixes at a few of every seven places are ranked beforehand, and for any two
places there is a distance below seven at which both are ranked. Suffixes that agree in their
first bytes are then told apart, or found equal, by these ranks instead of by more text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.repeats import NO_ID, Windows, covered, keyed_texts, repeated_windows

PERIOD = 7
# Places 0, 1 and 3 of every 7: each difference modulo 7 lies between two of them.
COVER = np.array([True, True, False, True, False, False, False])
SHARD_BYTES = 2 << 20
BUCKET = 1 << 18


def heads(text: np.ndarray) -> np.ndarray:
    """The next eight bytes at each place as one number that sorts like them."""
    out, size = text.astype(np.uint64), 1
    while size < 8:
        out = (out << np.uint64(8 * size)) | np.r_[out[size:], np.zeros(size, np.uint64)]
        size *= 2
    return out


def cover_ranks(head: np.ndarray, length: int) -> np.ndarray:
    """Ranks by the next ``length`` bytes (a multiple of 7) of the places in the cover; 0 elsewhere.

    Each step compares twice as many bytes and looks only at places that are still tied.
    """
    places = np.flatnonzero(np.resize(COVER, len(head)))
    ranks = np.zeros(len(head) + length, np.int64)
    rank, key, size = np.ones(len(places), np.int64), head[places] >> np.uint64(8), PERIOD
    while len(places):
        order = np.argsort(key)
        places, rank, key = places[order], rank[order], key[order]
        place, group, run = (np.r_[0, x] for x in (np.arange(1, len(key)), rank[1:] != rank[:-1], key[1:] != key[:-1]))
        rank = rank + np.maximum.accumulate(place * run) - np.maximum.accumulate(place * group)
        ranks[places] = rank
        if size == length:
            break
        tied = np.r_[False, rank[1:] == rank[:-1]]
        tied[:-1] |= tied[1:]
        step = min(size, length - size)
        places, rank = places[tied], rank[tied]
        key = rank * (len(head) + 1) + ranks[places + step]
        size += step
    return ranks


def search(length: int):
    """Which windows of ``length`` bytes (16 at least) in each text occur in a text before it."""
    ranked = (length - PERIOD + 1) // PERIOD * PERIOD

    def run(pieces: list[bytes]) -> Iterator[np.ndarray]:
        if not pieces:
            return
        text = np.frombuffer(b"".join(pieces) + bytes(length), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        starts = np.concatenate([np.arange(e - len(p), e - length + 1) for p, e in zip(pieces, ends)])
        head = heads(text)
        ranks = cover_ranks(head, ranked)
        again = np.zeros(len(text), bool)
        # buckets of suffixes by their first bytes; equal ones never fall into different buckets
        some = np.sort(head[starts[::64]])
        limits = np.unique(some[BUCKET // 64::BUCKET // 64])
        bucket = np.searchsorted(limits, head[starts], "right")
        for b in range(len(limits) + 1):
            suffixes = starts[bucket == b]
            residue = suffixes % PERIOD
            for ahead in range(PERIOD):
                some = suffixes[COVER[(residue + ahead) % PERIOD]]
                if not len(some):  # a small bucket may have none at this distance
                    continue
                rank = ranks[some + ahead]
                order = np.argsort(rank)
                some, rank = some[order], rank[order]
                same = rank[1:] == rank[:-1]
                tied = np.r_[False, same] | np.r_[same, False]
                some, rank = some[tied], rank[tied]
                # the ranks leave out up to six bytes in front and a few at the end
                keys = [rank, head[some], head[some + length - 8], head[some + length - 15]]
                order = np.lexsort([some, *keys])
                equal = np.ones(max(len(some) - 1, 0), bool)
                for key in keys:
                    equal &= key[order][1:] == key[order][:-1]
                again[some[order][1:][equal]] = True
        for piece, end in zip(pieces, ends):
            yield again[end - len(piece):end - length + 1]
    return run


def remove_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is a smaller id, or a smaller start in one document; strings are judged on the input
    and never cross documents. Returns ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``
    per input row, where ``kept`` is binary, as a removal may cut a character. Null text counts as
    empty. Rows that repeat an id count as one document.
    """
    rows = keyed_texts(docs, id_col, text_col)
    found = repeated_windows(rows, Windows(length, length // 4, words=False), search(length), SHARD_BYTES)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for text, runs in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    data = np.frombuffer(text.encode(), np.uint8)
                    gone = covered(runs, len(data), length)
                    kept = data[~gone].tobytes()
                    spans = int((np.diff(np.r_[False, gone].astype(np.int8)) == 1).sum())
                    out.append((len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*out))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return (rows.join(found, "doc_id", "left").select("doc_id", "text", "found")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
