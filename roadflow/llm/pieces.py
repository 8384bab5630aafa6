"""Encoding text into SentencePiece ids, and decoding them, with a finite-state transducer.

The transducer is compiled from a model's normaliser, its pieces and its byte fallback. It is
composed with each input, whose states are then positions in the text, and a path gives the ids.

- Unigram models: an arc weighs the negative log probability of its piece. The path of least
  total weight is taken (the shortest path in the tropical semiring).
- BPE models: a state also holds the piece that led to it, and an arc exists only where
  merging the two pieces' text gives back just these two pieces. Exactly the path that merging
  the whole text would give has such arcs throughout. As there is no other to weigh it against,
  it is found by a search without weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space inside pieces
BYTE_WEIGHT = 1e6  # of a character spelled in bytes, more than any path of pieces
CACHED_WORDS, CACHED_LENGTH = 500_000, 64


@dataclass(frozen=True)
class PieceModel:
    """What the transducer is compiled from; ``pieces`` has text and score by id, "" where an id has none."""

    pieces: tuple[tuple[str, float], ...]
    byte_ids: tuple[int, ...]
    unknown: int
    merges: bool
    dummy_prefix: bool


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece ``.model`` file whose normaliser leaves characters as they are."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, model.SentencePiece
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or model.trainer_spec.model_type not in (1, 2):
        raise ValueError("only unigram and BPE models with the identity normaliser are supported")
    text = {kinds.NORMAL, kinds.USER_DEFINED}
    byte_ids = tuple(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE)
    return PieceModel(tuple((p.piece, p.score) if p.type in text else ("", 0.0) for p in model.pieces), byte_ids,
                      next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN),
                      model.trainer_spec.model_type == 2, rules.add_dummy_prefix)


class Transducer(dict):
    """Maps text to ids; as a dict it keeps the paths of short words."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.ids = {text: i for i, (text, _) in enumerate(model.pieces) if text}
        self.scores = {text: score for text, score in model.pieces if text}
        self.starts = {text[:n] for text in self.ids for n in range(1, len(text) + 1)}
        self.fits = lru_cache(1 << 18)(self._fits)
        # no piece crosses these places, so the parts between them have paths of their own
        breaks = "".join(c for c in "\n\r\t" if not any(c in text for text in self.ids))
        inner = any(MARK in text.lstrip(MARK) for text in self.ids)
        self.parts = re.compile("(?s:.+)" if inner else f"{MARK}*[^{MARK}{breaks}]+|{MARK}+|[{breaks or MARK}]")
        self.bytes = [text.replace(MARK, " ").encode() for text, _ in model.pieces]
        for value, i in enumerate(model.byte_ids):
            self.bytes[i] = bytes([value])

    def __missing__(self, part: str) -> tuple[int, ...]:
        found = self.path(part)
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[part] = found
        return found

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the text of both, best score first, leaves exactly these two."""
        parts, scores = list(left + right), self.scores
        while len(parts) > 1:
            best = max((scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == -np.inf:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right]

    def arcs(self, part: str, at: int) -> list[str]:
        """What can follow at a place: pieces by length, or else one character to be spelled in bytes."""
        starts, scores, end, out = self.starts, self.scores, at + 1, []
        if part[at] not in scores:
            out.append(part[at])
        while end <= len(part) and (text := part[at:end]) in starts:
            if text in scores:
                out.append(text)
            end += 1
        return out

    def merged_path(self, part: str) -> list[str]:
        """The one path whose neighbouring pieces all fit, searched with the longest pieces first.

        No other path of fitting pieces leads to any of its places, so a place that was left
        without success is never visited again.
        """
        path, at, last, left = [], 0, "", set()
        choices = [self.arcs(part, 0)]
        while at < len(part):
            while choices[-1]:
                text = choices[-1].pop()
                if at + len(text) not in left and (not last or self.fits(last, text)):
                    path.append(text)
                    at += len(text)
                    if at < len(part):
                        choices.append(self.arcs(part, at))
                    break
            else:
                left.add(at)
                choices.pop()
                at -= len(path.pop())
            last = path[-1] if path else ""
        return path

    def likely_path(self, part: str) -> list[str]:
        """The path of least total weight, place by place."""
        best: list[tuple[float, str]] = [(0.0, "")] + [(np.inf, "")] * len(part)
        for at in range(len(part)):
            for text in self.arcs(part, at):
                cost = best[at][0] + (-self.scores[text] if text in self.scores else BYTE_WEIGHT)
                if cost < best[at + len(text)][0]:
                    best[at + len(text)] = (cost, text)
        out, at = [], len(part)
        while at:
            out.append(best[at][1])
            at -= len(out[-1])
        return out[::-1]

    def path(self, part: str) -> tuple[int, ...]:
        """Ids along the model's path through ``part``."""
        ids, spell = self.ids, self.model.byte_ids
        found = self.merged_path(part) if self.model.merges else self.likely_path(part)
        return tuple(chain.from_iterable(
            (ids[t],) if t in ids else [spell[b] for b in t.encode()] if spell else (self.model.unknown,) for t in found))

    def encode(self, text: str) -> np.ndarray:
        marked = (MARK if self.model.dummy_prefix and text else "") + text.replace(" ", MARK)
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.parts.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text behind ids. Inverts ``encode``, but for U+2581, which comes back as a space."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


@lru_cache(2)
def compiled(model: PieceModel) -> Transducer:
    """One transducer per worker process, so that later tasks find its words."""
    return Transducer(model)


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns ``doc_id, piece_ids, n_pieces, decoded`` per input row. Empty text has no ids; null
    text has null ids and null decoded text, and 0 pieces. The model is read on the driver and
    sent to every task; its size does not depend on the data.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [None if t is None else transducer.encode(t) for t in part.column(1).to_pylist()]
                decoded = [None if i is None else transducer.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([0 if i is None else len(i) for i in ids], pa.int64()), pa.array(decoded, pa.string())],
                    ["doc_id", "piece_ids", "n_pieces", "decoded"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, piece_ids array<int>, n_pieces long, decoded string")
