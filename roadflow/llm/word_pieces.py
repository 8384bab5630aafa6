"""Encoding texts into the ids of a word-based BPE tokenizer, and back, with shared chunks encoded once.

Texts are cut into chunks where a rolling hash of the last bytes says so. A passage that many
documents share is therefore cut at the same places in all of them, whatever stands before it.
Documents with the same smallest hash are brought together, and a chunk that was met there before
is not encoded again. A cut may split a word, so the ids around it are repaired: the text about the
cut is encoded as one, and ever more of it until it agrees with the ids of both chunks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadflow.llm.common import text_of
from roadflow.llm.texts import BYTE_VALUE, text_chunks

WINDOW = 16  # bytes that decide about a cut
SPACING = 2048  # bytes between cuts, on average
BASE = 0x9E3779B1
CHUNK_MEMORY, CACHED_WORDS, CACHED_LENGTH = 32 << 20, 1_000_000, 64
PROBE = "It's NOT 42, (o'clock) -- we'll see...\nIsn't it? a.b's  <x>"
CUTS = "hash long, ends array<int>"


def content_cuts(texts: pa.Array) -> pa.Array:
    """Per text, the bytes after which it is cut, and the smallest hash at a cut (of the first bytes, without cuts)."""
    hashes, counts, ends = [], [], []
    for i, j, data, first in text_chunks(texts):
        rolled = (BYTE_VALUE[data] >> np.uint64(32)).astype(np.uint32)
        for size in (1, 2, 4, 8):
            rolled = rolled[:-size] * np.uint32(pow(BASE, size, 1 << 32)) + rolled[size:]
        place = np.flatnonzero(rolled < (1 << 32) // SPACING)
        place = place[np.diff(place, prepend=-WINDOW) >= WINDOW]  # a run of one character is cut once
        row = np.searchsorted(first, place, "right") - 1
        inside = place + WINDOW < first[row + 1]
        place, row = place[inside], row[inside]
        inside = data[place + WINDOW] & 0xC0 != 0x80  # not within a character
        place, row = place[inside], row[inside]
        known = np.zeros(j - i, np.int64)
        full = np.diff(first) >= WINDOW
        known[full] = rolled[first[:-1][full]]
        begin = np.flatnonzero(np.diff(row, prepend=-1))
        if len(begin):
            known[row[begin]] = np.minimum.reduceat(rolled[place], begin)
        hashes.append(known)
        counts.append(np.bincount(row, minlength=j - i))
        ends.append(place + WINDOW - first[row])
    offsets = np.r_[0, np.cumsum(np.concatenate([[], *counts]))]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([[], *ends]), pa.int32()))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([[], *hashes]), pa.int64()), lists], ["hash", "ends"])


class WordIds(dict):
    """The ids of words, as little-endian 32-bit numbers; words are what stands between spaces and line ends."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.marks = regex.compile("|".join(regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
                                   or r"(?!)")
        rules = json.loads(model)["pre_tokenizer"] or {}
        patterns = [r["pattern"]["Regex"] for r in rules.get("pretokenizers", []) if r["type"] == "Split"]
        self.units = regex.compile(patterns[0] if patterns else r"\S+")
        if self.of(PROBE.encode()) != self.whole(PROBE):
            raise ValueError("only tokenizers that put words in lower case and apart are supported")

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isprintable() and not self.marks.search(text):  # nothing to normalise but case
            ids = [t.id for unit in self.units.findall(text.lower()) for t in self.merges.tokenize(unit)]
            found = np.array(ids, "<u4").tobytes()
        else:
            found = self.whole(text)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.replace(b"\n", b" ").split(b" ")))


class ChunkEncoder:
    """Encodes texts chunk by chunk and keeps the ids of recent chunks."""

    def __init__(self, model: str):
        self.words, self.chunks, self.kept = WordIds(model), {}, 0
        size = self.words.tokenizer.get_vocab_size()
        self.tokens = [self.words.tokenizer.id_to_token(i) for i in range(size)]

    def chunk(self, text: bytes) -> bytes:
        name = blake2b(text, digest_size=16).digest()
        found = self.chunks.get(name)
        if found is None:
            found = self.words.of(text)
            self.kept += len(found) + 100
            if self.kept > CHUNK_MEMORY:
                self.chunks, self.kept = {}, len(found)
            self.chunks[name] = found
        return found

    def encode(self, text: bytes, ends: list[int]) -> bytes:
        """The ids of a text that is cut at ``ends``."""
        places = [0]
        for end in [*ends, len(text)]:  # a cut counts if the chunk before it has a word's end, where repairs can stop
            if text.find(b" ", places[-1], end) >= 0:
                places.append(end)
        places[max(1, len(places) - 1):] = [len(text)]
        done, last = [], self.chunk(text[:places[1]])
        for start, cut, end in zip(places, places[1:], places[2:]):
            following = self.chunk(text[cut:end])
            low, high = cut, cut - 1
            while True:
                low, high = text.rfind(b" ", start, low), text.find(b" ", high + 1, end)
                low, high = start if low < 0 else low, end if high < 0 else high
                left, right = self.words.of(text[low:cut]), self.words.of(text[cut:high])
                if last.endswith(left) and following.startswith(right) or (low, high) == (start, end):
                    break
            done += [last[:len(last) - len(left)], self.words.of(text[low:high])]
            last = following[len(right):]
        return b"".join([*done, last])

    def decode(self, ids: bytes) -> str:
        """The tokens of ids, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def encoder(model: str) -> ChunkEncoder:
    """One encoder per worker process, so that later tasks find its words."""
    return ChunkEncoder(model)


def encode_words(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a ``tokenizers`` file, without adding special tokens, and decode the ids again.

    Returns ``doc_id, ids, decoded`` per input row. ``ids`` holds little-endian 32-bit numbers, ready
    to be written to a token file; ``decoded`` is their tokens joined by spaces. Null text counts as
    empty and has no ids. Large groups of documents with one hash are split over tasks.

    The file is read where this is called and sent to every task; its size does not depend on the data.
    """
    with open(model_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [coder.encode(t.encode(), e) for t, e in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    def cut(texts: pa.Array) -> pa.Array:
        return content_cuts(texts)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    rows = rows.withColumn("cuts", F.arrow_udf(cut, CUTS)("text")).select("doc_id", "text", "cuts.ends", "cuts.hash")
    return (rows.hint("rebalance", F.col("hash")).sortWithinPartitions("hash").select("doc_id", "text", "ends")
            .mapInArrow(encode, "doc_id long, ids binary, decoded string"))
