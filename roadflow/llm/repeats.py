"""Finding text windows that occur earlier in a corpus, without comparing all texts.

Every window of a text picks an anchor: the run of a few items inside it with the smallest
hash. Equal windows pick equal anchors, so only windows whose anchor occurs more than once can
repeat. Consecutive windows with one anchor form a stretch. The stretches of repeated anchors
are sent to shards by anchor, and a search that each operator supplies compares them there.

- Texts are sent whole only to the tasks that cut stretches and remove repeats.
- Equal stretches of one task are sent once, and those of one shard are searched once; the later
  ones repeat as a whole.
- Anchors that hold more than a millionth of all stretches would fill a shard. Their windows
  are sent one by one, by their whole content (of words, without the white space between them).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.common import text_of
from roadflow.llm.texts import BYTE_VALUE, run_hashes, text_chunks, word_hashes

FLUSH_STRETCHES = 1_000_000
CROWDED = 2_000
NO_ID = -(1 << 63)
Search = Callable[[list[bytes]], Iterator[np.ndarray]]


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words or bytes, with anchors of ``anchor`` items."""

    length: int
    anchor: int
    words: bool

    def items(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of a chunk's items, their first bytes and ends, and each row's first item."""
        if self.words:
            return word_hashes(data, ends)
        place = np.arange(len(data) + 1)
        return BYTE_VALUE[data], place[:-1], place[1:], ends

    def stretches(self, items: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, first window and number of windows of each stretch of a chunk."""
        count = len(items) - self.length + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
        grams, span, size = run_hashes(items, self.anchor), self.length - self.anchor + 1, 1
        best = np.arange(len(grams), dtype=np.int32)
        while size < span:  # leftmost smallest anchor in ever longer spans
            step = min(size, span - size)
            a, b = best[:-step], best[step:]
            best = np.where(grams[b] < grams[a], b, a)
            size += step
        inside = np.arange(count) + self.length <= np.repeat(first[1:], np.diff(first))[:count]
        edge = np.ones(count + 1, bool)
        edge[1:-1] = (best[1:] != best[:-1]) | (inside[1:] != inside[:-1])
        start = np.flatnonzero(edge)
        size, start = np.diff(start), start[:-1]
        keep = inside[start]
        return grams[best[start[keep]]], start[keep], size[keep]


def find_stretches(docs: DataFrame, windows: Windows) -> DataFrame:
    """``anchor, doc_id, place, more``: the stretches of ``doc_id, text`` rows by anchor.

    A task names each anchor in one row, with its first stretch and a list of the others (mostly
    null), so that no anchor gathers more rows than there are tasks. A stretch is shorter than the
    windows are long, so ``place`` holds both its start and its size (see ``cut_stretches``); most
    of what is shuffled are such rows.
    """
    def told(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchor, *place = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(anchor)
        anchor, place = anchor[order], [x[order].astype(np.int64) for x in place]
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        n = np.diff(np.r_[first, len(anchor)])
        others = np.ones(len(anchor), bool)
        others[first] = False
        more = pa.StructArray.from_arrays([pa.array(x[others]) for x in place], ["doc_id", "place"])
        more = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n - 1)], pa.int32()), more, mask=pa.array(n == 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[first].view(np.int64)), *(pa.array(x[first]) for x in place), more],
            ["anchor", "doc_id", "place", "more"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for i, j, data, ends in text_chunks(batch.column(1)):
                items, _, _, first = windows.items(data, ends)
                anchor, start, size = windows.stretches(items, first)
                row = np.searchsorted(first, start, "right") - 1
                parts.append((anchor, ids[i:j][row], (start - first[row]) * windows.length + size - 1))
            if sum(len(p[0]) for p in parts) >= FLUSH_STRETCHES:
                yield told(parts)
                parts = []
        if sum(len(p[0]) for p in parts):
            yield told(parts)

    return docs.mapInArrow(find, "anchor long, doc_id long, place long, more array<struct<doc_id: long, place: long>>")


def cut_stretches(placed: DataFrame, windows: Windows) -> DataFrame:
    """``key, doc_id, start, size, piece``: the text of each stretch in ``placed`` (``doc_id, text, places``).

    Places of crowded anchors have no anchor; their windows are cut one by one.
    Stretches whose text equals an earlier one of the task repeat as a whole. They are put
    together where they adjoin, and have a null piece and a key of their own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            ids, places = batch.column(0).to_numpy(), batch.column(2).to_pylist()
            for i, j, data, ends in text_chunks(batch.column(1)):
                items, begin, end, first = windows.items(data, ends)
                text, rows = data.tobytes(), []
                for row in range(i, j):
                    whole = []
                    for place in sorted(places[row], key=lambda p: p["place"]):
                        start, size = divmod(place["place"], windows.length)
                        at, size = first[row - i] + start, size + 1
                        split = range(size) if place["anchor"] is None else [None]
                        for k in split:
                            a, n = (at, size) if k is None else (at + k, 1)
                            piece = text[begin[a]:end[a + n + windows.length - 2]]
                            if windows.words:  # equal words are equal text, however they are spaced
                                piece = b" ".join(piece.split())
                            name = hashlib.blake2b(piece, digest_size=16).digest()
                            key = place["anchor"] if k is None else int.from_bytes(name[:8], "little", signed=True)
                            here = (int(ids[row]), start + (k or 0))
                            known = seen.setdefault(name, here)
                            if known == here:
                                rows.append((key, *here, n, piece))
                            elif whole and whole[-1][0] + whole[-1][1] == here[1]:
                                whole[-1][1] += n
                            else:
                                whole.append([here[1], n])
                    rows += [(hash((int(ids[row]), at)), int(ids[row]), at, n, None) for at, n in whole]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.int32(), pa.binary()])],
                        ["key", "doc_id", "start", "size", "piece"])

    return placed.mapInArrow(cut, "key long, doc_id long, start long, size int, piece binary")


def repeated_windows(docs: DataFrame, windows: Windows, search: Search, shard_bytes: int) -> DataFrame:
    """``doc_id, found``: per document, the runs (``start, size``) of windows that also start earlier.

    ``docs`` has ``doc_id, text``, neither ever null. Earlier is a smaller id, or a smaller start in one document.
    ``search`` gets the pieces of a shard in this order and yields, for each, which of its
    windows occur in a piece before it.
    """
    totals = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    most = max(CROWDED, totals // 40_000_000)
    first = F.array(F.struct("doc_id", "place"))
    count = F.when(F.col("more").isNull(), 1).otherwise(F.size("more") + 1)
    places = (find_stretches(docs, windows)
              .withColumn("total", F.sum(count).over(Window.partitionBy("anchor"))).where("total > 1")
              .select(F.when(F.col("total") < most, F.col("anchor")).alias("anchor"),
                      F.explode(F.when(F.col("more").isNull(), first).otherwise(F.concat(first, "more"))).alias("at"))
              .groupBy("at.doc_id").agg(F.collect_set(F.struct("anchor", "at.place")).alias("places")))
    pieces = cut_stretches(docs.join(places, "doc_id").select("doc_id", "text", "places").sortWithinPartitions("doc_id"), windows)
    shards = -(-totals // shard_bytes) or 1

    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        ids, start, size = (shard[c].to_numpy() for c in ("doc_id", "start", "size"))
        new = np.r_[True, (ids[1:] != ids[:-1]) | (start[1:] != start[:-1])]
        pieces, known = shard["piece"].to_pylist(), {None}
        whole = np.zeros(len(pieces), bool)
        for row in np.flatnonzero(new):  # a piece that equals an earlier one repeats as a whole
            whole[row] = pieces[row] in known
            known.add(pieces[row])
        rows, out = np.flatnonzero(new & ~whole), [(ids[whole], start[whole], size[whole])]
        for row, hit in zip(rows, search([pieces[row] for row in rows])):
            edge = np.flatnonzero(np.diff(np.r_[False, hit, False]))
            if len(edge):
                out.append((np.full(len(edge) // 2, ids[row]), start[row] + edge[::2], edge[1::2] - edge[::2]))
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*out)], ["doc_id", "start", "size"])

    pieces = pieces.select(F.pmod("key", F.lit(shards)).alias("shard"), "doc_id", "start", "size", "piece")
    return (pieces.groupBy("shard").applyInArrow(compare, "doc_id long, start long, size long")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("found")))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text`` without nulls: a null id counts as the smallest, null text as empty."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), text_of(text_col).alias("text"))


def covered(found: list[dict] | None, count: int, length: int) -> np.ndarray:
    """Which of a document's ``count`` items lie in a found window."""
    change = np.zeros(count + 1, np.int64)
    for run in found or []:
        change[run["start"]] += 1
        change[run["start"] + run["size"] + length - 1] -= 1
    return np.cumsum(change[:-1]) > 0
