"""Remove passages of a fixed number of words that also stand earlier in the corpus.

A window is ``length`` consecutive words of one document. Most windows of a corpus are unique,
so a count-min sketch first finds those that may repeat, and only they are grouped exactly:

1. Every window is represented by its smallest shorter run of words, its anchor. Equal windows
   have equal anchors, so the number of places of an anchor is never below the number of
   windows that are equal to one of its windows. Neighbouring windows mostly share an anchor,
   which leaves about a seventh as many anchors as windows. Each task counts the anchors of its
   documents in a sketch, Spark adds the sketches up by segment, and of every cell only the bit
   "counted more than once" is kept. The sketch has a fixed size, which bounds the broadcast;
   a fuller sketch lets more unique windows through and never loses a repeated one.
2. Windows whose anchor may repeat are grouped by a 128-bit hash of their words, after each
   batch has reduced its own copies to the earliest. A group's earliest window is noted with
   its document.
3. Each document drops the words that its candidate windows cover, except for the windows that
   are noted as the earliest of their group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.llm.shared import doc_texts, shuffle_partitions, slabs
from clickcart.llm.word_hashes import mixed, run_hashes, sliding, words_of

#: Cells in each of the two rows of the sketch, as a power of two; each takes one bit.
LOG2_CELLS = 27
#: Cells of a segment of the sketch.
_SEGMENT = 1 << 16


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The cell of each anchor in the first and in the second row of the sketch."""
    row = np.uint64(1 << LOG2_CELLS)
    return np.concatenate([anchors % row, (anchors >> np.uint64(LOG2_CELLS)) % row + row]).astype(np.uint32)


def _anchors(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, the anchor of each, and the anchors at all chosen places."""
    short = max(1, length * 2 // 5)
    runs = run_hashes(hashes, short) | np.uint64(1)
    span = length - short + 1
    least = sliding(runs, span, np.minimum)
    inside = np.zeros(len(least), bool)
    sizes = np.diff(first)
    for begin, size in zip(first[:-1][sizes >= length].tolist(), sizes[sizes >= length].tolist(), strict=True):
        inside[begin : begin + size - length + 1] = True
    # A place is chosen if it has the least value of some window around it.
    around = np.zeros(len(least) + 2 * (span - 1), np.uint64)
    around[span - 1 : span - 1 + len(least)] = np.where(inside, least, 0)
    chosen = runs[sliding(around, span, np.maximum)[: len(runs)] == runs] if len(least) else runs[:0]
    starts = np.flatnonzero(inside)
    return starts, mixed(least[starts]), mixed(chosen)


def _repeated_cells(texts: DataFrame, length: int) -> np.ndarray:
    """One bit for each cell of the corpus's sketch: whether it was counted more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def segments() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(kept))
            # More than two of a kind say no more than two.
            cells = cells[np.append([True, True], cells[2:] != cells[:-2])[: len(cells)]]
            names, at = np.unique(cells // _SEGMENT, return_index=True)
            low = (cells % _SEGMENT).astype("<u2").tobytes()
            parts = [low[2 * a : 2 * b] for a, b in zip(at, np.append(at[1:], len(cells)), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(parts, pa.binary())], ["segment", "cells"])

        for batch in chain.from_iterable(map(slabs, batches)):
            found = words_of(batch.column("text"))
            kept.append(_cells(_anchors(found.hashes(1), found.first, length)[2]))
            size += len(kept[-1])
            if size > 1 << 23:
                yield segments()
                kept, size = [], 0
        if size:
            yield segments()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, counts = None, np.zeros(_SEGMENT, np.int64)

        def bits() -> pa.RecordBatch:
            packed = np.packbits(counts > 1, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([packed])], ["segment", "bits"])

        for batch in batches:
            for name, cells in zip(batch.column("segment").to_pylist(), batch.column("cells"), strict=True):
                if name != segment:
                    if segment is not None:
                        yield bits()
                    segment, counts = name, np.zeros(_SEGMENT, np.int64)
                counts += np.bincount(np.frombuffer(cells.as_buffer(), "<u2"), minlength=_SEGMENT)
        if segment is not None:
            yield bits()

    spark = texts.sparkSession
    merged = (
        texts.select("text").mapInArrow(count, "segment int, cells binary")
        .repartition(shuffle_partitions(spark), "segment").sortWithinPartitions("segment")
        .mapInArrow(merge, "segment int, bits binary")
    )
    out = np.zeros((2 << LOG2_CELLS) // 8, np.uint8)
    for segment, packed in merged.collect():  # as large as the sketch, whatever the corpus
        out[segment * _SEGMENT // 8 : (segment + 1) * _SEGMENT // 8] = np.frombuffer(packed, np.uint8)
    return out


def _may_repeat(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    cells = _cells(anchors)
    hit = (bits[cells >> np.uint32(3)] >> (cells & np.uint32(7)).astype(np.uint8)) & 1
    return (hit[: len(anchors)] & hit[len(anchors) :]).astype(bool)


def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text`` (the kept words
    joined by one space), ``n_words`` and ``n_removed``.

    A word goes if it lies in a window that also starts earlier: in a document of smaller
    ``doc_id``, or before in the same document. Null texts have no words. Rows without a
    ``doc_id`` have no place in the order and keep all words. Of rows that share a ``doc_id``,
    none is earlier than the other.
    """
    texts = doc_texts(docs)
    sketch = texts.sparkSession.sparkContext.broadcast(_repeated_cells(texts, length))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slabs(batch.sort_by("doc_id")) for batch in batches):
            found = words_of(batch.column("text"))
            one = found.hashes(1)
            starts, anchors, _ = _anchors(one, found.first, length)
            starts = starts[_may_repeat(anchors, sketch.value)]
            high, low = run_hashes(one, length)[starts], run_hashes(found.hashes(2), length)[starts]
            _, at, group = np.unique(high, return_index=True, return_inverse=True)
            at = np.concatenate([at, np.flatnonzero(low != low[at][group])])
            starts = starts[at]
            doc = np.searchsorted(found.first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(high[at].view(np.int64)),
                    pa.array(low[at].view(np.int64)),
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array((starts - found.first[doc]).astype(np.int32)),
                ],
                ["high", "low", "doc_id", "place"],
            )

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            high, low = (batch.column(c).to_numpy() for c in ("high", "low"))
            new = np.append(last != (high[0], low[0]), (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
            last = (high[-1], low[-1])
            yield batch.select(["doc_id", "place"]).filter(pa.array(new))

    first_places = (
        texts.where("doc_id IS NOT NULL")
        .mapInArrow(candidates, "high long, low long, doc_id long, place int")
        .repartition(shuffle_partitions(texts.sparkSession), "high")
        .sortWithinPartitions("high", "low", "doc_id", "place")
        .mapInArrow(earliest, "doc_id long, place int")
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("places"))
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slabs, batches)):
            found = words_of(batch.column("text"))
            starts, anchors, _ = _anchors(found.hashes(1), found.first, length)
            again = np.zeros(len(found.begin) + length, bool)
            again[starts[_may_repeat(anchors, sketch.value)]] = True
            places = batch.column("places")
            own = places.value_lengths().fill_null(0).to_numpy()
            again[np.repeat(found.first[:-1], own) + places.flatten().to_numpy()] = False
            for n in np.flatnonzero(batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)):
                again[found.first[n] : found.first[n + 1]] = False
            sums = np.cumsum(again)
            sums[length:] -= sums[:-length].copy()
            keep = sums[: len(found.begin)] == 0
            raw, out = found.raw.tobytes(), []
            begin, end = found.begin.tolist(), found.end.tolist()
            for text, a, b in zip(batch.column("text"), found.first, found.first[1:], strict=False):
                if keep[a:b].all():
                    out.append(b" ".join(text.as_buffer().to_pybytes().split()))
                else:
                    out.append(b" ".join([raw[begin[a + w] : end[a + w]] for w in np.flatnonzero(keep[a:b]).tolist()]))
            kept = np.append(0, np.cumsum(keep))
            total = np.diff(found.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(out, pa.binary()).cast(pa.string()),
                    pa.array(total.astype(np.int64)),
                    pa.array(total - (kept[found.first[1:]] - kept[found.first[:-1]])),
                ],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return texts.join(first_places, "doc_id", "left").mapInArrow(cleaned, "doc_id long, text string, n_words long, n_removed long")
