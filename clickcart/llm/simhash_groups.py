"""Groups of near-duplicate documents by SimHash fingerprints.

Two fingerprints are linked if they differ in at most ``max_bits`` bits. Cut into
``max_bits + 2`` blocks, linked fingerprints agree in two blocks at least, so Spark deals every
distinct fingerprint to one group for each pair of its blocks, and linked fingerprints meet.
Inside a group a hierarchical index finds them:

- The group is sorted by Gray rank, where neighbours share most bits.
- A node stands for up to eight neighbours. It holds the bits on which they all agree, less
  those that its own parent holds.
- A search goes down from the root and adds up the bits in which the searched fingerprint
  differs from each node. Once the sum exceeds ``max_bits``, everything below is skipped.

A group hands on a spanning forest of its links, at most one link for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickcart.llm.components import components
from clickcart.llm.shared import doc_texts, shuffle_partitions, stored

#: Shingles whose bits are counted at once, to bound memory on very long texts.
_AT_ONCE = 1 << 14
#: Children of an index node.
_FAN = 8
#: Members of a group from which it is split into tiles that meet in pairs.
_TILE = 1 << 15
#: Pairs of a fingerprint and an index node that are looked at together.
_FRONTIER = 1 << 21


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is 1 if it is set in over half the hashes of
    the text's word shingles, repeats included. Letters A to Z count as lower case. A text of
    fewer words is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), 42) if words else 0
    shingles = map(b" ".join, zip(*(words[n:] for n in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _AT_ONCE):
        part = hashes[at : at + _AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of each row of ``docs``."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return doc_texts(docs).mapInArrow(mark, "doc_id long, fingerprint long")


def _parents(low: np.ndarray, high: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join up to eight neighbours of a group to a node: the bits that all have, the bits that
    any has, the group, and the first child of each node (with their number last)."""
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    begin = np.flatnonzero(place % _FAN == 0)
    return np.bitwise_and.reduceat(low, begin), np.bitwise_or.reduceat(high, begin), group[begin], np.append(begin, len(group))


def near_links(prints: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the place of the first one that it is linked to, over any chain of
    links in its group. ``group`` is ascending, and each group is sorted by Gray rank."""
    levels = [(prints, prints, group, None)]
    while len(levels[-1][2]) > len(np.unique(group)):
        levels.append(_parents(*levels[-1][:3]))
    same = [~(low ^ high) for low, high, _, _ in levels]
    root = np.searchsorted(levels[-1][2], group)
    label = np.arange(len(prints))
    sizes = np.diff(np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)))
    work = np.cumsum(np.repeat(sizes, sizes))
    cuts = np.searchsorted(work, np.arange(_FRONTIER, work[-1] + _FRONTIER, _FRONTIER), "right")
    for begin, end in zip([0, *cuts], [*cuts, len(prints)], strict=True):
        query = np.arange(begin, end)
        node, differ = root[begin:end], np.zeros(end - begin, np.uint8)
        for level in range(len(levels) - 2, -1, -1):
            first = levels[level + 1][3]
            n = first[node + 1] - first[node]
            child = np.repeat(first[node] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            query, parent, differ = np.repeat(query, n), np.repeat(node, n), np.repeat(differ, n)
            new = same[level][child] & ~same[level + 1][parent]
            differ = differ + np.bitwise_count((levels[level][0][child] ^ prints[query]) & new)
            near = differ <= max_bits
            query, node, differ = query[near], child[near], differ[near]
        _unite(label, query, node)
    return label


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked places the least label among them, in place."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (label != label[label]).any():
            label[:] = label[label]


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` ids of distinct fingerprints; chains of them
    connect whatever chains of fingerprints within ``max_bits`` connect."""
    blocks = max_bits + 2
    edges = [64 * n // blocks for n in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = [F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed[i] | signed[j]))) for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    rank = F.col("fingerprint")
    for step in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, step))
    dealt = prints.select("node", rank.alias("rank"), F.explode(F.array(*keys)).alias("key"))
    crowded = dealt.groupBy("key").count().where(F.col("count") > _TILE)
    tiles = F.ceil(2 * F.col("count") / _TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda t: F.least(t, own) * tiles + F.greatest(t, own))
    tiled = dealt.join(crowded, "key", "left").select(
        "node", "rank", "key", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("tile")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def found(rows: np.ndarray) -> pa.RecordBatch:
            group = np.cumsum(np.append(0, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])))
            # Members that stand alone have nobody to be linked to.
            several = np.bincount(group)[group] > 1
            rows, group = rows[:, several], group[several]
            if not len(group):
                return pa.RecordBatch.from_pydict({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
            ranks = rows[2].view(np.uint64)
            label = near_links(ranks ^ (ranks >> np.uint64(1)), group, max_bits)
            linked = label != np.arange(len(label))
            return pa.RecordBatch.from_pydict({"a": rows[3, linked], "b": rows[3, label[linked]]})

        for batch in batches:
            rows = np.array([batch.column(c).to_numpy() for c in ("key", "tile", "rank", "node")], np.int64)
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            new = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1]))
            last = new[-1] + 1 if len(new) else 0
            if last > 1 << 16:  # groups that are complete
                yield found(rows[:, :last])
                rows = rows[:, last:]
            held = rows
        if held is not None and held.shape[1]:
            yield found(held)

    return (
        tiled.repartition(shuffle_partitions(prints.sparkSession), "key", "tile")
        .sortWithinPartitions("key", "tile", "rank")
        .mapInArrow(search, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``fingerprint`` (a long)
    and ``component_id``, the smallest ``doc_id`` that links of at most ``max_bits`` differing
    bits reach from it, its own included.

    Null and empty texts have fingerprint 0 and are linked like any other. A row without a
    ``doc_id`` takes the component of its fingerprint, or null if no other row has that one.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    reached = components(_links(prints, max_bits))
    groups = prints.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
