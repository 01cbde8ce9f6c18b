"""Pack documents into training sequences together with documents on similar matters.

Documents are sorted by two min-hashes of their token ids, which brings lexically similar ones
together, and dealt in that order to shards of a bounded number of tokens. Each shard has its
own inverted index. A seed document opens a sequence, the index returns the unused documents of
the shard by their BM25 score for the seed's tokens, and these fill the sequence greedily; the
last one is cut where the sequence is full, and its rest stays available.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcart.llm.piece_encoder import worker_encoder
from clickcart.llm.shared import doc_texts, shuffle_partitions, slabs, stored
from clickcart.llm.word_hashes import mixed

#: Tokens after which a shard is packed.
SHARD_TOKENS = 1 << 21
_K1, _B = 1.2, 0.75

#: A piece: document number, first token in the document, length, sequence, offset in it.
Piece = tuple[int, int, int, int, int]


class ShardIndex:
    """An inverted index with the BM25 weight of each token in each document."""

    def __init__(self, docs: list[np.ndarray]):
        sizes = np.array([len(d) for d in docs])
        self.n = len(docs)
        both = np.concatenate(docs).astype(np.int64) * self.n + np.repeat(np.arange(self.n), sizes)
        both.sort()
        begin = np.flatnonzero(np.append(True, both[1:] != both[:-1]))
        often = np.diff(np.append(begin, len(both)))
        terms, self.doc = np.divmod(both[begin], self.n)
        self.first = np.searchsorted(terms, np.arange(terms[-1] + 2))
        held = np.diff(self.first)[terms]
        rarity = np.log1p((self.n - held + 0.5) / (held + 0.5))
        self.weight = rarity * often * (_K1 + 1) / (often + _K1 * (1 - _B + _B * sizes[self.doc] / sizes.mean()))

    def forget(self, used: np.ndarray) -> None:
        """Take documents out of the index; the weights of the others stay."""
        keep = ~used[self.doc]
        self.first = np.append(0, np.cumsum(keep))[self.first]
        self.doc, self.weight = self.doc[keep], self.weight[keep]

    def neighbours(self, ids: np.ndarray) -> np.ndarray:
        """All documents, from the highest score for ``ids`` to the lowest."""
        terms = np.unique(ids)
        begin, n = self.first[terms], self.first[terms + 1] - self.first[terms]
        at = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.argsort(-np.bincount(self.doc[at], self.weight[at], self.n), kind="stable")


def pack_shard(docs: list[np.ndarray], length: int) -> list[Piece]:
    """Cut and place all tokens of ``docs`` (none is empty) in sequences of ``length`` tokens.

    Less than a sequence is left in the end. It goes to shorter sequences, each of a power of
    two tokens, so that nothing needs padding.
    """
    pieces, sequence = [], 0
    start = [0] * len(docs)
    for n, ids in enumerate(docs):
        while len(ids) - start[n] >= length:  # whole sequences of one long document
            pieces.append((n, start[n], length, sequence, 0))
            start[n], sequence = start[n] + length, sequence + 1
    unused = {n for n, ids in enumerate(docs) if start[n] < len(ids)}
    index = ShardIndex(docs) if len(unused) > 1 else None
    left = sum(len(docs[n]) - start[n] for n in unused)
    indexed = len(docs)
    for seed in range(len(docs)):
        if seed not in unused:
            continue
        if index and len(unused) < indexed * 7 // 8:  # a smaller index answers faster
            used = np.ones(len(docs), bool)
            used[list(unused)] = False
            index.forget(used)
            indexed = len(unused)
        order = index.neighbours(docs[seed][start[seed] :]).tolist() if index else []
        queue = iter([seed, *order])
        while seed in unused or (left and left < length):
            room = length if left >= length else 1 << (left.bit_length() - 1)
            size, offset = room, 0
            while offset < size:
                n = seed if seed in unused else next(queue)
                if n not in unused:
                    continue
                take = min(size - offset, len(docs[n]) - start[n])
                pieces.append((n, start[n], take, sequence, offset))
                start[n] += take
                offset += take
                if start[n] == len(docs[n]):
                    unused.discard(n)
                else:  # cut: the rest comes next if the same seed goes on
                    queue = iter([n, *queue])
            left -= size
            sequence += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``start``
    (tokens of the document before the piece), ``ids`` (little-endian unsigned 32-bit integers),
    ``length``, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Every document is its text's ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Each id lies in exactly one piece.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        hashes = mixed(np.arange(1, 2 * encoder.tokenizer.get_vocab_size() + 1, dtype=np.uint64)).reshape(2, -1)
        for batch in batches:
            for part in slabs(batch, 1 << 22):
                coded = [ids + end for ids in encoder.encode(part.column("text").to_pylist())]
                ids = np.frombuffer(b"".join(coded), encoder.dtype)
                first = np.cumsum([0, *map(len, coded[:-1])]) // encoder.dtype.itemsize
                one = hashes[0][ids]
                pairs = hashes[1][ids]
                pairs[:-1] += one[1:]
                least = [pa.array(np.minimum.reduceat(h, first).view(np.int64)) for h in (one, pairs)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *least, pa.array(coded)], ["doc_id", "topic", "wording", "ids"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = worker_encoder(tokenizer.value).dtype
        base, doc_ids, ids, size = TaskContext.get().partitionId() << 40, [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            pieces = pack_shard(ids, length)
            for at in range(0, len(pieces), 2000):
                n, start, taken, sequence, offset = zip(*pieces[at : at + 2000], strict=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([doc_ids[x] for x in n], pa.int64()),
                        "start": pa.array(start, pa.int64()),
                        "ids": pa.array([ids[x][a : a + m].astype("<u4").tobytes() for x, a, m in zip(n, start, taken, strict=True)], pa.binary()),
                        "length": pa.array(taken, pa.int64()),
                        "doc_tokens": pa.array([len(ids[x]) for x in n], pa.int64()),
                        "sequence_id": pa.array([base + s for s in sequence], pa.int64()),
                        "offset": pa.array(offset, pa.int64()),
                    }
                )

        for batch in batches:
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(raw.as_py(), dtype))
                size += len(ids[-1])
                if size >= SHARD_TOKENS:
                    yield from packed()
                    base += size // length + 64
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield from packed()

    tokens = stored(doc_texts(docs).mapInArrow(tokenise, "doc_id long, topic long, wording long, ids binary"), "tokens")
    order = ["topic", "wording", "doc_id"]
    return (
        tokens.repartitionByRange(shuffle_partitions(spark), *map(F.col, order))
        .sortWithinPartitions(*order)
        .select("doc_id", "ids")
        .mapInArrow(pack, "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long")
    )
