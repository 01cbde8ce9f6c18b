"""A compact on-disk store of token ids in document order.

The store is a Parquet table of blocks. A block holds the ids of consecutive documents as
frequency ranks (0 is the block's most frequent id) in a byte-aligned variable-length code: one
to four data bytes for each id, and apart from them control bytes that give the lengths of four
ids each. Blocks carry their own rank table, so each is written in one pass and read alone.
Documents lie in ascending ``doc_id``; rows with a null ``doc_id`` come first, and rows that
repeat an id lie side by side, ordered by text. An empty table gives an empty store.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.piece_encoder import worker_encoder
from clickcart.llm.shared import doc_texts, shuffle_partitions, slabs

#: Ids after which a block ends at the next document.
BLOCK_IDS = 1 << 20

_BLOCKS = (
    "part int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "id_of_rank binary, control binary, data binary"
)

#: For each control byte, which of the 16 bytes of four unsigned 32-bit numbers are stored.
_STORED = np.arange(4) <= ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[:, :, None]


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[: len(numbers)] = numbers
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = extra[::4] | extra[1::4] << 2 | extra[2::4] << 4 | extra[3::4] << 6
    stored = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), padded.view(np.uint8)[stored.ravel()].tobytes()


def decode_numbers(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`encode_numbers` was given."""
    stored = _STORED[np.frombuffer(control, np.uint8)]
    out = np.zeros(stored.shape, np.uint8)
    out[stored] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")[:n]


def write_token_store(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``; null texts are empty), end each
    document with ``end_id`` and write the store to the new folder ``path``."""
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value)
        end, width = np.array([end_id], encoder.dtype).tobytes(), encoder.dtype.itemsize
        part, before, doc_ids, coded, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), encoder.dtype)
            counts = np.bincount(ids)
            order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
            rank = np.zeros(len(counts), "<u4")
            rank[order] = np.arange(len(order))
            control, data = encode_numbers(rank[ids])
            lengths = [len(x) // width for x in coded]
            row = [part, before, len(ids), doc_ids, lengths, order.astype("<u4").tobytes(), control, data]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 3]
            names = [c.split()[0] for c in _BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

        for batch in chain.from_iterable(map(slabs, batches)):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                size += len(ids) // width + 1
                if size >= BLOCK_IDS:
                    yield block()
                    before, doc_ids, coded, size = before + size, [], [], 0
        if doc_ids:
            yield block()

    ordered = (
        doc_texts(docs)
        .repartitionByRange(shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    store = spark.read.schema(_BLOCKS).parquet(path)
    # One row for each task that wrote: as many as the driver kept track of then.
    parts = sorted(store.groupBy("part").agg(F.sum("n_ids")).collect())
    starts, total = {}, 0
    for part, n in parts:
        starts[part], total = total, total + n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1).to_pylist()[0]
                ranks = decode_numbers(row["control"], row["data"], row["n_ids"])
                ids = np.frombuffer(row["id_of_rank"], "<u4")[ranks]
                ends = np.cumsum(row["lengths"])
                first = ends - row["lengths"]
                raw = pa.py_buffer(ids.tobytes())
                offsets = pa.py_buffer(np.append(first[:1], ends).astype("<i4") * np.int32(4))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(first + starts[row["part"]] + row["ids_before"], pa.int64()),
                        pa.array(row["lengths"], pa.int64()),
                        pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, raw]),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return store.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
