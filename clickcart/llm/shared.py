"""Steps that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.sources.store import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doc_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (as a long) and ``text``; a missing text reads as the empty text."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def computed_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """``row`` and the given columns. Later filters and expressions use their values; the
    optimizer can't copy their expressions, which would compute them over and over."""
    return rows.select("row", F.explode(F.array(F.struct(*columns))).alias("values")).select("row", "values.*")


def slabs(batch: pa.RecordBatch, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in parts of about ``size`` bytes of ``text`` at most (or of
    one longer text), so that what is computed for each byte fits in a worker's memory."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back.

    Later steps start from the files, so a lost executor never repeats the work before them.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all else unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def hash_pair(*values: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the values."""
    return F.xxhash64(*values), F.xxhash64(F.lit(1), *values)


def join_uneven(rows: DataFrame, keyed: DataFrame, on: list[str], n: str, most: int = 5000) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key and in ``n`` about how many
    of ``rows`` have that key.

    Keys with one in ``most`` of all those rows or more are at most ``most`` keys, so they are
    broadcast and their rows stay where they are. The others are too small to weigh on a task.
    """
    total = keyed.agg(F.sum(n)).first()[0] or 0
    often = F.broadcast(keyed.where(F.col(n) * most >= total))
    seldom = keyed.where(F.col(n) * most < total)
    return rows.join(often, on).unionByName(rows.join(often.select(*on), on, "left_anti").join(seldom, on))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
