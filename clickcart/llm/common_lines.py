"""Remove lines that many documents share, such as menus, notices and licences.

An index of line hashes counts in how many documents each line stands. It grows batch by batch
and consists of sorted runs: tables in buckets of hashes, with which a batch is merged bucket by
bucket, so that the runs are never shuffled for it. A batch leaves out the lines that the runs
already know to be common, and adds the others as a run of its own. When a level holds ``fanout`` runs, they are
compacted to one run of the next level. So each hash is rewritten once a level, and a new batch
is held against few runs however many batches came before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm.line_rules import SPACES
from clickcart.llm.shared import computed_once, doc_texts, hash_pair, join_uneven, lower_ascii, shuffle_partitions, stored
from clickcart.sources.store import work_dir

_HASH = ["high", "low"]
#: Counts of a batch from here on are added even for lines known to be common. So the most
#: frequent lines keep true counts, by which their rows are spread later.
_ALWAYS_ADDED = 10_000


def line_key(line: Column) -> Column:
    """What makes two lines equal: not the white space around them, nor the case of A to Z."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


class LineIndex:
    """Numbers of documents by line hash, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        #: Names of the runs of each level, the level of single batches first.
        self.levels: list[list[str]] = [[]]

    def _path(self, name: str) -> str:
        return f"{work_dir(self.spark)}/{name}"

    def _write(self, counts: DataFrame) -> str:
        name, buckets = f"line_run_{uuid.uuid4().hex}", shuffle_partitions(self.spark)
        counts.write.bucketBy(buckets, *_HASH).sortBy(*_HASH).option("path", self._path(name)).saveAsTable(name)
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        """All hashes of the runs with their ``docs`` added up."""
        runs = self.spark.read.schema("high long, low long, docs long").parquet(*[self._path(name) for name in names])
        return runs.groupBy(*_HASH).agg(F.sum("docs").alias("docs"))

    def add(self, texts: DataFrame) -> None:
        """Add the lines of a batch of documents (``text``); each row counts as a document."""
        keys = F.array_distinct(F.transform(F.split("text", "\n"), line_key))
        lines = texts.select(F.explode(keys).alias("key")).where("key != ''")
        high, low = hash_pair(F.col("key"))
        own = lines.select(high.alias("high"), low.alias("low")).groupBy(*_HASH).agg(F.count("*").alias("docs"))
        for name in [name for level in self.levels for name in level]:
            common = self.spark.table(name).where(F.col("docs") >= self.min_docs).select(*_HASH, F.lit(True).alias("common"))
            known = own.join(common.hint("merge"), _HASH, "left")
            own = known.where(F.col("common").isNull() | (F.col("docs") >= _ALWAYS_ADDED)).drop("common")
        self.levels[0].append(self._write(own))
        for n, level in enumerate(self.levels):
            if len(level) == self.fanout:
                merged = self._write(self._merged(level))
                self._forget(level)
                self.levels[n] = []
                if n + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[n + 1].append(merged)

    def common(self) -> DataFrame:
        """Hashes of lines that stand in ``min_docs`` documents or more, with their ``docs``."""
        names = [name for level in self.levels for name in level]
        return self._merged(names).where(F.col("docs") >= self.min_docs)

    def _forget(self, names: list[str]) -> None:
        """Take runs out of the catalog; their files stay."""
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def close(self) -> None:
        self._forget([name for level in self.levels for name in level])
        self.levels = [[]]


def _batches(texts: DataFrame, n: int) -> list[DataFrame]:
    """``texts`` in up to ``n`` batches of about equal size and ascending ``doc_id``.

    Tables are mostly stored in that order, and then Spark reads only the files of a batch.
    """
    share = [k / n for k in range(1, n)]
    cuts = sorted(set(texts.agg(F.percentile_approx("doc_id", share, 1000)).first()[0] or []))
    if not cuts:
        return [texts]
    doc_id = F.col("doc_id")
    between = [(doc_id > a) & (doc_id <= b) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [texts.where(w) for w in [doc_id.isNull() | (doc_id <= cuts[0]), *between, doc_id > cuts[-1]]]


def drop_common_lines(docs: DataFrame, min_docs: int = 10, batches: int = 8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text`` without the lines
    that stand in ``min_docs`` documents or more, ``n_lines`` before and ``n_dropped``.

    Lines are compared by :func:`line_key`; lines of mere white space always stay. A null or
    empty text is one empty line. Every row is a document, also if its ``doc_id`` is missing or
    repeated.
    """
    spark = docs.sparkSession
    texts = doc_texts(docs)
    index = LineIndex(spark, min_docs)
    for batch in _batches(texts, batches):
        index.add(batch)
    common = stored(index.common(), "common-lines")
    index.close()

    # Rows equal in both id and text lose the same lines, so these name a document well enough.
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("doc_id", "text_hash", "place", line_key(F.col("line")).alias("key")).where("key != ''")
    high, low = hash_pair(F.col("key"))
    hashed = keys.select("doc_id", "text_hash", "place", high.alias("high"), low.alias("low"))
    found = join_uneven(hashed, common, _HASH, "docs").groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "places")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    rows = texts.join(found, same, "left").select(F.struct("doc_id", "text", "places").alias("row"))
    split = computed_once(rows, F.split("row.text", "\n").alias("lines"), F.col("row.places").alias("places"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places"), lambda n: F.get("lines", n))
    return split.select(
        "row.doc_id",
        F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
