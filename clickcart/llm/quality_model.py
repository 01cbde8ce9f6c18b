"""A quality score for documents, learned from labelled ones.

Statistics of a text are mapped to random Fourier features, whose products approximate a
Gaussian kernel. A ridge regression on them needs only sums over the labelled documents: every
task adds up its share of the normal equations, and the driver solves one small system. An
isotonic regression then turns the scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.shared import doc_texts, shuffle_partitions, slabs, stored
from clickcart.llm.word_hashes import run_hashes, words_of

#: Classes of bytes whose shares describe a text; all other bytes are one class more.
_CLASSES = [b" \t", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&", b"|<>{}[]=_\\/~^", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES))
for _n, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _n

#: Random features, width of the kernel in standard deviations, and weight of the ridge.
FEATURES, WIDTH, RIDGE = 300, 4.0, 1e-3
#: Bins of scores between which the calibration is found.
BINS = 1000


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: lengths, shares of byte classes, word lengths and repetition."""
    found = words_of(texts)
    n = len(texts)
    edges = np.append(0, np.cumsum([len(t.as_buffer()) for t in texts]))
    sizes = np.diff(edges)
    counts = np.bincount(
        np.repeat(np.arange(n) * (len(_CLASSES) + 1), sizes) + _CLASS_OF[found.raw], minlength=n * (len(_CLASSES) + 1)
    ).reshape(n, -1)
    words = np.diff(found.first)
    doc = np.repeat(np.arange(n), words)
    length = (found.end - found.begin).astype(float)
    some = np.maximum(words, 1)
    mean = np.bincount(doc, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(doc, length**2, n) / some - mean**2, 0))

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The share of hashes that are new in their text."""
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
        return np.bincount(owner, new, n) / np.maximum(np.bincount(owner, minlength=n), 1)

    hashes = found.hashes(1)
    threes = run_hashes(hashes, 3)
    return np.column_stack(
        [
            np.log1p(words),
            np.log1p(sizes),
            mean,
            spread,
            np.sqrt(counts / np.maximum(sizes, 1)[:, None]),
            distinct(hashes, doc),
            distinct(threes, doc[: len(threes)]),
        ]
    )


@dataclass
class QualityModel:
    """Maps statistics to scores between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    raw_scores: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        turn = random.normal(0, 1 / WIDTH, (statistics.shape[1], FEATURES))
        waves = np.cos((statistics - self.mean) / self.scale @ turn + random.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([waves * np.sqrt(2 / FEATURES), np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.raw_scores, self.calibrated)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence closest to ``values`` by weighted squares."""
    blocks: list[list[float]] = []  # mean, weight, length
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, wa, na), (b, wb, nb) = blocks[-2:]
            blocks[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.concatenate([np.full(n, mean) for mean, _, n in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def fit_quality(labelled: DataFrame, calibrates: Column) -> QualityModel | None:
    """A model from ``statistics`` and ``label`` (0 or 1); the rows where ``calibrates`` holds
    calibrate it, the others fit it. None without rows of both parts."""
    spark = labelled.sparkSession
    rows = labelled.select("statistics", F.col("label").cast("double").alias("label"), calibrates.alias("calibrates")).where("label IS NOT NULL")

    def summed(parts: DataFrame) -> np.ndarray:
        """Add up the tasks' matrices row by row, so that nobody holds more than one matrix a task."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for row, values in zip(batch.column("row").to_pylist(), batch.column("sums"), strict=True):
                    sums[row] = sums.get(row, 0) + values.values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["row", "sums"])

        whole = parts.repartition(min(8, shuffle_partitions(spark)), "row").mapInArrow(add, "row int, sums array<double>")
        return np.array([r["sums"] for r in sorted(whole.collect())])

    def products(of) -> DataFrame:
        """The sum of x'x over all rows, where ``of`` gives the matrix x of a batch."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                if len(batch):
                    x = of(_matrix(batch.column("statistics")), batch.column("label").to_numpy())
                    total = total + x.T @ x
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

        return rows.where(~F.col("calibrates")).select("statistics", "label").mapInArrow(multiply, "row int, sums array<double>")

    moments = summed(products(lambda x, _: np.column_stack([x, np.ones(len(x))])))
    if not len(moments) or rows.where("calibrates").isEmpty():
        return None
    n = moments[-1, -1]
    mean = moments[-1, :-1] / n
    spread = np.sqrt(np.maximum(np.diag(moments)[:-1] / n - mean**2, 0))
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0))
    normal = summed(products(lambda x, label: np.column_stack([model.features(x), label])))
    model.weights = np.linalg.solve(normal[:-1, :-1] + RIDGE * n / FEATURES * np.eye(len(normal) - 1), normal[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = model.raw(_matrix(batch.column("statistics"))) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(((raw + 0.5) / 2 * (BINS - 1)).astype(np.int32)), pa.array(raw), batch.column("label")], ["bin", "raw", "label"]
            )

    calibration = rows.where("calibrates").select("statistics", "label").mapInArrow(binned, "bin int, raw double, label double")
    bins = calibration.groupBy("bin").agg(F.avg("raw"), F.avg("label"), F.count("*")).orderBy("bin").collect()
    _, model.raw_scores, share, count = map(np.array, zip(*bins, strict=True))
    model.calibrated = isotonic(share, count)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learns: Column, calibrates: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, the chance of label 1) of each row of ``docs``
    (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``label``) where ``learns``
    holds; both conditions are on ``doc_id``.

    Null texts count as empty and are scored like any other. Null labels teach nothing. Without
    labels to learn from, every score is 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slabs(batch):
                rows = text_statistics(part.column("text"))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], ["doc_id", "statistics"])

    described = stored(doc_texts(docs).mapInArrow(describe, "doc_id long, statistics array<double>"), "statistics")
    labelled = described.where(learns).join(labels.select(F.col("doc_id").cast("long"), "label").where(learns), "doc_id")
    model = fit_quality(labelled, calibrates)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(_matrix(batch.column("statistics"))) if model and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return described.mapInArrow(score, "doc_id long, score double")
