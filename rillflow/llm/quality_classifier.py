"""Document quality learned from labels.

Statistics of each text pass through random Fourier features, which approximate
a Gaussian kernel. Ridge regression on them is fitted from normal equations that
Spark's partitions add up. Isotonic regression then turns its output into a
probability; it is fitted on scores that each labelled document gets from a model
that hasn't seen it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.texts import documents, repeated_lines, repeated_trigram_words, stored, text_bytes
from rillflow.session import read_table

#: Labelled documents to fit on, about; more are thinned out by a hash of their id.
MAX_LABELLED = 200_000
#: Random features, and how far apart (in standard deviations) texts still count as alike.
FEATURES, WIDTH = 256, 4.0
RIDGE, FOLDS, BINS, THRESHOLD = 1.0, 5, 2048, 0.3
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
STATISTIC_NAMES = ("log_words", "log_lines", "word_bytes", "symbols", "capitals", "digits", "exclamations", "stops",
                   "commas", "bars", "other_marks", "non_ascii", "repeated_trigrams", "distinct_words", "repeated_lines")


def text_statistics(text: bytes) -> list[float]:
    """The statistics in ``STATISTIC_NAMES``, most of them per word or per byte; an empty text has zeros."""
    words = text.split()
    n = max(len(words), 1)
    size = max(len(text), 1)
    lines, repeated = repeated_lines(text)
    count = lambda marks: len(text) - len(text.translate(None, marks))
    return [np.log1p(len(words)), np.log1p(lines), sum(map(len, words)) / n, count(b"#*$%&<>") / n,
            count(LETTERS[:26]) / max(count(LETTERS), 1), count(b"0123456789") / size, text.count(b"!") / n,
            text.count(b".") / n, text.count(b",") / n, text.count(b"|") / n, count(b"@/:;_=+~^?()[]{}") / n,
            count(bytes(range(128, 256))) / size, repeated_trigram_words(words) / n,
            len(set(words)) / n, repeated / max(lines, 1)]


class Model(NamedTuple):
    """Everything that turns statistics into a score."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of each row, after a constant."""
        waves = np.cos((statistics - self.mean) / self.spread @ self.directions + self.phases)
        return np.hstack([np.ones((len(statistics), 1)), waves * np.sqrt(2 / len(self.phases))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated probability of label 1."""
        return np.clip(np.interp(self.features(statistics) @ self.weights, self.knots, self.levels), 0.0, 1.0)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


def solve(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Ridge weights; the constant isn't shrunk."""
    penalty = np.full(len(target), RIDGE)
    penalty[0] = 1e-6
    return np.linalg.solve(gram + np.diag(penalty), target)


def rising_levels(labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to ``labels / rows``, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for total, count in zip(labels, rows):
        pools.append([total, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(bins), total / count) for total, count, bins in pools])


def fit(labelled: DataFrame, seed: int = 11) -> Model:
    """Fit on (statistics, quality, fold).

    At most ``MAX_LABELLED`` rows of some fifteen numbers are used, so eight
    partitions hold them, and each returns the sums of its rows for each fold.
    """
    rng, width = np.random.default_rng(seed), len(STATISTIC_NAMES)
    moments = labelled.select(*(f(F.col("statistics")[i]).alias(f"{f.__name__}{i}")
                                for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    mean, spread = (np.array([x or 0.0 for x in part]) for part in (moments[:width], moments[width:]))
    model = Model(mean, np.where(spread > 1e-9, spread, 1.0), rng.normal(size=(width, FEATURES)) / WIDTH,
                  rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    rows = labelled.repartition(8)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y, fold = matrix(batch.column("statistics")), batch.column("quality").to_numpy(), batch.column("fold").to_numpy()
            z = model.features(x)
            for k in range(FOLDS):
                sums[k] += z[fold == k].T @ np.column_stack([z, y])[fold == k]
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    parts = [np.frombuffer(row.sums).reshape(FOLDS, FEATURES + 1, -1) for row in rows.mapInArrow(add_up, "sums binary").collect()]
    by_fold = np.sum(parts, axis=0) if parts else np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    total = by_fold.sum(axis=0)
    if not total[0, 0]:
        return model
    model = model._replace(weights=solve(total[:, :-1], total[:, -1]))
    unseen = [solve((total - by_fold[k])[:, :-1], (total - by_fold[k])[:, -1]) for k in range(FOLDS)]
    edges = np.linspace(-0.5, 1.5, BINS - 1)

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BINS))
        for batch in batches:
            z, fold = model.features(matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
            y = batch.column("quality").to_numpy()
            place = np.searchsorted(edges, np.einsum("ij,ij->i", z, np.array(unseen)[fold]))
            np.add.at(sums[0], place, y)
            np.add.at(sums[1], place, 1)
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    labels, counts = np.sum([np.frombuffer(row.sums).reshape(2, -1)
                             for row in rows.mapInArrow(calibrate, "sums binary").collect()], axis=0)
    centres = np.concatenate([edges[:1], (edges[1:] + edges[:-1]) / 2, edges[-1:]])[counts > 0]
    return model._replace(knots=centres, levels=rising_levels(labels[counts > 0], counts[counts > 0]))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    Labels are learned only from documents with crc32(doc_id) mod 5 other than 0;
    ``held_out`` marks the rest. Only the text is scored: equal texts get equal
    scores, and a null text scores as an empty one. Null ids aren't held out and
    have no label. A document labelled several times counts once, with the mean
    label. Without any labels every score is 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(text) for text in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["doc_id", "statistics"])

    measured = stored(documents(docs).mapInArrow(measure, "doc_id bigint, statistics array<double>"))
    remainder = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    known = (labels.where("quality is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
             .agg(F.avg("quality").alias("quality")).where(remainder != 0))
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    labelled = stored(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
                      .join(measured, "doc_id").select("statistics", "quality", remainder.cast("int").alias("fold")))
    model = fit(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(matrix(batch.column("statistics"))))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id bigint, score double").select(
        "doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
