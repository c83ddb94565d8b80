"""Quality scores from a factorisation machine.

A document's features are its hashed words, binned statistics of its structure
(letter case, punctuation, digits, line and word repetition, lengths) and the
stored character count as metadata. The model adds up a weight per feature and
the inner product of every pair's vectors; the pair sum comes from
sum-of-squares in time linear in the number of features:
sum over pairs of <v_i, v_j> x_i x_j = 1/2 sum over f ((sum_i v_if x_i)^2 - sum_i (v_if x_i)^2).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .common import extended, is_held_out, labelled_sample, map_texts, text_slices

WORD_BUCKETS = 1 << 15
BINS = 16
_CLASS = np.zeros(256, np.int64)  # byte classes: other, upper case, digit, sentence mark, other mark, blank, line end
for _number, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-", b"!#$%&*+/<=>@[\\]^_{|}~()",
                                    b" \t", b"\n\r"), 1):
    _CLASS[list(_members)] = _number
STATISTICS = 12
FEATURES = WORD_BUCKETS + STATISTICS * BINS


def document_features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values; an empty or null text has statistics only."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & np.uint32(WORD_BUCKETS - 1)
    buckets, counts = np.unique(hashes, return_counts=True)
    size, n = max(len(data), 1), max(len(words), 1)
    classes = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=7) / size
    lines = data.split(b"\n")
    level = np.array([
        *np.sqrt(classes[1:5]), min(1.0, 20 * classes[6]),
        min(1.0, len(data) / n / 20), len(buckets) / n, counts.max(initial=0) / n, len(set(lines)) / len(lines),
        min(1.0, np.log2(size) / 20), len(set(words)) / n,
        0.0 if n_chars is None else min(1.0, np.log2(max(n_chars, 1) + 1) / 20),
    ])
    bins = WORD_BUCKETS + np.arange(STATISTICS) * BINS + np.minimum((level * BINS).astype(np.int64), BINS - 1)
    values = np.concatenate([np.full(len(buckets), 1 / np.sqrt(max(len(buckets), 1))), np.full(STATISTICS, 0.3)])
    return np.concatenate([buckets.astype(np.int32), bins.astype(np.int32)]), values.astype(np.float32)


class FactorisationMachine:
    """Logistic factorisation machine over sparse rows (feature numbers, values, row starts)."""

    def __init__(self, features: int = FEATURES, factors: int = 4, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(features)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (factors, features))

    def raw(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each factor's sum per row."""
        score = self.bias + np.add.reduceat(self.weights[index] * value, starts)
        parts = [vector[index] * value for vector in self.vectors]
        sums = np.stack([np.add.reduceat(part, starts) for part in parts])
        squares = sum(np.add.reduceat(part * part, starts) for part in parts)
        return score + 0.5 * ((sums**2).sum(0) - squares), sums

    def probability(self, *rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(*rows)[0], -30, 30)))

    def fit(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray, labels: np.ndarray,
            steps: int = 120, rate: float = 0.05, penalty: float = 1e-5) -> None:
        """Full-batch Adam on the mean logistic loss with an L2 penalty."""
        row = np.repeat(np.arange(len(starts)), np.diff([*starts, len(index)]))
        size, share = len(self.weights), np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        values = np.concatenate([[self.weights], self.vectors])
        mean, spread = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            self.weights, self.vectors = values[0], values[1:]
            score, sums = self.raw(index, value, starts)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
            slope = error[row] * value
            gradient = np.stack([np.bincount(index, slope, size), *(
                np.bincount(index, slope * (total[row] - vector[index] * value), size)
                for vector, total in zip(self.vectors, sums))]) + penalty * values
            mean += 0.1 * (gradient - mean)
            spread += 0.001 * (gradient**2 - spread)
            values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            self.bias -= rate * error.sum()
        self.weights, self.vectors = values[0], values[1:]


def _rows(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    return [document_features(*x) for x in zip(batch.column("text").to_pylist(), batch.column("n_chars").to_pylist())]


def fit_quality(documents: DataFrame, labels: DataFrame, max_documents: int = 6_000) -> FactorisationMachine:
    """Fit on at most ``max_documents`` labelled documents (``text``, ``n_chars``) outside the held-out fold."""
    sample = labelled_sample(documents.select("doc_id", "text", F.col("n_chars").cast("bigint")), labels,
                             "quality", max_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = _rows(batch)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([i.tobytes() for i, _ in rows]),
                                              pa.array([v.tobytes() for _, v in rows])], names=["label", "index", "value"])

    rows = map_texts(sample, run, "label int, index binary, value binary").collect()
    machine = FactorisationMachine()
    if rows:
        index = [np.frombuffer(row["index"], np.int32) for row in rows]
        value = [np.frombuffer(row["value"], np.float32) for row in rows]
        machine.fit(np.concatenate(index), np.concatenate(value), np.cumsum([0, *map(len, index)])[:-1],
                    np.array([row["label"] for row in rows]))
    return machine


def score_quality(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability of good quality, to rows with ``text`` and ``n_chars``.

    Every row gets a score, empty and null texts too. A column named ``score`` is replaced.
    """
    kept = documents.drop("score").withColumn("n_chars", F.col("n_chars").cast("bigint"))
    model = documents.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            index, value = zip(*_rows(batch))
            starts = np.cumsum([0, *map(len, index)])[:-1]
            scores = model.value.probability(np.concatenate(index), np.concatenate(value), starts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    return map_texts(kept, run, extended(kept, score="double"))


def quality_scores_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    machine = fit_quality(documents, read_table_file(spark, data_dir, "labels"))
    scored = score_quality(documents.withColumn("held_out", is_held_out(F.col("doc_id"))), machine)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
