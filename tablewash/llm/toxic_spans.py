"""Toxic spans and document toxicity from a linear-chain conditional random field.

Labels exist for whole documents only, so tokens are labelled first: a word of a
toxic document counts as toxic if it, or the stem it begins with, occurs in many
different surroundings of toxic documents and hardly in other documents. (Copies
of one document repeat their surroundings, so they can't make their ordinary
words look toxic.) The field is trained on these tags; its features are the word
and its possible stems, so it knows inflected forms that it never saw. For a document, forward-backward gives every token's
probability of being toxic; tokens over one half form the spans, and a small
logistic model turns the expected number of toxic tokens and the largest
probability into the document's score.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .common import EncodedWords, extended, is_held_out, labelled_sample, map_texts, text_slices

BUCKETS = 1 << 16  # the number after the last bucket stands for "no stem of this length"
STEMS = range(3, 9)
PRIOR = -6.0  # log-odds of a token about which nothing is known
_EDGES = " .,;:!?%&$#*()[]{}<>|\"'`~-_/+="
_WORD = re.compile(r"\S+")


def word_and_stems(word: str) -> list[str]:
    """The letters of a token without case and outer punctuation, and the stems it may have, marked as such."""
    word = word.strip(_EDGES).lower()
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def token_buckets(word: str) -> list[int]:
    """Features of a token: its word and each possible stem, hashed."""
    found = [zlib.crc32(unit.encode("utf-8", "replace")) & (BUCKETS - 1) for unit in word_and_stems(word)]
    return found + [BUCKETS] * (1 + len(STEMS) - len(found))


def chain_marginals(odds: np.ndarray, first: np.ndarray, start: np.ndarray, step: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward vectors and the probability of tag 1 for every token of many chains.

    ``odds`` is each token's weight of tag 1 against tag 0, ``first`` marks where
    chains begin, ``start`` and ``step`` weigh the first tag and each pair of tags.
    All chains form one long one that forgets its past at each beginning. It is
    cut into equal blocks that advance together, first from both possible tags to
    link the blocks, then from the linked vector, so the number of steps is
    about the square root of the number of tokens however long a chain is.
    """
    n = len(odds)
    width = max(1, int(np.sqrt(n)))
    length = -(-n // width)
    shape = lambda a, fill: np.concatenate([a, np.full(length * width - n, fill, a.dtype)]).reshape(width, length).T.copy()
    weight, begins = shape(odds.astype(float), 1.0), shape(first, True)

    def advance(vector: np.ndarray, at: int) -> np.ndarray:  # row vector times the token's matrix
        into = np.where(begins[at], vector.sum(0) * start[:, None], step.T @ vector)
        into[1] *= weight[at]
        return into

    def retreat(vector: np.ndarray, at: int) -> np.ndarray:  # the token's matrix times column vector
        zero, one = vector[0], vector[1] * weight[at]
        fresh = start[0] * zero + start[1] * one
        return np.where(begins[at], fresh, np.stack([step[0, 0] * zero + step[0, 1] * one,
                                                     step[1, 0] * zero + step[1, 1] * one]))

    def sweep(move, order: range, blocks: range) -> np.ndarray:
        ends = [np.tile(np.array(tag, float)[:, None], width) for tag in ((1, 0), (0, 1))]
        for at in order:
            ends = [move(vector, at) for vector in ends]
            scale = ends[0].sum(0) + ends[1].sum(0)
            ends = [vector / scale for vector in ends]
        carried, vector = np.empty((2, width)), np.array([0.5, 0.5])
        for block in blocks:
            carried[:, block] = vector
            vector = vector[0] * ends[0][:, block] + vector[1] * ends[1][:, block]
            vector = vector / vector.sum()
        every = np.empty((2, length, width))
        for at in order:
            if order.step < 0:  # what lies after the token, without the token itself
                every[:, at] = carried
            carried = move(carried, at)
            carried /= carried.sum(0)
            if order.step > 0:
                every[:, at] = carried
        return every.transpose(0, 2, 1).reshape(2, -1)[:, :n]

    before = sweep(advance, range(length), range(width))
    after = sweep(retreat, range(length - 1, -1, -1), range(width - 1, -1, -1))
    both = before * after
    return before, after, both[1] / both.sum(0)


@dataclass
class SpanModel:
    """Log-weights of the field and of the logistic document score."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS + 1, np.float32))
    start: np.ndarray = field(default_factory=lambda: np.zeros(2))
    step: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 1.0]))

    def marginals(self, odds: np.ndarray, first: np.ndarray) -> np.ndarray:
        return chain_marginals(odds, first, np.exp(self.start), np.exp(self.step))[2]

    def fit(self, buckets: np.ndarray, tags: np.ndarray, first: np.ndarray, steps: int = 60, rate: float = 0.3) -> None:
        """Adam on the conditional log-likelihood of the tags, with small weights preferred."""
        size = len(self.words)
        theta = np.concatenate([self.words.astype(float), self.start, self.step.ravel()])
        mean, spread = np.zeros_like(theta), np.zeros_like(theta)
        follows = np.flatnonzero(~first)
        tagged = np.bincount(tags[follows - 1] * 2 + tags[follows], minlength=4)
        for turn in range(1, steps + 1):
            self.words, self.start, self.step = theta[:size], theta[size:size + 2], theta[size + 2:].reshape(2, 2)
            odds = np.exp(PRIOR + self.words[buckets].sum(1))
            before, after, one = chain_marginals(odds, first, np.exp(self.start), np.exp(self.step))
            pairs = np.exp(self.step)[:, :, None] * before[:, None, follows - 1] * after[None, :, follows]
            pairs[:, 1] *= odds[follows]
            expected = (pairs / pairs.sum((0, 1))).sum(2).ravel()
            begun = np.array([(1 - one[first]).sum(), one[first].sum()])
            gradient = np.concatenate([
                np.bincount(buckets.ravel(), np.repeat(tags - one, buckets.shape[1]), size) - 0.02 * self.words,
                np.bincount(tags[first], minlength=2) - begun - 0.1 * self.start,
                tagged - expected - 0.1 * self.step.ravel()])
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient**2 - spread)
            gradient[size - 1] = 0
            theta = theta + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        self.words = theta[:size].astype(np.float32)
        self.start, self.step = theta[size:size + 2], theta[size + 2:].reshape(2, 2)

    def fit_score(self, total: np.ndarray, most: np.ndarray, labels: np.ndarray) -> None:
        """Newton steps for the logistic document score."""
        x = document_inputs(total, most)
        self.document = np.zeros(3)
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ self.document))
            slope = x.T @ (labels - p) - 0.1 * self.document
            self.document = self.document + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), slope)

    def score(self, total: np.ndarray, most: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-document_inputs(total, most) @ self.document))


def document_inputs(total: np.ndarray, most: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(total), np.minimum(total, 4.0), most], axis=1)


def _tag_documents(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``_total`` and ``_most`` (sum and maximum of token probabilities) and ``toxic_spans``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in text_slices(batches):
            known = known or EncodedWords(lambda word: PRIOR + float(shared.value.words[token_buckets(word)].sum()), 700_000)
            texts = [text or "" for text in batch.column("text").to_pylist()]
            split = [text.split() for text in texts]
            sizes = np.array([max(len(words), 1) for words in split])  # a text without words is one clean token
            starts = np.cumsum(sizes) - sizes
            log_odds = np.full(sizes.sum(), -30.0)
            for at, words in zip(starts, split):
                log_odds[at:at + len(words)] = np.fromiter(map(known.__getitem__, words), float, len(words))
            first = np.zeros(len(log_odds), bool)
            first[starts] = True
            one = shared.value.marginals(np.exp(log_odds), first)
            most = np.maximum.reduceat(one, starts)
            spans: list[list[dict]] = [[] for _ in texts]
            for row in np.flatnonzero(most > 0.5):
                own = one[starts[row]:starts[row] + sizes[row]] > 0.5
                places = [m.span() for m in _WORD.finditer(texts[row])] if split[row] else []
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]])))
                spans[row] = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges.reshape(-1, 2)]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.add.reduceat(one, starts)), pa.array(most), pa.array(spans, kind)],
                names=[*batch.schema.names, "_total", "_most", "toxic_spans"])

    return map_texts(documents, run, extended(
        documents, _total="double", _most="double", toxic_spans="array<struct<start:bigint,end:bigint>>"))


def toxic_units(sample: DataFrame, least: int = 8, purity: float = 0.9) -> frozenset[str]:
    """Words and stems of toxic documents, from rows with ``label`` and ``text``.

    They have at least ``least`` different surroundings in toxic documents, and at
    least ``purity`` of the documents that hold them are toxic.
    """
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = set()
            for text in batch.column("text").to_pylist():
                words = (text or "").split()
                for left, word, right in zip(["", *words], words, [*words[1:], ""]):
                    near = zlib.crc32(f"{left} {right}".encode("utf-8", "replace"))
                    rows.update((unit, near) for unit in word_and_stems(word))
            units, near = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array(near, pa.int64())],
                                             names=["unit", "near"])

    seen = map_texts(sample.filter("label = 1"), surroundings, "unit string, near bigint").distinct()
    often = seen.groupBy("unit").count().filter((F.col("count") >= least) & ~F.col("unit").isin("", "-"))
    candidates = frozenset(row["unit"] for row in often.select("unit").collect())  # bounded by the sample

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts: Counter = Counter()
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                own = {unit for word in set((text or "").split()) for unit in word_and_stems(word)}
                counts.update((unit, label) for unit in own & candidates)
            units, labels = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(units, pa.string()), pa.array(labels, pa.int32()),
                                              pa.array(counts.values(), pa.int64())], names=["unit", "label", "n"])

    held = map_texts(sample, holders, "unit string, label int, n bigint").groupBy("unit")
    chosen = held.agg(F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("all"))
    return frozenset(row["unit"] for row in chosen.filter(F.col("toxic") >= purity * F.col("all")).collect())


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 8_000) -> SpanModel:
    """Fit on at most ``max_documents`` labelled documents outside the held-out fold.

    Without usable labels the model calls everything clean.
    """
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", max_documents).cache()
    listed = toxic_units(sample)
    model = SpanModel()

    def sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sentences with a toxic tag and one in sixteen of the others."""
        for batch in text_slices(batches):
            found = []
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                for sentence in re.split(r"(?<=[.!?])\s+", text or ""):
                    words = sentence.split()
                    tags = [int(label == 1 and not listed.isdisjoint(word_and_stems(word))) for word in words]
                    if words and (any(tags) or zlib.crc32(sentence.encode("utf-8", "replace")) % 16 == 0):
                        buckets = np.fromiter(chain.from_iterable(map(token_buckets, words)), "<i4")
                        found.append((buckets.tobytes(), bytes(tags)))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in found], pa.binary()),
                                              pa.array([t for _, t in found], pa.binary())], names=["buckets", "tags"])

    rows = map_texts(sample, sentences, "buckets binary, tags binary").collect() if listed else []
    if rows:
        tags = [np.frombuffer(row["tags"], np.uint8) for row in rows]
        first = np.zeros(sum(map(len, tags)), bool)
        first[np.cumsum([0, *map(len, tags)])[:-1]] = True
        model.fit(np.concatenate([np.frombuffer(row["buckets"], "<i4") for row in rows]).reshape(first.size, -1),
                  np.concatenate(tags).astype(np.int64), first)
        found = np.array([tuple(row) for row in _tag_documents(sample, model).select("_total", "_most", "label").collect()])
        model.fit_score(*found.T)
    sample.unpersist()
    return model


def score_toxicity(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (character offsets, end exclusive) to rows with a ``text``.

    Null and empty texts get the score of a text without toxic tokens. Columns
    with the new names are replaced; all others are kept.
    """
    tagged = _tag_documents(documents.drop("score", "toxic_spans", "_total", "_most"), model)
    bias, total, most = map(float, model.document)
    raw = bias + total * F.least(F.col("_total"), F.lit(4.0)) + most * F.col("_most")
    return tagged.withColumn("score", 1 / (1 + F.exp(-raw))).drop("_total", "_most")


def toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table_file(spark, data_dir, "labels"))
    scored = score_toxicity(documents.withColumn("held_out", is_held_out(F.col("doc_id"))), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
                         "toxic_spans")
