"""Language identification by multinomial naive Bayes over character n-grams.

Every run of one, two and three characters of the lower-cased text is hashed to
a bucket. A language's model is the log-probability of each bucket; a text gets
the sum over its n-grams, computed for a whole batch at once as a sparse count
matrix times the log-probability matrix, and the log-share of the language among
all documents. The matrix has a fixed number of buckets and one column per
language, and goes to the workers as a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table_file
from .common import bounded_sample, extended, fold_remainder, is_held_out, map_texts, text_slices

BUCKETS = 1 << 16
UNDETERMINED = "und"


def ngram_buckets(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, text after text, and where each text's begin.

    Each text is framed by blanks, so no n-gram spans two texts and every text
    has some.
    """
    framed = [f" {text.lower()} " for text in texts]
    codes = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    starts = np.cumsum([0, *map(len, framed)])
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ (codes[1:] * np.uint32(2246822519))) * np.uint32(3266489917)
    three = (two[:-1] ^ (codes[2:] * np.uint32(668265263))) * np.uint32(374761393)
    grams = np.zeros((len(codes), 3), np.int32)
    grams[:, 0] = one >> shift
    grams[:, 1] = grams[:, 2] = grams[:, 0]
    grams[:-1, 1] = two >> shift
    grams[:-2, 2] = three >> shift
    last = starts[1:] - 1  # n-grams that would run into the next text count their first character again
    grams[last, 1:] = grams[last, :1]
    grams[last - 1, 2] = grams[last - 1, 0]
    return grams.ravel(), starts[:-1] * 3


def language_log_probabilities(documents: DataFrame, max_documents: int = 20_000, smoothing: float = 0.5,
                               buckets: int = BUCKETS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit on at most ``max_documents`` documents with a text and a language.

    Returns the languages in order, a float32 matrix of buckets by languages and
    the log-share of each language among the documents.
    """
    known = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = bounded_sample(known.select("doc_id"), "doc_id", max_documents).distinct()
    taught = known.join(F.broadcast(chosen), "doc_id").select("lang", "text").repartition(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            grams, starts = ngram_buckets(batch.column("text").to_pylist(), buckets)
            for lang, own in zip(batch.column("lang").to_pylist(), np.split(grams, starts[1:])):
                totals.setdefault(lang, np.zeros(buckets + 1, np.int64))
                totals[lang] += np.append(np.bincount(own, minlength=buckets), 1)  # the documents come last
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([c.tobytes() for c in totals.values()])],
                                             names=["lang", "counts"])

    counts: dict[str, np.ndarray] = {}
    for lang, data in map_texts(taught, count, "lang string, counts binary").toLocalIterator():
        counts[lang] = counts.get(lang, 0) + np.frombuffer(data, np.int64)
    languages = sorted(counts)
    table = np.stack([counts[lang] for lang in languages], axis=1) if languages else np.ones((buckets + 1, 0))
    grams, shares = table[:-1] + smoothing, table[-1] / table[-1].sum()
    return languages, np.log(grams / grams.sum(0)).astype(np.float32), np.log(shares)


def predict_language(documents: DataFrame, languages: list[str], log_probabilities: np.ndarray, log_shares: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the language among all by mean likelihood.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned. Columns with these names are replaced.
    """
    kept = documents.drop("lang_pred", "score")
    model = documents.sparkSession.sparkContext.broadcast(log_probabilities)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=1 << 20):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if languages:
                grams, starts = ngram_buckets(texts, len(model.value))
                sums = np.stack([np.add.reduceat(column[grams], starts, dtype=np.float64)
                                 for column in model.value.T], axis=1)
                # Neighbouring n-grams say much the same, so evidence counts by its square root.
                sums /= np.sqrt(np.diff([*starts, len(grams)]))[:, None]
                sums += log_shares
                odds = np.exp(sums - sums.max(1, keepdims=True))
                for at, text in enumerate(texts):
                    if any(map(str.isalpha, text)):
                        best = int(odds[at].argmax())
                        found[at], scores[at] = languages[best], odds[at, best] / odds[at].sum()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(scores)],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return map_texts(kept, run, extended(kept, lang_pred="string", score="double"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    documents = read_table_file(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_log_probabilities(documents.filter(fold_remainder(F.col("doc_id")) != 0))
    return predict_language(documents.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out")),
                            *model).select("doc_id", "held_out", "lang_pred", "score")
