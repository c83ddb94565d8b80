"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


HELD_OUT_FOLDS = 5
BATCH_BYTES = "4m"


def tokenizer_file(name: str) -> str:
    """Path of the vocabulary file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def extended(df: DataFrame, **new: str) -> T.StructType:
    """The schema of ``df`` followed by new columns, given as name=type."""
    added = T._parse_datatype_string(", ".join(f"{name} {kind}" for name, kind in new.items()))
    return T.StructType([*df.schema.fields, *added.fields])


def fold_remainder(doc_id: Column) -> Column:
    """CRC-32 of the id's text modulo 5; remainder 0 marks the held-out fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS


def is_held_out(doc_id: Column) -> Column:
    return F.coalesce(fold_remainder(doc_id) == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, chosen by a hash of ``key``: the same rows on every run.

    A hash threshold thins the rows first, so the final sort sees about
    ``max_rows`` of them whatever the table's size.
    """
    total = rows.count()
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30))
    if total > max_rows:
        rows = rows.filter(place < int((1 << 30) * max_rows / total))
    return rows.orderBy(place, *rows.columns).limit(max_rows)


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` over batches of about 4 MB, or one row.

    Spark counts rows by default, and ten thousand long texts take much memory on
    both sides. The session keeps the setting, as the plan reads it when it runs.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows.mapInArrow(function, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies.

    Printable characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class EncodedWords(dict):
    """Encodings of the words met so far in this worker; starts anew beyond ``limit`` words."""

    def __init__(self, encode: Callable[[str], bytes], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.encode(word)
        return value


def majority_labels(labels: DataFrame, column: str) -> DataFrame:
    """``doc_id, label`` (0 or 1) outside the held-out fold; ids whose labels tie are left out."""
    known = labels.filter(F.col(column).isNotNull() & (fold_remainder(F.col("doc_id")) != 0))
    share = known.groupBy("doc_id").agg(F.avg(column).alias("_share")).filter("_share <> 0.5")
    return share.select("doc_id", (F.col("_share") > 0.5).cast("int").alias("label"))


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """``label`` and the other columns of at most ``max_rows`` labelled documents, one per id."""
    chosen = bounded_sample(majority_labels(labels, column), "doc_id", max_rows)
    others = [c for c in documents.columns if c != "doc_id"]
    found = documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label")
    return found.agg(F.min(F.struct(*others)).alias("_row")).select("label", "_row.*")
