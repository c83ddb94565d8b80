"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables, and returns a DataFrame. All but the last return the
columns of ``documents``. ``run`` stores every stage's result in the shared work
folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm.common import tokenizer_file
from tablewash.llm.pattern_packing import pack_pieces, token_pieces
from tablewash.llm.repeated_passages import remove_repeated_passages
from tablewash.llm.secret_spans import find_secrets, mask_secrets
from tablewash.llm.simhash_groups import near_duplicate_groups
from tablewash.llm.toxic_spans import fit_toxicity, score_toxicity
from tablewash.session import stored
from tablewash.sources.tables import read_table_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = fit_toxicity(docs, read_table_file(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter("score < 0.5").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once if its row repeats."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    first = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return first.dropDuplicates(["component_id", "fingerprint"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that occurred earlier.

    Halves of characters that a cut splits are dropped, and so are documents of
    which nothing but white space is left.
    """
    left = remove_repeated_passages(docs)
    text = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    changed = F.col("n_removed") > 0
    cut = left.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    cut = cut.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.filter(~changed | F.col("text").rlike(r"\S")).select(docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    found = mask_secrets(find_secrets(docs))
    size = F.when(F.size("secrets") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes among sequences of at most 4096 tokens."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json")).drop("ids")
    return pack_pieces(stored(pieces, "token-pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packing plan."""
    docs = read_table_file(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
