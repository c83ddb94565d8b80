"""Row generators and record reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_fields, strip


def explode_delimited(df: DataFrame, col: str, sep: str = ",", out: str = "item",
                      keep: list[str] | None = None) -> DataFrame:
    """One row per item of a delimited list, with the parent's columns.

    Items are not trimmed; empty and repeated items stay, so ``'a,,b,'``
    gives ``a``, ``''``, ``b``, ``''``.  An empty string gives one empty
    item and a NULL list gives no rows.
    """
    keep = [c for c in df.columns if c != col] if keep is None else keep
    return df.select(*keep, F.explode(split_fields(col, sep)).alias(out))


def explode_items(df: DataFrame, col: str, sep: str = ",", out: str = "item",
                  keep: list[str] | None = None) -> DataFrame:
    """Like :func:`explode_delimited`, but each item is stripped of outer
    white space and empty items are dropped."""
    exploded = explode_delimited(df, col, sep, out, keep)
    return exploded.withColumn(out, strip(out)).filter(F.col(out) != "")


def key_by(df: DataFrame, key: str, value: str | None = None, value_name: str = "value") -> DataFrame:
    """Pair a key with the constant 1, one field, or the whole record."""
    if value is None:
        return df.select(F.col(key), F.lit(1).cast("bigint").alias(value_name))
    if value == "*":
        return df.select(F.col(key), F.struct(*df.columns).alias(value_name))
    return df.select(F.col(key), F.col(value).alias(value_name))
