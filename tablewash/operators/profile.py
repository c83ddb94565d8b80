"""Exact profiles of all columns of tables, to read before cleaning them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip

REAL = (T.FloatType, T.DoubleType)


def _value(column: Column, kind: T.DataType) -> Column:
    """A value of any type in a form that keeps its order: numbers by size, all else by its text."""
    whole = isinstance(kind, (T.IntegralType, T.DecimalType))
    return F.struct(
        (column if whole else F.lit(None)).cast("decimal(38,10)").alias("whole"),
        (column if isinstance(kind, REAL) else F.lit(None)).cast("double").alias("real"),
        column.cast("string").alias("text"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: its rows, missing, blank and distinct values, smallest and largest.

    ``table_name, column_name, row_count, nulls, blanks, distinct_values,
    min_value, max_value``. Blank is text that is empty or only white space.
    Distinct values are counted exactly, text by its bytes; the ends are the
    smallest and largest value as text, NULL if there is none. Decimals are
    ordered by their first ten places.

    Every table is read once. Each row becomes one entry per column; equal
    entries are added up on every partition, so that the only large shuffle moves
    distinct values.
    """
    entries = []
    for name, table in tables.items():
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                            F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                            _value(F.col(f"`{f.name}`"), f.dataType).alias("value")) for f in table.schema]
        entries.append(table.select(F.explode(F.array(*columns)).alias("entry")).select("entry.*"))
    keys = ["table_name", "column_name", "is_text", "value"]
    counted = reduce(DataFrame.union, entries).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    # A table without rows still has columns.
    spark = counted.sparkSession
    names = [(name, column) for name, table in tables.items() for column in table.columns]
    none = spark.createDataFrame(names, "table_name string, column_name string").select(
        "table_name", "column_name", F.lit(False), F.lit(None).cast(counted.schema["value"].dataType), F.lit(0).cast("bigint"))
    text = F.col("value.text")
    blank = F.col("is_text") & (strip(text) == "")
    present = F.when(text.isNotNull(), F.col("value"))
    return counted.union(none).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(text.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count(text).alias("distinct_values"),
        F.min(present)["text"].alias("min_value"), F.max(present)["text"].alias("max_value"))
