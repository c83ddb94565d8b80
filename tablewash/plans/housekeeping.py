"""Catalogue housekeeping: a full copy with its row count, and a count log.

These jobs work on catalog tables rather than DataFrames: they copy the raw
class catalogue, store its row count, and keep a history of the number of
``CS`` rows, creating the log table on the first run and appending after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregate import count_rows
from ..sources.catalog import register_file_table
from ..sources.tables import append_or_create, create_table_as
from ._datasets import fresh_dataset

COUNT_SCHEMA = "count bigint"


def copy_with_count(spark: SparkSession, source: str, copy: str, count_table: str) -> DataFrame:
    """Copy ``source`` whole into ``copy`` (failing if it exists), then store the
    copy's row count, taken from the stored copy, in the one-row ``count_table``."""
    create_table_as(spark.table(source), copy)
    return create_table_as(count_rows(spark.table(copy)), count_table)


def log_filtered_count(spark: SparkSession, source: str, log_table: str, dept: str = "CS") -> DataFrame:
    """Append the number of ``source`` rows whose dept equals ``dept`` exactly.

    The log is created when absent; any failure other than absence surfaces.
    """
    counted = count_rows(spark.table(source).filter(F.col("dept") == F.lit(dept)))
    return append_or_create(counted, log_table, COUNT_SCHEMA)


def class_copy_count_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Copy the raw class catalogue to ``Class2`` and store its count in ``Class3``."""
    dataset = dataset or fresh_dataset(spark, "college")
    register_file_table(spark, f"{dataset}.Class", f"{data_dir.rstrip('/')}/class_offerings.parquet")
    return copy_with_count(spark, f"{dataset}.Class", f"{dataset}.Class2", f"{dataset}.Class3")


def cs_class_count_history_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                               runs: int = 2) -> DataFrame:
    """Log the CS row count of a fresh catalogue copy ``runs`` times into ``Class3``."""
    dataset = dataset or fresh_dataset(spark, "college")
    register_file_table(spark, f"{dataset}.Class", f"{data_dir.rstrip('/')}/class_offerings.parquet")
    create_table_as(spark.table(f"{dataset}.Class"), f"{dataset}.Class2")
    log = None
    for _ in range(runs):
        log = log_filtered_count(spark, f"{dataset}.Class2", f"{dataset}.Class3")
    return log


# Expected-result SQL (DuckDB) over a table named ``class_offerings``.
CLASS_ROW_COUNT_SQL = "SELECT count(*) AS count FROM class_offerings"

# Two runs of the CS count log on an unchanged catalogue.
CS_COUNT_TWO_RUNS_SQL = """
SELECT count(*) AS count FROM class_offerings WHERE dept = 'CS'
UNION ALL
SELECT count(*) AS count FROM class_offerings WHERE dept = 'CS'"""
