"""Datasets (databases), views and backups in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .tables import create_table_as


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


# Databases created by this process; only these may be dropped again.
_CREATED_HERE: set[str] = set()


def create_dataset(spark: SparkSession, name: str, location: str | None = None,
                   if_not_exists: bool = False) -> None:
    """Create a database, optionally at an explicit storage location."""
    existed = spark.catalog.databaseExists(name)
    clause = " IF NOT EXISTS" if if_not_exists else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE{clause} {_quote(name)}{where}")
    if not existed:
        _CREATED_HERE.add(name.lower())


def drop_dataset(spark: SparkSession, name: str) -> None:
    """Drop a database with its tables -- only one this process created itself.

    A database that existed before, or that came from elsewhere, is never
    dropped: that would delete data this run did not write.
    """
    if name.lower() not in _CREATED_HERE:
        raise PermissionError(f"{name} was not created by this process; it is not dropped")
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)} CASCADE")
    _CREATED_HERE.discard(name.lower())


def reset_dataset(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Empty a database this process created (drop and recreate), or create it if absent."""
    if spark.catalog.databaseExists(name):
        drop_dataset(spark, name)
    create_dataset(spark, name, location)


def check_emptiable(spark: SparkSession, name: str) -> None:
    """Raise ``PermissionError`` if the database ``name`` holds tables and this process did not create it.

    Views never stand in the way: they hold no data.
    """
    if spark.catalog.databaseExists(name) and name.lower() not in _CREATED_HERE:
        tables = [t.name for t in spark.catalog.listTables(name) if not t.isTemporary and t.tableType != "VIEW"]
        if tables:
            raise PermissionError(f"{name} was not created by this process and holds the tables {', '.join(sorted(tables))}")


def empty_dataset(spark: SparkSession, name: str) -> None:
    """Remove everything from the database ``name``, leftovers of any name included.

    A database that an earlier process filled with views is emptied too. One with
    tables from elsewhere is refused and stays as it is.
    """
    check_emptiable(spark, name)
    for entry in spark.catalog.listTables(name):
        if not entry.isTemporary:
            kind = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {_quote(name)}.{_quote(entry.name)}")


def register_file_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name existing files as a catalog table without copying them."""
    spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt} OPTIONS (path '{path}')")
    return spark.table(name)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """A catalog view: the query is evaluated again on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return spark.table(name)


def backup_tables(spark: SparkSession, source: str, target: str, tables: Sequence[str],
                  location: str | None = None) -> dict[str, DataFrame]:
    """Copy tables from one database into another under the same names.

    The target database is created before any copy; each copy fails if a
    table of that name already exists there.
    """
    create_dataset(spark, target, location, if_not_exists=True)
    return {t: create_table_as(spark.table(f"{source}.{t}"), f"{target}.{t}") for t in tables}
