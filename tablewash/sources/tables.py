"""Catalog tables: conforming to a declared schema, writing, appending, snapshots."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Column names must match exactly (a missing or extra column raises,
    unlike ``DataFrame.to``, which would fill a misspelt column with NULL).
    """
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    wanted = [f.name for f in struct.fields]
    have = df.columns
    missing = [c for c in wanted if c not in have]
    extra = [c for c in have if c not in wanted]
    if missing or extra:
        raise ValueError(f"columns do not match the declared schema: missing {missing}, unexpected {extra}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in struct.fields])


def write_table(df: DataFrame, name: str, schema: T.StructType | str | None = None,
                mode: str = "overwrite", sort_within_partitions: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` (Parquet) and return the stored table.

    ``mode`` is ``overwrite`` (create if missing, replace the rows),
    ``append`` (create on the first write, append on later ones) or
    ``errorifexists`` (create, failing if the table exists).  With a
    ``schema`` the rows are conformed first.  ``sort_within_partitions``
    orders each written file by the given columns without a global sort.
    """
    out = conform(df, schema) if schema is not None else df
    if sort_within_partitions:
        out = out.sortWithinPartitions(*sort_within_partitions)
    out.write.mode(mode).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def write_together(spark: SparkSession, writes: Mapping[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent writes at the same time and return their results under the same names.

    Small tables and the last tasks of a large one leave cores idle, which the
    other writes use.  If a write fails, the error is raised after all have ended.
    """
    with ThreadPoolExecutor(max(1, len(writes))) as pool:
        # Each write gets its own copy of the caller's job properties.
        running = {name: pool.submit(inheritable_thread_target(spark)(write)) for name, write in writes.items()}
    return {name: write.result() for name, write in running.items()}


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Create ``name`` from a query result; fails if the table exists."""
    return write_table(df, name, mode="errorifexists")


def append_or_create(df: DataFrame, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Create the table on the first call and append on later ones.

    Only the absence of the table leads to a create; any other failure
    surfaces.
    """
    return write_table(df, name, schema, mode="append")


def insert_select(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Append ``df`` to the named columns of an existing table."""
    spark = df.sparkSession
    view = f"_insert_{abs(hash((name, tuple(columns))))}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {name} ({', '.join(columns)}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(name)


def run_folder(base: str, started: _dt.datetime | None = None) -> str:
    """A run folder named by start time, ``YYYY_MM_DD_HH_MM_SS``."""
    started = started or _dt.datetime.now(_dt.timezone.utc)
    return f"{base.rstrip('/')}/{started.strftime('%Y_%m_%d_%H_%M_%S')}"


def snapshot(df: DataFrame, run_dir: str, stage: str) -> DataFrame:
    """Store a stage under ``run_dir/stage`` and continue from the stored rows.

    Reading the stored copy back both keeps the dump for inspection and cuts
    the lineage, so later stages do not recompute earlier ones.
    """
    path = f"{run_dir.rstrip('/')}/{stage}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
