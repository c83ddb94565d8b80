"""Output datasets for jobs that are not given one."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import unique_name, work_dir
from ..sources.catalog import create_dataset


def fresh_dataset(spark: SparkSession, prefix: str) -> str:
    """Create an empty database with a new name, stored under the shared work folder."""
    name = unique_name(prefix)
    create_dataset(spark, name, location=work_dir(spark, name))
    return name
