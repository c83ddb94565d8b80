"""Profile of the raw tables of all three domains, to read before cleaning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.text import WHITESPACE_CLASS
from ..operators.profile import profile_tables
from ..sources.tables import read_table_file

RAW_COLUMNS = {
    "award_lines": ["line"],
    "nominations": ["year", "category", "winner", "entity"],
    "enrolments": ["sid", "fname", "lname", "dob", "cno", "grade"],
    "new_students": ["sid", "fname", "lname", "dob"],
    "class_offerings": ["tid", "instructor", "dept", "cno", "cname", "credits"],
    "restaurants": ["id", "name", "city", "serves"],
    "employees": ["employed_at", "salary", "fname", "lname"],
}


def raw_table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_tables({name: read_table_file(spark, data_dir, name).select(*columns) for name, columns in RAW_COLUMNS.items()})


# Expected-result SQL (DuckDB) over the raw tables under their own names.
RAW_TABLE_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls,
  count(*) FILTER (typeof({column}) = 'VARCHAR' AND regexp_full_match(CAST({column} AS VARCHAR), '{WHITESPACE_CLASS}*')) AS blanks,
  count(DISTINCT {column}) AS distinct_values, CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value
FROM {table}""" for table, columns in RAW_COLUMNS.items() for column in columns)
