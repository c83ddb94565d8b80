"""Line-oriented text: reading, delimited parsing with a quarantine, writing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import split_fields, strip


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """One row per line of the text files at ``path``; no header is skipped."""
    return spark.read.text(path).withColumnRenamed("value", line_col)


def split_lines(lines: DataFrame, sep: str = "\t", line_col: str = "line") -> DataFrame:
    """Add ``_parts``: the line stripped of outer white space and split on
    every ``sep``, keeping empty parts."""
    return lines.withColumn("_parts", split_fields(strip(line_col), sep))


def parse_delimited(lines: DataFrame, columns: Sequence[str], sep: str = "\t",
                    line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse delimited lines into named text fields.

    Each line is stripped of outer Unicode white space and split on every
    ``sep``; fields keep their quotes and inner spaces, empty fields stay
    empty strings, and fields past ``len(columns)`` are ignored.  Returns
    ``(parsed, malformed)``: the well-formed rows, and the lines that gave
    fewer fields than ``columns``, with their original text and the number
    of fields they gave.  ``read.csv`` is not used because it unquotes,
    turns empty fields into NULL, skips blank lines and pads short rows.
    """
    n = len(columns)
    split = split_lines(lines, sep, line_col)
    parsed = (split.filter(F.size("_parts") >= n)
              .select(*[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(columns)]))
    malformed = (split.filter(F.size("_parts") < n)
                 .select(F.col(line_col), F.size("_parts").alias("fields")))
    return parsed, malformed


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row, in no set order.

    A single string column is written as is; wider rows are written as JSON
    objects, which keep NULLs, types and decimal digits for a read-back.
    """
    if len(df.columns) == 1 and isinstance(df.schema.fields[0].dataType, T.StringType):
        out = df.select(F.col(df.columns[0]).alias("value"))
    else:
        out = df.select(F.to_json(F.struct(*df.columns)).alias("value"))
    out.write.mode(mode).text(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read lines written by :func:`write_lines` back under a declared schema.

    Decimals are parsed as decimals, not through a double, so values
    round-trip exactly.
    """
    lines = spark.read.text(path)
    struct_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    parsed = lines.select(F.from_json("value", struct_schema, {"mode": "FAILFAST"}).alias("r"))
    return parsed.select("r.*")


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str], sep: str = "\t",
                   on_error: str = "quarantine", quarantine_path: str | None = None) -> DataFrame:
    """Read text files as delimited records named by ``columns``.

    ``on_error`` says what happens to a line with too few fields:
    ``"quarantine"`` writes it (text and field count) to ``quarantine_path``
    and leaves it out, ``"skip"`` leaves it out, ``"raise"`` fails the job.
    """
    parsed, malformed = parse_delimited(read_lines(spark, path), columns, sep)
    if on_error == "quarantine":
        if not quarantine_path:
            raise ValueError("on_error='quarantine' needs a quarantine_path")
        malformed.write.mode("errorifexists").parquet(quarantine_path)
        return parsed
    if on_error == "skip":
        return parsed
    if on_error != "raise":
        raise ValueError("on_error must be 'quarantine', 'skip' or 'raise'")
    n = len(columns)
    split = split_lines(read_lines(spark, path), sep)
    checked = split.withColumn("_parts", F.when(
        F.size("_parts") < n, F.raise_error(F.concat(F.lit("malformed line: "), F.col("line")))
    ).otherwise(F.col("_parts")))
    return checked.select(*[F.get(F.col("_parts"), i).alias(name) for i, name in enumerate(columns)])
