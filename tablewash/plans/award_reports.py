"""Reports on nominee names and nomination records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.unicode import canonical_text
from ..operators.integrity import lookup_join
from ..operators.similarity import one_edit_apart
from ..session import stored
from ..sources.tables import read_table_file
from .awards import acting_rows, ACTING_ROWS_SQL, CANONICAL_ENTITY_SQL


def misspelled_nominees(nominations: DataFrame) -> DataFrame:
    """``name_a, name_b, nominations_a, nominations_b``: nominee names one typing error apart.

    A typing error is one inserted, missing, wrong or swapped character. Names are
    compared in their canonical form, in which case, outer white space and Unicode
    composition do not matter.
    """
    texts = nominations.filter(F.col("entity").isNotNull()).groupBy("entity").agg(F.count(F.lit(1)).alias("_rows"))
    names = texts.groupBy(canonical_text("entity").alias("name")).agg(F.sum("_rows").alias("nominations")).filter(F.col("name") != "")
    names = stored(names, "nominee-names")
    pairs = one_edit_apart(names, "name")
    for side in ("a", "b"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("nominations").alias(f"nominations_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "nominations_a", "nominations_b")


def acting_record_holders(nominations: DataFrame) -> DataFrame:
    """``year, entity, nominations``: who had the most acting nominations after each year, ties included.

    A total only changes in years with a nomination, so every entity has one row
    for each such year, which holds until its next. Only one row for each year
    is brought together to find the record of all years so far.
    """
    known = acting_rows(nominations).filter(F.col("year").isNotNull() & F.col("entity").isNotNull())
    yearly = known.groupBy("entity", "year").agg(F.count(F.lit(1)).alias("_rows"))
    years = Window.partitionBy("entity").orderBy("year")
    totals = stored(yearly.select("entity", F.col("year").alias("_from"), F.lead("year").over(years).alias("_until"),
                                  F.sum("_rows").over(years).alias("nominations")), "nomination-totals")
    best = totals.groupBy(F.col("_from").alias("year")).agg(F.max("nominations").alias("_best"))
    records = best.select("year", F.max("_best").over(Window.orderBy("year")).alias("_record"))
    records = stored(records, "nomination-records")
    holds = (F.col("_from") <= F.col("year")) & (F.col("_until").isNull() | (F.col("year") < F.col("_until")))
    return totals.join(records, (F.col("nominations") == F.col("_record")) & holds).select("year", "entity", "nominations")


def misspelled_nominees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspelled_nominees(read_table_file(spark, data_dir, "nominations"))


def acting_record_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return acting_record_holders(read_table_file(spark, data_dir, "nominations"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over a table named ``nominations``.
# ---------------------------------------------------------------------------

MISSPELLED_NOMINEES_SQL = f"""
WITH names AS (
  SELECT {CANONICAL_ENTITY_SQL} AS name, count(*) AS n FROM nominations WHERE entity IS NOT NULL GROUP BY name HAVING name <> ''),
places AS (SELECT name, n, unnest(range(1, length(name) + 1)) AS i FROM names),
cuts AS (SELECT name, n, i, substring(name, i, 1) AS c, substring(name, 1, i - 1) || substring(name, i + 1) AS rest FROM places),
pairs AS (
  SELECT a.name AS x, a.n AS nx, b.name AS y, b.n AS ny FROM cuts a JOIN names b ON a.rest = b.name
  UNION SELECT a.name, a.n, b.name, b.n FROM cuts a JOIN cuts b ON a.rest = b.rest AND a.i = b.i AND a.name <> b.name
  UNION SELECT a.name, a.n, b.name, b.n FROM cuts a JOIN cuts b ON a.rest = b.rest AND a.i + 1 = b.i AND a.c = b.c AND a.name <> b.name)
SELECT DISTINCT least(x, y) AS name_a, greatest(x, y) AS name_b,
       CASE WHEN x < y THEN nx ELSE ny END AS nominations_a, CASE WHEN x < y THEN ny ELSE nx END AS nominations_b
FROM pairs"""

ACTING_RECORD_HOLDERS_SQL = f"""
WITH acting AS (SELECT year, entity FROM ({ACTING_ROWS_SQL}) WHERE year IS NOT NULL AND entity IS NOT NULL),
yearly AS (SELECT year, entity, count(*) AS n FROM acting GROUP BY year, entity),
totals AS (
  SELECT y.year, t.entity, CAST(sum(t.n) AS BIGINT) AS nominations
  FROM (SELECT DISTINCT year FROM acting) y JOIN yearly t ON t.year <= y.year GROUP BY y.year, t.entity)
SELECT year, entity, nominations FROM totals QUALIFY nominations = max(nominations) OVER (PARTITION BY year)"""
