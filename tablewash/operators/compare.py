"""Tables compared as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_copies(left: DataFrame, right: DataFrame, left_copies: str = "left_copies",
                     right_copies: str = "right_copies") -> DataFrame:
    """Distinct rows that the two tables hold unequally often, with their copies in each.

    Columns are matched by name, NULL equals NULL, and a row that one side lacks
    has 0 copies there. Both tables are counted in one shuffle, after their
    repeated rows have been added up on every partition.
    """
    both = left.withColumns({left_copies: F.lit(1), right_copies: F.lit(0)}).unionByName(
        right.withColumns({left_copies: F.lit(0), right_copies: F.lit(1)}))
    counted = both.groupBy(*left.columns).agg(F.sum(left_copies).alias(left_copies), F.sum(right_copies).alias(right_copies))
    return counted.filter(F.col(left_copies) != F.col(right_copies))


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """One row: ``row_count`` of ``after``, and how many rows it ``added`` to and ``removed`` from ``before``.

    Two copies before and three after count as one added. Without ``before``
    every row is added, so the rows are counted without a shuffle.
    """
    if before is None:
        return after.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", F.col("row_count").alias("added"), F.lit(0).cast("bigint").alias("removed"))
    sides = before.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(
        after.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    counted = sides.groupBy(*after.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    gained = lambda more, less: F.coalesce(F.sum(F.greatest(F.col(more) - F.col(less), F.lit(0))), F.lit(0))
    return counted.agg(F.coalesce(F.sum("_new"), F.lit(0)).alias("row_count"),
                       gained("_new", "_old").alias("added"), gained("_old", "_new").alias("removed"))
