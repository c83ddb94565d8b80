"""Totals and numbers along an order of all rows, without bringing the rows together in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def sums_before(rows: DataFrame, order: Sequence[Column | str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows that come earlier in ``order``, 0 for the first.

    The sorted rows are stored with their place. Each partition adds up its own
    rows and starts from the total of the partitions before it, so one task sees
    all partition totals but never all rows.
    """
    placed = stored(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered-rows")
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    totals = placed.groupBy("_part").agg(F.sum(value).alias("_total"))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(earlier(Window.orderBy("_part"))), F.lit(0)).alias("_start"))
    own = F.coalesce(F.sum(value).over(earlier(Window.partitionBy("_part").orderBy("_place"))), F.lit(0))
    # One row for each partition, so the broadcast does not grow with the rows.
    summed = placed.withColumn("_own", own).join(F.broadcast(starts), "_part")
    return summed.select(*rows.columns, (F.col("_start") + F.col("_own")).alias(out))


def number_rows(rows: DataFrame, order: Sequence[Column | str], out: str, after: int = 0) -> DataFrame:
    """Add ``out``: whole numbers without gaps in ``order``, from ``after`` + 1. The order should have no ties."""
    counted = sums_before(rows.withColumn("_one", F.lit(1)), order, "_one", "_before")
    return counted.select(*rows.columns, (F.col("_before") + after + 1).alias(out))
