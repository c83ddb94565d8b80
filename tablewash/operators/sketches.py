"""Bounded-memory summaries: frequent items, distinct counts, quantiles."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored


def _prune(summary: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: keep at most ``capacity`` counters.

    The (capacity+1)-th largest counter is subtracted from every counter and
    those left at zero or below are dropped.  Each estimate stays at or below
    the true count and loses at most ``n / (capacity + 1)`` in total.
    """
    if len(summary) <= capacity:
        return summary
    cut = summary.nlargest(capacity + 1).iloc[-1]
    kept = summary[summary > cut] - cut
    return kept


def _summaries(df: DataFrame, col: str, capacity: int, out: str) -> DataFrame:
    """Stored counters of all partitions, summed by item; the NULL item counts all rows of ``df``."""
    schema = T.StructType([T.StructField(col, T.StringType()), T.StructField(out, T.LongType())])

    def folded(summary: pd.Series, counts: pd.Series) -> pd.Series:
        both = counts if summary.empty else summary.add(counts, fill_value=0).astype("int64")
        return _prune(both, capacity)

    def counters(summary: pd.Series, rows: int) -> pd.DataFrame:
        return pd.DataFrame({col: [*summary.index, None], out: [*summary.astype("int64"), rows]})

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += len(batch)
            summary = folded(summary, batch[col].dropna().value_counts())
        yield counters(summary, rows)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary, rows = pd.Series(dtype="int64"), 0
        for batch in batches:
            rows += int(batch.loc[batch[col].isna(), out].sum())
            summary = folded(summary, batch.groupby(col)[out].sum())
        yield counters(summary, rows)

    partial = df.select(col).mapInPandas(summarise, schema)
    # Each task merges the summaries of many partitions into one, so what is summed by item stays small.
    dealt = partial.withColumn("_part", F.spark_partition_id()).repartition("_part").drop("_part")
    return stored(dealt.mapInPandas(merge, schema).groupBy(col).agg(F.sum(out).alias(out)), "item-counters")


def _pruned(summaries: DataFrame, col: str, capacity: int, out: str) -> DataFrame:
    items = summaries.filter(F.col(col).isNotNull())
    # The (capacity+1)-th largest merged counter, as a scalar subquery.
    cut = items.select(F.col(out)).orderBy(F.col(out).desc()).offset(capacity).limit(1).scalar()
    return items.withColumn(out, F.col(out) - F.coalesce(cut, F.lit(0))).filter(F.col(out) > 0)


def frequent_items(df: DataFrame, col: str, capacity: int, out: str = "approx_count") -> DataFrame:
    """Misra-Gries frequent-item summary of a string column, in one pass.

    Each partition streams its Arrow batches through a summary of at most
    ``capacity`` counters.  The summaries are merged in stages: many
    partitions' summaries into one, then all of these by a sum per item,
    pruned once more to ``capacity`` counters.  Every returned estimate ``e``
    of an item with true count ``c`` satisfies
    ``c - N/(capacity+1) <= e <= c`` where ``N`` is the number of non-NULL
    values, and every item with ``c > N/(capacity+1)`` is returned (mergeable
    summaries, Agarwal et al., 2012).  Memory per task is O(capacity) plus one
    Arrow batch.
    """
    return _pruned(_summaries(df, col, capacity, out), col, capacity, out)


def heavy_hitters(df: DataFrame, col: str, support: float, error: float, out: str = "approx_count") -> DataFrame:
    """Items whose share of all ``N`` rows is at least ``support``.

    Uses the summary of :func:`frequent_items` with enough counters that the
    count error is at most ``error * N``; items are kept when their estimate
    reaches ``(support - error) * N``.  So every item at ``support`` or above
    is returned and none below ``support - error``.  NULL is never an item but
    its rows count in ``N``, which the same pass counts.
    """
    capacity = math.ceil(1.0 / error)
    summaries = _summaries(df, col, capacity, out)
    total = summaries.filter(F.col(col).isNull()).select(out).scalar()
    return _pruned(summaries, col, capacity, out).filter(F.col(out) >= F.lit(support - error) * total)


def approx_distinct_by_key(df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01,
                           out: str = "approx_distinct") -> DataFrame:
    """HyperLogLog distinct count per key with relative standard deviation ``rsd``.

    A sketch takes room for the values it has seen, up to a fixed size, so very
    many small groups stay small. Values are hashed first, which also counts an
    empty text as a value.
    """
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)  # as a power of two
    value = F.when(F.col(col).isNotNull(), F.xxhash64(col))
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, registers)).alias(out))


def approx_quantiles_by_key(df: DataFrame, keys: Sequence[str], col: str, probabilities: Sequence[float],
                            names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles per key; each result is a value of the group
    whose rank is within ``n / accuracy`` of the requested rank."""
    q = F.percentile_approx(col, list(probabilities), accuracy)
    grouped = df.groupBy(*keys).agg(q.alias("_q"))
    return grouped.select(*keys, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
