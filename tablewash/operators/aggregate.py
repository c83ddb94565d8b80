"""Per-key aggregates, one-row-per-key selection and top-n per group.

Every operator here aggregates partially before the shuffle (hash or sort
based), so a key holding a large share of the rows reaches the final task as
one partial row per input partition, not as all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def count_by_key(df: DataFrame, keys: Sequence[str] | str, out: str = "count") -> DataFrame:
    """Rows per key (NULL keys form their own group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def count_rows(df: DataFrame, out: str = "count") -> DataFrame:
    """Exactly one row holding the number of rows, also for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(out))


def exact_mean(values: Column, scale: int = 9) -> Column:
    """Mean of integer values as ``DECIMAL(38, scale)``, rounded half away from zero.

    Sum and count are exact.  Dividing a DECIMAL(29,0) sum by a
    DECIMAL(20,0) count gives exactly ``DECIMAL(38, 9)`` under Spark's
    precision rules, rounded half up once, so there is no double rounding.  NULL values are skipped; no non-NULL value gives NULL.
    """
    if scale != 9:
        raise ValueError("exact_mean rounds to nine decimal places")
    total = F.sum(values.cast("decimal(19,0)"))  # sum widens to DECIMAL(29,0)
    n = F.count(values)
    return F.when(n > 0, (total / n.cast("decimal(20,0)")).cast("decimal(38,9)"))


def mean_by_key(df: DataFrame, keys: Sequence[str] | str, col: str, out: str = "mean") -> DataFrame:
    """Exact mean of an integer column per key, as ``DECIMAL(38,9)``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(exact_mean(F.col(col)).alias(out))


def group_values(df: DataFrame, keys: Sequence[str] | str, values: Sequence[str], out: str = "values",
                 count_col: str | None = None) -> DataFrame:
    """All values of each key as one sorted list of structs, repeats and NULLs kept.

    The list is the result, so each group is held whole by one task; use it
    for reporting, not as a step towards a count or a mean.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = [F.array_sort(F.collect_list(F.struct(*values))).alias(out)]
    if count_col:
        agg.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*agg)


def dedup_by_key(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the smallest by ``order_by``, NULLs last.

    ``order_by`` defaults to the other columns in schema order; the remaining
    columns break ties, so the survivor is deterministic.  NULL keys form one
    group.  The choice is a ``min`` over a struct that encodes the ordering,
    which Spark aggregates partially on each partition before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    rest = [c for c in others if c not in order]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    if rest:
        fields.append(F.struct(*rest).alias("rest"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    position = {c: i for i, c in enumerate(order)}
    picked = [F.col("_best")[f"v{position[c]}"].alias(c) if c in position else F.col("_best.rest")[c].alias(c)
              for c in others]
    return best.select(*keys, *picked)


def top_n_per_group(df: DataFrame, groups: Sequence[str], value: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``value`` within their group is at most ``n``, ties kept.

    The rank is 1 plus the number of rows of the group with a larger value;
    NULL values come last and NULL keys form their own group.  Rows are
    counted per group and value, and only each group's ``n`` largest values
    are ranked.  These few values are stored and joined back to the rows, so
    adaptive execution can split a huge group even if all its rows tie.
    ``df`` is read twice.
    """
    keys = [*groups, value]
    largest_first = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    largest = counts.withColumn("_place", F.row_number().over(largest_first)).filter(F.col("_place") <= n)
    larger = F.sum("_rows").over(largest_first.rowsBetween(Window.unboundedPreceding, -1))
    ranked = largest.withColumn(rank_col, (F.coalesce(larger, F.lit(0)) + 1).cast("int")).filter(F.col(rank_col) <= n)
    top = stored(ranked.select(*[F.col(k).alias(f"_top_{k}") for k in keys], rank_col), "top-values")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_top_{k}")) for k in keys])
    return df.join(top, same).select(*df.columns, rank_col)


def select_distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the projection; NULLs compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows of several frames matched by column name (one shuffle)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
