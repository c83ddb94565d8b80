"""Foreign-key checks against a parent table, safe for hot keys.

The parent is reduced to its distinct keys before every join, so a key that
the parent lists several times never multiplies rows.  The distinct keys are
written to the shared work folder and read back, so both sides of the join
have a shuffle of their own and adaptive execution can split the partition of
a hot key by its measured size.  Small key sets are broadcast by the planner
from measured sizes.

A stream has no adaptive execution.  There, :func:`salted_join` spreads a key
over a fixed number of partitions by a hash of the row, which a repeated task
computes again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import prefix_before
from ..session import stored

# Partitions that a hot lookup key of a stream is spread over.
LOOKUP_SALT = 16


def lookup_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner") -> DataFrame:
    """Equi-join ``left[left_on] == right[right_on]`` with per-key rows that are stored first.

    ``right`` holds distinct keys or one summary per key.  Its key column is
    not kept.
    """
    keyed = stored(right.withColumnRenamed(right_on, "_right_key"), "lookup")
    return left.join(keyed, F.col(left_on) == F.col("_right_key"), how).drop("_right_key")


def salted_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner",
                salt: int = LOOKUP_SALT) -> DataFrame:
    """The same join for a stream on the left: its rows are spread by a hash of all their columns.

    ``right`` is repeated ``salt`` times.  Each left row meets each matching
    right row exactly once.  The planner does not see that repetition and would
    broadcast far more than it expects, so both sides are shuffled and sorted.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(salt)).cast("int"))
    repeated = (right.withColumnRenamed(right_on, "_right_key")
                .withColumn("_right_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1)))))
    cond = (F.col(left_on) == F.col("_right_key")) & (F.col("_salt") == F.col("_right_salt"))
    return salted_left.join(repeated.hint("merge"), cond, how).drop("_salt", "_right_key", "_right_salt")


def _parent_keys(parent: DataFrame, parent_on: str) -> DataFrame:
    return (parent.select(F.col(parent_on).alias("_parent_key"))
            .filter(F.col("_parent_key").isNotNull()).distinct())


def flag_exists(df: DataFrame, parent: DataFrame, on: str, flag: str = "found",
                parent_on: str | None = None) -> DataFrame:
    """Add a boolean ``flag``: does the row's key occur in the parent?

    Never adds or drops rows.  A NULL key is never found.
    """
    keys = _parent_keys(parent, parent_on or on).withColumn("_hit", F.lit(True))
    join = salted_join if df.isStreaming else lookup_join
    joined = join(df, keys, on, "_parent_key", "left")
    return joined.withColumn(flag, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def repair_foreign_key(df: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None,
                       repair: Callable[[Column], Column] | None = None) -> DataFrame:
    """Keep keys found in the parent; replace the others by ``repair(key)``.

    The default repair cuts the key at its first ``-``.  The repaired key is
    not checked again, so orphans can remain (:func:`find_orphans` lists
    them), and exactly one row comes out per row in.
    """
    repair = repair or (lambda c: prefix_before(c, "-"))
    flagged = flag_exists(df, parent, on, "_found", parent_on)
    fixed = F.when(F.col("_found"), F.col(on)).otherwise(repair(F.col(on)))
    return flagged.withColumn(on, fixed).drop("_found")


def find_orphans(df: DataFrame, parent: DataFrame, on: str, parent_on: str | None = None) -> DataFrame:
    """Rows whose non-NULL key matches no parent key (a NULL key refers to nothing)."""
    keys = _parent_keys(parent, parent_on or on)
    return lookup_join(df.filter(F.col(on).isNotNull()), keys, on, "_parent_key", "left_anti")


def broken_rules(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, str, str | None]]) -> DataFrame:
    """Check key rules over several tables: ``table_name, column_name, rule, row_count, violations``.

    A rule is ``(table, column, kind, parent)``. ``not_null`` counts rows without
    a value, ``unique`` all rows whose value stands in more than one row, and
    ``exists`` rows whose value the ``parent`` table lacks in its column of the
    same name. Rows with a NULL count for ``not_null`` alone. ``column`` may name
    several columns, joined by commas. Every rule gives a row, also for empty
    tables.

    Keys of one name are counted together, whichever tables and rules they serve.
    So one shuffle answers all rules, and a frequent key reaches it as one row
    from every partition.
    """
    used = {(name, column) for table, column, _, parent in rules for name in (table, parent) if name}
    places = {name: f"n{at}" for at, name in enumerate(tables)}
    keyed = [tables[table].select(
        F.lit(column).alias("key"), F.array(*[F.col(c).cast("string") for c in column.split(",")]).alias("value"),
        *[F.lit(int(name == table)).alias(place) for name, place in places.items()]) for table, column in sorted(used)]
    counts = reduce(DataFrame.union, keyed).groupBy("key", "value").agg(*[F.sum(p).alias(p) for p in places.values()])
    missing = F.exists("value", lambda part: part.isNull())

    def total(column: str, table: str, broken: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("key") == column) & broken, F.col(places[table]))), F.lit(0))

    results = []
    for table, column, kind, parent in rules:
        broken = {"not_null": lambda: missing, "unique": lambda: ~missing & (F.col(places[table]) > 1),
                  "exists": lambda: ~missing & (F.col(places[parent]) == 0)}[kind]()
        results.append(F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("rule"),
                                total(column, table, F.lit(True)).alias("row_count"), total(column, table, broken).alias("violations")))
    return counts.agg(F.array(*results).alias("rules")).select(F.explode("rules").alias("r")).select("r.*")
