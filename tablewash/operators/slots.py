"""Slots for items that must not meet: a colouring of their clashes."""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored, work_dir
from .order import number_rows

# Most clashes among the items that one task gives slots to at a time, and most such items.
BLOCK_CLASHES = 4_000_000
BLOCK_ITEMS = 131_072
# A block ends at a multiple of so many items.
STEP_ITEMS = 2048


def _earliest_free(rows: pd.DataFrame) -> pd.DataFrame:
    """Slots for the items of one block: ``_taken`` has slots of earlier blocks, ``_others`` earlier items of this one."""
    rows = rows.sort_values("_number")
    slots: dict[int, int] = {}
    for number, taken, others in zip(rows["_number"].tolist(), rows["_taken"], rows["_others"]):
        used = set(taken.tolist())
        used.update(map(slots.__getitem__, others.tolist()))
        slots[number] = next(slot for slot in itertools.count(1) if slot not in used)
    return pd.DataFrame({"_number": list(slots), "_slot": list(slots.values())}, dtype="int64")


def assign_slots(items: DataFrame, item: str, weight: str, clashes: DataFrame, out: str = "slot",
                 block_items: int = BLOCK_ITEMS, block_clashes: int = BLOCK_CLASHES) -> DataFrame:
    """Add ``out``: slots from 1 such that clashing items differ and none could move to an earlier slot.

    ``items`` has distinct, non-null values of ``item``; ``clashes`` has every
    clashing pair once as ``{item}_a, {item}_b``. Items with a large ``weight`` go
    first, and each takes the first slot that no earlier item it clashes with has.

    Items are dealt with in blocks. Slots taken by items of earlier blocks are
    found by a join, so only the clashes inside a block meet in one task. A block
    takes as many items as have at most ``block_clashes`` clashes among them, so
    the number of blocks grows more slowly than the items.
    """
    spark = items.sparkSession
    numbered = stored(number_rows(items, [F.col(weight).desc(), item], "_number"), "numbered-items")
    number = lambda side: numbered.select(F.col(item).alias(f"{item}_{side}"), F.col("_number").alias(f"_{side}"))
    pairs = clashes.join(number("a"), f"{item}_a").join(number("b"), f"{item}_b")
    pairs = pairs.select(F.greatest("_a", "_b").alias("_number"), F.least("_a", "_b").alias("_other"))
    # In order of the later item, so that each block skips the files of the others.
    pairs = stored(pairs.repartitionByRange("_number").sortWithinPartitions("_number"), "numbered-clashes")

    folders: list[str] = []
    schema = "_number bigint, _slot bigint"
    count, first = numbered.count(), 1
    while first <= count:
        last = _block_end(pairs, first, min(count, first + block_items - 1), block_clashes)
        own = F.col("_number").between(first, last)
        met = pairs.filter(own).withColumn("_slot", F.lit(None).cast("bigint"))
        if folders:
            done = spark.read.schema(schema).parquet(*folders).withColumnRenamed("_number", "_other")
            met = pairs.filter(own & (F.col("_other") < first)).join(done, "_other").select("_number", "_other", "_slot").union(
                met.filter(F.col("_other") >= first))
        alone = numbered.filter(own).select("_number", F.lit(None).cast("bigint").alias("_other"), F.lit(None).cast("bigint").alias("_slot"))
        rows = alone.union(met).groupBy("_number").agg(
            F.collect_set("_slot").alias("_taken"), F.collect_list(F.when(F.col("_slot").isNull(), F.col("_other"))).alias("_others"))
        folders.append(work_dir(spark, "slots"))
        rows.groupBy().applyInPandas(_earliest_free, schema).write.parquet(folders[-1])
        first = last + 1
    if not folders:
        return items.withColumn(out, F.lit(None).cast("int"))
    slots = spark.read.schema(schema).parquet(*folders)
    return numbered.join(slots, "_number").select(*items.columns, F.col("_slot").cast("int").alias(out))


def _block_end(pairs: DataFrame, first: int, last: int, most: int) -> int:
    """The last item of a block from ``first`` on, at most ``last``, with up to ``most`` clashes inside; one step at least."""
    if last - first < STEP_ITEMS:
        return last
    inside = pairs.filter(F.col("_number").between(first, last) & (F.col("_other") >= first))
    step = F.floor((F.col("_number") - first) / STEP_ITEMS).alias("step")
    total = 0
    for row in inside.groupBy(step).count().orderBy("step").collect():  # at most BLOCK_ITEMS / STEP_ITEMS rows
        total += row["count"]
        if total > most:
            return min(last, first + max(row["step"], 1) * STEP_ITEMS - 1)
    return last
