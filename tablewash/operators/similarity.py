"""Joins on what two rows have in common: similar sets, and pairs that occur together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .integrity import lookup_join

# Sets up to this size are matched by three rare items at once, larger ones by two.
SMALL_SET = 20


def combinations(items: Column, k: int) -> Column:
    """All choices of ``k`` items of an array, each in the array's order."""
    if k == 1:
        return F.transform(items, lambda item: F.array(item))
    return F.flatten(F.transform(items, lambda item, at: F.transform(
        combinations(F.slice(items, at + 2, F.size(items)), k - 1), lambda rest: F.concat(F.array(item), rest))))


def similar_sets(sets: DataFrame, key: str, items: str, least: Fraction) -> DataFrame:
    """Pairs of rows whose sets are alike: ``{key}_a, {key}_b, shared, similarity``.

    ``sets`` has a distinct, orderable ``key`` and an array ``items``; repeated
    items count once, and null or empty arrays match nothing. The similarity is
    the number of items in both sets over the number in at least one, and no pair
    of ``least`` or more is missed. ``{key}_a`` is the smaller key.

    Equal sets are compared once, through one of them. Items are numbered from
    rare to frequent. Two different sets that are similar enough then share
    several items among the first few of each, so only sets with such a
    combination in common are compared. It is rare even if every item is frequent.
    """
    own = sets.select(F.col(key).alias("_id"), F.array_sort(F.array_distinct(items)).alias("_set")).filter(F.size("_set") > 0)
    own = stored(own, "sets")
    classes = stored(own.groupBy("_set").agg(F.min("_id").alias("_class")), "set-classes")
    members = stored(own.join(classes, "_set").select("_class", "_id"), "set-members")

    listed = classes.select("_class", F.explode("_set").alias("_item"))
    numbered = listed.groupBy("_item").count().orderBy("count", "_item").select(
        "_item", F.monotonically_increasing_id().alias("_number"))  # rises with the order
    coded = lookup_join(listed, numbered, "_item", "_item").groupBy("_class").agg(F.array_sort(F.collect_list("_number")).alias("_set"))
    coded = stored(coded, "numbered-sets")

    size = F.size("_set")
    # Different sets share at least this many items: one more in the union must not be too many.
    fewest = -(-least.numerator // (least.denominator - least.numerator)) if least < 1 else None
    same = classes.select(F.col("_class").alias("_a"), F.col("_class").alias("_b"), F.size("_set").alias("shared"),
                          F.lit(1.0).alias("similarity"))
    if fewest is not None:
        needed = F.ceil(size * least.numerator / least.denominator)

        def keyed(large: bool) -> DataFrame:
            together = min(2 if large else 3, fewest)
            first = F.slice("_set", 1, (size - needed + together).cast("int"))
            reach = size * least.denominator > SMALL_SET * least.numerator if large else size <= SMALL_SET
            rows = coded.filter((size >= fewest) & reach)
            return rows.select("_class", size.alias("_size"), F.lit(large).alias("_large"),
                               F.explode(combinations(first, together)).alias("_key"))

        keys = stored(keyed(False).union(keyed(True)), "set-keys")
        other = keys.select(F.col("_class").alias("_b"), F.col("_size").alias("_size_b"), "_large", "_key")
        big, low = F.greatest("_size", "_size_b"), F.least("_size", "_size_b")
        close = low * least.denominator >= big * least.numerator
        pairs = keys.join(other, ["_large", "_key"]).filter(
            (F.col("_class") < F.col("_b")) & close & (F.col("_large") == (big > SMALL_SET)))
        pairs = pairs.select(F.col("_class").alias("_a"), "_b").distinct()
        pairs = pairs.join(coded.select(F.col("_class").alias("_a"), F.col("_set").alias("_set_a")), "_a")
        pairs = pairs.join(coded.select(F.col("_class").alias("_b"), F.col("_set").alias("_set_b")), "_b")
        shared = F.size(F.array_intersect("_set_a", "_set_b"))
        pairs = pairs.select("_a", "_b", shared.alias("shared"), (F.size("_set_a") + F.size("_set_b") - shared).alias("_all"))
        alike = pairs.filter(F.col("shared") * least.denominator >= F.col("_all") * least.numerator)
        same = same.union(alike.select("_a", "_b", "shared", F.col("shared") / F.col("_all")))

    found = stored(same, "similar-classes")
    found = found.join(members.select(F.col("_class").alias("_a"), F.col("_id").alias("_id_a")), "_a")
    found = found.join(members.select(F.col("_class").alias("_b"), F.col("_id").alias("_id_b")), "_b")
    found = found.filter((F.col("_a") != F.col("_b")) | (F.col("_id_a") < F.col("_id_b")))
    return found.select(F.least("_id_a", "_id_b").alias(f"{key}_a"), F.greatest("_id_a", "_id_b").alias(f"{key}_b"),
                        F.col("shared").cast("bigint").alias("shared"), "similarity")


def count_pairs(rows: DataFrame, group: str, item: str, out: str = "groups") -> DataFrame:
    """``{item}_a, {item}_b, {out}``: for every two items, how many groups hold both.

    ``{item}_a`` is the smaller item. Repeated rows count once, rows with a null
    group or item do not count, and items that never meet give no row. The
    distinct rows are stored, so adaptive execution splits a group with very many
    items by its size; a frequent item is spread over its groups, and its counts
    are added up on every partition before they are shuffled.
    """
    held = rows.select(group, item).filter(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    held = stored(held, "pair-items")
    a, b = held.withColumnRenamed(item, f"{item}_a"), held.withColumnRenamed(item, f"{item}_b")
    met = a.join(b, group).filter(F.col(f"{item}_a") < F.col(f"{item}_b"))
    return met.groupBy(f"{item}_a", f"{item}_b").agg(F.count(F.lit(1)).alias(out))


def one_edit_apart(texts: DataFrame, text: str) -> DataFrame:
    """``{text}_a, {text}_b``: pairs of texts that one inserted, removed, replaced or swapped character tells apart.

    ``texts`` has distinct, non-null values of ``text``; swapped characters are
    neighbours, and ``{text}_a`` is the smaller text. Each pair appears once and
    none is missed.

    Two such texts become equal when one character is removed from one or both, so
    only texts that share what is left are compared. The place of the removed
    character is part of the key, which leaves hardly any pairs but the right ones.
    A text of n characters gives about 5n keys, each with the text beside it.
    """
    a, at = F.col("_a"), F.col("_at")
    own = texts.select(F.col(text).alias("_a"))
    cut = own.filter(a != "").withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_a"))))
    head, character, next_ = F.substr(a, F.lit(1), at - 1), F.substr(a, at, F.lit(1)), F.substr(a, at + 1, F.lit(1))
    cut = cut.select("_a", "_at", character.alias("_character"), next_.alias("_next"), F.concat(head, F.substr(a, at + 1)).alias("_rest"))

    def key(kind: str, *parts: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *parts).alias("hash"))

    removed = F.when(F.col("_character") != F.col("_next"), key("removed", "_rest"))  # once for a run of one character
    replaced = key("replaced", "_rest", "_at")
    swapped = F.when((F.col("_next") != "") & (F.col("_character") != F.col("_next")), key("swapped", "_rest", "_at", "_character"))
    swapped_back = F.when(at > 1, key("swapped", "_rest", at - 1, "_character"))
    keyed = lambda *keys: F.explode(F.filter(F.array(*keys), lambda k: k.isNotNull())).alias("_key")
    left = cut.select("_a", "_at", keyed(removed, replaced, swapped))
    right = cut.select(a.alias("_b"), keyed(replaced, swapped_back)).union(own.select(a, key("removed", "_a")))
    left, right = (side.select("*", "_key.kind", "_key.hash").drop("_key") for side in (left, right))

    # Equal hashes of different texts are possible: make the change and look.
    tail = F.when(F.col("kind") == "removed", F.substr(a, at + 1)).when(
        F.col("kind") == "replaced", F.concat(F.substr(F.col("_b"), at, F.lit(1)), F.substr(a, at + 1))).otherwise(
        F.concat(next_, character, F.substr(a, at + 2)))
    met = left.join(right, ["kind", "hash"]).filter((F.col("kind") == "removed") | (a < F.col("_b")))
    met = met.filter(F.concat(head, tail) == F.col("_b"))
    return met.select(F.least("_a", "_b").alias(f"{text}_a"), F.greatest("_a", "_b").alias(f"{text}_b"))
