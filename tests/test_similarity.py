"""Similar sets and pairs against brute force, also when one menu, item or group is very frequent."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablewash.operators import count_pairs, similar_sets
from tablewash.plans.fast_food import similar_menus

from .test_skew import sort_merge_with_skew_splitting


def brute_force(sets, least):
    found = []
    for (a, x), (b, y) in itertools.combinations(sorted((n, set(s)) for n, s in sets if s), 2):
        if x & y and Fraction(len(x & y), len(x | y)) >= least:
            found.append((a, b, len(x & y), len(x & y) / len(x | y)))
    return sorted(found)


def some_sets(pick, count, items, sizes):
    """Sets in groups of near copies, so that many pairs lie near the limit."""
    made = []
    for _ in range(count):
        base = pick.sample(range(items), pick.choice(sizes))
        for _ in range(3):
            own = [x for x in base if pick.random() > 0.08] + pick.sample(range(items), pick.choice([0, 0, 1, 2]))
            made.append([f"item {x}" for x in own])
    return list(enumerate(made))


@pytest.mark.parametrize("least", [Fraction(4, 5), Fraction(1, 2), Fraction(1, 3), Fraction(9, 10), Fraction(1)])
def test_similar_sets_equal_brute_force(spark, least):
    pick = random.Random(0)
    sets = some_sets(pick, 60, 40, range(1, 12)) + [(1000 + n, s) for n, s in some_sets(pick, 25, 60, range(15, 40))]
    sets += [(2000, []), (2001, ["x"]), (2002, ["x", "x"]), (2003, sets[0][1])]
    table = spark.createDataFrame([*sets, (3000, None)], "id bigint, items array<string>")
    assert sorted(map(tuple, similar_sets(table, "id", "items", least).collect())) == brute_force(sets, least)


def test_a_menu_shared_by_a_third_of_all_rows(spark):
    """Restaurants are made up. Their menus differ in order, blanks and repeats only."""
    rows = [(n, "pie, ale ,pie,,tea,egg,jam" if n % 3 == 0 else f"pie,ale,tea,egg,{'jam' if n % 2 else 'ham'}{n}") for n in range(150)]
    sets = [(n, [part.strip() for part in serves.split(",") if part.strip()]) for n, serves in rows]
    table = spark.createDataFrame(rows, "id bigint, serves string").repartition(6)
    with sort_merge_with_skew_splitting(spark):
        assert sorted(map(tuple, similar_menus(table).collect())) == brute_force(sets, Fraction(4, 5))


def test_pairs_with_a_hot_item_and_a_busy_group(spark):
    rows = [(f"g{n % 500}", f"i{n % 7}") for n in range(3000)] + [(f"g{n}", "hot") for n in range(500)]
    rows += [("busy", f"j{n}") for n in range(120)] + [(None, "hot"), ("g1", None)]
    held = {}
    for group, item in rows:
        if group and item:
            held.setdefault(group, set()).add(item)
    expected = Counter(pair for items in held.values() for pair in itertools.combinations(sorted(items), 2))
    table = spark.createDataFrame(rows, "room string, thing string").repartition(6)
    with sort_merge_with_skew_splitting(spark):
        found = count_pairs(table, "room", "thing", "rooms")
        assert found.columns == ["thing_a", "thing_b", "rooms"]
        assert {(a, b): n for a, b, n in found.collect()} == expected


def test_frequent_items_alone_make_no_candidates(spark):
    """Every item is on a tenth of the menus, yet few pairs of menus are compared."""
    pick = random.Random(1)
    rows = [(n, [f"i{x}" for x in pick.sample(range(60), 6)]) for n in range(1500)]
    found = similar_sets(spark.createDataFrame(rows, "id bigint, items array<string>"), "id", "items", Fraction(4, 5))
    assert found.agg(F.count("*")).first()[0] == len(brute_force(rows, Fraction(4, 5)))
