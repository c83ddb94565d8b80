"""Totals along an order, slots without clashes, one-edit pairs and the jobs built on them. All rows are made up for the tests."""

import itertools
import os
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablewash.operators import assign_slots, number_rows, one_edit_apart, slots, sums_before
from tablewash.plans import award_dataset, award_reports, college, college_reports, fast_food_dataset
from tablewash.session import unique_name, work_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sums_before_run_on_over_partitions(spark):
    values = [(n, n * 7 % 13) for n in random.Random(1).sample(range(5000), 3000)]
    table = spark.createDataFrame(values, "at int, amount int").repartition(9)
    totals = {row.at: row.total for row in sums_before(table, ["at"], "amount", "total").collect()}
    expected, total = {}, 0
    for at, amount in sorted(values):
        expected[at], total = total, total + amount
    assert totals == expected
    numbers = {row.at: row.number for row in number_rows(table, [F.col("at").desc()], "number", after=10).collect()}
    assert numbers == {at: n for n, at in enumerate(sorted(expected, reverse=True), 11)}
    assert sums_before(table.limit(0), ["at"], "amount", "total").count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        swapped = len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
        return len(differ) == 1 or swapped
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_edit_apart_equals_comparing_all_pairs(spark):
    pick = random.Random(2)
    texts = {"".join(pick.choice("ab\U0001f600é ") for _ in range(pick.randrange(7))) for _ in range(250)}
    texts |= {"", "a", "x" * 4000, "x" * 4001, "x" * 3999 + "y"}
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, kind int")
    expected = sorted((a, b) for a, b in itertools.combinations(sorted(texts), 2) if one_edit(a, b))
    assert sorted(map(tuple, one_edit_apart(table, "text").collect())) == expected


def check_slots(slots, clashes):
    near = defaultdict(set)
    for a, b in clashes:
        near[a].add(b)
        near[b].add(a)
    for item, slot in slots.items():
        taken = {slots[other] for other in near[item]}
        assert slot not in taken
        assert set(range(1, slot)) <= taken


@pytest.mark.parametrize("block", [1000, 7])
def test_slots_keep_both_laws(spark, block):
    pick = random.Random(3)
    items = [f"i{n}" for n in range(60)]
    clashes = [pair for pair in itertools.combinations(items[:50], 2) if pick.random() < 0.3]
    table = spark.createDataFrame([(i, pick.randrange(5), "x") for i in items], "item string, size int, slot_name string")
    pairs = spark.createDataFrame(clashes, "item_a string, item_b string")
    found = assign_slots(table, "item", "size", pairs, block_items=block)
    assert found.columns == ["item", "size", "slot_name", "slot"]
    slots = {row.item: row.slot for row in found.collect()}
    assert sorted(slots) == sorted(items) and all(slots[i] == 1 for i in items[50:])
    check_slots(slots, clashes)


def test_slots_in_blocks_with_few_clashes(spark, monkeypatch):
    monkeypatch.setattr(slots, "STEP_ITEMS", 5)
    blocks = []
    monkeypatch.setattr(slots, "work_dir", lambda spark, name: blocks.append(work_dir(spark, name)) or blocks[-1])
    pick = random.Random(4)
    items = list(range(6000))
    clashes = sorted({tuple(sorted(pick.sample(items[:90], 2))) for _ in range(600)})
    table = spark.createDataFrame([(i, -i) for i in items], "item int, size int")
    pairs = spark.createDataFrame(clashes, "item_a int, item_b int")
    for most, least_blocks, most_blocks in ((10_000, 1, 1), (100, 2, 12)):
        blocks.clear()
        found = {row.item: row.slot for row in assign_slots(table, "item", "size", pairs, block_clashes=most).collect()}
        assert sorted(found) == items and least_blocks <= len(blocks) <= most_blocks
        check_slots(found, clashes)


def test_slots_of_no_items(spark):
    none = spark.createDataFrame([], "item string, size int")
    assert assign_slots(none, "item", "size", spark.createDataFrame([], "item_a string, item_b string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exam_timetable_of_the_college(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    inputs = college.CollegeInputs(spark, data_dir)
    takers = defaultdict(set)
    real = {row.cno for row in inputs.staged_class.select("cno").collect()}
    for row in inputs.takes.select("sid", "cno").distinct().collect():
        if row.cno is not None and row.cno in real:
            takers[row.cno] |= {row.sid} - {None}
    found = college_reports.exam_timetable_job(spark, data_dir).collect()
    assert {row.cno: row.students for row in found} == {cno: len(sids) for cno, sids in takers.items()}
    courses = defaultdict(set)
    for cno, sids in takers.items():
        for sid in sids:
            courses[sid].add(cno)
    check_slots({row.cno: row.slot for row in found}, {pair for own in courses.values() for pair in itertools.combinations(sorted(own), 2)})


def test_student_ranking_compares_exact_fractions(spark):
    large = 3 * 10**17
    classes = [("c1", "One", 3), ("c2", "Two", 1), ("c2", "Two", None), ("c3", "Three", 0), ("c4", "Four", large), ("c5", "Five", large + 1)]
    takes = [("s1", "c1", " a "), ("s1", "c2", "F"), ("s2", "c1", "A"), ("s2", "c1", "D"), ("s2", "c2", "f"), ("s3", "c3", "A"),
             ("s4", "c1", "W"), ("s5", "c4", "A"), ("s5", "c5", "F"), ("s6", "c4", "F"), ("s6", "c5", "A"), ("s7", "gone", "A"),
             ("s8", "c1", "B"), (None, "c1", "A"), ("s9", "c1", None)]
    found = college_reports.student_ranking(spark.createDataFrame(takes, "sid string, cno string, grade string"),
                                            spark.createDataFrame(classes, "cno string, cname string, credits bigint"))
    half = 2 * large + 1
    averages = {"s1": Fraction(3), "s2": Fraction(3), "s8": Fraction(3), "s5": Fraction(4 * large, half), "s6": Fraction(4 * large + 4, half)}
    credits = {"s1": 4, "s2": 4, "s8": 3, "s5": half, "s6": half}
    expected = [(sid, credits[sid], float(own), 1 + sum(other > own for other in averages.values())) for sid, own in averages.items()]
    assert rows(found) == sorted(expected)


def test_acting_record_holders(spark):
    known = [(1990, "Ann"), (1990, "Bob"), (1992, "Bob"), (1993, "Cid"), (1995, "Ann"), (None, "Ann"), (1990, None)]
    table = spark.createDataFrame([(year, "ACTOR", None, who) for year, who in known] + [(1991, "SOUND", True, "Bob")],
                                  "year bigint, category string, winner boolean, entity string")
    assert rows(award_reports.acting_record_holders(table)) == [
        (1990, "Ann", 1), (1990, "Bob", 1), (1992, "Bob", 2), (1993, "Bob", 2), (1995, "Ann", 2), (1995, "Bob", 2)]


def test_merged_awards_and_incomplete_rows(spark):
    lines = spark.createDataFrame([("1990\tACTOR\tTrue\tAnna Lee",), ("1990\tACTOR\tFalse\tBob",), ("1990\t \tTrue\tBob",)], "line string")
    table = spark.createDataFrame([(1990, "ACTOR", None, "ANNA LEE "), (1990, "ACTOR", True, "Bob"), (None, "ACTOR", True, "Bob"),
                                   (1991, "ACTOR", None, "bob")], "year bigint, category string, winner boolean, entity string")
    folder = work_dir(spark, "incomplete")
    merged = award_dataset.merge_award_sources(lines, table, unique_name("merged"), folder)
    assert rows(merged) == [(1990, "ACTOR", "Anna Lee", True, False, 1, 1), (1990, "ACTOR", "Bob", None, True, 1, 1),
                            (1991, "ACTOR", "Bob", None, False, 0, 1)]
    assert rows(spark.read.parquet(f"{folder}/*/file_rows")) == [(1990, " ", True, "Bob")]
    assert rows(spark.read.parquet(f"{folder}/*/table_rows")) == [(None, "ACTOR", True, "Bob")]


def test_later_loads_keep_food_numbers(spark):
    raw, out = unique_name("raw"), unique_name("out")
    spark.sql(f"CREATE DATABASE {raw}")

    def load(menus):
        spark.createDataFrame([(n, "r", "c", menu) for n, menu in enumerate(menus, 1)], "id bigint, name string, city string, serves string") \
            .write.mode("overwrite").saveAsTable(f"{raw}.restaurants")
        return rows(fast_food_dataset.build_fast_food_dataset(spark, raw, out).select("id", "food_ids", "employees"))

    spark.createDataFrame([(1, 10, "A", "B"), (1, 10, "A", "B"), (9, 10, "A", "B"), (None, 5, "C", "D")],
                          "employed_at bigint, salary bigint, fname string, lname string").write.saveAsTable(f"{raw}.employees")
    assert load(["soup, bread", None]) == [(1, [1, 2], 2), (2, [], 0)]
    assert load(["soup,apple", "tea, soup"]) == [(1, [2, 3], 2), (2, [2, 4], 0)]
    assert rows(spark.table(f"{out}.Food")) == [(1, "bread"), (2, "soup"), (3, "apple"), (4, "tea")]
    assert rows(spark.table(f"{out}.Employee_Reject")) == [(9, 10, "A", "B"), (None, 5, "C", "D")]
    with pytest.raises(ValueError):
        fast_food_dataset.build_fast_food_dataset(spark, raw, raw.upper())
