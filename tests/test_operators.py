import pytest
"""DataFrame operators on small hand-made tables, and their invariants."""

from decimal import Decimal

from pyspark.sql import functions as F

from tablewash.operators import (
    dedup_by_key, explode_delimited, find_orphans, flag_exists, group_values, mean_by_key,
    repair_foreign_key, route, tag_rows, top_n_per_group, union_distinct,
)


def test_repair_foreign_key_cases(spark):
    parent = spark.createDataFrame([("CS313",), ("CS313",), ("CS429-H",)], "cno string")
    rows = spark.createDataFrame(
        [("s1", k) for k in ["CS313", "CS429-H", "CS313-1-2", "XX9-1", "XX9", "-1"]], "sid string, cno string")
    got = repair_foreign_key(rows, parent, "cno").orderBy("cno").collect()
    assert sorted(r.cno for r in got) == sorted(["CS313", "CS429-H", "CS313", "XX9", "XX9", ""])
    assert len(got) == rows.count()


def test_flag_and_orphans(spark):
    parent = spark.createDataFrame([("A",), ("A",), ("B",)], "k string")
    rows = spark.createDataFrame([("A",), ("C",), (None,), ("A",)], "k string")
    flags = sorted((r.k or "", r.found) for r in flag_exists(rows, parent, "k").collect())
    assert flags == [("", False), ("A", True), ("A", True), ("C", False)]
    assert [r.k for r in find_orphans(rows, parent, "k").collect()] == ["C"]


def test_explode_delimited(spark):
    df = spark.createDataFrame([(1, "fries, soda"), (2, "a,,a,"), (3, ""), (4, None)], "id bigint, serves string")
    got = sorted((r.id, r.item) for r in explode_delimited(df, "serves", ",").collect())
    assert got == [(1, " soda"), (1, "fries"), (2, ""), (2, ""), (2, "a"), (2, "a"), (3, "")]


def test_dedup_keeps_one_whole_row_per_key(spark):
    # Made-up student rows for the test.
    rows = [("s1", "Bo", "Zed", None), ("s1", "Al", None, "2000-01-01"), ("s1", "Al", "Ash", "1999-01-01"),
            (None, "Cy", "X", None), (None, "Cy", "W", None), ("s2", None, "Y", None)]
    df = spark.createDataFrame(rows, "sid string, fname string, lname string, dob string")
    got = {r.sid: tuple(r) for r in dedup_by_key(df, ["sid"], ["fname", "lname", "dob"]).collect()}
    assert got["s1"] == ("s1", "Al", "Ash", "1999-01-01")
    assert got[None] == (None, "Cy", "W", None)
    assert got["s2"] == ("s2", None, "Y", None)
    assert len(got) == 3


def test_dedup_is_independent_of_partitioning(spark, sf001):
    students = spark.read.parquet(f"{sf001}/enrolments.parquet").select("sid", "fname", "lname", "dob")
    a = dedup_by_key(students.repartition(3), ["sid"]).collect()
    b = dedup_by_key(students.repartition(17, "fname"), ["sid"]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert len({r.sid for r in a}) == len(a)


def test_mean_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [(1, 1), (1, 2), (2, None), (3, 1)] + [(3, 0)] * 1023 + [(4, 2), (4, 1), (4, 1)]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r.k: r.mean for r in mean_by_key(df, "k", "v").collect()}
    assert got == {1: Decimal("1.500000000"), 2: None, 3: Decimal("0.000976563"), 4: Decimal("1.333333333")}
    assert dict(mean_by_key(df, "k", "v").dtypes)["mean"] == "decimal(38,9)"


def test_tag_rows_sends_a_row_to_every_matching_output(spark):
    df = spark.createDataFrame([("ACTOR OR ACTRESS",), ("ACTOR",), ("DIRECTING",), (None,)], "c string")
    tags = {"actor": F.col("c").contains("ACTOR"), "actress": F.col("c").contains("ACTRESS")}
    got = sorted((r.c, r.tag) for r in tag_rows(df, tags).collect())
    assert got == [("ACTOR", "actor"), ("ACTOR OR ACTRESS", "actor"), ("ACTOR OR ACTRESS", "actress")]
    split = route(df, tags)
    assert split["actor"].count() == 2 and split["actress"].count() == 1


def test_group_values_keeps_repeats_and_nulls(spark):
    df = spark.createDataFrame([("a", 2, None), ("a", 1, "x"), ("a", 1, "x"), (None, 3, "y")], "k string, n int, s string")
    got = {r.k: [tuple(v) for v in r["values"]] for r in group_values(df, "k", ["n", "s"]).collect()}
    assert got == {"a": [(1, "x"), (1, "x"), (2, None)], None: [(3, "y")]}


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("g", v) for v in [5, 5, 4, 3, 3, 1]], "g string, v int")
    got = sorted((r.v, r["rank"]) for r in top_n_per_group(df, ["g"], "v", 3).collect())
    assert got == [(4, 3), (5, 1), (5, 1)]
    got = sorted((r.v, r["rank"]) for r in top_n_per_group(df, ["g"], "v", 4).collect())
    assert got == [(3, 4), (3, 4), (4, 3), (5, 1), (5, 1)]


def test_union_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([("x", None), ("x", None)], "a string, b string")
    b = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert union_distinct(a, b).count() == 2


def test_combine_per_key_handles_empty_partitions_and_null_keys(spark):
    from tablewash.operators import combine_per_key

    df = spark.createDataFrame([(1, 2), (None, 4), (1, 6)], "k bigint, v bigint").repartition(9)
    out = combine_per_key(df, ["k"], "v", lambda s: int(s.sum()), sum, lambda t: t, "k bigint, total bigint")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, 8), (None, 4)], key=repr)
    empty = combine_per_key(df.filter("v > 100"), ["k"], "v", lambda s: 0, sum, lambda t: t, "k bigint, total bigint")
    assert empty.count() == 0


def test_python_backed_operators_accept_empty_inputs(spark):
    from tablewash.operators import flat_map, frequent_items, heavy_hitters, map_with_side_input, multi_output

    empty = spark.createDataFrame([], "k string, v bigint")
    assert frequent_items(empty, "k", 10).count() == 0
    assert heavy_hitters(empty, "k", 0.1, 0.01).count() == 0
    assert flat_map(empty, lambda r: [{"k": r["k"]}], "k string").count() == 0
    outputs = multi_output(empty, lambda r: [("a", {"k": r["k"]})], ["a", "b"], "k string")
    assert outputs["a"].count() == 0 and outputs["b"].count() == 0
    side = spark.createDataFrame([], "key string")
    same = map_with_side_input(spark.createDataFrame([("x", 1)], "k string, v bigint"), side, "k", "key",
                               lambda batch, values: batch, "k string, v bigint")
    assert [tuple(r) for r in same.collect()] == [("x", 1)]


def test_lookup_joins_equal_the_plain_join(spark):
    from tablewash.operators import lookup_join, salted_join

    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", 4)], "k string, v int")
    right = spark.createDataFrame([("a", "x"), ("b", "y")], "key string, w string")
    plain = sorted(map(tuple, left.join(right, left.k == right.key, "left").drop("key").collect()), key=repr)
    for join in (lookup_join, salted_join):
        assert sorted(map(tuple, join(left, right, "k", "key", "left").collect()), key=repr) == plain
    anti = salted_join(left, right, "k", "key", "left_anti").collect()
    assert sorted(r.v for r in anti) == [3, 4]


def test_user_functions_receive_exact_integers(spark):
    from tablewash.operators import combine_per_key, flat_map

    big = 2 ** 53
    df = spark.createDataFrame([(big, big + 1), (big + 1, 1), (None, None), (1, None)], "k bigint, v bigint").coalesce(1)
    out = combine_per_key(df, ["k"], "v", lambda s: sum(int(v) for v in s.dropna()), sum, lambda t: t, "k bigint, total bigint")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(big, big + 1), (big + 1, 1), (None, 0), (1, 0)], key=repr)
    kinds = flat_map(df, lambda r: [{"kind": type(r["k"]).__name__, "k": r["k"]}], "kind string, k bigint").collect()
    assert {tuple(r) for r in kinds} == {("int", big), ("int", big + 1), ("NoneType", None), ("int", 1)}


def test_work_folder_must_be_shared_on_a_cluster():
    from types import SimpleNamespace

    from tablewash.session import checkpoint_dir

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(RuntimeError, match="share"):
        checkpoint_dir(session)


def test_one_wild_year_gives_one_range(spark):
    from tablewash.plans.awards import category_year_gaps

    rows = [("DIRECTING", y) for y in (1990, 1991, 1994, 19900101199)] + [("MUSIC", 1990), (None, 1), ("MUSIC", None)]
    got = category_year_gaps(spark.createDataFrame(rows, "category string, year bigint")).collect()
    assert sorted(map(tuple, got)) == [("DIRECTING", 1992, 1993), ("DIRECTING", 1995, 19900101198)]
