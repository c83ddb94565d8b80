"""Hot keys and repeated copies: results stay exact when one key or one
repeated row holds a third of all rows and joins cannot broadcast."""

import contextlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewash import session
from tablewash.operators import dedup_by_key, find_orphans, repair_foreign_key, top_n_per_group
from tablewash.plans import college, college_reports
from tablewash.plans.awards import nominee_category_switches
from tablewash.plans.college import course_enrolment_counts, distinct_sorted, student_teacher_links
from tablewash.session import SMALL_TASKS


@contextlib.contextmanager
def sort_merge_with_skew_splitting(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@pytest.fixture()
def hot_enrolments(spark):
    # Made-up enrolments: course HOT-1 holds a third of the rows and one row
    # is repeated thousands of times.
    rows = [(f"S{i % 997}", "HOT-1" if i % 3 == 0 else f"C{i % 50}-{i % 2}", "AB"[i % 2]) for i in range(30000)]
    rows += [("S1", "C1-0", "B")] * 15000
    return rows, spark.createDataFrame(rows, "sid string, cno string, grade string").repartition(12)


@pytest.fixture()
def parent(spark):
    keys = [f"C{i}-0" for i in range(50)] + ["HOT", "C3-0"]
    return keys, spark.createDataFrame([(k,) for k in keys], "cno string")


def repair(cno, known):
    return cno if cno in known else cno.split("-", 1)[0]


def test_repair_with_a_hot_key(spark, hot_enrolments, parent):
    rows, df = hot_enrolments
    keys, parent_df = parent
    with sort_merge_with_skew_splitting(spark):
        repaired = repair_foreign_key(df, parent_df, "cno")
        got = Counter(map(tuple, repaired.collect()))
        final_plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert got == Counter((s, repair(c, set(keys)), g) for s, c, g in rows)
    assert "BroadcastHashJoin" not in final_plan


def test_orphans_and_counts_with_a_hot_key(spark, hot_enrolments, parent):
    rows, df = hot_enrolments
    keys, parent_df = parent
    with sort_merge_with_skew_splitting(spark):
        orphans = Counter(map(tuple, find_orphans(df, parent_df, "cno").collect()))
        counts = {r.cno: (r.enrolments, r.students, r.known)
                  for r in course_enrolment_counts(df, parent_df).collect()}
    assert orphans == Counter(r for r in rows if r[1] not in set(keys))
    per_course = {}
    for s, c, _ in rows:
        n, students = per_course.get(c, (0, set()))
        students.add(s)
        per_course[c] = (n + 1, students)
    assert counts == {c: (n, len(st), c in set(keys)) for c, (n, st) in per_course.items()}


def test_links_through_a_hot_course(spark, hot_enrolments):
    rows, df = hot_enrolments
    # Made-up teaching links: three teachers share the hot course.
    teaches = [("T1", "HOT-1"), ("T2", "HOT-1"), ("T3", "HOT-1"), ("T1", "C1-0"), ("T4", "C2-0")]
    teaches_df = spark.createDataFrame(teaches, "tid string, cno string")
    with sort_merge_with_skew_splitting(spark):
        got = {(r.sid, r.tid): r.courses for r in student_teacher_links(df, teaches_df).collect()}
    links = {}
    for s, c, _ in set(rows):
        for t, tc in teaches:
            if tc == c:
                links.setdefault((s, t), set()).add(c)
    assert got == {k: len(v) for k, v in links.items()}


def test_one_row_per_key_with_a_hot_key(spark):
    # Made-up people: one id holds a third of the rows.
    rows = [("HOT" if i % 3 == 0 else f"P{i}", f"F{i % 7}", None if i % 5 == 0 else f"L{i % 11}") for i in range(9000)]
    df = spark.createDataFrame(rows, "id string, fname string, lname string").repartition(8)
    got = {r.id: (r.fname, r.lname) for r in dedup_by_key(df, ["id"], ["fname", "lname"]).collect()}
    best = {}
    for key, f, l in rows:
        rank = (f is None, f, l is None, l or "")
        if key not in best or rank < best[key][0]:
            best[key] = (rank, (f, l))
    assert got == {k: v for k, (_, v) in best.items()}


def test_top_n_with_a_hot_group_of_ties(spark):
    # Made-up salaries: one employer holds a third of the rows, all tied at the top.
    rows = [(1, 100)] * 10000 + [(1, 90)] * 10 + [(k, k * 10) for k in range(2, 10000)] * 2
    df = spark.createDataFrame([(*row, f"name {n}") for n, row in enumerate(rows)],
                               "employer bigint, salary bigint, name string").repartition(8)
    with sort_merge_with_skew_splitting(spark):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = top_n_per_group(df, ["employer"], "salary", 3)
            sizes = got.rdd.glom().map(len).collect()
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.filter("employer = 1").count() == 10000
    assert got.filter("employer = 2").count() == 2
    assert max(sizes) < sum(sizes) / 4


def test_sorted_distinct_with_repeated_copies(spark):
    # Made-up rows: a third are copies of one row, and one key spans many distinct rows.
    rows = [("K1", "same")] * 5000 + [("K2", f"v{i}") for i in range(5000)] + [(f"K{i}", "x") for i in range(3, 5003)]
    df = spark.createDataFrame(rows, "k string, v string").repartition(8)
    got = distinct_sorted(df, "k").collect()
    assert len(got) == len(set(rows))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_lookup_spreads_hot_keys_over_partitions(spark, hot_enrolments, parent):
    rows, df = hot_enrolments
    _, parent_df = parent
    with sort_merge_with_skew_splitting(spark):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # Splitting goes by compressed bytes, and thousands of copies of one short row are few bytes.
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "0.1")
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100b")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100b")
        try:
            repaired = repair_foreign_key(df, parent_df, "cno")
            sizes = repaired.rdd.glom().map(len).collect()
            by_key = df.repartition(8, "cno").rdd.glom().map(len).collect()
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == len(rows) == sum(by_key)
    # One key holds a third of the rows and another a fifth: dealt by key alone
    # they sit in one or two partitions, split no partition holds a quarter.
    assert max(by_key) >= len(rows) / 3
    assert max(sizes) < len(rows) / 4


def _brute_force_switches(rows):
    sides = {}
    for year, category, _, entity in rows:
        if entity is None or year is None or category is None:
            continue
        acting = "ACTOR" in category or "ACTRESS" in category
        sides.setdefault(entity, {}).setdefault(year, set()).add(acting)
    out = set()
    for entity, years in sides.items():
        previous = None
        for year in sorted(years):
            flags = years[year]
            side = "both" if len(flags) == 2 else ("acting" if True in flags else "other")
            if previous is not None and previous[1] != side:
                out.add((entity, previous[0], year, previous[1], side))
            previous = (year, side)
    return out


def test_category_switches_with_a_hot_nominee(spark):
    # Made-up nominations: one nominee holds a third of the rows and changes
    # side every few years; odd rows carry NULLs, repeats and mixed years.
    rows = []
    for i in range(30000):
        if i % 3 == 0:
            year = 1930 + (i // 3) % 90
            category = "ACTOR IN A LEADING ROLE" if (year // 4) % 2 else "DIRECTING"
            rows.append((year, category, i % 7 == 0, "Hot Person"))
        else:
            rows.append((1930 + i % 90, ["ACTRESS", "WRITING", "BEST PICTURE"][i % 3], False, f"N{i % 211}"))
    rows += [
        (1950, "ACTOR", True, "Mixed One"), (1950, "DIRECTING", False, "Mixed One"),
        (1951, "ACTOR", False, "Mixed One"), (1951, "ACTOR", False, "Mixed One"),
        (1952, None, False, "Mixed One"), (1953, "WRITING", None, "Mixed One"),
        (None, "ACTOR", False, "Mixed One"), (1960, "ACTOR", False, None),
        (1961, "Actor tribute", False, "Lower Case"), (1962, "ACTRESS", False, "Lower Case"),
    ]
    df = spark.createDataFrame(rows, "year bigint, category string, winner boolean, entity string")
    got = {tuple(r) for r in nominee_category_switches(df).collect()}
    assert got == _brute_force_switches(rows)
    assert ("Mixed One", 1950, 1951, "both", "acting") in got
    assert ("Lower Case", 1961, 1962, "other", "acting") in got


@pytest.mark.parametrize("job", [college.student_teacher_links_job, college_reports.student_ranking_job])
def test_large_aggregates_run_in_small_tasks(spark, tmp_path, monkeypatch, job):
    """However few partitions the session asks for, no task of the aggregates holds all students."""
    # Made-up students with two courses each; small sizes stand for large tables.
    monkeypatch.setitem(SMALL_TASKS, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    monkeypatch.setitem(SMALL_TASKS, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    students = spark.range(20000).selectExpr("concat('S', id) sid", "'A' fname", "'B' lname", "'1990-01-01' dob",
                                             "explode(array(concat('C', id % 97), concat('D', id % 89))) cno", "'A' grade")
    students.write.parquet(f"{tmp_path}/enrolments.parquet")
    students.select("sid", "fname", "lname", F.to_date("dob").alias("dob")).limit(1).write.parquet(f"{tmp_path}/new_students.parquet")
    students.selectExpr("concat('T', cno) tid", "'Ann Lee' instructor", "'CS' dept", "cno", "'x' cname", "'3' credits").distinct() \
        .write.parquet(f"{tmp_path}/class_offerings.parquet")
    written = []
    keep = session.work_dir
    monkeypatch.setattr(session, "work_dir", lambda spark, name: written.append(keep(spark, name)) or written[-1])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        assert job(spark, str(tmp_path)).count() == (40000 if job is college.student_teacher_links_job else 20000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    large = next(path for path in written if "student-teacher-links" in path or "grade-averages" in path)
    assert len(spark.read.parquet(large).inputFiles()) > 2
