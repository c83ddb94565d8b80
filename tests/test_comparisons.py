"""Profiles, key rules, table differences and loads against rows written out by hand. All records are made up."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from tablewash.operators import broken_rules, changed_rows, differing_copies, profile_tables
from tablewash.plans import college
from tablewash.plans.award_dataset import build_awards_dataset, typed_award_lines
from tablewash.plans.college import load_college, rebuild_college
from tablewash.plans.college_reports import college_rejects, student_load_changes, student_transcripts
from tablewash.session import unique_name, work_dir
from tablewash.sources import create_dataset, empty_dataset, write_table, write_together


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_profile_orders_values_by_type_and_keeps_empty_tables(spark):
    table = spark.createDataFrame(
        [(9, "b", True, 2.5), (10, "\u2003\t", None, 10.0), (None, "", False, 9.0), (9, None, False, None)],
        "n bigint, t string, b boolean, r double")
    found = {r.column_name: tuple(r)[2:] for r in profile_tables({"x": table}).collect()}
    assert found == {"n": (4, 1, 0, 2, "9", "10"), "t": (4, 1, 2, 3, "", "\u2003\t"),
                     "b": (4, 1, 0, 2, "false", "true"), "r": (4, 1, 0, 3, "2.5", "10.0")}
    none = spark.createDataFrame([], "d date, `odd name.` string")
    assert rows(profile_tables({"none": none})) == [("none", c, 0, 0, 0, 0, None, None) for c in ("d", "odd name.")]


def test_key_rules(spark):
    person = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "id string, n int")
    note = spark.createDataFrame([("a", "x"), ("a", "x"), ("A", "y"), (None, "y"), (None, "y")], "id string, kind string")
    rules = [("person", "id", "not_null", None), ("person", "id", "unique", None), ("note", "id,kind", "unique", None),
             ("note", "id", "exists", "person"), ("person", "id", "exists", "note")]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in broken_rules({"person": person, "note": note}, rules).collect()}
    assert found == {("person", "id", "not_null"): (5, 2), ("person", "id", "unique"): (5, 2), ("note", "id,kind", "unique"): (5, 2),
                     ("note", "id", "exists"): (5, 1), ("person", "id", "exists"): (5, 1)}
    empty = broken_rules({"person": person.limit(0), "note": note.limit(0)}, rules)
    assert [tuple(r)[3:] for r in empty.collect()] == [(0, 0)] * 5


def test_tables_differ_as_multisets(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 1)], "k string, v int")
    new = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, "b"), (2, "c")], "v int, k string")
    assert rows(differing_copies(old, new, "was", "is")) == [("a", 1, 2, 3), ("c", 1, 1, 0), ("c", 2, 0, 1)]
    assert rows(changed_rows(old, new)) == [(5, 2, 1)]
    assert rows(changed_rows(None, new)) == [(5, 5, 0)]
    assert rows(changed_rows(old, new.limit(0))) == [(0, 0, 4)]


RAW = {
    "Current_Student": ("sid string, fname string, lname string, dob string, cno string, grade string",
                        [("S1", "B", "X", "1/2/2000", "CS1-2", "A"), ("S1", "B", "X", "2000-01-02", "CS1", None),
                         ("S2", "C", "Y", "soon", "M9", "B"), (None, "D", "Z", "", "CS1", "A")]),
    "New_Student": ("sid string, fname string, lname string, dob date",
                    [("S1", "A", "X", dt.date(2001, 1, 1)), ("S2", "K", "Y", None), ("S3", "E", None, None), (None, "A", None, None)]),
    "Class": ("tid string, instructor string, dept string, cno string, cname string, credits string",
              [("T1", "Ann Lee", "CS", "CS1", "Code", "4"), ("T1", "Ann Lee", "CS", "CS1", "Coding", "3.0"), ("T2", "Bo", "CS", None, None, "x")]),
}


@pytest.fixture()
def raw(spark):
    name = unique_name("raw")
    create_dataset(spark, name, work_dir(spark, name))
    for table, (schema, records) in RAW.items():
        write_table(spark.createDataFrame(records, schema), f"{name}.{table}")
    return name


def test_a_load_changes_and_adds_students(spark, raw):
    found = student_load_changes(spark.table(f"{raw}.Current_Student"), spark.table(f"{raw}.New_Student"))
    born = dt.date(2000, 1, 2)
    assert rows(found) == sorted([
        ("S1", "changed", "B", "X", born, "A", "X", dt.date(2001, 1, 1)), ("S3", "added", None, None, None, "E", None, None),
        (None, "changed", "D", "Z", None, "A", None, None)], key=repr)


def test_transcripts_list_courses_in_order(spark):
    students = spark.createDataFrame([("S1", "a", "b", None), ("S2", "c", "d", None), (None, "e", "f", None)],
                                     "sid string, fname string, lname string, dob date")
    takes = spark.createDataFrame([("S1", "b", None), ("S1", "b", "A"), ("S1", "b", "A"), ("S1", "a", "C"), ("S9", "a", "B")],
                                  "sid string, cno string, grade string")
    classes = spark.createDataFrame([("b", "Z", 1), ("b", "Y", None), ("b", None, 3)], "cno string, cname string, credits bigint")
    found = {r.sid: [tuple(c) for c in r.courses] for r in student_transcripts(students, takes, classes).collect()}
    assert found == {"S1": [("a", None, None, "C"), ("b", "Y", 3, "A"), ("b", "Y", 3, None)], "S2": []}


def test_rejected_values_name_their_record(spark, raw):
    students = spark.table(f"{raw}.Current_Student").select("sid", "fname", "lname", "dob")
    assert rows(college_rejects(students, spark.table(f"{raw}.Class"))) == sorted([
        ("Student", "S2", "dob", "soon"), ("Student", None, "dob", ""), ("Teacher", "T2", "instructor", "Bo"),
        ("Class", "CS1", "credits", "3.0")], key=repr)


def test_a_first_load_counts_its_rows_without_a_shuffle(spark):
    found = changed_rows(None, spark.range(5).withColumn("text", F.lit("a")))
    assert rows(found) == [(5, 5, 0)]
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()


def test_college_tables_are_written_at_the_same_time(spark, raw, monkeypatch):
    # Every write waits until the others of its step have begun.
    staged, cleaned = threading.Barrier(5, timeout=60), threading.Barrier(3, timeout=60)
    write = college.write_table

    def waiting(df, name, *args, **kwargs):
        (cleaned if name.split(".")[1] in ("Student", "Teacher", "Takes") else staged).wait()
        return write(df, name, *args, **kwargs)

    monkeypatch.setattr(college, "write_table", waiting)
    counts = {r.table_name: r.row_count for r in rebuild_college(spark, raw, unique_name("college")).collect()}
    assert counts["Student"] == 4 and len(counts) == 8


def test_a_failed_write_is_raised_after_the_others_have_ended(spark):
    ended = []

    def fails():
        raise ValueError("no space")

    def works():
        ended.append(spark.range(3).count())

    with pytest.raises(ValueError, match="no space"):
        write_together(spark, {"a": fails, "b": works})
    assert ended == [3]


def test_each_load_empties_the_dataset_and_extends_the_log(spark, raw):
    out, logs = unique_name("college"), unique_name("logs")
    create_dataset(spark, logs, work_dir(spark, logs))
    create_dataset(spark, out, work_dir(spark, out))
    write_table(spark.range(2), f"{out}.leftover")
    write_table(spark.range(2), f"{out}.Class")  # a real table under a published name
    with pytest.raises(ValueError):
        load_college(spark, raw, out, f"{out}.log")
    first = load_college(spark, raw, out, f"{logs}.log")
    assert not spark.catalog.tableExists(f"{out}.leftover")
    assert {r.table_name: (r.load, r.row_count, r.added, r.removed) for r in first.collect()}["Student"] == (1, 4, 4, 0)
    write_table(spark.createDataFrame([("S9", "N", "N", None)], RAW["New_Student"][0]), f"{raw}.New_Student")
    second = load_college(spark, raw, out, f"{logs}.log")
    found = {(r.load, r.table_name): (r.row_count, r.added, r.removed) for r in second.collect()}
    assert len(found) == 16
    assert found[2, "Student"] == (4, 3, 3)  # S3 goes, S9 comes, two are as in the raw table again
    assert found[2, "Takes"] == (found[1, "Takes"][0], 0, 0)


def test_a_dataset_with_tables_from_elsewhere_is_refused_before_building(spark, raw):
    out = unique_name("elsewhere")
    spark.sql(f"CREATE DATABASE {out} LOCATION '{work_dir(spark, out)}'")
    spark.sql(f"CREATE VIEW {out}.old AS SELECT 1 AS one")
    empty_dataset(spark, out)
    assert spark.catalog.listTables(out) == []
    spark.sql(f"CREATE VIEW {out}.old AS SELECT 1 AS one")
    write_table(spark.range(3), f"{out}.kept")
    with pytest.raises(PermissionError, match="kept"):
        rebuild_college(spark, raw, out)
    assert {t.name for t in spark.catalog.listTables(out)} == {"old", "kept"}
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith(f"{out}_build")]


def test_awards_are_built_again_and_rejects_kept(spark):
    lines = [("year\tcategory\twinner\tentity",), ("1930\tACTOR\tTrue\tann o'neil\r",), ("1930\tACTOR\tFalse\tANN O'NEIL",),
             ("0x1\tACTOR\tTrue\tBo",), ("1931\tACTRESS\tyes\t",), ("99999999999999999999\tACTOR\tTrue\tBo",), ("",), (" 1932 \tACTOR\tTrue\tBo",)]
    table = spark.createDataFrame(lines, "line string")
    records, rejected = typed_award_lines(table)
    assert rows(records) == [(1930, "ACTOR", False, "ANN O'NEIL"), (1930, "ACTOR", True, "ann o'neil")]
    assert len(rows(rejected)) == 6
    out = unique_name("awards")
    create_dataset(spark, out, work_dir(spark, out))
    for _ in range(2):
        rejects = work_dir(spark, "rejects")
        found = rows(build_awards_dataset(spark, table, out, rejects))
        assert found == [("Academy_Award", 2, 2), ("Actor_Nominations", 1, 2), ("Actress_Nominations", 0, 0), ("Nomination_Count", 2, 2)]
        assert rows(spark.read.parquet(f"{rejects}/*/rejected_lines")) == rows(rejected)
    assert rows(spark.table(f"{out}.oscar_nominations")) == []
