"""Column expressions on small hand-made rows, including the odd ones."""

import datetime as dt
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.functions import (
    contains_any, map_values, normalize_date, prefix_before, split_person_name, strip, title_case,
    to_bigint_or_null,
)
from tablewash.plans.awards import parse_award_lines, role_conditions, tagged_role_rows, VIEW_CATEGORIES
from tablewash.plans.college import DEPARTMENT_NAMES


def one_column(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_strip_removes_unicode_white_space(spark):
    df = one_column(spark, [" \t a b \r", " x　", "\n", None, "y"])
    assert [r[0] for r in df.select(strip("v")).collect()] == ["a b", "x", "", None, "y"]


def test_parse_lines_keeps_quotes_and_empty_fields(spark):
    # Deliberately malformed lines, made up for the test.
    lines = one_column(spark, [
        "1990\tACTOR\tTrue\tAl Roe\r",
        "1990\tACTOR\t\t\"Al Roe\"\textra",
        "1990\tACTOR\tTrue\t",
        "\tACTOR\tTrue\tAl Roe",
        "",
        "1990 ACTOR True Al Roe",
    ], "line")
    parsed, malformed = parse_award_lines(lines)
    assert sorted(tuple(r) for r in parsed.collect()) == [
        ("1990", "ACTOR", "", '"Al Roe"'), ("1990", "ACTOR", "True", "Al Roe")]
    assert sorted((r.line, r.fields) for r in malformed.collect()) == sorted([
        ("", 1), ("\tACTOR\tTrue\tAl Roe", 3), ("1990 ACTOR True Al Roe", 1), ("1990\tACTOR\tTrue\t", 3)])


@pytest.mark.parametrize("category, acting, roles, in_view", [
    ("ACTOR", True, {"actor"}, False),
    ("ACTRESS", True, {"actress"}, True),
    ("ACTOR IN A LEADING ROLE", True, {"actor"}, True),
    ("ACTOR OR ACTRESS", True, {"actor", "actress"}, False),
    ("DIRECTING (Comedy Picture)", False, set(), True),
    ("DIRECTING", False, set(), False),
    ("Actor tribute", False, set(), False),
    (None, False, set(), False),
])
def test_category_tests(spark, category, acting, roles, in_view):
    df = spark.createDataFrame([(1990, category, True, "X")], "year bigint, category string, winner boolean, entity string")
    assert bool(df.select(contains_any("category", ["ACTOR", "ACTRESS"])).first()[0]) is acting
    assert {r.role for r in tagged_role_rows(df).collect()} == roles
    assert (category in VIEW_CATEGORIES) is in_view
    assert set(role_conditions()) == {"actor", "actress"}


@pytest.mark.parametrize("raw, expected", [
    ("08/22/1998", dt.date(1998, 8, 22)),
    ("1/5/1999", dt.date(1999, 1, 5)),
    ("1999-01-05", dt.date(1999, 1, 5)),
    ("1999-1-5", dt.date(1999, 1, 5)),
    ("1/5/1999/x", dt.date(1999, 1, 5)),
    ("02/30/1999", None),
    ("1/5/99", None),
    ("1999", None),
    ("08/1998", None),
    ("", None),
    ("1999-01-05 junk", None),
    ("1/5/19999", None),
    ("1//1999", None),
    ("a/b/1999", None),
    ("13/1/1999", None),
    ("2/29/2000", dt.date(2000, 2, 29)),
    ("2/29/1900", None),
    (None, None),
])
def test_normalize_date(spark, raw, expected):
    assert one_column(spark, [raw]).select(normalize_date("v")).first()[0] == expected


def test_slashed_dates_are_reordered_by_parts(spark):
    from tablewash.functions import reorder_slashed_date

    df = one_column(spark, ["08/22/1998", "1/5/1999", "1/5/1999/x", "1999-01-05", "08/1998", None])
    got = [r[0] for r in df.select(reorder_slashed_date("v")).collect()]
    assert got == ["1998-08-22", "1999-1-5", "1999-1-5", "1999-01-05", None, None]


# Names below are made up for the test.
@pytest.mark.parametrize("instructor, fname, lname", [
    ("LOVELACE,ADA", "Ada", "Lovelace"),
    ("lovelace, ada", " Ada", "Lovelace"),
    ("ada lovelace", "Ada", "Lovelace"),
    ("ada king lovelace", "Ada", "King"),
    ("ada  lovelace", "Ada", ""),
    ("roe,al,jr", "Al", "Roe"),
    ("o'neil,mary-jane", "Mary-Jane", "O'Neil"),
    ("plato", None, None),
    (None, None, None),
])
def test_split_person_name(spark, instructor, fname, lname):
    name = one_column(spark, [instructor]).select(split_person_name("v").alias("n")).first()[0]
    got = (None, None) if name is None else (name.fname, name.lname)
    assert got == (fname, lname)


def test_department_names(spark):
    df = one_column(spark, ["CS", "Math", "cs", " CS", "Physics", None])
    got = [r[0] for r in df.select(map_values("v", DEPARTMENT_NAMES)).collect()]
    assert got == ["Computer Science", "Mathematics", "cs", " CS", "Physics", None]


def test_title_case_examples(spark):
    # Made-up names for the test.
    df = one_column(spark, ["o'neil,mary-jane", "ANNA LEE ", "émile", "a1b", "", None])
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["O'Neil,Mary-Jane", "Anna Lee ", "ÉMile", "A1B", "", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters + string.digits + " '-,.", max_size=20), min_size=1, max_size=20))
def test_title_case_matches_python_on_ascii(spark, values):
    got = [r[0] for r in one_column(spark, values).select(title_case("v")).collect()]
    assert got == [v.title() for v in values]


def test_title_case_is_idempotent(spark):
    df = one_column(spark, ["mIxEd CaSe", "o'NEIL", "ÉLODIE-anne"])
    once = df.select(title_case("v").alias("v"))
    assert once.collect() == once.select(title_case("v").alias("v")).collect()


@pytest.mark.parametrize("text, expected", [
    ("3", 3), (" 3", 3), ("+4", 4), ("-2", -2), ("3.0", None), ("", None), (" ", None), (None, None),
    ("99999999999999999999", None),
])
def test_integer_text(spark, text, expected):
    assert one_column(spark, [text]).select(to_bigint_or_null("v")).first()[0] == expected


def test_prefix_before(spark):
    df = one_column(spark, ["CS313-1-2", "XX9-1", "XX9", "-1", None])
    assert [r[0] for r in df.select(prefix_before("v", "-")).collect()] == ["CS313", "XX9", "XX9", "", None]


def test_nulls_propagate(spark):
    df = one_column(spark, [None])
    row = df.select(strip("v"), title_case("v"), normalize_date("v"), F.lit(1)).first()
    assert row[:3] == (None, None, None)


def test_on_error_raise_fails_on_malformed_values(spark):
    df = one_column(spark, ["02/30/1999"])
    with pytest.raises(Exception, match="unreadable date"):
        df.select(normalize_date("v", on_error="raise")).collect()
    with pytest.raises(Exception, match="cannot be split"):
        one_column(spark, ["plato"]).select(split_person_name("v", on_error="raise")).collect()
    ok = one_column(spark, ["1/5/1999", None]).select(normalize_date("v", on_error="raise")).collect()
    assert [r[0] for r in ok] == [dt.date(1999, 1, 5), None]


def test_canonical_text(spark):
    from tablewash.functions import canonical_text

    # Made-up names: decomposed accent, outer white space, capitals, a dotted capital I.
    df = one_column(spark, ["Amélie ", "　AMÉLIE", "İris", None])
    got = [r[0] for r in df.select(canonical_text("v")).collect()]
    assert got == ["amélie", "amélie", "i̇ris", None]


def test_dates_end_where_the_text_ends(spark):
    from tablewash.functions.dates import normalize_date

    rows = [("08/22/1998\r", None), ("1999-01-05\n", None), ("1/5/1999/x\nmore", "1999-01-05"), ("1/5/1999", "1999-01-05")]
    got = spark.createDataFrame(rows, "raw string, day string").select("raw", "day", normalize_date("raw").cast("string").alias("got"))
    assert [r.got for r in got.collect()] == [day for _, day in rows]


def test_title_case_twice_equals_once(spark):
    from tablewash.functions.text import title_case

    names = ["\u00dfeta", "\ufb01lm", "\u0149ame", "AL\u0130 KEMAL", "o'neil,mary-jane", "\u00c9MILE"]
    once = spark.createDataFrame([(n,) for n in names], "n string").select(title_case("n").alias("n"))
    first, second = ([r.n for r in df.collect()] for df in (once, once.select(title_case("n").alias("n"))))
    assert first == second
    assert first[3:] == ["Ali Kemal", "O'Neil,Mary-Jane", "\u00c9mile"]
