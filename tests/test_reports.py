"""Reports against rows written out by hand. All names, salaries and grades are made up for the tests."""

import pytest

from tablewash.plans import awards, college, fast_food


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def restaurants(spark):
    return spark.createDataFrame(
        [(1, "Fry House", "Ulm", "soup, bread,,soup"), (2, "Pan", "Ulm", " bread "), (3, "Pot", "Graz", None),
         (4, "Lid", "Bern", "soup")], "id bigint, name string, city string, serves string")


@pytest.fixture()
def employees(spark):
    return spark.createDataFrame(
        [(1, 100, "A", "B"), (1, 200, "C", "D"), (1, None, "E", "F"), (2, 50, "G", "H"), (3, None, "I", "J"),
         (9, 70, "K", "L"), (None, 80, "M", "N")], "employed_at bigint, salary bigint, fname string, lname string")


def test_staff_per_food(employees, restaurants):
    # Soup is served by 1 (three people) and 4 (nobody), bread by 1 and 2.
    assert rows(fast_food.staff_per_food(employees, restaurants)) == [("bread", 2, 4), ("soup", 2, 3)]


def test_city_payroll(employees, restaurants):
    # A city without staff has no row; one without known salaries has no mean.
    got = rows(fast_food.city_payroll(employees, restaurants))
    assert got == [("Graz", 1, 1, None), ("Ulm", 2, 4, 350 / 3)]


def test_top_paid_ranks_skip_after_ties(spark):
    pay = [(1, s, name, "x") for name, s in zip("abcde", (90, 90, 80, 80, 70))] + [(2, None, "f", "x"), (None, 5, "g", "x")]
    staff = spark.createDataFrame(pay, "employed_at bigint, salary bigint, fname string, lname string")
    got = rows(fast_food.top_paid_per_restaurant(staff).select("fname", "rank"))
    assert got == [("a", 1), ("b", 1), ("c", 3), ("d", 3)]


def test_student_course_load(spark):
    takes = spark.createDataFrame([("s1", "c1", "A"), ("s1", "c1", "B"), ("s1", "c2", "A"), ("s1", "gone", None),
                                   ("s2", "gone", "A")], "sid string, cno string, grade string")
    courses = spark.createDataFrame([("c1", "Logic", 3), ("c1", "Logic I", 4), ("c2", "Sets", None)],
                                    "cno string, cname string, credits bigint")
    # The larger of a course's credit values counts, once for each student.
    assert rows(college.student_course_load(takes, courses)) == [("s1", 3, 2, 4), ("s2", 1, 0, 0)]


@pytest.fixture()
def nominations(spark):
    return spark.createDataFrame(
        [(1990, "ACTOR", True, "Ann"), (1990, "ACTOR", True, "Ann"), (1990, "ACTOR", False, "Bob"),
         (1991, "ACTOR", True, "Ann"), (1991, "ACTOR", True, "Bob"), (1992, "ACTRESS", None, "Cid"),
         (1993, "DIRECTING", True, "Bob"), (1994, None, False, "Dee")],
        "year bigint, category string, winner boolean, entity string")


def test_winner_count_anomalies(nominations):
    # A repeated winning row is one winner, so ACTOR 1990 is in order.
    assert rows(awards.winner_count_anomalies(nominations)) == [(1991, "ACTOR", 2, 0), (1992, "ACTRESS", 0, 1)]


def test_multi_winners(nominations):
    # Bob's other win is not for acting.
    assert rows(awards.multi_winners(nominations)) == [("Ann", 2, [1990, 1991])]
