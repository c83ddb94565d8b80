"""Reports across the college tables: transcripts, exam clashes, broken keys, rejects and changes by a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import normalize_date
from ..functions.names import name_is_splittable
from ..functions.text import strip, to_bigint_or_null
from ..operators.aggregate import dedup_by_key
from ..operators.integrity import broken_rules, lookup_join
from ..operators.order import number_rows, sums_before
from ..operators.similarity import count_pairs
from ..operators.slots import assign_slots
from ..session import stored, work_dir
from .college import CollegeInputs, college_sql, strip_sql, student_rows, upsert_students

# Keys and references that the rebuilt tables should keep: table, column, rule, table referred to.
KEY_RULES = [
    ("Student", "sid", "not_null", None), ("Teacher", "tid", "not_null", None), ("Class", "cno", "not_null", None),
    ("Student", "sid", "unique", None), ("Teacher", "tid", "unique", None), ("Class", "cno", "unique", None),
    ("Takes", "sid,cno", "unique", None),
    ("Takes", "sid", "exists", "Student"), ("Takes", "cno", "exists", "Class"),
    ("Teaches", "tid", "exists", "Teacher"), ("Teaches", "cno", "exists", "Class"),
]

# Ten times the points of each grade that counts towards an average.
GRADE_TENTHS = {"A": 40, "A-": 37, "B+": 33, "B": 30, "B-": 27, "C+": 23, "C": 20, "C-": 17, "D": 10, "F": 0}


def exam_clashes(takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    """``cno_a, cno_b, students``: for every two real courses, how many students take both."""
    keys = staged_class.select("cno").distinct()
    known = lookup_join(takes.select("sid", "cno"), keys, "cno", "cno", "left_semi")
    return count_pairs(known, "sid", "cno", "students")


def exam_timetable(takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    """``cno, slot, students``: an exam slot for every real course that is taken, without clashes.

    No student has two exams in one slot, and no course could move to an earlier
    slot. Courses with many students are placed first. The many clashes are
    found among course numbers, which are much shorter than the keys.
    """
    keys = staged_class.select("cno").distinct()
    known = stored(lookup_join(takes.select("sid", "cno").distinct(), keys, "cno", "cno", "left_semi"), "known-enrolments")
    courses = known.groupBy("cno").agg(F.count("sid").alias("students"))
    courses = stored(number_rows(courses, [F.col("students").desc(), "cno"], "_course"), "numbered-courses")
    taken = lookup_join(known, courses.select(F.col("cno").alias("_cno"), "_course"), "cno", "_cno").select("sid", "_course")
    return assign_slots(courses, "_course", "students", count_pairs(taken, "sid", "_course")).select("cno", "slot", "students")


def exact_quotient(total: Column, parts: Column) -> Column:
    """A sort key for ``total / parts`` that is equal for equal fractions only.

    Both are whole numbers, ``total`` from 0 and ``parts`` from 1. Two different
    fractions of BIGINT parts differ within 38 decimal places; the key has 54.
    """
    digits, rest = [], total.cast("decimal(38,0)")
    for _ in range(4):
        digits.append(F.call_function("div", rest, parts.cast("decimal(19,0)")))
        rest = (rest % parts.cast("decimal(19,0)")).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    return F.struct(*[digit.alias(f"d{n}") for n, digit in enumerate(digits)])


def student_ranking(takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    """``sid, credits, gpa, rank``: grade point averages weighted by credits, and their rank in the college.

    A course counts once for a student, with the best grade and the most credits
    staged for it; grades without points and courses without credits do not count.
    Equal averages share a rank, and averages are compared as exact fractions.
    """
    tenths = F.create_map(*[F.lit(part) for pair in GRADE_TENTHS.items() for part in pair])
    points = F.try_element_at(tenths, F.upper(strip("grade")))
    graded = takes.filter(F.col("sid").isNotNull()).select("sid", "cno", points.alias("_tenths")).filter(F.col("_tenths").isNotNull())
    best = graded.groupBy("sid", "cno").agg(F.max("_tenths").alias("_tenths"))
    worth = staged_class.groupBy("cno").agg(F.max("credits").alias("_credits")).filter(F.col("_credits") > 0)
    counted = lookup_join(best, worth, "cno", "cno").groupBy("sid").agg(
        F.sum("_credits").alias("credits"), F.sum(F.col("_credits").cast("decimal(19,0)") * F.col("_tenths")).alias("_total"))
    students = stored(counted.withColumn("_average", exact_quotient(F.col("_total"), F.col("credits"))), "grade-averages", small_tasks=True)

    averages = students.groupBy("_average").agg(F.count(F.lit(1)).alias("_students"))
    ranks = sums_before(averages, [F.col("_average").desc()], "_students", "_better")
    gpa = F.col("_total").cast("double") / (F.col("credits") * 10.0)
    return lookup_join(students, ranks, "_average", "_average").select("sid", "credits", gpa.alias("gpa"), (F.col("_better") + 1).alias("rank"))


def student_transcripts(students: DataFrame, takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    """Every student with a known id and the sorted list ``courses`` of ``cno, cname, credits, grade``.

    A course taken with two grades is listed twice.  Title and credits are the
    smallest title and the most credits staged for the course, each NULL if
    none is known.  Lists are in order of course and grade, NULL grades last,
    and empty for students without enrolments.
    """
    courses = staged_class.groupBy("cno").agg(F.min("cname").alias("cname"), F.max("credits").alias("credits"))
    taken = lookup_join(takes.select("sid", "cno", "grade").distinct(), courses, "cno", "cno", "left")
    entry = F.struct("cno", F.col("grade").isNull().alias("ungraded"), "grade", "cname", "credits")
    lists = taken.groupBy("sid").agg(F.array_sort(F.collect_list(entry)).alias("courses"))
    lists = lists.select("sid", F.transform("courses", lambda c: F.struct(
        c["cno"].alias("cno"), c["cname"].alias("cname"), c["credits"].alias("credits"), c["grade"].alias("grade"))).alias("courses"))
    none = F.array().cast(lists.schema["courses"].dataType)
    joined = students.filter(F.col("sid").isNotNull()).join(lists, "sid", "left")
    return joined.select("sid", "fname", "lname", "dob", F.coalesce("courses", none).alias("courses"))


def college_rejects(student_temp: DataFrame, raw_class: DataFrame) -> DataFrame:
    """``table_name, record_key, column_name, value``: each text that cleaning cannot read, once per record.

    These are birth dates that are no dates, instructor names that cannot be
    split and credits that are no whole number, exactly as stored.
    """
    teachers = raw_class.filter(F.col("tid").isNotNull() & F.col("instructor").isNotNull() & ~name_is_splittable("instructor"))
    classes = raw_class.filter(F.col("cno").isNotNull() & F.col("credits").isNotNull() & to_bigint_or_null("credits").isNull())
    students = student_temp.filter(F.col("dob").isNotNull() & normalize_date("dob").isNull())
    rejected = [(students, "Student", "sid", "dob"), (teachers, "Teacher", "tid", "instructor"), (classes, "Class", "cno", "credits")]
    return reduce(DataFrame.union, [
        rows.select(F.lit(table).alias("table_name"), F.col(key).alias("record_key"), F.lit(column).alias("column_name"),
                    F.col(column).alias("value")) for rows, table, key, column in rejected]).distinct()


def student_load_changes(enrolments: DataFrame, new_students: DataFrame) -> DataFrame:
    """Students whose cleaned record a load of ``new_students`` adds or changes, with old and new values.

    Only ids in the new batch can change, so only their earlier rows are read
    on and cleaned again.  NULL counts as one id.  Putting the new values into
    the old table gives the table that cleaning everything would give.
    """
    ids = stored(new_students.select(F.col("sid").alias("_sid")).distinct(), "loaded-ids")
    earlier = enrolments.join(ids, F.col("sid").eqNullSafe(F.col("_sid")), "left_semi").select(
        "sid", "fname", "lname", normalize_date(F.col("dob").cast("string")).alias("dob"))
    old = stored(dedup_by_key(earlier, ["sid"], ["fname", "lname", "dob"]), "earlier-students")
    new = upsert_students(old, new_students)
    was = old.select(F.col("sid").alias("_sid"), *[F.col(c).alias(f"old_{c}") for c in ("fname", "lname", "dob")], F.lit(True).alias("_known"))
    both = new.join(was, F.col("sid").eqNullSafe(F.col("_sid")), "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in ("fname", "lname", "dob")])
    change = F.when(F.col("_known"), "changed").otherwise("added")
    return both.filter(F.col("_known").isNull() | ~same).select(
        "sid", change.alias("change"), "old_fname", "old_lname", "old_dob", "fname", "lname", "dob")


def exam_clashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CollegeInputs(spark, data_dir)
    return exam_clashes(c.takes, c.staged_class)


def exam_timetable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CollegeInputs(spark, data_dir)
    return exam_timetable(c.takes, c.staged_class)


def student_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CollegeInputs(spark, data_dir)
    return student_ranking(c.takes, c.staged_class)


def student_transcripts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CollegeInputs(spark, data_dir)
    return student_transcripts(c.students, c.takes, c.staged_class)


def college_integrity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the rebuilt tables that break a key or reference rule, one row per rule."""
    c = CollegeInputs(spark, data_dir)
    tables = {"Student": c.students, "Teacher": c.teachers, "Class": c.staged_class, "Teaches": c.teaches, "Takes": c.takes}
    return broken_rules(tables, KEY_RULES)


def college_rejects_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Values that cleaning cannot read, stored in the new folder ``rejects`` of ``out_dir``."""
    out_dir = out_dir or work_dir(spark, "college-rejects")
    c = CollegeInputs(spark, data_dir)
    rejects = college_rejects(student_rows(c.enrolments, c.new_students), c.raw_class)  # a distinct follows anyway
    rejects.write.parquet(f"{out_dir.rstrip('/')}/rejects")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rejects")


def student_load_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = CollegeInputs(spark, data_dir)
    return student_load_changes(c.enrolments, c.new_students)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns, over tables named
# ``enrolments``, ``new_students`` and ``class_offerings``.
# ---------------------------------------------------------------------------

EXAM_CLASHES_SQL = college_sql("""
SELECT a.cno AS cno_a, b.cno AS cno_b, count(DISTINCT a.sid) AS students
FROM takes a JOIN takes b ON a.sid = b.sid AND a.cno < b.cno
WHERE a.cno IN (SELECT cno FROM class_keys) AND b.cno IN (SELECT cno FROM class_keys)
GROUP BY a.cno, b.cno""")

_GRADES_SQL = ", ".join(f"('{grade}', {tenths})" for grade, tenths in GRADE_TENTHS.items())

STUDENT_RANKING_SQL = college_sql(f"""
, points(grade, tenths) AS (VALUES {_GRADES_SQL}),
worth AS (SELECT cno, max(credits) AS credits FROM staged_class GROUP BY cno HAVING max(credits) > 0),
best AS (
  SELECT sid, cno, max(tenths) AS tenths FROM takes JOIN points ON points.grade = upper({strip_sql('takes.grade')})
  WHERE sid IS NOT NULL GROUP BY sid, cno),
averages AS (
  SELECT sid, sum(credits) AS credits, sum(tenths * credits) AS total FROM best JOIN worth ON best.cno = worth.cno GROUP BY sid)
SELECT sid, CAST(credits AS BIGINT) AS credits, total / (credits * 10.0) AS gpa,
       rank() OVER (ORDER BY total * 1000000000000 // credits DESC) AS rank
FROM averages""")

STUDENT_TRANSCRIPTS_SQL = college_sql("""
, courses AS (SELECT cno, min(cname) AS cname, max(credits) AS credits FROM staged_class GROUP BY cno),
taken AS (
  SELECT sid, list(struct_pack(cno := t.cno, cname := cname, credits := credits, grade := grade)
                   ORDER BY t.cno, grade NULLS LAST) AS courses
  FROM (SELECT DISTINCT sid, cno, grade FROM takes) t LEFT JOIN courses ON t.cno = courses.cno GROUP BY sid)
SELECT s.sid, fname, lname, dob, coalesce(courses, []) AS courses
FROM clean_students s LEFT JOIN taken ON s.sid = taken.sid WHERE s.sid IS NOT NULL""")


def _rule_sql(table: str, column: str, rule: str, parent: str | None) -> str:
    names = {"Student": "clean_students", "Teacher": "clean_teachers", "Class": "staged_class", "Teaches": "teaches", "Takes": "takes"}
    source, keys = names[table], column.split(",")
    filled = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    counts = {
        "not_null": f"SELECT count(*) FROM {source} WHERE NOT ({filled})",
        "unique": f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {source} WHERE {filled} GROUP BY {column} HAVING n > 1)",
        "exists": f"SELECT count(*) FROM {source} WHERE {column} NOT IN (SELECT {column} FROM {names.get(parent)} WHERE {column} IS NOT NULL)",
    }
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"(SELECT count(*) FROM {source}) AS row_count, CAST(({counts[rule]}) AS BIGINT) AS violations")


COLLEGE_INTEGRITY_SQL = college_sql("\nUNION ALL ".join(_rule_sql(*rule) for rule in KEY_RULES))

COLLEGE_REJECTS_SQL = college_sql("""
, dated AS (SELECT sid, dob FROM student_temp), named AS (SELECT tid, instructor FROM teacher_temp)
SELECT DISTINCT 'Student' AS table_name, sid AS record_key, 'dob' AS column_name, dob AS value
FROM dated WHERE dob IS NOT NULL AND {dob} IS NULL
UNION SELECT 'Teacher', tid, 'instructor', instructor FROM named WHERE instructor IS NOT NULL AND len({parts}) < 2
UNION SELECT 'Class', cno, 'credits', credits FROM class_offerings
WHERE cno IS NOT NULL AND credits IS NOT NULL
  AND (NOT regexp_full_match({credits}, '[+-]?[0-9]+') OR try_cast({credits} AS BIGINT) IS NULL)""", fill=True)

STUDENT_LOAD_CHANGES_SQL = college_sql("""
, old_students AS (
  SELECT sid, fname, lname, dob FROM (
    SELECT *, row_number() OVER (PARTITION BY sid ORDER BY fname NULLS LAST, lname NULLS LAST, dob NULLS LAST) AS rn
    FROM (SELECT sid, fname, lname, {dob} AS dob FROM enrolments)) WHERE rn = 1),
old_keys AS (SELECT *, true AS known FROM old_students)
SELECT n.sid, CASE WHEN known THEN 'changed' ELSE 'added' END AS change,
       o.fname AS old_fname, o.lname AS old_lname, o.dob AS old_dob, n.fname, n.lname, n.dob
FROM clean_students n LEFT JOIN old_keys o ON n.sid IS NOT DISTINCT FROM o.sid
WHERE known IS NULL OR n.fname IS DISTINCT FROM o.fname OR n.lname IS DISTINCT FROM o.lname OR n.dob IS DISTINCT FROM o.dob""", fill=True)
