"""College jobs: stage raw enrolment records into entity and link tables, clean
them, repair course keys, and report on the result.

Raw inputs:

* ``enrolments`` (the ``Current_Student`` table) -- one row per enrolment:
  ``sid, fname, lname, dob`` (text in several spellings), ``cno, grade``;
* ``new_students`` (``New_Student``) -- ``sid, fname, lname, dob DATE``;
* ``class_offerings`` (the raw ``Class`` table) -- one row per (course,
  teacher) offering: ``tid, instructor, dept, cno, cname, credits``.

Staging decomposes them into five distinct tables (``Student_Temp``,
``Teacher_Temp``, ``Class``, ``Teaches``, ``Takes_Temp``); cleaning turns the
staged rows into ``Student``, ``Teacher`` and ``Takes``.  Values are kept
exactly as stored unless a step says otherwise.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_is_readable, normalize_date
from ..functions.names import name_is_splittable, split_person_name
from ..functions.text import map_values, to_bigint_or_null
from ..operators.aggregate import dedup_by_key
from ..operators.compare import changed_rows
from ..operators.integrity import find_orphans, flag_exists, lookup_join, repair_foreign_key
from ..operators.sketches import approx_distinct_by_key
from ..session import stored, unique_name, work_dir
from ..sources.catalog import (
    backup_tables,
    check_emptiable,
    create_dataset,
    create_view,
    drop_dataset,
    empty_dataset,
    register_file_table,
)
from ..sources.tables import insert_select, read_table_file, write_table, write_together
from ._datasets import fresh_dataset

# Department codes that are expanded to full names; other values pass through.
DEPARTMENT_NAMES = {"CS": "Computer Science", "Math": "Mathematics"}

# Raw table names in a raw college dataset, and the files they come from.
RAW_TABLES = {
    "Current_Student": "enrolments",
    "New_Student": "new_students",
    "Class": "class_offerings",
}

STUDENT_TEMP_SCHEMA = "sid string, fname string, lname string, dob string"
TEACHER_TEMP_SCHEMA = "tid string, instructor string, dept string"
CLASS_SCHEMA = "cno string, cname string, credits bigint"
TEACHES_SCHEMA = "tid string, cno string"
TAKES_SCHEMA = "sid string, cno string, grade string"
STUDENT_SCHEMA = "sid string, fname string, lname string, dob date"
TEACHER_SCHEMA = "tid string, fname string, lname string, dept string"


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def student_rows(enrolments: DataFrame, new_students: DataFrame) -> DataFrame:
    """All student rows of both inputs (repeats kept), dob as ``YYYY-MM-DD`` text."""
    current = enrolments.select("sid", "fname", "lname", F.col("dob").cast("string").alias("dob"))
    new = new_students.select("sid", "fname", "lname", F.col("dob").cast("string").alias("dob"))
    return current.unionByName(new)


def stage_student_temp(enrolments: DataFrame, new_students: DataFrame) -> DataFrame:
    """Distinct (sid, fname, lname, dob) over both inputs, dob as text.

    A typed date is rendered as ``YYYY-MM-DD`` text before the union, since
    a union of text and DATE would coerce the text.  One distinct over the
    union (not one per input) keeps it to a single shuffle.
    """
    return student_rows(enrolments, new_students).distinct()


def stage_teacher_temp(raw_class: DataFrame, sort_col: str | None = None) -> DataFrame:
    """Distinct (tid, instructor, dept) of offerings with a tid, values as stored;
    ordered by ``sort_col`` when one is given (as stored: ``tid``)."""
    return distinct_sorted(raw_class.filter(F.col("tid").isNotNull()).select("tid", "instructor", "dept"), sort_col)


def stage_class(raw_class: DataFrame, sort_col: str | None = None) -> DataFrame:
    """Distinct (cno, cname, credits) with credits read as an integer (else NULL)."""
    return distinct_sorted(raw_class.filter(F.col("cno").isNotNull())
                           .select("cno", "cname", to_bigint_or_null("credits").alias("credits")), sort_col)


def stage_teaches(raw_class: DataFrame, sort_col: str | None = None) -> DataFrame:
    """Distinct (tid, cno) links of offerings with both keys present."""
    return distinct_sorted(raw_class.filter(F.col("tid").isNotNull() & F.col("cno").isNotNull())
                           .select("tid", "cno"), sort_col)


def stage_takes_temp(enrolments: DataFrame, sort_col: str | None = None) -> DataFrame:
    """Distinct (sid, cno, grade) of enrolments with both keys present, keys
    unrepaired; a NULL grade is a value like any other."""
    return distinct_sorted(enrolments.filter(F.col("sid").isNotNull() & F.col("cno").isNotNull())
                           .select("sid", "cno", "grade"), sort_col)


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------

def students_with_dates(student_temp: DataFrame) -> DataFrame:
    """Staged students with ``dob`` read as a DATE (NULL when unreadable) and
    the original text kept in ``dob_raw``."""
    return student_temp.select("sid", "fname", "lname", F.col("dob").alias("dob_raw"),
                               normalize_date("dob").alias("dob"))


def unreadable_birth_dates(student_temp: DataFrame) -> DataFrame:
    """Staged rows whose non-NULL dob text is not a readable date."""
    dated = students_with_dates(student_temp)
    return dated.filter(F.col("dob_raw").isNotNull() & F.col("dob").isNull()).select(
        "sid", "fname", "lname", F.col("dob_raw").alias("dob"))


def clean_students(student_temp: DataFrame) -> DataFrame:
    """One row per sid (NULL sids form one group): the smallest cleaned row by
    fname, lname, dob, NULLs last."""
    dated = students_with_dates(student_temp).drop("dob_raw")
    return dedup_by_key(dated, ["sid"], ["fname", "lname", "dob"])


def teachers_with_names(teacher_temp: DataFrame) -> DataFrame:
    """Staged teachers with the instructor split into title-cased first and
    last name and the department code expanded; keeps ``instructor`` and a
    ``splittable`` flag."""
    name = split_person_name("instructor")
    return teacher_temp.select(
        "tid", "instructor", name["fname"].alias("fname"), name["lname"].alias("lname"),
        map_values("dept", DEPARTMENT_NAMES).alias("dept"),
        name_is_splittable("instructor").alias("splittable"))


def unsplittable_teachers(teacher_temp: DataFrame) -> DataFrame:
    """Staged rows whose non-NULL instructor cannot be split into two names."""
    named = teachers_with_names(teacher_temp)
    return named.filter(F.col("instructor").isNotNull() & ~F.col("splittable")).select(
        "tid", "instructor", "dept")


def clean_teachers(teacher_temp: DataFrame) -> DataFrame:
    named = teachers_with_names(teacher_temp)
    kept = named.filter(F.col("instructor").isNull() | F.col("splittable"))
    return dedup_by_key(kept.select("tid", "fname", "lname", "dept"), ["tid"], ["fname", "lname", "dept"])


def clean_takes(takes_temp: DataFrame, staged_class: DataFrame) -> DataFrame:
    """Course keys missing from the staged courses are cut at their first ``-``."""
    return repair_foreign_key(takes_temp, staged_class, "cno")


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def course_key_exists(takes_temp: DataFrame, staged_class: DataFrame) -> DataFrame:
    return flag_exists(takes_temp, staged_class, "cno", "found")


def orphan_enrolments(takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    return find_orphans(takes, staged_class, "cno")


def course_enrolment_counts(takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    """Per course key: enrolment rows, distinct students, and whether the key is
    a staged course.

    Counted in two levels -- (cno, sid), then cno -- so the hot course is
    combined on every partition before its shuffle, and only the small
    per-course result is joined with the course keys.
    """
    per_student = takes.groupBy("cno", "sid").agg(F.count(F.lit(1)).alias("n"))
    per_course = per_student.groupBy("cno").agg(F.sum("n").alias("enrolments"), F.count("sid").alias("students"))
    return flag_exists(per_course, staged_class, "cno", "known")


def grade_distribution_per_course(takes: DataFrame) -> DataFrame:
    counts = takes.groupBy("cno", "grade").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("cno"))
    return counts.withColumn("share", F.col("rows").cast("double") / total.cast("double"))


def course_grade_shift(takes: DataFrame) -> DataFrame:
    """How each course's grade shares differ from the college-wide shares.

    One row per (cno, grade) of the repaired enrolments (NULL grade is a
    grade): ``share`` is the pair's rows over the course's rows,
    ``college_share`` the grade's rows over all rows, and ``shift`` their
    difference.  Both totals come from the small per-(cno, grade) counts, so
    only one shuffle touches the enrolment rows.
    """
    counts = takes.groupBy("cno", "grade").agg(F.count(F.lit(1)).alias("rows"))
    per_grade = counts.groupBy("grade").agg(F.sum("rows").alias("grade_rows"))
    per_grade = per_grade.withColumn("all_rows", F.sum("grade_rows").over(Window.partitionBy()))
    joined = counts.join(per_grade, counts["grade"].eqNullSafe(per_grade["grade"])).drop(per_grade["grade"])
    share = F.col("rows").cast("double") / F.sum("rows").over(Window.partitionBy("cno")).cast("double")
    college_share = F.col("grade_rows").cast("double") / F.col("all_rows").cast("double")
    return joined.select("cno", "grade", "rows", share.alias("share"), college_share.alias("college_share")) \
        .withColumn("shift", F.col("share") - F.col("college_share"))


def student_course_load(takes: DataFrame, staged_class: DataFrame) -> DataFrame:
    """Per student: distinct courses, known courses, and the credits of the known ones.

    A course's credits are the largest staged value for its key.
    """
    credits = (staged_class.groupBy("cno").agg(F.max("credits").alias("credits"))
               .withColumn("known", F.lit(True)))
    courses = lookup_join(takes.select("sid", "cno").distinct(), credits, "cno", "cno", "left")
    return courses.groupBy("sid").agg(
        F.count("cno").alias("courses"),
        F.count_if(F.coalesce(F.col("known"), F.lit(False))).alias("known_courses"),
        F.coalesce(F.sum("credits"), F.lit(0)).cast("bigint").alias("credits"),
    )


def students_without_enrolment(students: DataFrame, takes: DataFrame) -> DataFrame:
    enrolled = takes.select("sid").filter(F.col("sid").isNotNull()).distinct()
    return students.filter(F.col("sid").isNotNull()).join(enrolled, "sid", "left_anti")


def conflicting_student_records(student_temp: DataFrame) -> DataFrame:
    """Student ids with several staged rows: their surnames and distinct dates.

    Distinct values are gathered as sets (merged per partition) rather than
    with a distinct count, which would make Spark expand every row once per
    distinct aggregate.
    """
    dated = students_with_dates(student_temp).filter(F.col("sid").isNotNull())
    grouped = dated.groupBy("sid").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("lname")).alias("lnames"),
        F.size(F.collect_set("dob")).cast("bigint").alias("dobs"),
    )
    return grouped.filter(F.col("records") >= 2)


def teacher_course_load(teaches: DataFrame, teachers: DataFrame) -> DataFrame:
    per_teacher = (teaches.select("tid", "cno").distinct().groupBy("tid")
                   .agg(F.count("cno").alias("courses")))
    return per_teacher.join(teachers.select("tid", "fname", "lname"), "tid", "left")


def course_title_conflicts(staged_class: DataFrame) -> DataFrame:
    grouped = staged_class.groupBy("cno").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("cname")).alias("titles"),
        F.array_sort(F.collect_set("credits")).alias("credit_values"),
    )
    return grouped.filter(F.col("rows") >= 2)


def approx_students_per_course(enrolments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct students per raw course key (relative error ``rsd``)."""
    rows = enrolments.filter(F.col("sid").isNotNull() & F.col("cno").isNotNull())
    return approx_distinct_by_key(rows, ["cno"], "sid", rsd, "approx_students")


def student_teacher_links(takes: DataFrame, teaches: DataFrame) -> DataFrame:
    """(sid, tid) pairs linked through a course, with the number of linking courses.

    Both sides are reduced to distinct (person, course) pairs first, so each
    (sid, tid, cno) triple is produced once and the count needs no distinct;
    the hot course is split over several partitions by adaptive execution.
    """
    enrolled = takes.select("sid", "cno").distinct()
    taught = teaches.select("tid", "cno").distinct()
    linked = lookup_join(enrolled, taught, "cno", "cno")
    return linked.groupBy("sid", "tid").agg(F.count(F.lit(1)).alias("courses"))


def normalized_dob_values(enrolments: DataFrame) -> DataFrame:
    distinct = enrolments.select(F.col("dob").alias("dob_raw")).distinct()
    parsed = normalize_date("dob_raw")
    return distinct.select("dob_raw", parsed.alias("dob"), date_is_readable("dob_raw", parsed).alias("readable"))


def split_instructor_names(raw_class: DataFrame) -> DataFrame:
    distinct = raw_class.select("instructor").filter(F.col("instructor").isNotNull()).distinct()
    name = split_person_name("instructor")
    return distinct.select("instructor", name["fname"].alias("fname"), name["lname"].alias("lname"),
                           name_is_splittable("instructor").alias("splittable"))


def teacher_name_spellings(raw_class: DataFrame) -> DataFrame:
    """Teachers whose name is written in several ways in the catalogue.

    One row per tid with at least two distinct non-NULL instructor texts:
    ``spellings`` is their number, ``variants`` the sorted texts, and
    ``names`` the number of distinct (first, last) names they clean to
    (unsplittable spellings excluded) -- 1 means the cleaning reconciles
    every spelling.
    """
    rows = (raw_class.filter(F.col("tid").isNotNull() & F.col("instructor").isNotNull())
            .select("tid", "instructor").distinct())
    named = rows.withColumn("name", split_person_name("instructor"))
    grouped = named.groupBy("tid").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.array_sort(F.collect_list("instructor")).alias("variants"),
        F.size(F.collect_set("name")).cast("bigint").alias("names"),
    )
    return grouped.filter(F.col("spellings") >= 2)


def department_full_names(raw_class: DataFrame) -> DataFrame:
    per_course = raw_class.groupBy("dept", "cno").agg(F.count(F.lit(1)).alias("n"))
    per_dept = per_course.groupBy("dept").agg(F.count("cno").alias("courses"))
    return per_dept.select("dept", map_values("dept", DEPARTMENT_NAMES).alias("dept_name"), "courses")


def upsert_students(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge newly admitted students into a cleaned student table by sid.

    Batch dates are rendered as ``YYYY-MM-DD`` and read by the cleaning rule;
    each batch row competes with the existing row of its sid (NULL sids form
    one group) and the group keeps its smallest row by fname, lname, dob.
    So merging the same batch again changes nothing.
    """
    cleaned = batch.select("sid", "fname", "lname",
                           normalize_date(F.col("dob").cast("string")).alias("dob"))
    return dedup_by_key(existing.unionByName(cleaned), ["sid"], ["fname", "lname", "dob"])


# ---------------------------------------------------------------------------
# Whole-dataset jobs
# ---------------------------------------------------------------------------

def staged_tables(current_student: DataFrame, new_student: DataFrame, raw_class: DataFrame) -> dict[str, DataFrame]:
    """The five staging frames, keyed by table name, each in its stored order."""
    return {
        "Student_Temp": stage_student_temp(current_student, new_student),
        "Teacher_Temp": stage_teacher_temp(raw_class, "tid"),
        "Class": stage_class(raw_class, "cno"),
        "Teaches": stage_teaches(raw_class, "tid"),
        "Takes_Temp": stage_takes_temp(current_student, "sid"),
    }


# Staged table -> (schema, column the stored rows are ordered by).
STAGED_LAYOUT = {
    "Student_Temp": (STUDENT_TEMP_SCHEMA, None),
    "Teacher_Temp": (TEACHER_TEMP_SCHEMA, "tid"),
    "Class": (CLASS_SCHEMA, "cno"),
    "Teaches": (TEACHES_SCHEMA, "tid"),
    "Takes_Temp": (TAKES_SCHEMA, "sid"),
}

COLLEGE_TABLES = [*STAGED_LAYOUT, "Student", "Teacher", "Takes"]
LOAD_LOG_SCHEMA = "load int, table_name string, row_count bigint, added bigint, removed bigint"


def distinct_sorted(rows: DataFrame, sort_col: str | None) -> DataFrame:
    """Distinct rows, stored in ascending ``sort_col`` order.

    Two shuffles, each chosen for skew: the distinct is a hash aggregate that
    collapses repeated rows on every partition before its shuffle (a row
    copied a million times moves once per partition), and the sort then
    range-partitions the distinct rows on ``sort_col`` *and the remaining
    columns*, so a sort key with a large share of the rows is split over
    several partitions instead of landing in one (the order among equal
    ``sort_col`` values is not part of the result).
    """
    distinct = rows.distinct()
    if not sort_col:
        return distinct
    return distinct.orderBy(sort_col, *[c for c in rows.columns if c != sort_col])


def store_sorted(df: DataFrame, name: str, schema: str, sort_col: str | None, mode: str = "errorifexists") -> DataFrame:
    """Write a staged table (already distinct) whose files are ordered by ``sort_col``."""
    out = df.sortWithinPartitions(sort_col) if sort_col else df
    return write_table(out, name, schema, mode=mode)


def stage_college(spark: SparkSession, raw_dataset: str, out_dataset: str) -> dict[str, DataFrame]:
    """Write the five staged tables of ``raw_dataset`` into ``out_dataset``."""
    frames = staged_tables(spark.table(f"{raw_dataset}.Current_Student"),
                           spark.table(f"{raw_dataset}.New_Student"),
                           spark.table(f"{raw_dataset}.Class"))
    return write_together(spark, {name: partial(store_sorted, frame, f"{out_dataset}.{name}", *STAGED_LAYOUT[name])
                                  for name, frame in frames.items()})


def clean_college(spark: SparkSession, dataset: str, quarantine_dir: str | None = None) -> dict[str, DataFrame]:
    """Write ``Student``, ``Teacher`` and ``Takes`` from the staged tables as stored.

    Rows set aside (unreadable birth dates, instructors that cannot be
    split) are written under ``quarantine_dir`` when one is given.
    """
    student_temp = spark.table(f"{dataset}.Student_Temp")
    teacher_temp = spark.table(f"{dataset}.Teacher_Temp")
    if quarantine_dir:
        unreadable_birth_dates(student_temp).write.parquet(f"{quarantine_dir}/{dataset}/unreadable_dob")
        unsplittable_teachers(teacher_temp).write.parquet(f"{quarantine_dir}/{dataset}/unsplittable_instructor")
    cleaned = {
        "Student": (clean_students(student_temp), STUDENT_SCHEMA),
        "Teacher": (clean_teachers(teacher_temp), TEACHER_SCHEMA),
        "Takes": (clean_takes(spark.table(f"{dataset}.Takes_Temp"), spark.table(f"{dataset}.Class")), TAKES_SCHEMA),
    }
    return write_together(spark, {name: partial(write_table, frame, f"{dataset}.{name}", schema)
                                  for name, (frame, schema) in cleaned.items()})


def table_row_counts(spark: SparkSession, dataset: str, tables: list[str]) -> DataFrame:
    """``table_name, row_count`` for stored tables (each counted by its own aggregate)."""
    counts = [spark.table(f"{dataset}.{t}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, counts)


def rebuild_college(spark: SparkSession, raw_dataset: str, out_dataset: str, location: str | None = None,
                    quarantine_dir: str | None = None) -> DataFrame:
    """Rebuild the five staged and three cleaned tables and publish them in ``out_dataset``.

    Each run writes into a new build dataset: the five staged tables first,
    then the three cleaned tables from the staged tables as stored.  Only
    when all eight are written is ``out_dataset`` (created if absent) emptied
    and filled with views of them.  Build datasets live under ``location``, or
    under the shared checkpoint folder when none is given.

    So a rerun gives the same tables, a run that stops before publishing
    leaves the published tables untouched, and one that stops while publishing
    is mended by the next.  No data written by an earlier run is deleted: an
    output dataset that holds tables of its own, made elsewhere, is refused
    before anything is built.  A failed build's own dataset is dropped.
    """
    if out_dataset.lower() == raw_dataset.lower():
        raise ValueError("the output dataset must differ from the raw dataset")
    check_emptiable(spark, out_dataset)
    build = unique_name(f"{out_dataset}_build")
    create_dataset(spark, build, location=f"{location.rstrip('/')}/{build}" if location else work_dir(spark, build))
    try:
        stage_college(spark, raw_dataset, build)
        clean_college(spark, build, quarantine_dir)
    except Exception:
        drop_dataset(spark, build)
        raise
    create_dataset(spark, out_dataset, location=f"{location.rstrip('/')}/{out_dataset}" if location else None,
                   if_not_exists=True)
    empty_dataset(spark, out_dataset)
    for t in COLLEGE_TABLES:
        create_view(spark, f"{out_dataset}.{t}", f"SELECT * FROM `{build}`.`{t}`")
    return table_row_counts(spark, out_dataset, COLLEGE_TABLES)


def load_college(spark: SparkSession, raw_dataset: str, out_dataset: str, log_table: str,
                 location: str | None = None) -> DataFrame:
    """Rebuild the college tables and log how each differs from the load before; returns the log.

    The log has a row per load and table: ``load`` (from 1), ``table_name``,
    ``row_count``, and the rows ``added`` and ``removed`` since the load
    before, repeats counted.  It is created by the first load, which compares
    with empty tables; later loads append to its named columns.  Keep it
    outside ``out_dataset``, which every load empties.
    """
    if log_table.lower().split(".")[0] == out_dataset.lower():
        raise ValueError("the log must lie outside the output dataset")
    first = not spark.catalog.tableExists(log_table)
    before = {} if first else {t: spark.table(f"{out_dataset}.{t}") for t in COLLEGE_TABLES}
    rebuild_college(spark, raw_dataset, out_dataset, location)
    load = 1 if first else spark.table(log_table).agg(F.max("load") + 1).first()[0]
    changes = [changed_rows(before.get(t), spark.table(f"{out_dataset}.{t}")).select(
        F.lit(load).cast("int").alias("load"), F.lit(t).alias("table_name"), "row_count", "added", "removed")
        for t in COLLEGE_TABLES]
    entries = reduce(DataFrame.unionByName, changes)
    if first:
        return write_table(entries, log_table, LOAD_LOG_SCHEMA, mode="errorifexists")
    return insert_select(entries, log_table, entries.columns)


def backup_college(spark: SparkSession, raw_dataset: str, backup_dataset: str, location: str | None = None) -> DataFrame:
    """Copy the three raw tables into a new backup dataset under the same names."""
    tables = list(RAW_TABLES)
    backup_tables(spark, raw_dataset, backup_dataset, tables, location)
    return table_row_counts(spark, backup_dataset, tables)


# ---------------------------------------------------------------------------
# Jobs over a folder of Parquet tables
# ---------------------------------------------------------------------------

def register_raw_college(spark: SparkSession, data_dir: str, dataset: str | None = None) -> str:
    """Name the raw Parquet files as the tables of a raw college dataset."""
    dataset = dataset or fresh_dataset(spark, "college_raw")
    for table, file_name in RAW_TABLES.items():
        register_file_table(spark, f"{dataset}.{table}", f"{data_dir.rstrip('/')}/{file_name}.parquet")
    return dataset


class CollegeInputs:
    """The raw college tables of a data folder and the frames derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.enrolments = read_table_file(spark, data_dir, "enrolments")
        self.new_students = read_table_file(spark, data_dir, "new_students")
        self.raw_class = read_table_file(spark, data_dir, "class_offerings")

    @property
    def student_temp(self) -> DataFrame:
        return stage_student_temp(self.enrolments, self.new_students)

    @property
    def teacher_temp(self) -> DataFrame:
        return stage_teacher_temp(self.raw_class)

    @property
    def staged_class(self) -> DataFrame:
        return stage_class(self.raw_class)

    @property
    def teaches(self) -> DataFrame:
        return stage_teaches(self.raw_class)

    @property
    def takes_temp(self) -> DataFrame:
        return stage_takes_temp(self.enrolments)

    @property
    def takes(self) -> DataFrame:
        return clean_takes(self.takes_temp, self.staged_class)

    @property
    def students(self) -> DataFrame:
        """Cleaned students.  Computed from all student rows without the staging
        distinct: repeats cannot change a group's smallest row, so one shuffle
        (the per-sid minimum) is enough."""
        return clean_students(student_rows(self.enrolments, self.new_students))

    @property
    def teachers(self) -> DataFrame:
        """Cleaned teachers, likewise without the staging distinct."""
        return clean_teachers(self.raw_class.filter(F.col("tid").isNotNull()).select("tid", "instructor", "dept"))


def _stage_job(name: str):
    def job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
        dataset = dataset or fresh_dataset(spark, "college")
        inputs = CollegeInputs(spark, data_dir)
        frames = staged_tables(inputs.enrolments, inputs.new_students, inputs.raw_class)
        return store_sorted(frames[name], f"{dataset}.{name}", *STAGED_LAYOUT[name])
    job.__name__ = f"stage_{name.lower()}_job"
    job.__doc__ = f"Stage ``{name}`` from the raw tables in ``data_dir`` and store it."
    return job


stage_student_temp_job = _stage_job("Student_Temp")
stage_teacher_temp_job = _stage_job("Teacher_Temp")
stage_class_job = _stage_job("Class")
stage_teaches_job = _stage_job("Teaches")
stage_takes_temp_job = _stage_job("Takes_Temp")


def clean_students_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Clean staged students into ``Student``; rows with unreadable dates are stored
    in the new folder ``unreadable_dob`` of ``quarantine_dir``."""
    dataset = dataset or fresh_dataset(spark, "college")
    aside = quarantine_dir or work_dir(spark, "college-quarantine")
    inputs = CollegeInputs(spark, data_dir)
    unreadable_birth_dates(inputs.student_temp).write.parquet(f"{aside.rstrip('/')}/unreadable_dob")
    return write_table(inputs.students, f"{dataset}.Student", STUDENT_SCHEMA)


def clean_teachers_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                       quarantine_dir: str | None = None) -> DataFrame:
    """Clean staged teachers into ``Teacher``; rows whose name can't be split are stored
    in the new folder ``unsplittable_instructor`` of ``quarantine_dir``."""
    dataset = dataset or fresh_dataset(spark, "college")
    aside = quarantine_dir or work_dir(spark, "college-quarantine")
    inputs = CollegeInputs(spark, data_dir)
    unsplittable_teachers(inputs.teacher_temp).write.parquet(f"{aside.rstrip('/')}/unsplittable_instructor")
    return write_table(inputs.teachers, f"{dataset}.Teacher", TEACHER_SCHEMA)


def clean_takes_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    dataset = dataset or fresh_dataset(spark, "college")
    inputs = CollegeInputs(spark, data_dir)
    return write_table(inputs.takes, f"{dataset}.Takes", TAKES_SCHEMA)


def rebuild_college_job(spark: SparkSession, data_dir: str, dataset: str | None = None,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Rebuild the college tables and publish them in ``dataset``, or in a new one."""
    raw = register_raw_college(spark, data_dir)
    return rebuild_college(spark, raw, dataset or fresh_dataset(spark, "college"),
                           quarantine_dir=quarantine_dir or work_dir(spark, "college-quarantine"))


def college_backup_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Copy the raw tables into ``dataset``, or into a new one."""
    return backup_college(spark, register_raw_college(spark, data_dir), dataset or fresh_dataset(spark, "college_bkp"))


def publish_students(spark: SparkSession, dataset: str, students: DataFrame) -> DataFrame:
    """Store cleaned students as a new version and point the view ``Student`` of ``dataset`` at it.

    Readers scan one stored table.  Earlier versions stay in place for their
    owner to archive or drop.
    """
    version = unique_name("Student_version")
    write_table(students, f"{dataset}.{version}", STUDENT_SCHEMA, mode="errorifexists")
    return create_view(spark, f"{dataset}.Student", f"SELECT * FROM `{dataset}`.`{version}`")


def merge_students(spark: SparkSession, dataset: str, batch: DataFrame) -> DataFrame:
    """Merge newly admitted students into ``Student`` of ``dataset`` by sid (see :func:`upsert_students`).

    ``Student`` must be a view, as :func:`publish_students` and
    :func:`rebuild_college` make it.
    """
    return publish_students(spark, dataset, upsert_students(spark.table(f"{dataset}.Student"), batch))


def incremental_student_upsert_job(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Build ``Student`` from current enrolments alone, then merge the new students into it."""
    dataset = dataset or fresh_dataset(spark, "college")
    inputs = CollegeInputs(spark, data_dir)
    publish_students(spark, dataset, clean_students(inputs.enrolments.select("sid", "fname", "lname", "dob")))
    return merge_students(spark, dataset, inputs.new_students)


def _on_inputs(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(CollegeInputs(spark, data_dir))
    return job


course_key_exists_job = _on_inputs(lambda c: course_key_exists(c.takes_temp, c.staged_class))
orphans_before_repair_job = _on_inputs(lambda c: orphan_enrolments(c.takes_temp, c.staged_class))
orphans_after_repair_job = _on_inputs(lambda c: orphan_enrolments(c.takes, c.staged_class))
course_enrolment_counts_job = _on_inputs(lambda c: course_enrolment_counts(c.takes, c.staged_class))
grade_distribution_per_course_job = _on_inputs(lambda c: grade_distribution_per_course(c.takes))
course_grade_shift_job = _on_inputs(lambda c: course_grade_shift(c.takes))
student_course_load_job = _on_inputs(lambda c: student_course_load(c.takes, c.staged_class))
# Key repair never changes a sid, so the enrolled ids come straight from the
# enrolments that staging keeps (both keys present), without the repair join.
students_without_enrolment_job = _on_inputs(lambda c: students_without_enrolment(
    c.students, c.enrolments.filter(F.col("sid").isNotNull() & F.col("cno").isNotNull())))
conflicting_student_records_job = _on_inputs(lambda c: conflicting_student_records(c.student_temp))
teacher_course_load_job = _on_inputs(lambda c: teacher_course_load(c.teaches, c.teachers))
course_title_conflicts_job = _on_inputs(lambda c: course_title_conflicts(c.staged_class))
approx_students_per_course_job = _on_inputs(lambda c: approx_students_per_course(c.enrolments))
# There are more links than enrolments, so they are stored in tasks that stay small.
student_teacher_links_job = _on_inputs(lambda c: stored(
    student_teacher_links(c.takes, c.teaches), "student-teacher-links", small_tasks=True))
normalized_dob_values_job = _on_inputs(lambda c: normalized_dob_values(c.enrolments))
split_instructor_names_job = _on_inputs(lambda c: split_instructor_names(c.raw_class))
department_full_names_job = _on_inputs(lambda c: department_full_names(c.raw_class))
teacher_name_spellings_job = _on_inputs(lambda c: teacher_name_spellings(c.raw_class))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what each job returns, over tables named
# ``enrolments``, ``new_students`` and ``class_offerings``.
# ---------------------------------------------------------------------------

def strip_sql(expr: str) -> str:
    from ..functions.text import WHITESPACE_CLASS as ws
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def _title_sql(expr: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({expr}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda r: upper(r[1]) || lower(r[2:])), '')")


def _dob_sql(expr: str) -> str:
    slashed = (f"CASE WHEN len(string_split({expr}, '/')) >= 3 THEN string_split({expr}, '/')[3] || '-' || "
               f"string_split({expr}, '/')[1] || '-' || string_split({expr}, '/')[2] END")
    text = f"(CASE WHEN contains({expr}, '/') THEN {slashed} ELSE {expr} END)"
    return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast({text} AS DATE) END)"


_NAME_PARTS = "(CASE WHEN contains(instructor, ',') THEN string_split(instructor, ',') ELSE string_split(instructor, ' ') END)"
_FIRST = f"CASE WHEN contains(instructor, ',') THEN {_NAME_PARTS}[2] ELSE {_NAME_PARTS}[1] END"
_LAST = f"CASE WHEN contains(instructor, ',') THEN {_NAME_PARTS}[1] ELSE {_NAME_PARTS}[2] END"
_DEPT = "CASE WHEN dept = 'CS' THEN 'Computer Science' WHEN dept = 'Math' THEN 'Mathematics' ELSE dept END"

_COLLEGE_CTES = f"""
student_temp AS (
  SELECT DISTINCT sid, fname, lname, dob FROM (
    SELECT sid, fname, lname, dob FROM enrolments
    UNION ALL SELECT sid, fname, lname, CAST(dob AS VARCHAR) FROM new_students)),
teacher_temp AS (SELECT DISTINCT tid, instructor, dept FROM class_offerings WHERE tid IS NOT NULL),
staged_class AS (
  SELECT DISTINCT cno, cname,
         CASE WHEN regexp_full_match({strip_sql('credits')}, '[+-]?[0-9]+')
              THEN try_cast({strip_sql('credits')} AS BIGINT) END AS credits
  FROM class_offerings WHERE cno IS NOT NULL),
class_keys AS (SELECT DISTINCT cno FROM class_offerings WHERE cno IS NOT NULL),
teaches AS (SELECT DISTINCT tid, cno FROM class_offerings WHERE tid IS NOT NULL AND cno IS NOT NULL),
takes_temp AS (SELECT DISTINCT sid, cno, grade FROM enrolments WHERE sid IS NOT NULL AND cno IS NOT NULL),
takes AS (
  SELECT sid, CASE WHEN cno IN (SELECT cno FROM class_keys) THEN cno ELSE split_part(cno, '-', 1) END AS cno, grade
  FROM takes_temp),
clean_students AS (
  SELECT sid, fname, lname, dob FROM (
    SELECT sid, fname, lname, dob,
           row_number() OVER (PARTITION BY sid ORDER BY fname ASC NULLS LAST, lname ASC NULLS LAST,
                                                      dob ASC NULLS LAST) AS rn
    FROM (SELECT sid, fname, lname, {_dob_sql('dob')} AS dob FROM student_temp))
  WHERE rn = 1),
clean_teachers AS (
  SELECT tid, fname, lname, dept FROM (
    SELECT tid, fname, lname, dept,
           row_number() OVER (PARTITION BY tid ORDER BY fname ASC NULLS LAST, lname ASC NULLS LAST,
                                                      dept ASC NULLS LAST) AS rn
    FROM (SELECT tid,
                 CASE WHEN len({_NAME_PARTS}) >= 2 THEN {_title_sql(_FIRST)} END AS fname,
                 CASE WHEN len({_NAME_PARTS}) >= 2 THEN {_title_sql(_LAST)} END AS lname,
                 {_DEPT} AS dept
          FROM teacher_temp WHERE instructor IS NULL OR len({_NAME_PARTS}) >= 2))
  WHERE rn = 1)"""


def college_sql(select: str, fill: bool = False) -> str:
    """A query over the staged and cleaned tables; it may begin with a comma and further tables.

    With ``fill``, ``{dob}``, ``{parts}`` and ``{credits}`` stand for the cleaning of these columns.
    """
    if fill:
        select = select.format(dob=_dob_sql("dob"), parts=_NAME_PARTS, credits=strip_sql("credits"))
    return f"WITH {_COLLEGE_CTES}\n{select}"


STUDENT_TEMP_SQL = college_sql("SELECT * FROM student_temp")
TEACHER_TEMP_SQL = college_sql("SELECT * FROM teacher_temp ORDER BY tid")
STAGED_CLASS_SQL = college_sql("SELECT * FROM staged_class ORDER BY cno")
TEACHES_SQL = college_sql("SELECT * FROM teaches ORDER BY tid")
TAKES_TEMP_SQL = college_sql("SELECT * FROM takes_temp ORDER BY sid")
CLEAN_STUDENTS_SQL = college_sql("SELECT * FROM clean_students")
CLEAN_TEACHERS_SQL = college_sql("SELECT * FROM clean_teachers")
CLEAN_TAKES_SQL = college_sql("SELECT * FROM takes")

REBUILT_TABLE_COUNTS_SQL = college_sql("""
SELECT 'Student_Temp' AS table_name, count(*) AS row_count FROM student_temp
UNION ALL SELECT 'Teacher_Temp', count(*) FROM teacher_temp
UNION ALL SELECT 'Class', count(*) FROM staged_class
UNION ALL SELECT 'Teaches', count(*) FROM teaches
UNION ALL SELECT 'Takes_Temp', count(*) FROM takes_temp
UNION ALL SELECT 'Student', count(*) FROM clean_students
UNION ALL SELECT 'Teacher', count(*) FROM clean_teachers
UNION ALL SELECT 'Takes', count(*) FROM takes""")

RAW_TABLE_COUNTS_SQL = """
SELECT 'Class' AS table_name, count(*) AS row_count FROM class_offerings
UNION ALL SELECT 'Current_Student', count(*) FROM enrolments
UNION ALL SELECT 'New_Student', count(*) FROM new_students"""

COURSE_KEY_EXISTS_SQL = college_sql(
    "SELECT sid, cno, grade, cno IN (SELECT cno FROM class_keys) AS found FROM takes_temp")
ORPHANS_BEFORE_REPAIR_SQL = college_sql(
    "SELECT * FROM takes_temp WHERE cno NOT IN (SELECT cno FROM class_keys)")
ORPHANS_AFTER_REPAIR_SQL = college_sql(
    "SELECT * FROM takes WHERE cno NOT IN (SELECT cno FROM class_keys)")

COURSE_ENROLMENT_COUNTS_SQL = college_sql("""
SELECT cno, count(*) AS enrolments, count(DISTINCT sid) AS students,
       cno IN (SELECT cno FROM class_keys) AS known
FROM takes GROUP BY cno""")

GRADE_DISTRIBUTION_PER_COURSE_SQL = college_sql("""
SELECT cno, grade, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY cno) AS DOUBLE) AS share
FROM takes GROUP BY cno, grade""")

STUDENT_COURSE_LOAD_SQL = college_sql("""
SELECT t.sid, count(*) AS courses, count(c.cno) AS known_courses,
       CAST(coalesce(sum(c.credits), 0) AS BIGINT) AS credits
FROM (SELECT DISTINCT sid, cno FROM takes) AS t
LEFT JOIN (SELECT cno, max(credits) AS credits FROM staged_class GROUP BY cno) AS c ON t.cno = c.cno
GROUP BY t.sid""")

STUDENTS_WITHOUT_ENROLMENT_SQL = college_sql("""
SELECT * FROM clean_students WHERE sid IS NOT NULL AND sid NOT IN (SELECT sid FROM takes)""")

CONFLICTING_STUDENT_RECORDS_SQL = college_sql(f"""
SELECT sid, count(*) AS records,
       coalesce(list_sort(list(DISTINCT lname) FILTER (WHERE lname IS NOT NULL)), []::VARCHAR[]) AS lnames,
       count(DISTINCT {_dob_sql('dob')}) AS dobs
FROM student_temp WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) >= 2""")

TEACHER_COURSE_LOAD_SQL = college_sql("""
SELECT t.tid, count(DISTINCT t.cno) AS courses, any_value(c.fname) AS fname, any_value(c.lname) AS lname
FROM teaches AS t LEFT JOIN clean_teachers AS c ON t.tid = c.tid GROUP BY t.tid""")

COURSE_TITLE_CONFLICTS_SQL = college_sql("""
SELECT cno, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT cname) FILTER (WHERE cname IS NOT NULL)), []::VARCHAR[]) AS titles,
       coalesce(list_sort(list(DISTINCT credits) FILTER (WHERE credits IS NOT NULL)), []::BIGINT[]) AS credit_values
FROM staged_class GROUP BY cno HAVING count(*) >= 2""")

STUDENT_TEACHER_LINKS_SQL = college_sql("""
SELECT e.sid, t.tid, count(DISTINCT e.cno) AS courses
FROM takes AS e JOIN teaches AS t ON e.cno = t.cno GROUP BY e.sid, t.tid""")

NORMALIZED_DOB_VALUES_SQL = f"""
SELECT dob_raw, {_dob_sql('dob_raw')} AS dob,
       CASE WHEN dob_raw IS NULL THEN NULL ELSE {_dob_sql('dob_raw')} IS NOT NULL END AS readable
FROM (SELECT DISTINCT dob AS dob_raw FROM enrolments)"""

SPLIT_INSTRUCTOR_NAMES_SQL = f"""
SELECT instructor,
       CASE WHEN len({_NAME_PARTS}) >= 2 THEN {_title_sql(_FIRST)} END AS fname,
       CASE WHEN len({_NAME_PARTS}) >= 2 THEN {_title_sql(_LAST)} END AS lname,
       len({_NAME_PARTS}) >= 2 AS splittable
FROM (SELECT DISTINCT instructor FROM class_offerings WHERE instructor IS NOT NULL)"""

DEPARTMENT_FULL_NAMES_SQL = f"""
SELECT dept, any_value({_DEPT}) AS dept_name, count(DISTINCT cno) AS courses
FROM class_offerings GROUP BY dept"""

TEACHER_NAME_SPELLINGS_SQL = f"""
WITH spellings AS (
  SELECT DISTINCT tid, instructor FROM class_offerings WHERE tid IS NOT NULL AND instructor IS NOT NULL)
SELECT tid, count(*) AS spellings, list_sort(list(instructor)) AS variants,
       count(DISTINCT CASE WHEN len({_NAME_PARTS}) >= 2
                           THEN {{'fname': {_title_sql(_FIRST)}, 'lname': {_title_sql(_LAST)}}} END) AS names
FROM spellings GROUP BY tid HAVING count(*) >= 2"""

COURSE_GRADE_SHIFT_SQL = college_sql("""
SELECT cno, grade, rows, share, college_share, share - college_share AS shift FROM (
  SELECT c.cno, c.grade, c.rows,
         CAST(c.rows AS DOUBLE) / CAST(sum(c.rows) OVER (PARTITION BY c.cno) AS DOUBLE) AS share,
         CAST(g.grade_rows AS DOUBLE) / CAST((SELECT count(*) FROM takes) AS DOUBLE) AS college_share
  FROM (SELECT cno, grade, count(*) AS rows FROM takes GROUP BY cno, grade) AS c
  JOIN (SELECT grade, count(*) AS grade_rows FROM takes GROUP BY grade) AS g
    ON c.grade IS NOT DISTINCT FROM g.grade)""")
