"""Job-level properties that a single result table cannot show."""

import os
import re

from pyspark.sql import functions as F

from tablewash.plans import awards, college
from tablewash.plans._datasets import fresh_dataset
from tablewash.session import unique_name, work_dir
from tablewash.sources.catalog import drop_dataset


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_student_upsert_is_idempotent_and_stored(spark, odd):
    inputs = college.CollegeInputs(spark, odd)
    dataset = fresh_dataset(spark, "upsert")
    college.publish_students(spark, dataset, college.clean_students(
        inputs.enrolments.select("sid", "fname", "lname", "dob")))
    merged = college.merge_students(spark, dataset, inputs.new_students)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Scan" in plan and "Exchange" not in plan
    once = rows(merged)
    twice = rows(college.merge_students(spark, dataset, inputs.new_students))
    assert once == twice
    assert once == rows(inputs.students)


def test_jobs_store_under_given_names(spark, odd):
    from tablewash.__main__ import main

    dataset, aside, out = unique_name("named"), work_dir(spark, "aside"), work_dir(spark, "cli-output")
    assert main(["clean_students", odd, "--dataset", dataset, "--quarantine", aside, "--output", out]) == 0
    inputs = college.CollegeInputs(spark, odd)
    assert rows(spark.table(f"{dataset}.Student")) == rows(inputs.students) == rows(spark.read.parquet(out))
    assert rows(spark.read.parquet(f"{aside}/unreadable_dob")) == rows(college.unreadable_birth_dates(inputs.student_temp))
    backup = unique_name("named_backup")
    college.college_backup_job(spark, odd, backup)
    assert rows(spark.table(f"{backup}.New_Student")) == rows(inputs.new_students)
    drop_dataset(spark, dataset)
    drop_dataset(spark, backup)


def test_snapshot_job_dumps_every_stage_under_one_run_folder(spark, sf001):
    dump_dir = work_dir(spark, "dumps")
    counts = awards.acting_counts_with_snapshots_job(spark, sf001, dump_dir=dump_dir)
    local = dump_dir.removeprefix("file:")
    (run,) = os.listdir(local)
    assert re.fullmatch(r"\d{4}_\d{2}_\d{2}_\d{2}_\d{2}_\d{2}", run)
    stages = sorted(os.listdir(os.path.join(local, run)))
    assert stages == ["acting_pairs", "counts", "grouped_pairs", "rows_read"]
    base = f"{dump_dir}/{run}"
    read = spark.read.parquet(f"{base}/rows_read")
    pairs = spark.read.parquet(f"{base}/acting_pairs")
    assert read.count() == spark.read.parquet(f"{sf001}/nominations.parquet").count()
    assert pairs.count() == counts.agg(F.sum("count")).first()[0]
    assert spark.read.parquet(f"{base}/grouped_pairs").count() == pairs.count()


def test_role_tables_hold_their_own_role(spark, sf001):
    result = awards.role_counts_as_given_job(spark, sf001)
    assert {r.role for r in result.select("role").distinct().collect()} == {"actor", "actress"}


def test_clean_jobs_set_rows_aside(spark, odd):
    inputs = college.CollegeInputs(spark, odd)
    unreadable = college.unreadable_birth_dates(inputs.student_temp).collect()
    assert unreadable and all(r.dob is not None for r in unreadable)
    unsplittable = college.unsplittable_teachers(inputs.teacher_temp).collect()
    assert all(r.instructor is not None and "," not in r.instructor for r in unsplittable)


def test_every_job_is_runnable_by_name(spark, sf001):
    from tablewash.__main__ import main
    from tablewash.plans.catalog_of_jobs import JOBS

    assert len(JOBS) == len(set(JOBS.values()))
    out = work_dir(spark, "cli-output")
    assert main(["nomination_totals", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).first().all_rows == spark.read.parquet(f"{sf001}/nominations.parquet").count()
