"""Physical plans: filters and columns reach the scan, no Python outside user
functions, no nested-loop joins, aggregation combines before the shuffle."""

import contextlib
import io
import os

import pytest

from tablewash.operators import aggregate
from tablewash.plans import award_dataset, awards, college, college_reports, fast_food, raw_profile
from tablewash.session import stored


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")

BUILT_IN_JOBS = [
    award_dataset.reconcile_award_sources_job, college_reports.exam_clashes_job, college_reports.student_transcripts_job,
    college_reports.college_integrity_report_job, college_reports.student_load_changes_job, fast_food.similar_menus_job,
    raw_profile.raw_table_profile_job,
    awards.acting_counts_table_job, awards.nominations_per_year_category_job, awards.entity_nomination_record_job,
    awards.top_nominees_per_category_job, awards.acting_nominations_per_year_job, awards.winner_count_anomalies_job,
    awards.multi_winners_job, awards.entities_in_both_roles_job, awards.title_cased_entities_job,
    awards.malformed_award_lines_job, awards.late_award_lines_job,
    college.course_key_exists_job, college.orphans_before_repair_job, college.orphans_after_repair_job,
    college.course_enrolment_counts_job, college.student_course_load_job, college.student_teacher_links_job,
    college.conflicting_student_records_job, college.teacher_course_load_job,
    fast_food.city_payroll_job, fast_food.staff_per_food_job, fast_food.orphan_employees_job,
    fast_food.top_paid_per_restaurant_job, fast_food.menu_size_per_restaurant_job,
]


@pytest.mark.parametrize("job", BUILT_IN_JOBS, ids=lambda j: j.__name__)
def test_built_in_jobs_stay_in_the_jvm_without_nested_loops(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in BAD_JOINS), text


def test_links_are_built_in_the_jvm_before_they_are_stored(spark, sf001):
    inputs = college.CollegeInputs(spark, sf001)
    text = plan(college.student_teacher_links(inputs.takes, inputs.teaches))
    assert not any(node in text for node in PYTHON_NODES + BAD_JOINS), text


def test_acting_filter_and_columns_reach_the_scan(spark, sf001):
    nominations = spark.read.parquet(os.path.join(sf001, "nominations.parquet"))
    text = plan(awards.acting_counts(nominations))
    assert "StringContains(category,ACTOR)" in text and "StringContains(category,ACTRESS)" in text
    assert "ReadSchema: struct<category:string,entity:string>" in text
    assert "partial_count" in text


def test_one_row_per_key_combines_before_the_shuffle(spark, sf001):
    inputs = college.CollegeInputs(spark, sf001)
    text = plan(inputs.students)
    assert "partial_min" in text


def test_top_n_trims_groups_before_the_shuffle(spark, sf001, monkeypatch):
    """Seen in the plan of the ranked values, before they are stored."""
    ranked = []
    monkeypatch.setattr(aggregate, "stored", lambda df, name: ranked.append(plan(df)) or stored(df, name))
    fast_food.top_paid_per_restaurant_job(spark, sf001)
    assert len(ranked) == 1 and "WindowGroupLimit" in ranked[0] and "partial_count" in ranked[0]


def test_key_repair_reduces_the_parent_to_distinct_keys(spark, sf001):
    inputs = college.CollegeInputs(spark, sf001)
    text = plan(inputs.takes)
    assert "LeftOuter" in text
    assert "ReadSchema: struct<_right_key:string,_hit:boolean>" in text


def test_lookup_joins_have_a_shuffle_on_each_side(spark, sf001):
    """Only then can adaptive execution split the partition of a hot key."""
    inputs = college.CollegeInputs(spark, sf001)
    for df in (inputs.takes, college.student_teacher_links(inputs.takes, inputs.teaches),
               fast_food.orphan_employees_job(spark, sf001)):
        text = plan(df)
        assert "_salt" not in text and "monotonically_increasing_id" not in text, text
        assert "lookup-" in text, text
