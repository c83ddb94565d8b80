"""Every job with a stated result equals its DuckDB expected-result SQL, row for row
(as a multiset), on the sf0.01 tables and on the tables with odd rows."""

import os

import pytest

from tablewash.plans import (
    award_dataset,
    award_reports,
    awards,
    college,
    college_reports,
    fast_food,
    fast_food_dataset,
    housekeeping,
    raw_profile,
    user_functions,
)

from .compare import diff, duckdb_connection, duckdb_rows, spark_rows

CASES = {
    "acting_counts_from_file": (awards.acting_counts_from_file_job, awards.ACTING_COUNTS_FROM_LINES_SQL),
    "parsed_award_lines": (awards.parsed_award_lines_job, awards.PARSED_AWARD_LINES_SQL),
    "malformed_award_lines": (awards.malformed_award_lines_job, awards.MALFORMED_AWARD_LINES_SQL),
    "acting_counts_table": (awards.acting_counts_table_job, awards.ACTING_COUNTS_FROM_TABLE_SQL),
    "acting_counts_with_snapshots": (awards.acting_counts_with_snapshots_job, awards.ACTING_COUNTS_FROM_TABLE_SQL),
    "actor_nominations": (awards.actor_nominations_job, awards.ACTOR_COUNTS_TITLE_CASED_SQL),
    "actress_nominations": (awards.actress_nominations_job, awards.ACTRESS_COUNTS_TITLE_CASED_SQL),
    "role_counts_as_given": (awards.role_counts_as_given_job, awards.ROLE_COUNTS_AS_GIVEN_SQL),
    "nomination_view": (awards.nomination_view_job, awards.SEVEN_CATEGORY_COUNTS_SQL),
    "per_year_category": (awards.nominations_per_year_category_job, awards.NOMINATIONS_PER_YEAR_CATEGORY_SQL),
    "entity_record": (awards.entity_nomination_record_job, awards.ENTITY_NOMINATION_RECORD_SQL),
    "top_nominees": (awards.top_nominees_per_category_job, awards.TOP_NOMINEES_PER_CATEGORY_SQL),
    "spelling_variants": (awards.entity_spelling_variants_job, awards.ENTITY_SPELLING_VARIANTS_SQL),
    "acting_per_year": (awards.acting_nominations_per_year_job, awards.ACTING_NOMINATIONS_PER_YEAR_SQL),
    "winner_anomalies": (awards.winner_count_anomalies_job, awards.WINNER_COUNT_ANOMALIES_SQL),
    "multi_winners": (awards.multi_winners_job, awards.MULTI_WINNERS_SQL),
    "duplicate_lines": (awards.duplicate_award_lines_job, awards.DUPLICATE_AWARD_LINES_SQL),
    "both_roles": (awards.entities_in_both_roles_job, awards.ENTITIES_IN_BOTH_ROLES_SQL),
    "entity_groups": (awards.entity_nomination_groups_job, awards.ENTITY_NOMINATION_GROUPS_SQL),
    "totals": (awards.nomination_totals_job, awards.NOMINATION_TOTALS_SQL),
    "category_counts": (awards.category_counts_job, awards.CATEGORY_COUNTS_SQL),
    "title_cased": (awards.title_cased_entities_job, awards.TITLE_CASED_ENTITIES_SQL),
    "acting_rows": (awards.acting_rows_job, awards.ACTING_ROWS_SQL),
    "tagged_roles": (awards.tagged_role_rows_job, awards.TAGGED_ROLE_ROWS_SQL),
    "category_year_gaps": (awards.category_year_gaps_job, awards.CATEGORY_YEAR_GAPS_SQL),
    "category_switches": (awards.nominee_category_switches_job, awards.NOMINEE_CATEGORY_SWITCHES_SQL),
    "student_temp": (college.stage_student_temp_job, college.STUDENT_TEMP_SQL),
    "teacher_temp": (college.stage_teacher_temp_job, college.TEACHER_TEMP_SQL),
    "staged_class": (college.stage_class_job, college.STAGED_CLASS_SQL),
    "teaches": (college.stage_teaches_job, college.TEACHES_SQL),
    "takes_temp": (college.stage_takes_temp_job, college.TAKES_TEMP_SQL),
    "clean_students": (college.clean_students_job, college.CLEAN_STUDENTS_SQL),
    "clean_teachers": (college.clean_teachers_job, college.CLEAN_TEACHERS_SQL),
    "clean_takes": (college.clean_takes_job, college.CLEAN_TAKES_SQL),
    "rebuild_college": (college.rebuild_college_job, college.REBUILT_TABLE_COUNTS_SQL),
    "college_backup": (college.college_backup_job, college.RAW_TABLE_COUNTS_SQL),
    "student_upsert": (college.incremental_student_upsert_job, college.CLEAN_STUDENTS_SQL),
    "course_key_exists": (college.course_key_exists_job, college.COURSE_KEY_EXISTS_SQL),
    "orphans_before": (college.orphans_before_repair_job, college.ORPHANS_BEFORE_REPAIR_SQL),
    "orphans_after": (college.orphans_after_repair_job, college.ORPHANS_AFTER_REPAIR_SQL),
    "course_enrolments": (college.course_enrolment_counts_job, college.COURSE_ENROLMENT_COUNTS_SQL),
    "grade_distribution": (college.grade_distribution_per_course_job, college.GRADE_DISTRIBUTION_PER_COURSE_SQL),
    "course_grade_shift": (college.course_grade_shift_job, college.COURSE_GRADE_SHIFT_SQL),
    "student_course_load": (college.student_course_load_job, college.STUDENT_COURSE_LOAD_SQL),
    "without_enrolment": (college.students_without_enrolment_job, college.STUDENTS_WITHOUT_ENROLMENT_SQL),
    "conflicting_students": (college.conflicting_student_records_job, college.CONFLICTING_STUDENT_RECORDS_SQL),
    "teacher_course_load": (college.teacher_course_load_job, college.TEACHER_COURSE_LOAD_SQL),
    "title_conflicts": (college.course_title_conflicts_job, college.COURSE_TITLE_CONFLICTS_SQL),
    "student_teacher_links": (college.student_teacher_links_job, college.STUDENT_TEACHER_LINKS_SQL),
    "dob_values": (college.normalized_dob_values_job, college.NORMALIZED_DOB_VALUES_SQL),
    "instructor_names": (college.split_instructor_names_job, college.SPLIT_INSTRUCTOR_NAMES_SQL),
    "department_names": (college.department_full_names_job, college.DEPARTMENT_FULL_NAMES_SQL),
    "teacher_name_spellings": (college.teacher_name_spellings_job, college.TEACHER_NAME_SPELLINGS_SQL),
    "exam_clashes": (college_reports.exam_clashes_job, college_reports.EXAM_CLASHES_SQL),
    "transcripts": (college_reports.student_transcripts_job, college_reports.STUDENT_TRANSCRIPTS_SQL),
    "integrity": (college_reports.college_integrity_report_job, college_reports.COLLEGE_INTEGRITY_SQL),
    "college_rejects": (college_reports.college_rejects_job, college_reports.COLLEGE_REJECTS_SQL),
    "load_changes": (college_reports.student_load_changes_job, college_reports.STUDENT_LOAD_CHANGES_SQL),
    "awards_dataset": (award_dataset.build_awards_dataset_job, award_dataset.AWARDS_DATASET_SQL),
    "source_differences": (award_dataset.reconcile_award_sources_job, award_dataset.AWARD_SOURCE_DIFFERENCES_SQL),
    "merged_awards": (award_dataset.merge_award_sources_job, award_dataset.MERGED_AWARDS_SQL),
    "misspelled_nominees": (award_reports.misspelled_nominees_job, award_reports.MISSPELLED_NOMINEES_SQL),
    "record_holders": (award_reports.acting_record_holders_job, award_reports.ACTING_RECORD_HOLDERS_SQL),
    "student_ranking": (college_reports.student_ranking_job, college_reports.STUDENT_RANKING_SQL),
    "fast_food_dataset": (fast_food_dataset.build_fast_food_dataset_job, fast_food_dataset.FAST_FOOD_DATASET_SQL),
    "raw_profile": (raw_profile.raw_table_profile_job, raw_profile.RAW_TABLE_PROFILE_SQL),
    "restaurant_foods": (fast_food.restaurant_foods_job, fast_food.RESTAURANT_FOODS_SQL),
    "mean_salary": (fast_food.mean_salary_job, fast_food.MEAN_SALARY_SQL),
    "mean_salary_text": (fast_food.mean_salary_text_round_trip_job, fast_food.MEAN_SALARY_SQL),
    "menu_size": (fast_food.menu_size_per_restaurant_job, fast_food.MENU_SIZE_PER_RESTAURANT_SQL),
    "restaurants_per_food": (fast_food.restaurants_per_food_job, fast_food.RESTAURANTS_PER_FOOD_SQL),
    "similar_menus": (fast_food.similar_menus_job, fast_food.SIMILAR_MENUS_SQL),
    "repeated_menu_items": (fast_food.repeated_menu_items_job, fast_food.REPEATED_MENU_ITEMS_SQL),
    "payroll": (fast_food.payroll_per_employer_job, fast_food.PAYROLL_PER_EMPLOYER_SQL),
    "orphan_employees": (fast_food.orphan_employees_job, fast_food.ORPHAN_EMPLOYEES_SQL),
    "top_paid": (fast_food.top_paid_per_restaurant_job, fast_food.TOP_PAID_PER_RESTAURANT_SQL),
    "city_payroll": (fast_food.city_payroll_job, fast_food.CITY_PAYROLL_SQL),
    "staff_per_food": (fast_food.staff_per_food_job, fast_food.STAFF_PER_FOOD_SQL),
    "duplicate_employees": (fast_food.duplicate_employee_records_job, fast_food.DUPLICATE_EMPLOYEE_RECORDS_SQL),
    "class_copy_count": (housekeeping.class_copy_count_job, housekeeping.CLASS_ROW_COUNT_SQL),
    "cs_count_history": (housekeeping.cs_class_count_history_job, housekeeping.CS_COUNT_TWO_RUNS_SQL),
    "udf_acting_pairs": (user_functions.acting_pairs_job, user_functions.ACTING_PAIRS_SQL),
    "udf_group_mean": (user_functions.mean_salary_by_group_function_job, fast_food.MEAN_SALARY_SQL),
    "udf_side_input": (user_functions.side_input_repair_job, college.CLEAN_TAKES_SQL),
    "udf_multi_output": (user_functions.multi_output_roles_job, user_functions.ROLE_ENTITY_OUTPUTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_expected_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    result = job(spark, data_dir)
    con = duckdb_connection(data_dir)
    expected_cols = [d[0] for d in con.execute(sql).description]
    assert result.columns == expected_cols
    got, want = spark_rows(result), duckdb_rows(con, sql)
    assert got == want, diff(got, want)
