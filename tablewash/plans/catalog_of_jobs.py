"""Every runnable job by name, for the command line."""

from __future__ import annotations

from . import (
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

JOBS = {
    "nomination_count_from_file": awards.acting_counts_from_file_job,
    "parse_award_lines": awards.parsed_award_lines_job,
    "malformed_award_lines": awards.malformed_award_lines_job,
    "nomination_count_from_table": awards.acting_counts_table_job,
    "nomination_count_with_snapshots": awards.acting_counts_with_snapshots_job,
    "actor_nominations": awards.actor_nominations_job,
    "actress_nominations": awards.actress_nominations_job,
    "role_nominations_as_given": awards.role_counts_as_given_job,
    "nomination_view": awards.nomination_view_job,
    "nominations_per_year_category": awards.nominations_per_year_category_job,
    "entity_nomination_record": awards.entity_nomination_record_job,
    "top_nominees_per_category": awards.top_nominees_per_category_job,
    "entity_spelling_variants": awards.entity_spelling_variants_job,
    "acting_nominations_per_year": awards.acting_nominations_per_year_job,
    "winner_count_anomalies": awards.winner_count_anomalies_job,
    "multi_winners": awards.multi_winners_job,
    "duplicate_award_lines": awards.duplicate_award_lines_job,
    "late_award_lines": awards.late_award_lines_job,
    "approx_frequent_nominees": awards.frequent_acting_nominees_job,
    "entities_in_both_roles": awards.entities_in_both_roles_job,
    "entity_nomination_groups": awards.entity_nomination_groups_job,
    "nomination_totals": awards.nomination_totals_job,
    "category_counts": awards.category_counts_job,
    "title_cased_entities": awards.title_cased_entities_job,
    "acting_nomination_rows": awards.acting_rows_job,
    "tagged_role_rows": awards.tagged_role_rows_job,
    "category_year_gaps": awards.category_year_gaps_job,
    "nominee_category_switches": awards.nominee_category_switches_job,
    "build_awards_dataset": award_dataset.build_awards_dataset_job,
    "reconcile_award_sources": award_dataset.reconcile_award_sources_job,
    "merge_award_sources": award_dataset.merge_award_sources_job,
    "misspelled_nominees": award_reports.misspelled_nominees_job,
    "acting_record_holders": award_reports.acting_record_holders_job,
    "stage_student_temp": college.stage_student_temp_job,
    "stage_teacher_temp": college.stage_teacher_temp_job,
    "stage_class": college.stage_class_job,
    "stage_teaches": college.stage_teaches_job,
    "stage_takes_temp": college.stage_takes_temp_job,
    "clean_students": college.clean_students_job,
    "clean_teachers": college.clean_teachers_job,
    "clean_takes": college.clean_takes_job,
    "rebuild_college": college.rebuild_college_job,
    "college_backup": college.college_backup_job,
    "incremental_student_upsert": college.incremental_student_upsert_job,
    "course_key_exists": college.course_key_exists_job,
    "orphan_enrolments_before_repair": college.orphans_before_repair_job,
    "orphan_enrolments_after_repair": college.orphans_after_repair_job,
    "course_enrolment_counts": college.course_enrolment_counts_job,
    "grade_distribution_per_course": college.grade_distribution_per_course_job,
    "course_grade_shift": college.course_grade_shift_job,
    "student_course_load": college.student_course_load_job,
    "students_without_enrolment": college.students_without_enrolment_job,
    "conflicting_student_records": college.conflicting_student_records_job,
    "teacher_course_load": college.teacher_course_load_job,
    "course_title_conflicts": college.course_title_conflicts_job,
    "approx_students_per_course": college.approx_students_per_course_job,
    "student_teacher_links": college.student_teacher_links_job,
    "normalized_dob_values": college.normalized_dob_values_job,
    "split_instructor_names": college.split_instructor_names_job,
    "department_full_names": college.department_full_names_job,
    "teacher_name_spellings": college.teacher_name_spellings_job,
    "exam_clashes": college_reports.exam_clashes_job,
    "exam_timetable": college_reports.exam_timetable_job,
    "student_ranking": college_reports.student_ranking_job,
    "student_transcripts": college_reports.student_transcripts_job,
    "college_integrity_report": college_reports.college_integrity_report_job,
    "college_rejects": college_reports.college_rejects_job,
    "student_load_changes": college_reports.student_load_changes_job,
    "restaurant_foods": fast_food.restaurant_foods_job,
    "mean_salary": fast_food.mean_salary_job,
    "counts_text_round_trip": fast_food.mean_salary_text_round_trip_job,
    "menu_size_per_restaurant": fast_food.menu_size_per_restaurant_job,
    "restaurants_per_food": fast_food.restaurants_per_food_job,
    "repeated_menu_items": fast_food.repeated_menu_items_job,
    "similar_menus": fast_food.similar_menus_job,
    "build_fast_food_dataset": fast_food_dataset.build_fast_food_dataset_job,
    "restaurant_payroll": fast_food.payroll_per_employer_job,
    "orphan_employees": fast_food.orphan_employees_job,
    "top_paid_per_restaurant": fast_food.top_paid_per_restaurant_job,
    "city_payroll": fast_food.city_payroll_job,
    "staff_per_food": fast_food.staff_per_food_job,
    "approx_salary_quantiles": fast_food.approx_salary_quantiles_job,
    "duplicate_employee_records": fast_food.duplicate_employee_records_job,
    "salary_outliers": fast_food.salary_outliers_job,
    "raw_table_profile": raw_profile.raw_table_profile_job,
    "class_copy_count": housekeeping.class_copy_count_job,
    "cs_class_count_history": housekeeping.cs_class_count_history_job,
    "custom_flat_map_acting_pairs": user_functions.acting_pairs_job,
    "custom_group_mean_salary": user_functions.mean_salary_by_group_function_job,
    "custom_side_input_repair": user_functions.side_input_repair_job,
    "custom_multi_output_roles": user_functions.multi_output_roles_job,
}
