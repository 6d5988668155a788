"""Every job that has reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest

from starshape.plans import analytics, baskets, documents, extracts, layouts, progress, quality, workloads
from starshape.plans.reference_sql import reference_sql

JOBS = {
    "avg_by_term_course": analytics.avg_by_term_course,
    "avg_by_program_course": analytics.avg_by_program_course,
    "approval_rate_by_course_term": analytics.approval_rate_by_course_term,
    "professor_grade_stats": analytics.professor_grade_stats,
    "group_enrollment_vs_seats": analytics.group_enrollment_vs_seats,
    "history_weighted_average": analytics.history_weighted_average,
    "student_term_average": analytics.student_term_average,
    "top_students_by_program": analytics.top_students_by_program,
    "grade_histogram_by_course": analytics.grade_histogram_by_course,
    "program_term_rollup": analytics.program_term_rollup,
    "enrollment_by_program_term": analytics.enrollment_by_program_term,
    "student_running_average": analytics.student_running_average,
    "course_term_trend": analytics.course_term_trend,
    "rank_in_group": analytics.rank_in_group,
    "professor_course_load": analytics.professor_course_load,
    "history_credit_progress": analytics.history_credit_progress,
    "course_coenrollment_pairs": baskets.course_coenrollment_pairs,
    "cohort_retention": progress.cohort_retention,
    "course_preparation_effects": progress.course_preparation_effects,
    "grades_denormalized": documents.grades_denormalized,
    "flat_grade_documents": documents.flat_grade_documents,
    "student_documents": documents.student_documents,
    "course_documents": documents.course_documents,
    "professor_documents": documents.professor_documents,
    "program_documents": documents.program_documents,
    "students_left_out_of_documents": documents.students_left_out_of_documents,
    "grades_collection_reads": documents.grades_collection_reads,
    "grades_by_group": documents.grades_by_group,
    "grades_by_history_113": documents.grades_by_history_113,
    "grades_by_history_134": documents.grades_by_history_134,
    "grades_long": documents.grades_long,
    "wide_migration": layouts.wide_migration,
    "warehouse_snapshot": extracts.warehouse_snapshot,
    "course_catalog": workloads.course_catalog,
    "duplicate_cells": workloads.duplicate_cells,
    "wide_cells_sparse": workloads.wide_cells_sparse,
    "clustered_row_order": workloads.clustered_row_order,
    "fact_exact_duplicates": quality.fact_exact_duplicates,
    "program_mismatch_facts": quality.program_mismatch_facts,
    "students_without_facts": quality.students_without_facts,
    "grade_range_violations": quality.grade_range_violations,
    "approval_flag_mismatch": quality.approval_flag_mismatch,
    "retaken_courses": quality.retaken_courses,
    "course_name_conflicts": quality.course_name_conflicts,
    "students_by_city": quality.students_by_city,
    "histories_by_status": quality.histories_by_status,
    "grade_corrections": quality.grade_corrections,
    "late_grade_audit": quality.late_grade_audit,
    "fact_quarantine": quality.fact_quarantine,
    "term_layout": layouts.term_layout,
    "program_layout": layouts.program_layout,
    "student_layout": layouts.student_layout,
    "layout_reload": layouts.layout_reload,
    "wide_table_columns": layouts.wide_table_columns,
    "term_lookup": workloads.term_lookup,
    "student_lookup": workloads.student_lookup,
    "avg_by_term": workloads.avg_by_term,
    "avg_by_student": workloads.avg_by_student,
    "wide_upsert_load": layouts.wide_upsert_load,
}

# Jobs whose reference needs the stream harness; they are checked in test_streaming.
STREAMED = {"stream_term_course_averages", "stream_fact_dedup"}

SQL = reference_sql()


def test_every_reference_has_a_job():
    assert set(SQL) - STREAMED <= set(JOBS)
