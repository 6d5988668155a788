"""Quarantine, text folding, sampling and the approximate aggregates."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from starshape.functions.text import fold_text_value
from starshape.plans import analytics, extracts, quality
from starshape.sources import warehouse
from starshape.sources.warehouse import Warehouse
from tests.builders import fact, group_row, history_row, student_row, write_warehouse


def test_quarantine_gives_one_row_per_failed_check(spark):
    facts = [fact(), fact(date=0), fact(date=0, group=99), fact(student=5, history=50)]
    folder = write_warehouse(spark, {"grade_facts": facts, "course_groups": [group_row()],
                                     "students": [student_row(1)], "academic_histories": [history_row(10, 1)]})
    reasons = sorted(r.reason for r in quality.fact_quarantine(spark, folder).collect())
    assert reasons == ["unknown_date", "unknown_date", "unknown_group", "unknown_history", "unknown_student"]
    assert quality.checked_facts(Warehouse(spark, folder)).where("size(reasons) = 0").count() == 1


def test_city_folding():
    assert {fold_text_value(v) for v in ("Bogotá", " BOGOTÁ", "Bogota", "Bogotá")} == {"bogota"}
    assert fold_text_value(None) is None


def test_city_counts_add_up(spark, odd):
    rows = quality.students_by_city(spark, odd).collect()
    assert sum(r.students for r in rows) == Warehouse(spark, odd).students.count()


def test_sample_is_within_bounds_and_repeatable(spark, sf01):
    sample = extracts.stratified_grade_sample(spark, sf01)
    facts = Warehouse(spark, sf01).grade_facts
    sizes = {r.course_id: r["count"] for r in facts.groupBy("course_id").count().collect()}
    kept = {r.course_id: r["count"] for r in sample.groupBy("course_id").count().collect()}
    for course, n in sizes.items():
        assert abs(kept.get(course, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, extracts.stratified_grade_sample(spark, sf01).collect()))
    assert sample.exceptAll(facts).count() == 0


def test_distinct_estimates_are_within_five_percent(spark, sf01):
    est = analytics.approx_distinct_students_by_course_term(spark, sf01)
    wh = Warehouse(spark, sf01)
    exact = (wh.grade_facts.join(wh.term_dates.withColumnRenamed("date_id", "grade_date_id"), "grade_date_id")
             .groupBy("course_id", "year", "semester").agg(F.count_distinct("student_id").alias("exact")))
    bad = est.join(exact, ["course_id", "year", "semester"]).where(
        F.abs(F.col("students_estimate") - F.col("exact")) > 0.05 * F.col("exact"))
    assert bad.count() == 0


def test_quantiles_are_within_one_percent_of_rank(spark, sf001):
    from starshape.functions.columns import is_usable_grade
    from starshape.operators.facts import current_facts
    q = {r.course_id: r for r in analytics.approx_grade_quantiles_by_course(spark, sf001).collect()}
    grades = {}
    for r in current_facts(Warehouse(spark, sf001).grade_facts, ("course_id", "grade")).where(
            is_usable_grade("grade")).collect():
        grades.setdefault(r.course_id, []).append(r.grade)

    def lower(values, p):
        values = sorted(values)
        k = max(1, math.ceil(p * len(values) - 1e-12))
        return values[k - 1]

    for course, values in grades.items():
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            got = getattr(q[course], name)
            assert lower(values, max(p - 0.01, 0)) <= got <= lower(values, min(p + 0.01, 1)), (course, p)


def test_distinct_counts_run_over_tasks_that_grow_with_the_facts(spark, sf001, monkeypatch):
    monkeypatch.setattr(warehouse, "FACT_BYTES_PER_TASK", 2000)
    tasks = warehouse.Warehouse(spark, sf001).fact_tasks()
    assert tasks > 8
    for job in (quality.retaken_courses, analytics.enrollment_by_program_term):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"hashpartitioning\(academic_history_id#\d+L, {tasks}\)", plan)


def test_a_history_of_two_students_is_one_history(spark):
    facts = [fact(student=1), fact(student=1), fact(student=2, course=2), fact(student=2, history=20)]
    folder = write_warehouse(spark, {"grade_facts": facts, "academic_histories": [history_row(), history_row(20, 2)]})
    row, = analytics.enrollment_by_program_term(spark, folder).collect()
    assert (row.students, row.histories, row.enrolments) == (2, 2, 3)
