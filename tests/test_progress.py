"""Cohorts and course order on small warehouses whose results are worked out by hand."""

from __future__ import annotations

from starshape.plans.progress import cohort_retention, course_preparation_effects
from tests.builders import fact, history_row, write_warehouse


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cohorts_are_followed_through_gaps_to_the_latest_term(spark):
    folder = write_warehouse(spark, {
        "academic_histories": [history_row(10, status=" Graduated "), history_row(11, status="withdrawn"),
                               history_row(12, program=2, status=None)],
        "grade_facts": [fact(history=10, date=20210301), fact(history=10, date=20220301),
                        fact(history=11, date=20210302, program=9), fact(history=11, date=20210302, program=9),
                        fact(history=12, date=20220901), fact(history=99, date=20230301), fact(history=10, date=0)]})
    assert rows(cohort_retention(spark, folder)) == [
        (1, 2021, 1, 0, 2, 2, 0, 0, 1.0),
        (1, 2021, 1, 1, 2, 0, 0, 1, 0.0),
        (1, 2021, 1, 2, 2, 1, 0, 1, 0.5),
        (1, 2021, 1, 3, 2, 0, 1, 1, 0.0),
        (2, 2022, 2, 0, 1, 1, 0, 0, 1.0)]


def test_preparation_needs_a_strictly_earlier_term(spark):
    folder = write_warehouse(spark, {"grade_facts": [
        fact(history=10, course=1, date=20210301, grade=3.0), fact(history=10, course=2, date=20210901, grade=5.0),
        fact(history=10, course=2, date=20220301, grade=1.0),  # a later attempt does not count
        fact(history=11, course=1, date=20210301, grade=4.0), fact(history=11, course=2, date=20210302, grade=2.0),
        fact(history=12, course=2, date=20210301, grade=3.0), fact(history=12, course=1, date=20200301, grade=float("nan"))]})
    assert rows(course_preparation_effects(spark, folder)) == [(1, 2, 1, 2, 5.0, 2.5)]


def test_no_facts_give_no_rows(spark):
    folder = write_warehouse(spark, {})
    assert rows(cohort_retention(spark, folder)) == rows(course_preparation_effects(spark, folder)) == []
