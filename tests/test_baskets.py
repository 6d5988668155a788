"""Course pairs on a small warehouse whose result is worked out by hand."""

from __future__ import annotations

from starshape.plans.baskets import course_coenrollment_pairs
from tests.builders import fact, write_warehouse


def test_pairs_count_each_student_and_term_once(spark):
    folder = write_warehouse(spark, {"grade_facts": [
        fact(student=1, course=1), fact(student=1, course=2), fact(student=1, course=2), fact(student=1, course=3),
        fact(student=2, course=1), fact(student=2, course=2),
        fact(student=2, course=3, date=20210901),  # another term
        fact(student=3, course=2, date=0), fact(student=3, course=1)]})
    assert [tuple(r) for r in course_coenrollment_pairs(spark, folder).collect()] == [
        (1, 1, 2, 2), (2, 1, 3, 1), (3, 2, 3, 1)]
