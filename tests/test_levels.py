"""Adjusted grade levels against a dense least-squares solution."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from starshape.operators.effects import NotConvergedError, fit_effects
from starshape.plans.levels import adjusted_grade_levels
from tests.builders import fact, write_warehouse

CURRENT = """
SELECT academic_history_id, course_id, professor_id, grade FROM (
  SELECT *, row_number() OVER (
    PARTITION BY academic_history_id, course_id, group_id, grade_date_id
    ORDER BY recorded_at DESC, CASE WHEN isnan(grade) THEN NULL ELSE grade END DESC NULLS LAST, approved DESC NULLS LAST,
             professor_id DESC NULLS LAST, student_id DESC NULLS LAST, program_id DESC NULLS LAST) AS version
  FROM read_parquet('{0}/grade_facts.parquet{1}'))
WHERE version = 1 AND NOT isnan(grade) AND grade BETWEEN 0 AND 5"""


def dense_levels(rows: list[tuple]) -> dict[tuple, tuple]:
    """The constrained minimum from its optimality conditions, all effects in one matrix."""
    mean = np.mean([r[3] for r in rows])
    names = sorted({(k, r[i]) for r in rows for i, k in enumerate(("history", "course", "professor")) if r[i] is not None})
    place = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for n, r in enumerate(rows):
        for i, kind in enumerate(("history", "course", "professor")):
            if r[i] is not None:
                design[n, place[kind, r[i]]] = 1
    facts = design.sum(axis=0)
    kinds = [k for k in ("history", "course", "professor") if any(name[0] == k for name in names)]
    constraints = np.array([[f if name[0] == k else 0 for name, f in zip(names, facts)] for k in kinds])
    zeros = np.zeros((len(kinds), len(kinds)))
    left = np.block([[design.T @ design + np.eye(len(names)), constraints.T], [constraints, zeros]])
    right = np.append(design.T @ (np.array([r[3] for r in rows]) - mean), np.zeros(len(kinds)))
    solved = np.linalg.solve(left, right)
    return {name: (int(f), mean + x) for name, f, x in zip(names, facts, solved)}


def assert_equal_levels(found, rows) -> None:
    expected, got = dense_levels(rows), {(r.kind, r.id): (r.facts, r.adjusted_grade) for r in found}
    assert len(found) == len(got) and got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] for k in expected)
    assert max(abs(got[k][1] - expected[k][1]) / max(abs(expected[k][1]), 0.01) for k in expected) < 0.001


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_levels_equal_a_dense_solution(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_equal_levels(adjusted_grade_levels(spark, path).collect(), duckdb.sql(CURRENT.format(path, "")).fetchall())


def test_hard_courses_do_not_pull_their_students_down(spark):
    # Course 2 is marked one grade harder; histories 3 and 4 take only that one.
    grades = [(1, 1, 4.0), (1, 2, 3.0), (2, 1, 4.5), (2, 2, 3.5), (3, 2, 3.5), (4, 2, 3.0)]
    facts = [fact(student=h, history=h, course=c, group=g, professor=None if g == 1 else 7, grade=x)
             for g in range(1, 9) for h, c, x in grades]
    source = write_warehouse(spark, {"grade_facts": facts})
    found = adjusted_grade_levels(spark, source).collect()
    assert_equal_levels(found, duckdb.sql(CURRENT.format(source, "/*.parquet")).fetchall())
    level = {(r.kind, r.id): r.adjusted_grade for r in found}
    assert abs(level["history", 3] - level["history", 2]) < 0.1 and level["course", 1] - level["course", 2] > 0.8


def test_no_facts_and_equal_grades(spark):
    assert adjusted_grade_levels(spark, write_warehouse(spark, {"grade_facts": [fact(grade=None)]})).count() == 0
    found = adjusted_grade_levels(spark, write_warehouse(spark, {"grade_facts": [fact(), fact(history=11)]})).collect()
    assert {(r.kind, r.id, r.facts, r.adjusted_grade) for r in found} == {
        ("history", 10, 1, 4.0), ("history", 11, 1, 4.0), ("course", 1, 2, 4.0), ("professor", 7, 2, 4.0)}


def test_too_few_steps_are_an_error(spark):
    facts = [(h, c, (h + c) % 3, float((h * 7 + c * 3) % 5)) for h in range(9) for c in range(4)]
    table = spark.createDataFrame(facts, "academic_history_id long, course_id long, professor_id long, deviation double")
    with pytest.raises(NotConvergedError):
        fit_effects(table, max_steps=1)
