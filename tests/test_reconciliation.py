"""The migration's ledger against expectations from the source tables, and on damaged targets."""

from __future__ import annotations

import glob
import os
import re

import duckdb
import pytest

from starshape.plans.layouts import table_name
from starshape.plans.reconciliation import expected_losses, migration_reconciliation, reconcile, write_targets
from starshape.session import session_conf
from starshape.sources import warehouse
from starshape.sources.warehouse import Warehouse
from tests.builders import fact, group_row, history_row, student_row, write_warehouse

# Stored values by distinct keys of the matched facts, without any of the library's jobs.
STORED = """
WITH matched AS (SELECT f.*, d.year, d.semester FROM '{0}/grade_facts.parquet' f
                 JOIN '{0}/course_groups.parquet' g USING (course_id, group_id)
                 LEFT JOIN '{0}/term_dates.parquet' d ON f.grade_date_id = d.date_id),
     cells AS (SELECT * FROM matched WHERE year IS NOT NULL AND grade IS NOT NULL AND NOT isnan(grade)),
     documents AS (SELECT DISTINCT matched.student_id, academic_history_id, course_id FROM matched
                   JOIN '{0}/academic_histories.parquet' h USING (academic_history_id)
                   JOIN '{0}/students.parquet' s ON s.student_id = matched.student_id)
SELECT 'term' AS target, course_id, count(*) FROM (
    SELECT DISTINCT course_id, program_id, student_id, academic_history_id, year, semester, group_id FROM cells) GROUP BY course_id
UNION ALL SELECT 'student', course_id, count(*) FROM (
    SELECT DISTINCT course_id, program_id, student_id, academic_history_id, year, semester FROM cells) GROUP BY course_id
UNION ALL SELECT 'alt_grades', course_id, count(*) FROM documents GROUP BY course_id
UNION ALL SELECT 'students', course_id, count(*) FROM documents JOIN '{0}/students.parquet' s USING (student_id)
    WHERE s.name IS NOT NULL AND nationality IS NOT NULL AND gender IS NOT NULL AND country IS NOT NULL AND city IS NOT NULL
    GROUP BY course_id"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_fact_is_accounted_for(spark, request, folder):
    path = request.getfixturevalue(folder)
    ledger = migration_reconciliation(spark, path).collect()
    facts = dict(duckdb.sql(f"SELECT course_id, count(*) FROM '{path}/grade_facts.parquet' GROUP BY 1").fetchall())
    assert len(ledger) == 5 * len(facts) == len({(r.target, r.course_id) for r in ledger})
    for r in ledger:
        assert r.facts == facts[r.course_id] == r.unmatched + r.excluded + r.merged + r.stored
        assert min(r.unmatched, r.excluded, r.merged, r.stored) >= 0
    stored = {(r.target, r.course_id): r.stored for r in ledger if r.stored and r.target != "program"}
    assert stored == {(t, c): n for t, c, n in duckdb.sql(STORED.format(path)).fetchall()}
    assert {r.course_id: r.stored for r in ledger if r.target == "program"} == {r.course_id: r.stored for r in ledger if r.target == "term"}


def test_each_fate_of_a_fact(spark):
    facts = [fact(), fact(), fact(grade=None), fact(grade=float("nan"), history=11), fact(date=19000101, history=11),
             fact(group=99), fact(student=2, history=20), fact(student=9, history=90)]
    source = write_warehouse(spark, {
        "grade_facts": facts, "course_groups": [group_row()], "students": [student_row(), student_row(2, name=None)],
        "academic_histories": [history_row(), history_row(11), history_row(20, 2)]})
    ledger = {r.target: tuple(r)[2:] for r in migration_reconciliation(spark, source).collect()}
    # facts, unmatched, excluded, merged, stored
    assert ledger == {"program": (8, 2, 2, 1, 3), "term": (8, 2, 2, 1, 3), "student": (8, 2, 2, 1, 3),
                      "students": (8, 2, 1, 3, 2), "alt_grades": (8, 2, 0, 3, 3)}


def test_a_lost_file_shows(spark, sf001, tmp_path):
    wh = Warehouse(spark, sf001)
    stored, paths = write_targets(wh, str(tmp_path))
    before = {(r.target, r.course_id): r.stored for r in reconcile(wh, stored, paths).collect()}
    for folder in (stored.term_path, stored.student_path, paths["students"]):
        os.remove(max(glob.glob(f"{folder}/**/part-*", recursive=True), key=os.path.getsize))
    spark.catalog.refreshTable(table_name(stored.student_path))
    after = {(r.target, r.course_id): r.stored for r in reconcile(wh, stored, paths).collect()}
    assert {t for (t, c) in before if after[t, c] < before[t, c]} == {"term", "student", "students"}


def test_facts_are_traced_in_tasks_that_grow_with_them(spark, sf001, monkeypatch):
    monkeypatch.setattr(warehouse, "FACT_BYTES_PER_TASK", 2_000)
    wh = Warehouse(spark, sf001)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = expected_losses(wh)._jdf.queryExecution().executedPlan().toString()
    for key in ("student_id", "academic_history_id"):
        assert {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\)", plan)} == {wh.fact_tasks()} != {8}
