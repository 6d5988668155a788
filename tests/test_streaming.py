"""Streaming jobs: a stop and restart gives the batch result, with nothing lost or repeated."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from starshape.plans.reference_sql import reference_sql
from starshape.sources.warehouse import SCHEMAS, Warehouse
from starshape.streaming import jobs
from tests.builders import fact, group_row, write_warehouse
from tests.reference import compare, duckdb_connection


def _split(spark, source_dir):
    """Cut grade_facts into four files and land the first two in a fresh stream folder."""
    root = tempfile.mkdtemp(prefix="starshape-stream-")
    staging = os.path.join(root, "staging")
    Warehouse(spark, source_dir).grade_facts.repartitionByRange(4, "recorded_at").write.parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    stream = os.path.join(root, "stream")
    os.makedirs(stream)
    return root, staging, files, stream


def _land(staging, files, stream):
    for f in files:
        shutil.copyfile(os.path.join(staging, f), os.path.join(stream, f))


def test_term_course_averages_survive_a_restart(spark, sf001):
    root, staging, files, stream = _split(spark, sf001)
    dates = Warehouse(spark, sf001).term_dates
    _land(staging, files[:2], stream)
    jobs.run_term_course_averages(spark, stream, dates, f"{root}/cp", f"{root}/out", 1)
    _land(staging, files[2:], stream)
    jobs.run_term_course_averages(spark, stream, dates, f"{root}/cp", f"{root}/out", 1)
    jobs.run_term_course_averages(spark, stream, dates, f"{root}/cp", f"{root}/out", 1)
    result = jobs.read_term_course_averages(spark, f"{root}/out")
    message = compare(result, duckdb_connection(sf001), reference_sql()["stream_term_course_averages"])
    assert message is None, message


def test_dedup_emits_each_distinct_row_once(spark, odd):
    root, staging, files, stream = _split(spark, odd)
    _land(staging, files[:2], stream)
    jobs.run_fact_dedup(spark, stream, f"{root}/cp", f"{root}/out", 1)
    _land(staging, files[2:], stream)
    jobs.run_fact_dedup(spark, stream, f"{root}/cp", f"{root}/out", 1)
    result = jobs.read_fact_dedup(spark, f"{root}/out")
    message = compare(result, duckdb_connection(odd), reference_sql()["stream_fact_dedup"])
    assert message is None, message


def test_stream_load_matches_latest_grade_per_cell(spark, sf001):
    root, staging, files, stream = _split(spark, sf001)
    wh = Warehouse(spark, sf001)
    _land(staging, files[:2], stream)
    jobs.run_student_layout_stream(spark, stream, wh.term_dates, wh.course_groups, f"{root}/cp", f"{root}/out", 1)
    _land(staging, files[2:], stream)
    jobs.run_student_layout_stream(spark, stream, wh.term_dates, wh.course_groups, f"{root}/cp", f"{root}/out", 1)
    result = jobs.read_student_layout_stream(spark, f"{root}/out")
    con = duckdb_connection(sf001)
    sql = """
    WITH j AS (
      SELECT f.*, d.year, d.semester,
             lower('grades_' || CAST(f.course_id AS VARCHAR) || '_' || replace(cg.sia_code, '-', '_')) AS name
      FROM grade_facts f JOIN term_dates d ON f.grade_date_id = d.date_id
      JOIN course_groups cg ON cg.course_id = f.course_id AND cg.group_id = f.group_id),
    cells AS (
      SELECT student_id, academic_history_id, program_id, year, semester, name,
             arg_max(grade, (recorded_at, grade)) AS grade
      FROM j WHERE grade IS NOT NULL AND NOT isnan(grade) GROUP BY ALL),
    keys AS (
      SELECT student_id, academic_history_id, program_id, year, semester, max(group_id) AS group_id
      FROM j GROUP BY ALL)
    SELECT k.*, coalesce(map_from_entries(list((c.name, CAST(c.grade AS FLOAT))) FILTER (WHERE c.name IS NOT NULL)),
                         MAP {}) AS cells
    FROM keys k LEFT JOIN cells c USING (student_id, academic_history_id, program_id, year, semester)
    GROUP BY ALL
    """
    message = compare(result, con, sql)
    assert message is None, message
    jobs.student_cell_log(spark, f"{root}/out").compact()
    assert compare(jobs.read_student_layout_stream(spark, f"{root}/out"), con, sql) is None


def test_a_batch_writes_what_it_changed(spark):
    source = write_warehouse(spark, {"course_groups": [group_row(), group_row(2, "200-B")]})
    wh, root = Warehouse(spark, source), tempfile.mkdtemp(prefix="starshape-stream-")
    early, late = dt.datetime(2021, 3, 2, 8), dt.datetime(2021, 4, 2, 8)
    arrivals = [[fact(student=i, history=i, recorded=early) for i in range(200)],
                [fact(student=5, history=5, grade=2.0, recorded=late), fact(student=5, history=5, course=2, recorded=late)],
                [fact(student=5, history=5, grade=1.0, recorded=early), fact(student=5, history=5, grade=float("nan"), recorded=late)]]
    log = jobs.student_cell_log(spark, f"{root}/out")
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMAS["grade_facts"]).write.mode("append").parquet(f"{root}/stream")
        jobs.run_student_layout_stream(spark, f"{root}/stream", wh.term_dates, wh.course_groups, f"{root}/cp", f"{root}/out")
        log.compact(at_least=2)
    assert [spark.read.parquet(f"{root}/out/batch-{i:010d}").count() for i in range(3)] == [200, 2, 1]
    assert spark.read.parquet(f"{root}/out/upto-0000000001").count() == 201
    cells = {r.student_id: r.cells for r in jobs.read_student_layout_stream(spark, f"{root}/out").collect()}
    assert len(cells) == 200 and cells[4] == {"grades_1_100": 4.0}
    assert cells[5] == {"grades_1_100": 2.0, "grades_2_200_b": 4.0}


def test_weekly_counts_close_weeks_and_drop_late_rows(spark):
    """Made-up facts in three arrivals; 2021-03-01 is a Monday."""
    day = dt.date
    arrivals = [
        [fact(date=20210301), fact(date=20210307, grade=None), fact(date=20210308), fact(date=20210601)],
        [fact(date=20210302), fact(date=20210602), fact(date=20210531, course=2)],  # the first comes too late
        [fact(date=20210606)],
    ]
    want = {(day(2021, 3, 1), day(2021, 3, 8), 1, 2, 1, True), (day(2021, 3, 8), day(2021, 3, 15), 1, 1, 1, True),
            (day(2021, 5, 31), day(2021, 6, 7), 1, 3, 3, False), (day(2021, 5, 31), day(2021, 6, 7), 2, 1, 1, False)}
    dates = Warehouse(spark, write_warehouse(spark, {})).term_dates
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Bogota"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            root = tempfile.mkdtemp(prefix="starshape-weeks-")
            for rows in arrivals:  # every arrival restarts the job
                spark.createDataFrame(rows, SCHEMAS["grade_facts"]).coalesce(1).write.mode("append").parquet(f"{root}/stream")
                jobs.run_weekly_counts(spark, f"{root}/stream", dates, f"{root}/cp", f"{root}/out")
            assert {tuple(r) for r in jobs.read_weekly_counts(spark, f"{root}/out").collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
