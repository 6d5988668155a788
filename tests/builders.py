"""Tiny hand-made warehouses for edge-case tests.

All names, dates and grades here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from starshape.sources.warehouse import SCHEMAS, TABLES

T0 = dt.datetime(2021, 1, 5, 12, 0, tzinfo=dt.timezone.utc)


def fact(student=1, history=10, program=1, course=1, group=1, professor=7, date=20210301,
         grade=4.0, approved=1, recorded=T0):
    return (student, history, program, course, group, professor, date, grade, approved, recorded)


def group_row(course=1, code="100", name="Course", credits=3, intensity=4, group=1, number=1,
              seats=30, am=2, pm=2):
    return (course, code, name, credits, intensity, group, number, seats, am, pm)


def days(start: dt.date, end: dt.date):
    d = start
    while d <= end:
        yield (d.year * 10000 + d.month * 100 + d.day, d, d.year, 1 if d.month <= 6 else 2)
        d += dt.timedelta(days=1)


DEFAULT_DATES = list(days(dt.date(2020, 1, 1), dt.date(2023, 12, 31)))


def student_row(student=1, name="Ana", birthdate=dt.date(2000, 1, 1), nationality="CO", gender="F",
                country="Colombia", city="Bogotá"):
    return (student, name, birthdate, nationality, gender, country, city)


def history_row(history=10, student=1, program=1, start=dt.date(2020, 2, 1), end=None, status="active"):
    return (history, student, program, start, end, status)


def write_warehouse(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows (and empty or default tables for the rest) as a warehouse folder."""
    folder = tempfile.mkdtemp(prefix="starshape-wh-")
    defaults = {"term_dates": DEFAULT_DATES}
    for name in TABLES:
        rows = tables.get(name, defaults.get(name, []))
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
