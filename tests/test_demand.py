"""Demand forecasts: better than repeating the last term, and blind to their own and later terms."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from starshape.plans.demand import course_demand_forecast, enrolment_grid, forecast_demand
from starshape.sources.warehouse import Warehouse

ENROLLED = """
SELECT course_id, d.year, d.semester, count(DISTINCT student_id) FROM '{0}/grade_facts.parquet' f
JOIN '{0}/term_dates.parquet' d ON f.grade_date_id = d.date_id GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_forecasts_beat_the_last_term(spark, request, folder):
    path = request.getfixturevalue(folder)
    counts = {(c, y * 2 + s - 1): n for c, y, s, n in duckdb.sql(ENROLLED.format(path)).fetchall()}
    first, last = min(t for _, t in counts), max(t for _, t in counts)
    starts = {c: min(t for d, t in counts if d == c) for c, _ in counts}
    want = {(c, t) for c, start in starts.items() for t in range(max(first + 4, start + 1), last + 2)}
    rows = {(r.course_id, r.year * 2 + r.semester - 1): r for r in course_demand_forecast(spark, path).collect()}
    assert rows.keys() == want
    assert all(r.enrolled == (counts.get(k, 0) if k[1] <= last else None) and 0 <= r.expected < 1e9 for k, r in rows.items())
    past = [(k, r) for k, r in rows.items() if r.enrolled is not None]
    error = sum(abs(r.expected - r.enrolled) for _, r in past)
    assert error <= 0.95 * sum(abs(counts.get((c, t - 1), 0) - r.enrolled) for (c, t), r in past)


def test_later_terms_do_not_change_a_forecast(spark, sf001):
    wh = Warehouse(spark, sf001)
    grid = enrolment_grid(wh.grade_facts, wh.term_dates)
    cut = grid.agg(F.max("term")).first()[0] - 4
    changed = grid.withColumn("enrolled", F.when(F.col("term") >= cut, F.col("enrolled") * 7 + 3).otherwise(F.col("enrolled")))

    def until_cut(rows):
        return {tuple(r) for r in forecast_demand(rows).where(F.col("term") <= cut).select("course_id", "term", "expected").collect()}

    assert until_cut(changed) == until_cut(grid)
