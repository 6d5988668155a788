"""Course demand: how many students each course will have in the coming term, proved on past terms.

Enrolment is forecast from the top down: all courses together follow a trend, and
a course's share of them is steadier than its own numbers. Several trends and
spans for the share compete with the course's last enrolment. Each term uses the
forecast that would have erred least over all courses in the terms before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.operators.star import join_term_dates
from starshape.sources.warehouse import Warehouse

# Terms that must have passed before the first forecast.
LEARNING_TERMS = 4


def enrolment_grid(facts: DataFrame, term_dates: DataFrame) -> DataFrame:
    """``enrolled`` of each course in every term from its first to the coming one, where it is null.

    ``term`` counts half years; ``first_term`` is the first one with any fact. One
    row per course and term, so the grid stays small whatever the facts.
    """
    dated = join_term_dates(facts.select("course_id", "student_id", "grade_date_id"), term_dates)
    term = (F.col("year") * 2 + F.col("semester") - 1).alias("term")
    counts = dated.groupBy("course_id", term).agg(F.count_distinct("student_id").alias("enrolled"))
    span = counts.agg(F.min("term").alias("first_term"), F.max("term").alias("last_term"))
    starts = counts.groupBy("course_id").agg(F.min("term").alias("start")).crossJoin(span)
    grid = starts.select("course_id", "first_term", "last_term", F.explode(F.sequence(F.col("start"), F.col("last_term") + 1)).alias("term"))
    known = F.when(F.col("term") <= F.col("last_term"), F.coalesce("enrolled", F.lit(0).cast("long")))
    return grid.join(counts, ["course_id", "term"], "left").select("course_id", "term", "first_term", known.alias("enrolled"))


def with_trends(grid: DataFrame) -> DataFrame:
    """``grid`` with ``total``, all enrolments of the term, and what earlier terms let expect of it."""
    order = Window.orderBy("term")
    last, before, earlier = (F.lag("total", n).over(order) for n in (1, 2, 3))
    # One row per term, so a single task orders them all.
    totals = grid.groupBy("term").agg(F.sum("enrolled").alias("total")).withColumns({
        "level": last, "step": F.greatest(2 * last - before, F.lit(0)), "slope": F.greatest(last + (last - earlier) / 2, F.lit(0))})
    return grid.join(totals, "term")


def forecasts() -> dict[str, Column]:
    """Each competing forecast, from earlier terms only. From a course's second term on there is at least ``last``."""
    terms = Window.partitionBy("course_id").orderBy("term")
    last = F.lag("enrolled").over(terms).cast("double")
    found = {"last": last}
    for span in (4, 8, 100):
        past = terms.rowsBetween(-span, -1)
        share = F.try_divide(F.sum("enrolled").over(past), F.sum("total").over(past))
        for trend in ("level", "step", "slope"):
            found[f"{trend}_{span}"] = F.coalesce(share * F.col(trend), last)
    return found


def forecast_demand(grid: DataFrame) -> DataFrame:
    """``expected`` beside ``enrolled``, for each course and term after its first and after the learning terms."""
    methods = forecasts()
    tried = with_trends(grid).withColumns(methods).where("last IS NOT NULL")
    errors = tried.groupBy("term").agg(*[F.sum(F.abs(F.col(m) - F.col("enrolled"))).alias(m) for m in methods])
    before = Window.orderBy("term").rowsBetween(Window.unboundedPreceding, -1)
    past = errors.select("term", F.array_min(F.array(*[
        F.struct(F.coalesce(F.sum(m).over(before), F.lit(0.0)).alias("error"), F.lit(i).alias("rank"), F.lit(m).alias("method"))
        for i, m in enumerate(methods)])).alias("best"))
    chosen = reduce(lambda rest, m: F.when(F.col("best.method") == m, F.col(m)).otherwise(rest), methods, F.lit(None).cast("double"))
    return (tried.join(past, "term").where(F.col("term") >= F.col("first_term") + LEARNING_TERMS)
            .select("course_id", "term", chosen.alias("expected"), "enrolled"))


def course_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected and actual students per course and term, up to the coming term, which has no actual ones yet."""
    wh = Warehouse(spark, source_dir)
    rows = forecast_demand(enrolment_grid(wh.grade_facts, wh.term_dates))
    return rows.select("course_id", F.floor(F.col("term") / 2).cast("int").alias("year"),
                       (F.col("term") % 2 + 1).cast("int").alias("semester"), "expected", "enrolled")
