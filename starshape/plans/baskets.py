"""Course co-enrolment: which courses students take together in one term.

Each student's term gives its pairs of courses, and map-side combining leaves at
most one row per course pair and task for the shuffle, so its size follows the
catalog and not the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.operators.star import join_term_dates
from starshape.sources.warehouse import Warehouse


def coenrollment_counts(facts: DataFrame, term_dates: DataFrame) -> DataFrame:
    """For every pair of distinct courses a < b: distinct (student, year, semester) taking both."""
    baskets = (join_term_dates(facts.select("student_id", "course_id", "grade_date_id"), term_dates)
               .groupBy("student_id", "year", "semester").agg(F.collect_set("course_id").alias("courses")))
    return (baskets.select("courses", F.explode("courses").alias("course_a"))
            .select("course_a", F.explode(F.filter("courses", lambda c: c > F.col("course_a"))).alias("course_b"))
            .groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("students")))


def course_coenrollment_pairs(spark: SparkSession, source_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` course pairs most often taken together by one student in one term."""
    wh = Warehouse(spark, source_dir)
    counts = coenrollment_counts(wh.grade_facts, wh.term_dates)
    ranked = counts.orderBy(F.col("students").desc(), "course_a", "course_b").limit(top)
    # The window numbers the ``top`` rows left after the limit, not the table.
    w = F.row_number().over(Window.orderBy(F.col("students").desc(), "course_a", "course_b"))
    return ranked.select(w.cast("int").alias("rank"), "course_a", "course_b", "students")
