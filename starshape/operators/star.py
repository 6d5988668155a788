"""Star joins: grade facts with their dimensions.

Every join here is an inner equi-join; facts without a match are dropped.
No join carries a broadcast hint, so every broadcast is size-checked: the
planner broadcasts a side only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` (``term_dates``, one row per calendar
day, always is), otherwise it plans a shuffle join that adaptive execution may
still turn into a broadcast from runtime sizes, or split where a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshape.functions.columns import course_column_name, nan_to_null

K6 = ("program_id", "student_id", "academic_history_id", "year", "semester", "group_id")
K5 = ("program_id", "student_id", "academic_history_id", "year", "semester")
CELL_KEY = ("academic_history_id", "course_id", "group_id", "grade_date_id")


def join_term_dates(facts: DataFrame, term_dates: DataFrame) -> DataFrame:
    """Add ``year`` and ``semester`` on ``grade_date_id = date_id`` (inner)."""
    dates = term_dates.select(F.col("date_id").alias("grade_date_id"), "year", "semester")
    return facts.join(dates, "grade_date_id", "inner")


def join_course_groups(facts: DataFrame, course_groups: DataFrame,
                       columns: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add course-group attributes on the two-column key ``(course_id, group_id)``."""
    groups = course_groups.select("course_id", "group_id", *columns)
    return facts.join(groups, ["course_id", "group_id"], "inner")


def join_students(facts: DataFrame, students: DataFrame,
                  columns: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Add student attributes on ``student_id``."""
    return facts.join(students.select("student_id", *columns), "student_id", "inner")


def join_academic_history(facts: DataFrame, histories: DataFrame,
                          columns: dict[str, str] | None = None) -> DataFrame:
    """Add history attributes on ``academic_history_id``; ``columns`` maps source to output names."""
    columns = columns or {}
    hist = histories.select("academic_history_id",
                            *[F.col(src).alias(dst) for src, dst in columns.items()])
    return facts.join(hist, "academic_history_id", "inner")


def grades_long(facts: DataFrame, term_dates: DataFrame, course_groups: DataFrame) -> DataFrame:
    """Long grade rows: facts with their term and course code, the rows the wide layouts pivot.

    One row per matching fact (repeats stay); ``program_id`` is the fact's; a
    NaN grade becomes null.
    """
    joined = join_course_groups(
        join_term_dates(facts.select("program_id", "student_id", "academic_history_id",
                                     "grade_date_id", "group_id", "course_id", "grade"),
                        term_dates),
        course_groups, ["sia_code"])
    return joined.select(
        *K6, "course_id", "sia_code",
        course_column_name("course_id", "sia_code").alias("column_name"),
        nan_to_null("grade").alias("grade"),
    )


DENORMALIZED_COLUMNS = (
    "student_id", "name", "birthdate", "nationality", "gender", "country", "city",
    "academic_history_id", "program_id", "history_start_date", "history_end_date",
    "history_status", "course_name", "course_id", "group_id", "group_number",
    "professor_id", "credits", "grade_date_id", "grade", "approved",
)


def grades_denormalized(facts: DataFrame, students: DataFrame, histories: DataFrame,
                        course_groups: DataFrame, tasks: int | None = None) -> DataFrame:
    """One wide flat row per fact with student, history and course-group attributes.

    There is no date join, so facts with unknown dates stay. ``program_id`` and
    the ``history_*`` fields come from the history. The course groups, the
    smallest table with the longest texts, are joined last, so that their
    attributes do not travel through the shuffles of the other joins. With ``tasks``
    the rows meet their students in that many tasks and stay clustered by student.
    """
    base = facts.select("student_id", "academic_history_id", "course_id", "group_id",
                        "professor_id", "grade_date_id", "grade", "approved")
    with_history = join_academic_history(base, histories, {
        "program_id": "program_id", "start_date": "history_start_date",
        "end_date": "history_end_date", "status": "history_status"})
    if tasks:
        with_history = with_history.repartition(tasks, "student_id")
    with_student = join_students(with_history, students,
                                 ["name", "birthdate", "nationality", "gender", "country", "city"])
    with_groups = join_course_groups(
        with_student, course_groups.withColumnRenamed("name", "course_name"),
        ["course_name", "group_number", "credits"])
    return with_groups.select(*DENORMALIZED_COLUMNS)
