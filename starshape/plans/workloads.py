"""Reads on the stored wide layouts: key lookups, grouped averages and cell views.

The lookups name the layout built for them: students by the bucketed student
layout (bucket pruning), terms by the term layout (partition pruning). The
averages group on a prefix of a layout's key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.operators.lookup import lookup
from starshape.operators.ranking import partition_position
from starshape.operators.star import K6
from starshape.operators.wide import catalog_courses, course_catalog as catalog_of
from starshape.operators.wide import duplicate_cells as duplicates_of
from starshape.operators.wide import pivot_wide, sparse_cells
from starshape.plans.layouts import STUDENT, STUDENT_KEY, TERM, checked_long, layout_cells, stored_layouts
from starshape.sources.warehouse import Warehouse

# The nine students and the four first-semester years the reads look up, and
# the three courses whose columns the averages read.
LOOKUP_STUDENT_IDS = (2, 6, 8, 10, 15, 20, 25, 30, 55)
LOOKUP_YEARS = (2021, 2022, 2008, 2010)
LOOKUP_SEMESTER = 1
AVERAGED_COLUMNS = ("grades_46_2025972", "grades_29_1000048_b", "grades_10_1000005_b")


def student_lookup(spark: SparkSession, source_dir: str,
                   student_ids: Sequence[int] = LOOKUP_STUDENT_IDS) -> DataFrame:
    """All student-layout rows of the given students."""
    stored = stored_layouts(spark, source_dir, [STUDENT])
    rows = lookup(stored.student(), student_id=list(student_ids))
    return layout_cells(rows, (*STUDENT_KEY, "group_id"), stored.value_columns)


def term_lookup(spark: SparkSession, source_dir: str, years: Sequence[int] = LOOKUP_YEARS,
                semester: int = LOOKUP_SEMESTER) -> DataFrame:
    """All term-layout rows of one semester of the given years (read by partition pruning)."""
    stored = stored_layouts(spark, source_dir, [TERM])
    rows = lookup(stored.term(), year=list(years), semester=semester)
    return layout_cells(rows, K6, stored.value_columns)


def averages(df: DataFrame, keys: Sequence[str], columns: Sequence[str], empty: float | None = 0.0) -> DataFrame:
    """Mean of each column per group, over non-null cells taken as float values.

    A group with no value for a column gets ``empty`` (0.0 by default, or SQL
    null with ``empty=None``). A column missing from the layout counts as empty.
    """
    aggs = []
    for name in columns:
        source = F.col(name).cast("double") if name in df.columns else F.lit(None).cast("double")
        mean = F.avg(source)
        aggs.append((mean if empty is None else F.coalesce(mean, F.lit(float(empty)))).alias(f"avg_{name}"))
    return df.groupBy(*keys).agg(*aggs)


def avg_by_student(spark: SparkSession, source_dir: str,
                   columns: Sequence[str] = AVERAGED_COLUMNS) -> DataFrame:
    """Average three course columns of the student layout per student, history and program.

    The grouping key starts with the bucket column, so the aggregate runs on
    the buckets without a shuffle. The history id is dropped from the output,
    so a student with two histories in one program gives two rows.
    """
    stored = stored_layouts(spark, source_dir, [STUDENT])
    out = averages(stored.student(), ["student_id", "academic_history_id", "program_id"], columns)
    return out.select("student_id", "program_id", *[f"avg_{c}" for c in columns])


def avg_by_term(spark: SparkSession, source_dir: str,
                columns: Sequence[str] = AVERAGED_COLUMNS) -> DataFrame:
    """Average three course columns of the term layout per year and semester."""
    stored = stored_layouts(spark, source_dir, [TERM])
    return averages(stored.term(), ["year", "semester"], columns)


def course_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct catalog courses with their wide column name and position."""
    return catalog_of(Warehouse(spark, source_dir).course_groups)


def duplicate_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide cells that two or more long rows would fill (NaN and null grades included)."""
    wh = Warehouse(spark, source_dir)
    long = checked_long(wh.grade_facts, wh.term_dates, wh.course_groups)
    out = duplicates_of(long, K6, "course_id", "grade")
    return out.select(*K6, "course_id", "rows", "distinct_grades", "max_grade")


def wide_cells_sparse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The term layout's filled cells: one row per K6 and filled course column."""
    stored = stored_layouts(spark, source_dir, [TERM])
    return sparse_cells(stored.term(), K6, stored.value_columns)


def clustered_row_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each term-layout row's 1-based position inside its (year, semester) under the clustering order.

    A term holds about a sixteenth of all rows, so a window per term would put
    that much in one task; :func:`partition_position` spreads each term over
    range partitions instead.
    """
    wh = Warehouse(spark, source_dir)
    keys = checked_long(wh.grade_facts, wh.term_dates, wh.course_groups).select(*K6).distinct()
    positioned = partition_position(keys, ["year", "semester"],
                                    ["program_id", "student_id", "academic_history_id", "group_id"])
    return positioned.select("year", "semester", "program_id", "student_id", "academic_history_id",
                             "group_id", "position", "partition_rows")


def wide_rows_in_memory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pivoted K6 rows without storing them (for checks and ad-hoc use)."""
    wh = Warehouse(spark, source_dir)
    names = [c.column_name for c in catalog_courses(wh.course_groups)]
    long = checked_long(wh.grade_facts, wh.term_dates, wh.course_groups)
    return pivot_wide(long, K6, "column_name", "grade", names, "max")
