"""Fact clean-up: current versions of corrected grades.

The fact table has double loads (exact repeats) and corrections (a fact's
keys and date again, with another grade and a later ``recorded_at``). A *cell*
is the set of rows sharing ``(academic_history_id, course_id, group_id,
grade_date_id)``; its current fact is the row with the latest ``recorded_at``,
ties going to the larger grade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshape.functions.columns import nan_to_null
from starshape.operators.star import CELL_KEY

FACT_COLUMNS = ("student_id", "academic_history_id", "program_id", "course_id", "group_id",
                "professor_id", "grade_date_id", "grade", "approved", "recorded_at")
# Rows of one cell that tie on recorded_at and grade are ordered by these
# columns, larger first, so the choice never depends on arrival order.
TIE_BREAK = ("approved", "professor_id", "student_id", "program_id")


def current_facts(facts: DataFrame, columns: tuple[str, ...] | list[str] | None = None,
                  nan_lowest: bool = False) -> DataFrame:
    """Keep one row per cell: the latest ``recorded_at``, ties to the larger grade.

    A null grade ranks below any grade. Remaining ties are broken on
    :data:`TIE_BREAK`, larger first, so the choice is deterministic. The window is
    planned with a group limit, so map tasks drop losing rows before the
    shuffle; cells are small, so no window partition grows with the data.
    ``columns`` narrows the output (and the shuffle) to what the caller needs.
    With ``nan_lowest`` a NaN grade ranks like a null one, not above all others.
    """
    keep = list(columns) if columns else list(facts.columns)
    tie_break = [c for c in TIE_BREAK if c in facts.columns]
    needed = list(dict.fromkeys([*CELL_KEY, "recorded_at", "grade", *tie_break, *keep]))
    grade = nan_to_null("grade") if nan_lowest else F.col("grade")
    order = [c.desc_nulls_last() for c in (F.col("recorded_at"), grade, *map(F.col, tie_break))]
    w = Window.partitionBy(*CELL_KEY).orderBy(*order)
    return (facts.select(*needed)
            .withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1)
            .select(*keep))
