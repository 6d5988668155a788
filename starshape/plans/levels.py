"""Grade levels that compare fairly: adjusted for who studied what with whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.functions.columns import is_usable_grade
from starshape.operators.effects import fit_effects
from starshape.operators.facts import current_facts
from starshape.sources.warehouse import Warehouse


def adjusted_grade_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The adjusted grade of every history, course and professor over current usable grades.

    A plain average favours those who met easy courses or mild professors.
    Here each grade is the mean plus one effect of its history, course and
    professor, all fitted together and drawn towards zero where there are few grades.
    """
    columns = ["academic_history_id", "course_id", "professor_id", "grade"]
    grades = current_facts(Warehouse(spark, source_dir).grade_facts, columns, nan_lowest=True).where(is_usable_grade("grade"))
    mean = grades.agg(F.avg("grade")).first()[0] or 0.0
    effects = fit_effects(grades.withColumn("deviation", F.col("grade") - F.lit(mean)))
    return effects.select("kind", "id", "facts", (F.col("effect") + F.lit(mean)).alias("adjusted_grade"))
