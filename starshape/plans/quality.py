"""Data-quality reports and the fact quarantine.

The fact table arrives dirty: double loads, corrections, late rows, NaN and
out-of-scale grades, contradicting pass flags and orphan keys. These jobs
report each kind, and the quarantine sets aside the facts the migration drops
or cannot key, passing the rest on unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.functions.columns import GRADE_MAX, GRADE_MIN, PASS_MARK, is_usable_grade, is_valid_grade, utc_date
from starshape.functions.text import fold_text
from starshape.operators.facts import FACT_COLUMNS
from starshape.operators.star import CELL_KEY, join_term_dates
from starshape.session import run_folder, session_conf
from starshape.sources.warehouse import Warehouse


def fact_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows loaded more than once, identical in every column, with their copy count.

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    facts = Warehouse(spark, source_dir).grade_facts
    return (facts.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def program_mismatch_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose recorded program differs from their academic history's program."""
    wh = Warehouse(spark, source_dir)
    hist = wh.academic_histories.select("academic_history_id",
                                        F.col("program_id").alias("history_program_id"))
    facts = wh.grade_facts.select("student_id", "academic_history_id", "course_id", "group_id",
                                  "grade_date_id", F.col("program_id").alias("fact_program_id"))
    return (facts.join(hist, "academic_history_id", "inner")
            .where(~F.col("fact_program_id").eqNullSafe(F.col("history_program_id")))
            .select("student_id", "academic_history_id", "course_id", "group_id", "grade_date_id",
                    "fact_program_id", "history_program_id"))


def students_without_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students with no grade fact at all, with their number of academic histories."""
    wh = Warehouse(spark, source_dir)
    with_facts = wh.grade_facts.select("student_id").distinct()
    lonely = wh.students.select("student_id", "name").join(with_facts, "student_id", "left_anti")
    histories = wh.academic_histories.groupBy("student_id").agg(F.count("*").alias("histories"))
    return (lonely.join(histories, "student_id", "left")
            .select("student_id", "name",
                    F.coalesce(F.col("histories"), F.lit(0)).cast("bigint").alias("histories")))


def grade_range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose grade is NaN or outside the 0.0 to 5.0 scale; a null grade is no violation."""
    facts = Warehouse(spark, source_dir).grade_facts
    g = F.col("grade")
    issue = (F.when(F.isnan(g), "nan")
             .when((g < GRADE_MIN) | (g > GRADE_MAX), "out_of_range"))
    return (facts.select("student_id", "academic_history_id", "course_id", "group_id",
                         "grade_date_id", "grade", "recorded_at", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def approval_flag_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose approved flag contradicts their usable grade under the 3.0 pass mark."""
    facts = Warehouse(spark, source_dir).grade_facts
    expected = F.when(F.col("grade") >= PASS_MARK, 1).otherwise(0)
    return (facts.where(is_usable_grade("grade") & F.col("approved").isNotNull())
            .select("student_id", "academic_history_id", "course_id", "group_id", "grade_date_id",
                    "grade", "approved", expected.cast("int").alias("expected"))
            .where(F.col("approved") != F.col("expected")))


def retaken_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses an academic history took in two or more distinct terms: attempts, years, best grade.

    Few facts share a history and course, so they are dealt out by history before grouping, over tasks that
    grow in number with the table; hash tables over whole input files would grow with these.
    """
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(
        wh.grade_facts.select("academic_history_id", "course_id", "student_id", "grade_date_id", "grade"),
        wh.term_dates)
    term = F.col("year") * 10 + F.col("semester")
    per_course = (facts.repartition(wh.fact_tasks(), "academic_history_id").groupBy("academic_history_id", "course_id")
                  .agg(F.count_distinct("year", "semester").alias("attempts"),
                       F.min(term).alias("_first"), F.max(term).alias("_last"),
                       F.max(F.when(is_usable_grade("grade"), F.col("grade"))).alias("best_grade"),
                       F.max("student_id").alias("student_id")))
    return (per_course.where(F.col("attempts") >= 2)
            .select("academic_history_id", "course_id", "student_id", "attempts",
                    (F.floor(F.col("_first") / 10)).cast("int").alias("first_year"),
                    (F.floor(F.col("_last") / 10)).cast("int").alias("last_year"),
                    "best_grade"))


def course_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Courses whose group rows disagree on code, name, credits or hourly intensity (exact compare)."""
    groups = Warehouse(spark, source_dir).course_groups
    variant = F.struct("sia_code", "name", "credits", "hourly_intensity")
    return (groups.groupBy("course_id")
            .agg(F.array_sort(F.collect_set("name")).alias("names"),
                 F.count_distinct(variant).alias("variants"))
            .where(F.col("variants") > 1))


def students_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students per folded city key (case, surrounding spaces, accents and composition ignored).

    Distinct raw spellings are counted first, so the folding UDF sees each
    spelling once rather than every student.
    """
    students = Warehouse(spark, source_dir).students
    spellings = students.groupBy("city").agg(F.count("*").alias("_n"))
    keyed = spellings.withColumn("city_key", fold_text(F.col("city")))
    return (keyed.groupBy("city_key")
            .agg(F.sum("_n").cast("bigint").alias("students"),
                 F.count("city").alias("spellings")))


def histories_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Academic histories per program and normalized status, with how many are still open."""
    histories = Warehouse(spark, source_dir).academic_histories
    key = F.lower(F.regexp_replace(F.col("status"), r"^\s+|\s+$", ""))
    return (histories.groupBy("program_id", key.alias("status_key"))
            .agg(F.count("*").alias("histories"),
                 F.count_if(F.col("end_date").isNull()).alias("open")))


def grade_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells recorded with two or more distinct grades: versions, first and last grade entered."""
    facts = Warehouse(spark, source_dir).grade_facts.where(is_valid_grade("grade"))
    first = F.min_by(F.struct("grade", "recorded_at"), F.struct(F.col("recorded_at"), -F.col("grade")))
    last = F.max_by(F.struct("grade", "recorded_at"), F.struct("recorded_at", "grade"))
    cells = (facts.groupBy(*CELL_KEY)
             .agg(F.max("student_id").alias("student_id"),
                  F.count_distinct("grade").alias("versions"),
                  first.alias("_f"), last.alias("_l"))
             .where(F.col("versions") >= 2))
    return cells.select(*CELL_KEY, "student_id", "versions",
                        F.col("_f.grade").alias("first_grade"),
                        F.col("_f.recorded_at").alias("first_recorded_at"),
                        F.col("_l.grade").alias("last_grade"),
                        F.col("_l.recorded_at").alias("last_recorded_at"))


def late_grade_audit(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Grades entered more than ``days`` days after the end of their term (UTC calendar dates)."""
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(
        wh.grade_facts.select("student_id", "academic_history_id", "course_id", "group_id",
                              "grade_date_id", "recorded_at"), wh.term_dates)
    term_end = F.make_date(F.col("year"), F.when(F.col("semester") == 1, 6).otherwise(12),
                           F.when(F.col("semester") == 1, 30).otherwise(31))
    late = F.datediff(utc_date("recorded_at"), F.col("term_end"))
    return (facts.withColumn("term_end", term_end)
            .withColumn("days_late", late.cast("int"))
            .where(F.col("days_late") > days)
            .select("student_id", "academic_history_id", "course_id", "group_id", "grade_date_id",
                    "recorded_at", "term_end", "days_late"))


QUARANTINE_REASONS = ("unknown_date", "unknown_group", "unknown_student", "unknown_history", "null_key")


def checked_facts(wh: Warehouse) -> DataFrame:
    """Every fact unchanged, with the ``reasons`` why it cannot be migrated; none for a clean one.

    Each check is a left join on a dimension's key, which adds a flag and never
    duplicates a fact, because dimension keys are unique.
    """
    facts = wh.grade_facts
    dates = wh.term_dates.select(F.col("date_id").alias("grade_date_id"), F.lit(True).alias("_date"))
    groups = wh.course_groups.select("course_id", "group_id", F.lit(True).alias("_group")).distinct()
    students = wh.students.select("student_id", F.lit(True).alias("_student"))
    histories = wh.academic_histories.select("academic_history_id", F.lit(True).alias("_history"))
    flagged = (facts.join(dates, "grade_date_id", "left")
               .join(groups, ["course_id", "group_id"], "left")
               .join(students, "student_id", "left")
               .join(histories, "academic_history_id", "left"))
    null_key = (F.col("program_id").isNull() | F.col("student_id").isNull()
                | F.col("academic_history_id").isNull())
    reasons = F.filter(F.array(
        F.when(F.col("_date").isNull(), F.lit("unknown_date")),
        F.when(F.col("_group").isNull(), F.lit("unknown_group")),
        F.when(F.col("_student").isNull(), F.lit("unknown_student")),
        F.when(F.col("_history").isNull(), F.lit("unknown_history")),
        F.when(null_key, F.lit("null_key")),
    ), lambda r: r.isNotNull())
    return flagged.select(*FACT_COLUMNS, reasons.alias("reasons"))


def fact_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write all checked facts once, in a folder for clean ones and one for the quarantine.

    Returns the quarantine as read back: one row per fact and failed check.
    """
    root = target or run_folder(spark, "fact_quarantine")
    checked = checked_facts(Warehouse(spark, source_dir))
    # Both folders are written side by side; otherwise each task would first sort its facts by folder.
    with session_conf(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        checked.withColumn("clean", F.size("reasons") == 0).write.mode("overwrite").partitionBy("clean").parquet(root)
    stored = spark.read.schema(checked.schema.add("clean", "boolean")).parquet(root)
    return stored.where("NOT clean").select(*FACT_COLUMNS, F.explode("reasons").alias("reason"))
