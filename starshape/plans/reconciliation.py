"""Proof that a migration lost nothing: every fact traced to what the written targets hold.

Each fact is matched with the dimensions once. What a target should drop or
cannot hold follows from that; what it does hold is counted in its written files.
The rest of the facts must share a stored value with another one, so a count
below zero shows that a target lost or invented values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.functions.columns import is_valid_grade
from starshape.operators.wide import CatalogCourse, catalog_courses
from starshape.plans.documents import (COLLECTION_SCHEMAS, FLAT_GRADE_SCHEMA, STUDENT_GROUPING_FIELDS, first_grades,
                                       flat_documents_of, student_documents_of)
from starshape.plans.layouts import StoredLayouts, migrate_wide
from starshape.session import run_folder
from starshape.sources.jsonl import read_collection, write_jsonl
from starshape.sources.warehouse import Warehouse

LAYOUT_TARGETS = ("program", "term", "student")
COLLECTION_TARGETS = ("students", "alt_grades")
COLUMNS = ("target", "course_id", "facts", "unmatched", "excluded", "merged", "stored")


def expected_losses(wh: Warehouse) -> DataFrame:
    """Per target and course: all facts, those its joins drop, and matched ones that it cannot hold."""
    def known(table: DataFrame, flag: str, *keys: str) -> DataFrame:
        return table.select(*keys, F.lit(True).alias(flag)).distinct()

    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in STUDENT_GROUPING_FIELDS])
    matched = (wh.grade_facts.select("course_id", "group_id", "grade_date_id", "student_id", "academic_history_id", "grade")
               .join(known(wh.term_dates.withColumnRenamed("date_id", "grade_date_id"), "dated", "grade_date_id"), "grade_date_id", "left")
               .join(known(wh.course_groups, "grouped", "course_id", "group_id"), ["course_id", "group_id"], "left"))
    # Only what is found out about a fact goes on to the larger dimensions, in tasks that grow in number with the facts.
    tasks = wh.fact_tasks()
    traced = (matched.select("course_id", "student_id", "academic_history_id", F.col("dated").isNotNull().alias("dated"),
                             F.col("grouped").isNotNull().alias("grouped"), is_valid_grade("grade").alias("graded"))
              .repartition(tasks, "academic_history_id")
              .join(known(wh.academic_histories, "enrolled", "academic_history_id"), "academic_history_id", "left")
              .groupBy("academic_history_id", "student_id", "course_id", "dated", "grouped", "graded", "enrolled").agg(F.count("*").alias("n"))
              .drop("academic_history_id").repartition(tasks, "student_id")
              .join(wh.students.select("student_id", complete.alias("complete")), "student_id", "left"))
    in_layout = F.col("dated") & F.col("grouped")
    in_documents = F.col("grouped") & F.col("enrolled").isNotNull() & F.col("complete").isNotNull()

    def facts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    counts = traced.groupBy("course_id").agg(
        F.sum("n").alias("facts"),
        facts(~in_layout).alias("layout_unmatched"), facts(in_layout & ~F.col("graded")).alias("layout_excluded"),
        facts(~in_documents).alias("document_unmatched"), facts(in_documents & ~F.col("complete")).alias("left_out"))

    def losses(target: str, unmatched: str, excluded: Column) -> Column:
        return F.struct(F.lit(target).alias("target"), F.col(unmatched).alias("unmatched"), excluded.alias("excluded"))

    targets = [losses(t, "layout_unmatched", F.col("layout_excluded")) for t in LAYOUT_TARGETS]
    targets += [losses("students", "document_unmatched", F.col("left_out")),
                losses("alt_grades", "document_unmatched", F.lit(0).cast("long"))]
    rows = counts.select("course_id", "facts", F.explode(F.array(*targets)).alias("t"))
    return rows.select("t.target", "course_id", "facts", "t.unmatched", "t.excluded")


def filled_cells(layout: DataFrame, courses: list[CatalogCourse]) -> DataFrame:
    """Non-null cells of a wide layout per course."""
    if not courses:
        return layout.sparkSession.createDataFrame([], "course_id long, stored long")
    counts = layout.agg(*[F.count(c.column_name).alias(c.column_name) for c in courses])
    pairs = F.array(*[F.struct(F.lit(c.course_id).cast("long").alias("course_id"), F.col(c.column_name).alias("stored")) for c in courses])
    return counts.select(F.explode(pairs).alias("c")).select("c.*").groupBy("course_id").agg(F.sum("stored").alias("stored"))


def write_targets(wh: Warehouse, target: str) -> tuple[StoredLayouts, dict[str, str]]:
    """Write the three layouts and the two collections of grades under ``target``."""
    stored = migrate_wide(wh, f"{target}/layouts")
    paths = {name: f"{target}/{name}" for name in COLLECTION_TARGETS}
    write_jsonl(flat_documents_of(first_grades(wh)), paths["alt_grades"])
    write_jsonl(student_documents_of(read_collection(wh.spark, paths["alt_grades"], FLAT_GRADE_SCHEMA), wh.fact_tasks()), paths["students"])
    return stored, paths


def stored_values(stored: StoredLayouts, paths: dict[str, str], courses: list[CatalogCourse]) -> DataFrame:
    """What each written target holds per course, counted in its files."""
    held = {name: filled_cells(getattr(stored, name)(), courses) for name in LAYOUT_TARGETS}
    docs = {name: read_collection(stored.spark, paths[name], COLLECTION_SCHEMAS[name]) for name in COLLECTION_TARGETS}
    entries = (docs["students"].select(F.explode("academic_histories.grades").alias("grades"))
               .select(F.explode("grades.course_id").alias("course_id")))
    for name, rows in (("students", entries), ("alt_grades", docs["alt_grades"])):
        held[name] = rows.groupBy("course_id").agg(F.count(F.lit(1)).alias("stored"))
    return reduce(DataFrame.unionByName, [rows.withColumn("target", F.lit(name)) for name, rows in held.items()])


def reconcile(wh: Warehouse, stored: StoredLayouts, paths: dict[str, str]) -> DataFrame:
    """The ledger of written targets: every fact is unmatched, excluded, merged or stored."""
    ledger = expected_losses(wh).join(stored_values(stored, paths, catalog_courses(wh.course_groups)), ["target", "course_id"], "left")
    held = F.coalesce("stored", F.lit(0).cast("long"))
    return ledger.withColumn("stored", held).withColumn(
        "merged", F.col("facts") - F.col("unmatched") - F.col("excluded") - F.col("stored")).select(*COLUMNS)


def migration_reconciliation(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write all five targets, then account for every fact in each of them, course by course."""
    wh = Warehouse(spark, source_dir)
    return reconcile(wh, *write_targets(wh, target or run_folder(spark, "reconciliation")))
