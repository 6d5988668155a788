"""Wide grade layouts: the star schema pivoted to one float column per course.

Three layouts hold the same grades under different keys, one per access path:

- ``program``: partitioned by ``program_id``, clustered by student, history,
  term and group (one row per K6).
- ``term``: partitioned by ``year, semester``, clustered by program, student,
  history and group (one row per K6).
- ``student``: bucketed by ``student_id``, sorted by student, history,
  program and term; the groups of one term are merged cell by cell (one row
  per K5).

The joined grades are stored first, as narrow cells (key, column name, grade).
Each layout is built from these files: one exchange of narrow rows on the
layout's own order, then a pivot in place. A wide row, most of whose cells are
empty, is never shuffled, and a lost executor costs one stage, not the whole
migration.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshape.functions.columns import require_not_null, utc_timestamp
from starshape.operators.star import K5, K6, grades_long
from starshape.operators.wide import (
    CatalogCourse,
    catalog_courses,
    cell_maps,
    cells_map,
    collapse_to_key,
    pivot_wide,
    upsert_cells,
)
from starshape.session import cache_folder, path_exists, read_marker, run_folder, session_conf, write_marker
from starshape.sources.warehouse import Warehouse

KEY_TYPES: dict[str, T.DataType] = {
    "program_id": T.LongType(), "student_id": T.LongType(), "academic_history_id": T.LongType(),
    "year": T.IntegerType(), "semester": T.IntegerType(), "group_id": T.LongType(),
}
CELLS_SCHEMA = T.StructType([*[T.StructField(k, t, True) for k, t in KEY_TYPES.items()],
                             T.StructField("column_name", T.StringType(), True), T.StructField("grade", T.FloatType(), True)])
STUDENT_KEY = ("student_id", "academic_history_id", "program_id", "year", "semester")
DATABASE = "grades_wide"
# Folder of a student layout that can be updated bucket by bucket.
BUCKET = "bucket"
BUCKET_JOIN = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# One column per course makes generated methods that are too long for the JIT (over 8,000 bytes); split them.
# Cells sorted by a layout's order are grouped as they stream by, without a hash table of all keys.
WIDE_CODEGEN = {"spark.sql.codegen.methodSplitThreshold": "256", "spark.sql.codegen.hugeMethodLimit": "8000",
                "spark.sql.execution.replaceHashWithSortAgg": "true"}


@dataclass(frozen=True)
class Layout:
    """How one wide layout is placed, ordered and keyed."""

    name: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = field(default=())

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.partition_by, *self.cluster_by)


PROGRAM = Layout("program", K6, partition_by=("program_id",),
                 cluster_by=("student_id", "academic_history_id", "year", "semester", "group_id"))
TERM = Layout("term", K6, partition_by=("year", "semester"),
              cluster_by=("program_id", "student_id", "academic_history_id", "group_id"))
STUDENT = Layout("student", K5, bucket_by=("student_id",), sort_by=STUDENT_KEY)
LAYOUTS = (PROGRAM, TERM, STUDENT)


def wide_schema(value_columns: Sequence[str], keys: Sequence[str] = K6) -> T.StructType:
    """Six integer keys (or the given ones), then one nullable float per course."""
    fields = [T.StructField(k, KEY_TYPES[k], True) for k in keys]
    fields += [T.StructField(n, T.FloatType(), True) for n in value_columns]
    return T.StructType(fields)


def checked_long(facts: DataFrame, term_dates: DataFrame, course_groups: DataFrame) -> DataFrame:
    """Long grade rows whose key columns fail the query when null."""
    long = grades_long(facts, term_dates, course_groups)
    return long.select(
        *[require_not_null(k, f"null key in column {k}").alias(k) for k in K6],
        require_not_null("course_id", "null key in column course_id").alias("course_id"),
        "column_name", "grade")


def wide_rows(wh: Warehouse, courses: Sequence[CatalogCourse] | None = None,
              on_duplicate: str = "max", facts: DataFrame | None = None,
              layout: Layout | None = None) -> DataFrame:
    """The pivot: one row per K6 with one float cell per catalog course.

    A cell is the largest non-null grade of its long rows (NaN counts as null)
    when ``on_duplicate="max"``; ``"error"`` rejects repeated cells instead.
    With a ``layout`` ordered on the K6 columns, the long rows are
    range-partitioned on that order before the pivot: it runs inside those
    ranges and the wide rows come out placed and sorted for the
    layout's write, one shuffle in all (see ``write_partitioned(placed=True)``).
    """
    courses = courses if courses is not None else catalog_courses(wh.course_groups)
    facts = facts if facts is not None else wh.grade_facts
    cells = checked_long(facts, wh.term_dates, wh.course_groups)
    return wide_rows_of(cells, [c.column_name for c in courses], on_duplicate, layout, wh.fact_tasks())


def wide_rows_of(cells: DataFrame, value_columns: Sequence[str], on_duplicate: str = "max",
                 layout: Layout | None = None, tasks: int | None = None) -> DataFrame:
    """``wide_rows`` from narrow cells: K6, ``column_name`` and ``grade``."""
    if layout is None:
        return pivot_wide(cells, K6, "column_name", "grade", value_columns, on_duplicate)
    if set(layout.order) != set(K6):
        raise ValueError(f"layout {layout.name} is not ordered on the K6 columns")
    cells = cells.repartitionByRange(tasks or _tasks(cells.sparkSession), *layout.order)
    wide = pivot_wide(cells, layout.order, "column_name", "grade", value_columns, on_duplicate, placed=True)
    return wide.select(*K6, *value_columns)


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cluster_rows(df: DataFrame, layout: Layout, num_partitions: int | None = None) -> DataFrame:
    """Range-partition on the layout's full order and sort each task's rows by it.

    Ranges split a large partition value (a big program, a whole term) over
    several tasks, and each written file is ordered by the clustering key.
    """
    n = num_partitions or _tasks(df.sparkSession)
    return df.repartitionByRange(n, *layout.order).sortWithinPartitions(*layout.order)


def write_partitioned(wide: DataFrame, layout: Layout, path: str, placed: bool = False) -> None:
    """Write a partitioned layout, replacing everything at ``path`` (static overwrite).

    ``placed=True`` means ``wide`` is already range-partitioned and sorted on the
    layout's order (``wide_rows(layout=...)``).
    """
    rows = wide if placed else cluster_rows(wide, layout)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*layout.partition_by).parquet(path))


def write_by_term(wide: DataFrame, path: str, placed: bool = False) -> None:
    write_partitioned(wide, TERM, path, placed)


def write_by_program(wide: DataFrame, path: str, placed: bool = False) -> None:
    write_partitioned(wide, PROGRAM, path, placed)


def table_name(path: str, layout: Layout = STUDENT) -> str:
    tag = hashlib.sha1(path.encode()).hexdigest()[:12]
    return f"{DATABASE}.{layout.name}_layout_{tag}"


def ensure_database(spark: SparkSession, location: str | None = None) -> None:
    """Create the layouts' namespace if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}{where}")


def student_rows(cells: DataFrame, value_columns: Sequence[str], buckets: int | None = None) -> DataFrame:
    """K5 rows from narrow cells: the groups of one term merged, the largest group with a value wins.

    With ``buckets`` the cells are dealt by ``student_id`` into as many tasks, as
    ``write_by_student`` needs them.
    """
    if buckets:
        cells = cells.repartition(buckets, "student_id")
    merged = collapse_to_key(cells, K5, "group_id", "column_name", "grade", value_columns, placed=bool(buckets))
    return merged.select(*STUDENT_KEY, "group_id", *value_columns)


def write_by_student(rows: DataFrame, path: str, buckets: int, name: str | None = None, placed: bool = False) -> str:
    """Store K5 rows bucketed by ``student_id`` and sorted by the student key.

    Rows are hash-partitioned into exactly ``buckets`` tasks first (``placed``:
    they already are), so each task writes one file per bucket instead of one per
    bucket and task. Returns the catalog table name.
    """
    spark = rows.sparkSession
    ensure_database(spark)
    name = name or table_name(path)
    rows = rows if placed else rows.repartition(buckets, "student_id")
    (rows.write.mode("overwrite")
     .bucketBy(buckets, "student_id").sortBy(*STUDENT_KEY)
     .option("path", path).format("parquet").saveAsTable(name))
    return name


def register_student_table(spark: SparkSession, path: str, value_columns: Sequence[str],
                           buckets: int, name: str | None = None) -> str:
    """Register stored student-layout files as a bucketed catalog table (if not yet known)."""
    ensure_database(spark)
    name = name or table_name(path)
    schema = wide_schema(value_columns, (*STUDENT_KEY, "group_id"))
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"CLUSTERED BY (student_id) SORTED BY ({', '.join(STUDENT_KEY)}) INTO {buckets} BUCKETS "
        f"LOCATION '{path}'")
    return name


def read_partitioned(spark: SparkSession, path: str, value_columns: Sequence[str]) -> DataFrame:
    """Read a partitioned layout with declared types, in stored column order."""
    schema = wide_schema(value_columns)
    return spark.read.schema(schema).parquet(path).select(*K6, *value_columns)


def layout_cells(df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]) -> DataFrame:
    """A wide layout with its course columns folded into ``cells: map<string,float>``."""
    return df.select(*keys, cells_map(value_columns).alias("cells"))


@dataclass
class StoredLayouts:
    """Handles on the three layouts written under ``root``."""

    spark: SparkSession
    root: str
    value_columns: list[str]
    buckets: int

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def term_path(self) -> str:
        return f"{self.root}/term"

    @property
    def program_path(self) -> str:
        return f"{self.root}/program"

    @property
    def student_path(self) -> str:
        return f"{self.root}/student"

    def cells(self) -> DataFrame:
        """The narrow cells that all layouts are built from, one per matched fact."""
        return self.spark.read.schema(CELLS_SCHEMA).parquet(self.cells_path)

    def term_maps(self) -> DataFrame:
        """K6 rows with their filled cells as a map, from the narrow cells alone; see ``store_cells``."""
        return cell_maps(self.cells(), K6, "column_name", "grade")

    def student_maps(self) -> DataFrame:
        """K5 rows, groups merged, with their filled cells as a map, from the narrow cells alone."""
        return cell_maps(self.cells(), K5, "column_name", "grade", "group_id").select(*STUDENT_KEY, "group_id", "cells")

    def term(self) -> DataFrame:
        return read_partitioned(self.spark, self.term_path, self.value_columns)

    def program(self) -> DataFrame:
        return read_partitioned(self.spark, self.program_path, self.value_columns)

    def student(self) -> DataFrame:
        name = register_student_table(self.spark, self.student_path, self.value_columns, self.buckets)
        return self.spark.table(name).select(*STUDENT_KEY, "group_id", *self.value_columns)


def default_buckets(wh: Warehouse) -> int:
    """Buckets of the student layout: they grow in number with the facts, not in size."""
    return wh.fact_tasks()


def store_cells(wh: Warehouse, target: str, buckets: int | None = None, facts: DataFrame | None = None) -> StoredLayouts:
    """Store only the narrow cells under ``target``.

    With thousands of courses this is the whole migration: ``term_maps`` and ``student_maps``
    read these cells, and no table gets a column per course.
    """
    names = [c.column_name for c in catalog_courses(wh.course_groups)]
    stored = StoredLayouts(wh.spark, target, names, buckets or default_buckets(wh))
    facts = facts if facts is not None else wh.grade_facts
    # Grades are stored as the layouts hold them: every layout shuffles these cells, and a float takes less room.
    cells = checked_long(facts, wh.term_dates, wh.course_groups).drop("course_id").withColumn("grade", F.col("grade").cast(T.FloatType()))
    cells.write.mode("overwrite").parquet(stored.cells_path)
    return stored


def migrate_wide(wh: Warehouse, target: str, on_duplicate: str = "max",
                 buckets: int | None = None, facts: DataFrame | None = None) -> StoredLayouts:
    """The whole wide migration: star schema to three stored layouts under ``target``.

    Each layout is replaced as a whole, so a rerun over the same source
    leaves identical layouts. Fails on a null key or on two courses mapping
    to one column name.
    """
    stored = store_cells(wh, target, buckets, facts)
    return load_layouts(stored.cells(), stored, on_duplicate)


def load_layouts(cells: DataFrame, stored: StoredLayouts, on_duplicate: str = "max",
                 layouts: Sequence[Layout] = LAYOUTS) -> StoredLayouts:
    """Build the layouts (all three, or those given) from narrow cells, replacing their contents.

    Each layout shuffles the cells once, on its own order, and pivots them where
    they land. Each commits on its own; a rerun repairs a partial load because
    every write replaces its layout whole.
    """
    names = stored.value_columns
    with session_conf(stored.spark, WIDE_CODEGEN):
        if TERM in layouts:
            write_by_term(wide_rows_of(cells, names, on_duplicate, TERM, stored.buckets), stored.term_path, placed=True)
        if PROGRAM in layouts:
            write_by_program(wide_rows_of(cells, names, on_duplicate, PROGRAM, stored.buckets), stored.program_path, placed=True)
        if STUDENT in layouts:
            write_by_student(student_rows(cells, names, stored.buckets), stored.student_path, stored.buckets,
                             table_name(stored.student_path), placed=True)
    return stored


def _layout_meta(text: str | None) -> dict | None:
    """The course columns and bucket count a completion marker records, if it is readable."""
    try:
        meta = json.loads(text) if text else None
    except ValueError:
        return None
    if not isinstance(meta, dict) or "value_columns" not in meta or "buckets" not in meta:
        return None
    return meta


def stored_layouts(spark: SparkSession, source_dir: str, layouts: Sequence[Layout] = LAYOUTS) -> StoredLayouts:
    """The layouts of this source snapshot, each built when first asked for and then reused.

    Lookups and averages read stored layouts, as they would in production; the
    layouts are rebuilt when the source files change. All are built from the same
    stored cells, whose completion marker records the course columns and bucket
    count, so a read needs no catalog job.
    """
    wh = Warehouse(spark, source_dir)
    fingerprint = wh.fingerprint(("grade_facts", "term_dates", "course_groups"))
    root = cache_folder(spark, "wide_layouts", fingerprint)
    marker = f"{root}/_CELLS"
    meta = _layout_meta(read_marker(spark, marker))
    if meta is not None:
        stored = StoredLayouts(spark, root, list(meta["value_columns"]), int(meta["buckets"]))
    else:
        stored = store_cells(wh, root)
        write_marker(spark, marker, json.dumps({"value_columns": stored.value_columns,
                                                "buckets": stored.buckets}))
    for layout in layouts:
        built = f"{root}/_BUILT_{layout.name}"
        if not path_exists(spark, built):
            load_layouts(stored.cells(), stored, layouts=[layout])
            write_marker(spark, built)
    return stored


# ---------------------------------------------------------------------------
# Jobs over (spark, source_dir)
# ---------------------------------------------------------------------------


def wide_migration(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the three stored layouts and report rows, filled cells and course columns of each."""
    wh = Warehouse(spark, source_dir)
    stored = migrate_wide(wh, target or run_folder(spark, "wide_migration"))
    return layout_summary(stored)


def layout_summary(stored: StoredLayouts) -> DataFrame:
    """Per stored layout: row count, non-null cell count and number of course columns."""
    names = stored.value_columns
    parts = []
    for label, df in (("program", stored.program()), ("term", stored.term()),
                      ("student", stored.student())):
        filled = sum((F.count(F.col(n)) for n in names), F.lit(0).cast("bigint"))
        course_columns = sum(1 for f in df.schema.fields
                             if f.name not in KEY_TYPES and isinstance(f.dataType, T.FloatType))
        parts.append(df.agg(F.count("*").alias("rows"), filled.alias("filled_cells"))
                     .select(F.lit(label).alias("layout"), "rows", "filled_cells",
                             F.lit(course_columns).cast("int").alias("course_columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def term_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored term layout, cells folded into a map of the filled ones."""
    stored = stored_layouts(spark, source_dir, [TERM])
    return layout_cells(stored.term(), K6, stored.value_columns)


def program_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored program layout, cells folded into a map of the filled ones."""
    stored = stored_layouts(spark, source_dir, [PROGRAM])
    return layout_cells(stored.program(), K6, stored.value_columns)


def student_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored student layout (one row per K5), cells folded into a map."""
    stored = stored_layouts(spark, source_dir, [STUDENT])
    return layout_cells(stored.student(), (*STUDENT_KEY, "group_id"), stored.value_columns)


def create_wide_table(spark: SparkSession, name: str, value_columns: Sequence[str],
                      location: str, database_location: str | None = None) -> DataFrame:
    """Create the namespace and a wide grades table if absent; return the table.

    An existing table is left exactly as it is (no columns are added).
    """
    ensure_database(spark, database_location)
    schema = wide_schema(value_columns)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {DATABASE}.{name} ({cols}) USING parquet LOCATION '{location}'")
    return spark.table(f"{DATABASE}.{name}")


def table_columns(df: DataFrame) -> DataFrame:
    """A table's columns: 1-based position, name and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def wide_table_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a wide grades table for the catalog (if absent) and list its columns."""
    wh = Warehouse(spark, source_dir)
    names = [c.column_name for c in catalog_courses(wh.course_groups)]
    folder = run_folder(spark, "wide_table")
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    table = create_wide_table(spark, f"grades_{tag}", names, f"{folder}/table")
    return table_columns(table)


def reload_table(wide: DataFrame, layout: Layout, path: str, placed: bool = False) -> None:
    """Empty a partitioned layout and load it again; partitions absent from ``wide`` disappear."""
    write_partitioned(wide, layout, path, placed)


def layout_reload(spark: SparkSession, source_dir: str, target: str | None = None,
                  from_date_id: int = 20180101) -> DataFrame:
    """Store the term layout of all facts, then reload it from the extract of facts on or after a date."""
    wh = Warehouse(spark, source_dir)
    courses = catalog_courses(wh.course_groups)
    names = [c.column_name for c in courses]
    path = f"{target or run_folder(spark, 'layout_reload')}/term"
    reload_table(wide_rows(wh, courses, layout=TERM), TERM, path, placed=True)
    extract = wh.grade_facts.where(F.col("grade_date_id") >= from_date_id)
    reload_table(wide_rows(wh, courses, facts=extract, layout=TERM), TERM, path, placed=True)
    return layout_cells(read_partitioned(spark, path, names), K6, names)


def student_layout_of(wh: Warehouse, courses: Sequence[CatalogCourse], facts: DataFrame) -> DataFrame:
    """The student layout (K5 rows, merged groups) of the given facts, not stored."""
    cells = checked_long(facts, wh.term_dates, wh.course_groups)
    return student_rows(cells, [c.column_name for c in courses])


def write_student_buckets(rows: DataFrame, path: str, buckets: int, name: str, placed: bool = False) -> None:
    """Store K5 rows like ``write_by_student``, with a folder for each bucket, so that buckets can be replaced one by one."""
    ensure_database(rows.sparkSession)
    rows = rows if placed else rows.repartition(buckets, "student_id")
    (rows.withColumn(BUCKET, F.pmod(F.hash("student_id"), F.lit(buckets))).write.mode("overwrite")
     .partitionBy(BUCKET).bucketBy(buckets, "student_id").sortBy(*STUDENT_KEY)
     .option("path", path).format("parquet").saveAsTable(name))


def _stored_buckets(spark: SparkSession, name: str) -> set[int]:
    return {int(r.partition.partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def merged_buckets(existing: DataFrame, incoming: DataFrame, value_columns: Sequence[str], touched: set[int]) -> DataFrame:
    """The touched buckets with ``incoming`` merged in. Both sides are bucketed alike, so neither is shuffled."""
    old = existing.where(F.col(BUCKET).isin(*touched)).drop(BUCKET)
    merged = upsert_cells(old, incoming.drop(BUCKET), STUDENT_KEY, value_columns, ["group_id"])
    return merged.select(*STUDENT_KEY, "group_id", *value_columns)


def upsert_student_layout(spark: SparkSession, table: str, incoming: DataFrame,
                          value_columns: Sequence[str], target: str, version: str,
                          buckets: int) -> str:
    """Merge ``incoming`` K5 rows into a table of ``write_student_buckets``, rewriting only the buckets they touch.

    The merged buckets are written to a new location first; only then is the
    table pointed at them, bucket by bucket, so readers see each bucket as it was
    or as it is now, never a partial one. All other buckets keep their files. A
    run that broke off is repaired by running it again. New course columns widen
    the stored schema.
    """
    existing = spark.table(table)
    existing_values = [c for c in existing.columns if c not in KEY_TYPES and c != BUCKET]
    all_values = list(dict.fromkeys([*existing_values, *value_columns]))
    staged, arrived = f"{table}_{version}", f"{table}_{version}_incoming"
    write_student_buckets(incoming, f"{target}/{version}-incoming", buckets, arrived)
    touched = _stored_buckets(spark, arrived)
    if touched:
        # Both sides meet on their buckets instead of the full key.
        with session_conf(spark, BUCKET_JOIN):
            merged = merged_buckets(existing, spark.table(arrived), all_values, touched)
            write_student_buckets(merged, f"{target}/{version}", buckets, staged, placed=True)
        added = [c for c in all_values if c not in existing_values]
        if added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{c}` float' for c in added)})")
        known = _stored_buckets(spark, table)
        for bucket in sorted(touched):
            place, location = f"PARTITION ({BUCKET}={bucket})", f"LOCATION '{target}/{version}/{BUCKET}={bucket}'"
            spark.sql(f"ALTER TABLE {table} {place} SET {location}" if bucket in known else f"ALTER TABLE {table} ADD {place} {location}")
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {staged}")
    spark.sql(f"DROP TABLE {arrived}")
    return table


def wide_upsert_load(spark: SparkSession, source_dir: str, cutoff: str = "2022-01-01 00:00:00",
                     target: str | None = None) -> DataFrame:
    """Existing layout from grades recorded before ``cutoff``; upsert those recorded at or after it."""
    wh = Warehouse(spark, source_dir)
    courses = catalog_courses(wh.course_groups)
    names = [c.column_name for c in courses]
    buckets = default_buckets(wh)
    root = target or run_folder(spark, "wide_upsert")
    moment = utc_timestamp(cutoff)
    before = wh.grade_facts.where(F.col("recorded_at") < moment)
    after = wh.grade_facts.where(F.col("recorded_at") >= moment)
    table = table_name(root)
    write_student_buckets(student_layout_of(wh, courses, before), f"{root}/v0", buckets, table)
    upsert_student_layout(spark, table, student_layout_of(wh, courses, after), names, root, "v1", buckets)
    current = spark.table(table)
    values = [c for c in current.columns if c not in KEY_TYPES and c != BUCKET]
    return layout_cells(current, (*STUDENT_KEY, "group_id"), values)
