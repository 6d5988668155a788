"""Wide grade tables: catalog, pivot, merge, sparse cells and upserts.

A wide row holds the integer keys plus one nullable float column per catalog
course, named ``grades_<course_id>_<sia_code>``. The column list comes from the
course dimension, so a course without grades still has its column. The
catalog is the only data these operators bring to the Spark driver; it is
bounded by the number of courses, not by the number of facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshape.functions.columns import course_column_name

CELLS_AT_ONCE = 4


class DuplicateCellError(ValueError):
    """A strict pivot met two long rows for one wide cell."""


class ColumnNameCollisionError(ValueError):
    """Two catalog courses map to the same wide column name."""


@dataclass(frozen=True)
class CatalogCourse:
    course_id: int
    sia_code: str
    column_name: str


def course_catalog(course_groups: DataFrame) -> DataFrame:
    """Distinct ``(course_id, sia_code)`` pairs with their wide column name and position.

    ``position`` ranks the pairs by ``course_id`` then ``column_name``. If two
    pairs share a column name the query fails. The result has one row per
    course, so its single-partition window is bounded by the catalog size.
    """
    pairs = course_groups.select("course_id", "sia_code").distinct()
    named = pairs.withColumn("column_name", course_column_name("course_id", "sia_code"))
    clash = F.count("*").over(Window.partitionBy("column_name"))
    checked = named.withColumn(
        "column_name",
        F.when(clash > 1, F.raise_error(F.concat(
            F.lit("two catalog courses map to the wide column "), F.col("column_name"))))
        .otherwise(F.col("column_name")))
    position = F.row_number().over(Window.orderBy("course_id", "column_name"))
    return checked.select("course_id", "sia_code", "column_name", position.cast("int").alias("position"))


def catalog_courses(course_groups: DataFrame) -> list[CatalogCourse]:
    """The catalog on the driver, ordered by ``course_id`` then name; fails on collisions."""
    rows = (course_groups.select("course_id", "sia_code").distinct()
            .withColumn("column_name", course_column_name("course_id", "sia_code"))
            .collect())
    courses = sorted((CatalogCourse(r.course_id, r.sia_code, r.column_name) for r in rows),
                     key=lambda c: (c.course_id, c.column_name))
    seen: dict[str, CatalogCourse] = {}
    for course in courses:
        if course.sia_code is None or course.course_id is None:
            raise ColumnNameCollisionError(f"catalog course with a null key: {course}")
        if course.column_name in seen:
            raise ColumnNameCollisionError(
                f"courses {seen[course.column_name]} and {course} both map to {course.column_name}")
        seen[course.column_name] = course
    return courses


def pivot_wide(long: DataFrame, index: Sequence[str], column: str, value: str,
               columns: Sequence[str], on_duplicate: str = "error", placed: bool = False) -> DataFrame:
    """Long to wide: one row per ``index``, one float column per name in ``columns``.

    The filled cells of an index value are gathered as a small map and spread
    over the columns last, so that no grouping, sort or shuffle handles wide,
    nearly empty rows. The long rows are hash-partitioned on ``index`` first:
    one shuffle of narrow long rows.
    ``placed=True`` says the rows are already partitioned on columns of
    ``index`` only (such as a layout's range partitioning on its full order),
    so each index value sits in one task and no exchange is added; the wide rows
    then come sorted by ``index`` within each task.

    ``on_duplicate="error"`` fails when two long rows fill one cell; ``"max"``
    keeps the largest non-null value. Rows whose values are all null are kept,
    with every cell null.
    """
    if on_duplicate not in ("error", "max"):
        raise ValueError("on_duplicate must be 'error' or 'max'")
    maps = cell_maps(long, index, column, value, placed=placed, unique=on_duplicate == "error")
    if placed:
        maps = maps.sortWithinPartitions(*index)
    return maps.select(*index, *spread_cells(columns))


def spread_cells(columns: Sequence[str]) -> list[Column]:
    """The map ``cells`` as one column per name, null where it has no such cell."""
    return [F.col("cells").getItem(name).alias(name) for name in columns]


def duplicate_cells(long: DataFrame, index: Sequence[str], column: str,
                    value: str = "grade") -> DataFrame:
    """Wide cells that two or more long rows would fill: the rows a strict pivot rejects."""
    v = F.col(value)
    valid = F.when(v.isNotNull() & ~F.isnan(v), v)
    return (long.groupBy(*index, column)
            .agg(F.count("*").alias("rows"),
                 F.count_distinct(valid).alias("distinct_grades"),
                 F.max(valid).alias("max_grade"))
            .where(F.col("rows") >= 2))


def collapse_to_key(cells: DataFrame, key: Sequence[str], order_col: str, column: str, value: str,
                    columns: Sequence[str], placed: bool = False) -> DataFrame:
    """Long to wide on a coarser key: one row per ``key``, merging cells that differ in ``order_col``.

    ``order_col`` becomes its largest value in the group. Each column takes the
    largest value of the largest ``order_col`` that has one there, so a later group
    never blanks an earlier grade. As in ``pivot_wide``, the work per cell does not
    grow with the number of columns, and narrow rows are shuffled once, or not at
    all when they are ``placed`` by columns of ``key``.
    """
    return cell_maps(cells, key, column, value, order_col, placed).select(*key, order_col, *spread_cells(columns))


def cell_maps(cells: DataFrame, key: Sequence[str], column: str, value: str, order_col: str | None = None,
              placed: bool = False, unique: bool = False) -> DataFrame:
    """Long rows straight to one ``map<name, value>`` per ``key``, without a column for each name.

    The maps (``cells``) equal ``cells_map`` of ``pivot_wide`` with the largest value per cell or, with
    ``order_col``, of ``collapse_to_key``; both build their wide rows from them. One exchange of narrow rows, or
    none when they are ``placed`` by columns of ``key``; a key without values keeps an empty map. With
    ``unique`` two rows for one cell are an error.
    """
    order = [order_col] if order_col else []
    filled = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).cast(T.FloatType()).alias("value")))
    best = F.max(filled)
    if unique:
        best = F.when(F.count("*") > 1, F.raise_error(F.lit("duplicate wide cell"))).otherwise(best)
    rows = cells if placed else cells.repartition(*key)
    single = rows.groupBy(*key, column).agg(best.alias("best"), *[F.max(c).alias(c) for c in order])
    entry = F.when(F.col("best").isNotNull(), F.struct(F.col(column), F.col("best.value")))
    return single.groupBy(*key).agg(*[F.max(c).alias(c) for c in order], F.map_from_entries(F.collect_list(entry)).alias("cells"))


def cells_map(value_columns: Sequence[str], value_type: T.DataType = T.FloatType()) -> Column:
    """The filled cells of a wide row as ``map<name, value>``; no cell gives an empty map."""
    if not value_columns:
        return F.create_map().cast(T.MapType(T.StringType(), value_type))
    none = F.array().cast(T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", value_type)])))

    def filled(names: Sequence[str]) -> Column:
        cells = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast(value_type).alias("value")) for n in names])
        return F.when(F.coalesce(*names).isNotNull(), F.filter(cells, lambda c: c["value"].isNotNull())).otherwise(none)

    # Most cells of a wide row are empty, so a few columns at a time are passed over before anything is built from them.
    return F.map_from_entries(F.concat(*[filled(value_columns[i:i + CELLS_AT_ONCE]) for i in range(0, len(value_columns), CELLS_AT_ONCE)]))


def sparse_cells(wide: DataFrame, key: Sequence[str], value_columns: Sequence[str],
                 name_col: str = "column_name", value_col: str = "grade") -> DataFrame:
    """Unpivot a wide table into its filled cells only: one row per key and filled column."""
    if not value_columns:
        schema = wide.select(*key).schema.add(name_col, T.StringType()).add(value_col, T.FloatType())
        return wide.sparkSession.createDataFrame([], schema)
    long = wide.unpivot(list(key), list(value_columns), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def widen(df: DataFrame, value_columns: Sequence[str], value_type: T.DataType = T.FloatType()) -> DataFrame:
    """Add missing value columns as nulls, so two wide tables share one schema."""
    for name in value_columns:
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(value_type))
    return df


def upsert_cells(existing: DataFrame, incoming: DataFrame, key: Sequence[str],
                 value_columns: Sequence[str], carry_columns: Sequence[str] = ()) -> DataFrame:
    """Merge ``incoming`` into ``existing`` without truncation.

    New keys are added; a supplied (non-null) incoming cell replaces the old
    one; an omitted cell survives. ``carry_columns`` (such as ``group_id``) take
    the incoming value where the key is incoming, else the existing one. Both
    sides must be unique on ``key``, which is never null; the schema is widened to the union of
    both sides' value columns.
    """
    old = widen(existing, value_columns).select(
        *key, *carry_columns, *value_columns, F.lit(True).alias("_old"))
    new = widen(incoming, value_columns).select(
        *key, *carry_columns, *value_columns, F.lit(True).alias("_new"))
    o = old.alias("o")
    n = new.alias("n")
    cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in key]
    joined = o.join(n, cond, "full_outer")
    is_new = F.col("n._new").isNotNull()
    out = [F.when(is_new, F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in key]
    out += [F.when(is_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in carry_columns]
    out += [F.coalesce(F.col(f"n.{c}"), F.col(f"o.{c}")).alias(c) for c in value_columns]
    return joined.select(*out)
