"""Document building: first row per group, keyed de-duplication and nesting.

Ordering is always explicit: a document never depends on the order in which
rows happen to arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep one whole row per ``keys``: the first under ``order_by`` (ascending, nulls last).

    Planned as a ``row_number() == 1`` window with a group limit, which drops
    losing rows on the map side before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns(order_by))
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


def first_per_group(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                    order_by: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Parent attributes taken from the first row of each group under ``order_by``.

    One ``min_by`` aggregate per group, so it combines on the map side.
    ``extra`` aggregates (named, such as the group's child list) are computed
    in the same aggregate and follow the attributes, so the rows shuffle once.
    """
    picked = F.min_by(F.struct(*columns), F.struct(*order_by)).alias("_first")
    out = df.groupBy(*keys).agg(picked, *extra)
    rest = [c for c in out.columns if c not in (*keys, "_first")]
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns], *rest)


def sorted_struct_list(fields: Sequence[str | Column], sort_by: Sequence[str]) -> Column:
    """An aggregate: the group's rows as an array of structs, ordered by ``sort_by``.

    Each record is wrapped with its sort key so the order does not depend on
    the record's own first field; the wrapper is removed afterwards.
    """
    wrapped = F.struct(F.struct(*sort_by).alias("k"), F.struct(*fields).alias("v"))
    return F.transform(F.array_sort(F.collect_list(wrapped)), lambda x: x["v"])


def nest_children(df: DataFrame, keys: Sequence[str], parent_columns: Sequence[str],
                  child_fields: Sequence[str | Column], name: str,
                  sort_by: Sequence[str], parent_order: Sequence[str] | None = None) -> DataFrame:
    """Fold child rows into an array of records on their parent.

    Parent attributes come from the first row under ``parent_order`` (or from
    any row when they are functionally determined by the keys). Children are
    ordered by ``sort_by``. One document's array lives in one row, so it must
    fit in memory: it is bounded by a parent's children, not by the table.
    """
    aggs = []
    if parent_columns:
        if parent_order:
            aggs.append(F.min_by(F.struct(*parent_columns), F.struct(*parent_order)).alias("_parent"))
        else:
            aggs.append(F.first(F.struct(*parent_columns)).alias("_parent"))
    aggs.append(sorted_struct_list(child_fields, sort_by).alias(name))
    grouped = df.groupBy(*keys).agg(*aggs)
    parents = [F.col(f"_parent.{c}").alias(c) for c in parent_columns]
    return grouped.select(*keys, *parents, name)


def order_documents(docs: DataFrame, key: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Documents in key order on request; child arrays are always sorted when nested.

    Each task gets a range of keys and sorts it, so written files follow each
    other in key order by name, and no task handles more than its range. ``tasks``
    is the number of ranges, by default that of the session's shuffles.
    """
    if not key:
        return docs
    tasks = tasks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.repartitionByRange(tasks, *key).sortWithinPartitions(*key)
