"""Key lookups and equality filters on stored layouts and collections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _matches(conditions: dict[str, object]) -> Column:
    cond = F.lit(True)
    for name, value in conditions.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return cond


def lookup(df: DataFrame, **conditions: object) -> DataFrame:
    """Rows whose columns equal the given values; a list or tuple means any of them.

    Plain equality and ``IN`` predicates, which reach the Parquet scan as
    pushed filters and, on a partition column, as partition filters.
    """
    return df.where(_matches(conditions))


def labelled_matches(df: DataFrame, filters: Iterable[tuple[str, dict]], label: str = "query") -> DataFrame:
    """Rows that match any of several filters, tagged with the filter's label, from one scan.

    A row matching two filters appears once per label.
    """
    labels = F.array_compact(F.array(*(F.when(_matches(conds), F.lit(name)) for name, conds in filters)))
    return df.select(F.explode(labels).alias(label), *df.columns)
