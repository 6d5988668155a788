"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Grades are on a 0.0 to 5.0 scale; a grade of at least 3.0 passes.
GRADE_MIN = 0.0
GRADE_MAX = 5.0
PASS_MARK = 3.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """The value, with NaN turned into SQL null."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_valid_grade(c: str | Column = "grade") -> Column:
    """Not null and not NaN; any magnitude."""
    g = col_of(c)
    return g.isNotNull() & ~F.isnan(g)


def is_usable_grade(c: str | Column = "grade") -> Column:
    """Not null, not NaN and on the 0.0 to 5.0 scale."""
    g = col_of(c)
    return is_valid_grade(g) & (g >= GRADE_MIN) & (g <= GRADE_MAX)


def usable_grade(c: str | Column = "grade") -> Column:
    """The grade where usable, else null."""
    return F.when(is_usable_grade(c), col_of(c))


def course_column_name(course_id: str | Column = "course_id",
                       sia_code: str | Column = "sia_code") -> Column:
    """Wide column name: ``grades_<course_id>_<sia_code>``, lower case, '-' as '_'."""
    return F.lower(F.concat(
        F.lit("grades_"), col_of(course_id).cast("string"), F.lit("_"),
        F.translate(col_of(sia_code), "-", "_"),
    ))


def date_to_string(c: str | Column, null_text: str | None = None) -> Column:
    """A date as ``yyyy-MM-dd`` text; a null date stays null unless ``null_text`` is given."""
    text = F.date_format(col_of(c), "yyyy-MM-dd")
    return text if null_text is None else F.coalesce(text, F.lit(null_text))


def require_not_null(c: str | Column, message: str) -> Column:
    """The value itself, failing the query with ``message`` where it is null.

    Used on key columns: the check cannot be pruned away because the key is
    the column that carries it.
    """
    return F.coalesce(col_of(c), F.raise_error(F.lit(message)))


def cast_keys(df: DataFrame, columns: Iterable[str], to: str = "bigint") -> DataFrame:
    """Cast key columns to integers; a null key is an error, never passed through."""
    columns = list(columns)
    return df.select(*[
        require_not_null(F.col(name), f"null key in column {name}").cast(to).alias(name)
        if name in columns else F.col(name)
        for name in df.columns
    ])


def select_rename(df: DataFrame, mapping: Mapping[str, str] | Iterable[str | tuple[str, str]]) -> DataFrame:
    """Pick columns in order, renaming where a pair ``(source, target)`` is given."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    cols = []
    for item in items:
        if isinstance(item, tuple):
            cols.append(F.col(item[0]).alias(item[1]))
        else:
            cols.append(F.col(item))
    return df.select(*cols)


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any grouping key."""
    return df.na.drop(how="any", subset=list(keys))


def to_document(*columns: str | Column) -> Column:
    """A row as compact JSON text: every field written, nulls as null, non-ASCII unescaped."""
    return F.to_json(F.struct(*[col_of(c) for c in columns]), {"ignoreNullFields": "false"})


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal given as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    import datetime as _dt

    moment = _dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(moment.timestamp())))
