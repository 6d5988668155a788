"""Column expressions: wide names, dates, grade tests, documents and text folding."""

from starshape.functions.columns import (
    GRADE_MAX,
    GRADE_MIN,
    PASS_MARK,
    cast_keys,
    course_column_name,
    date_to_string,
    drop_null_keys,
    is_usable_grade,
    is_valid_grade,
    nan_to_null,
    require_not_null,
    select_rename,
    to_document,
    usable_grade,
    utc_date,
    utc_timestamp,
)

__all__ = ["GRADE_MAX", "GRADE_MIN", "PASS_MARK", "cast_keys", "course_column_name",
           "date_to_string", "drop_null_keys", "is_usable_grade", "is_valid_grade", "nan_to_null",
           "require_not_null", "select_rename", "to_document", "usable_grade", "utc_date",
           "utc_timestamp"]
