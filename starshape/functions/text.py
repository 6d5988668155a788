"""Text folding for grouping spelling variants together.

Spark has no built-in Unicode normalization, so folding runs as a vectorized
pandas UDF. Jobs apply it to distinct values only (after a partial
aggregation), never to every row.
"""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's functions with the tasks, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text_value(value: str | None) -> str | None:
    """Trim white space, decompose (NFD), drop combining marks, lower-case."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.strip())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower()


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Vectorized :func:`fold_text_value`; 'Bogotá', ' BOGOTÁ' and 'Bogota' all give 'bogota'."""
    return values.map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else fold_text_value(v))
