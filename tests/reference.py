"""Compare a Spark job's result with its DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb
import pandas as pd

from starshape.sources.warehouse import TABLES, table_path


def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return _norm_value(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): _norm_value(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        items = v.tolist() if hasattr(v, "tolist") else list(v)
        return json.dumps([_norm_value(x) for x in items], default=str)
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(None if (isinstance(x, float) and math.isnan(x) and False) else x)
                         for x in rec))
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm_value(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in r)
            for r in df.collect()]
    return df.columns, sorted(rows, key=lambda r: json.dumps(r, default=str))


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm_value(x) for x in r) for r in rel.fetchall()]
    return cols, sorted(rows, key=lambda r: json.dumps(r, default=str))


def _sort_key(row: tuple) -> str:
    return json.dumps([round(x, 4) if isinstance(x, float) else x for x in row], default=str)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, str) and isinstance(b, str) and a.startswith(("[", "{")):
        try:
            return _close_json(json.loads(a), json.loads(b))
        except ValueError:
            return a == b
    return a == b


def _close_json(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close_json(x, y) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close_json(a[k], b[k]) for k in a)
    return _close(a, b)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a message.

    Floating-point values match within a relative 1e-9, since summation order differs.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows"
    s_rows, d_rows = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    for a, b in zip(s_rows, d_rows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"first differing row: spark {a} vs sql {b}"
    return None


def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
