"""Sources and sinks: the warehouse tables, JDBC extracts and JSON Lines collections."""

from starshape.sources.jdbc import enforce_schema, read_sql_source
from starshape.sources.jsonl import read_collection, write_jsonl
from starshape.sources.warehouse import KEYS, SCHEMAS, TABLES, Warehouse, read_table, table_path

__all__ = ["KEYS", "SCHEMAS", "TABLES", "Warehouse", "enforce_schema", "read_collection",
           "read_sql_source", "read_table", "table_path", "write_jsonl"]
