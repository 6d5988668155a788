"""Extracts: the warehouse snapshot into the lake, and review samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.operators.facts import FACT_COLUMNS
from starshape.operators.sampling import stratified_sample
from starshape.session import run_folder
from starshape.sources.jdbc import enforce_schema, read_sql_source
from starshape.sources.warehouse import KEYS, SCHEMAS, TABLES, Warehouse, table_path


def snapshot_table(df: DataFrame, name: str, lake_dir: str) -> str:
    """Write one table to the lake unchanged, replacing the earlier snapshot."""
    path = f"{lake_dir.rstrip('/')}/{name}"
    enforce_schema(df, SCHEMAS[name]).write.mode("overwrite").parquet(path)
    return path


def extract_jdbc_table(spark: SparkSession, url: str, name: str, num_partitions: int,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Read one warehouse table over JDBC in parallel ranges of its first key column.

    The key range comes from one ``MIN``/``MAX`` query; the fact table, which
    has no key, is split on ``academic_history_id``.
    """
    column = (KEYS[name] or ("academic_history_id",))[0]
    bounds = read_sql_source(spark, url, f"SELECT MIN({column}) lo, MAX({column}) hi FROM {name}",
                             properties=properties).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    df = read_sql_source(spark, url, f"SELECT * FROM {name}", column, int(lo), int(hi) + 1,
                         num_partitions, properties)
    return enforce_schema(df, SCHEMAS[name])


def snapshot_warehouse(wh: Warehouse, lake_dir: str) -> dict[str, str]:
    """Copy the seven tables from their Parquet extract into the lake with declared schemas.

    A declared column that the extract lacks is an error, and so is a value that
    does not fit its declared type. Tables are read in parallel file splits and
    written whole: nothing is dropped, added, changed or de-duplicated.
    """
    for name in TABLES:
        enforce_schema(wh.spark.read.parquet(table_path(wh.source_dir, name)), SCHEMAS[name])
    return {name: snapshot_table(wh.table(name), name, lake_dir) for name in TABLES}


def warehouse_snapshot(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Snapshot every warehouse table into the lake and report each snapshot's row count."""
    wh = Warehouse(spark, source_dir)
    paths = snapshot_warehouse(wh, lake_dir or run_folder(spark, "warehouse_snapshot"))
    parts = [spark.read.schema(SCHEMAS[name]).parquet(path).agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stratified_grade_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """About one percent of grade facts within every course, each row drawn independently."""
    facts = Warehouse(spark, source_dir).grade_facts.select(*FACT_COLUMNS)
    return stratified_sample(facts, "course_id", fraction, seed=seed)
