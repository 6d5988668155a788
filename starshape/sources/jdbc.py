"""Relational sources over JDBC, read in parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_sql_source(spark: SparkSession, url: str, query: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of ``query`` on a JDBC source.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel, one per executor task, instead of one cursor on
    the driver. The bounds only split the range; rows outside them are still
    read by the first and last ranges.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) source_query")
              .option("fetchsize", "10000"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()


def enforce_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same names, declared types, in declared order.

    Under ANSI mode a value that does not fit its type fails the query; the
    cast is not allowed to turn it into null.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"source lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
