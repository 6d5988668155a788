"""JSON Lines collections: one compact UTF-8 JSON document per line, in gzip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# For jobs that shuffle a collection as they read it. Compressed lines grow about 25-fold when parsed and a shuffle may
# hold all rows of a task, so a task gets a few files; Spark goes by the compressed size and would give it many.
SHUFFLED_READS = {"spark.sql.files.maxPartitionBytes": "16m"}


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, replacing earlier output at ``path``.

    Every field is written, nulls as ``null``; non-ASCII text is written as
    itself. Executors write their part files in parallel. Every line repeats all
    field names, so the files are compressed; JSON readers open them as they are.
    """
    (df.write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("encoding", "UTF-8")
     .option("compression", "gzip")
     .json(path))


def read_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines collection with a declared schema; a malformed line is an error."""
    return (spark.read.schema(schema)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .option("allowNonNumericNumbers", "false")
            .json(path))
