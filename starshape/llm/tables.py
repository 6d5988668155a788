"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starshape.session import remove_run_folder, run_folder, session_conf


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing ``df`` again, and joins can split its skewed keys.
    """
    return StepTables(df.sparkSession).store(df, name)


class StepTables:
    """Intermediate results of one run, which can be dropped once nothing reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """As ``stored``; ``name`` is new among the tables kept here."""
        if name in self.folders:
            raise ValueError(f"a step named {name} is stored already")
        path = run_folder(self.spark, name)
        # Shuffled rows are of no use once the result is written.
        with session_conf(self.spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            df.write.parquet(path)
        self.folders[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove the named tables."""
        for name in names:
            remove_run_folder(self.spark, self.folders.pop(name))
