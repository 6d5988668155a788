"""Ranks, positions and top-k that hold up when one partition key is huge.

A window partitioned by a low-cardinality key puts a whole partition in one
task. These operators avoid that: positions come from a range partitioning
plus per-task offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshape.session import run_folder


def partition_position(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                       position: str = "position", size: str = "partition_rows",
                       num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row inside its partition under ``order_cols``, and the partition's size.

    The rows are range-partitioned on the full ordering, so one large
    partition spreads over many tasks. Each task numbers its sorted rows; a
    small table of per-task counts (one row per task and partition value
    present in it) turns local numbers into global positions. ``order_cols``
    must make rows unique within a partition.
    """
    keys = [*partition_cols, *order_cols]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    indexed = (ranged
               .withColumn("_task", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    local = F.col("_row") - F.shiftleft(F.col("_task").cast("long"), 33)
    # Stored once, so that counts and rows see the same ranges.
    path = run_folder(df.sparkSession, "positions")
    indexed.withColumn("_local", local).drop("_row").write.parquet(path)
    indexed = df.sparkSession.read.parquet(path)
    counts = indexed.groupBy("_task", *partition_cols).agg(
        F.min("_local").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*partition_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn(size, F.sum("_n").over(Window.partitionBy(*partition_cols)))
               .drop("_n"))
    joined = indexed.join(offsets, ["_task", *partition_cols])
    return (joined
            .withColumn(position, F.col("_offset") + F.col("_local") - F.col("_first") + 1)
            .drop("_task", "_local", "_first", "_offset"))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column],
                    k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``, numbered 1..k.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task sends at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
