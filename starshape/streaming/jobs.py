"""Structured Streaming jobs over the grade fact stream.

Every job reads grade facts with the declared schema from a folder that new
Parquet files arrive in, keeps its progress (and any aggregation state) in a
checkpoint, and writes to an output table so that a stop and restart neither
loses nor repeats work:

- per-batch writes are keyed by the micro-batch id and overwrite their own
  slot, so a batch replayed after a failure rewrites the same output;
- a batch writes only what it changed, and readers merge the batches. The merge
  does not depend on how often or in which order batches apply. Batches are
  compacted once :data:`COMPACT_AFTER` of them have gathered.

``run_*`` functions process everything available and return; ``read_*``
functions give the current result as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.functions.columns import course_column_name, is_usable_grade, is_valid_grade, usable_grade
from starshape.session import path_exists
from starshape.sources.warehouse import SCHEMAS
from starshape.streaming.batch_log import BatchLog

FACTS = "grade_facts"
COMPACT_AFTER = 16


def read_fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Grade facts arriving as Parquet files under ``path``, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[FACTS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _dates(term_dates: DataFrame) -> DataFrame:
    return term_dates.select(F.col("date_id").alias("grade_date_id"), "year", "semester", "full_date")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _run(spark: SparkSession, writer) -> None:
    """Process what has arrived. State lives in RocksDB, on disk, so it may outgrow the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# Per-term, per-course grade counts and means
# ---------------------------------------------------------------------------

def term_course_aggregates(stream: DataFrame, term_dates: DataFrame) -> DataFrame:
    """The streaming aggregate: facts, usable grades and their mean per term and course."""
    facts = stream.select("course_id", "grade_date_id", "grade").join(
        _dates(term_dates).drop("full_date"), "grade_date_id", "inner")
    g = usable_grade("grade")
    return (facts.groupBy("year", "semester", "course_id")
            .agg(F.count("*").alias("facts"), F.count(g).alias("graded"), F.avg(g).alias("avg_grade")))


def run_term_course_averages(spark: SparkSession, stream_path: str, term_dates: DataFrame,
                             checkpoint: str, output: str, max_files_per_trigger: int | None = None) -> None:
    """Update per-term, per-course aggregates from newly arrived facts.

    Aggregation state lives in the checkpoint; each micro-batch's updated rows
    are written under their batch id, and the latest batch per key is the
    current value. Late facts, however late, still update their term.
    """
    aggregates = term_course_aggregates(read_fact_stream(spark, stream_path, max_files_per_trigger),
                                        term_dates)

    log = term_course_log(spark, output)
    _run(spark, aggregates.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: log.write(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id))
         .option("checkpointLocation", checkpoint))
    log.compact(COMPACT_AFTER)


def _latest(updates: DataFrame, keys: Sequence[str], values: Sequence[str], *others: Column) -> DataFrame:
    """The values that the last batch gave each key, with that batch's id."""
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"), *others,
                                        F.max("batch_id").alias("batch_id"))
    return newest.select(*[c if c not in values else F.col(f"_v.{c}") for c in updates.columns])


def term_course_log(spark: SparkSession, output: str) -> BatchLog:
    """Where the per-term, per-course aggregates are kept."""
    keys, values = ["year", "semester", "course_id"], ["facts", "graded", "avg_grade"]
    schema = ("year int, semester int, course_id bigint, facts bigint, graded bigint, "
              "avg_grade double, batch_id bigint")
    return BatchLog(spark, output, schema, lambda updates: _latest(updates, keys, values))


def read_term_course_averages(spark: SparkSession, output: str) -> DataFrame:
    """The current per-term, per-course aggregates: the latest update of each key."""
    return term_course_log(spark, output).read().drop("batch_id")


# ---------------------------------------------------------------------------
# Exactly-once de-duplication of repeated fact rows
# ---------------------------------------------------------------------------

FACT_COLUMNS = tuple(SCHEMAS[FACTS].fieldNames())


def run_fact_dedup(spark: SparkSession, stream_path: str, checkpoint: str, output: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append each distinct fact row once to ``output``.

    Seen rows are kept in the checkpointed state store; the file sink's commit
    log makes appends exactly-once across restarts. NaN grades are written as
    one canonical NaN so that repeated NaN rows match.
    """
    stream = read_fact_stream(spark, stream_path, max_files_per_trigger)
    canonical = stream.withColumn(
        "grade", F.when(F.isnan("grade"), F.lit(float("nan"))).otherwise(F.col("grade")))
    distinct = canonical.dropDuplicates(list(FACT_COLUMNS))
    _run(spark, distinct.writeStream.outputMode("append").format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint))


def read_fact_dedup(spark: SparkSession, output: str) -> DataFrame:
    if not path_exists(spark, f"{output}/_spark_metadata"):
        return spark.createDataFrame([], SCHEMAS[FACTS])
    return spark.read.schema(SCHEMAS[FACTS]).parquet(output).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Weekly grade counts closed by a lateness watermark
# ---------------------------------------------------------------------------

def weekly_counts(stream: DataFrame, term_dates: DataFrame, lateness: str) -> DataFrame:
    """Grades per course and week, Monday to Sunday; ``latest`` is the last grade date counted.

    Event time is midnight UTC of the grade's calendar date, whatever the
    session's time zone. Facts of weeks that the watermark has passed are dropped.
    """
    facts = stream.select("course_id", "grade_date_id", "grade").join(
        _dates(term_dates), "grade_date_id", "inner")
    timed = facts.withColumn("event_time", F.timestamp_seconds(F.unix_date("full_date").cast("bigint") * 86400))
    # Day 0 of the epoch is a Thursday, day 4 a Monday.
    counted = (timed.withWatermark("event_time", lateness)
               .groupBy(F.window("event_time", "7 days", startTime="4 days").alias("week"), "course_id")
               .agg(F.count("*").alias("grades"),
                    F.count(F.when(is_usable_grade("grade"), 1)).alias("graded"),
                    F.max("full_date").alias("latest")))

    def utc_date(time: str) -> Column:
        return F.date_from_unix_date((F.unix_seconds(time) / 86400).cast("int"))

    return counted.select(utc_date("week.start").alias("week_start"), utc_date("week.end").alias("week_end"),
                          "course_id", "grades", "graded", "latest")


def run_weekly_counts(spark: SparkSession, stream_path: str, term_dates: DataFrame, checkpoint: str,
                      output: str, lateness_days: int = 30,
                      max_files_per_trigger: int | None = None) -> None:
    """Update the weekly counts from newly arrived facts; each batch's changed weeks are written under its id."""
    counts = weekly_counts(read_fact_stream(spark, stream_path, max_files_per_trigger), term_dates,
                           f"{lateness_days} days")

    log = weekly_log(spark, output)
    _run(spark, counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: log.write(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id))
         .option("checkpointLocation", checkpoint))
    log.compact(COMPACT_AFTER)


def weekly_log(spark: SparkSession, output: str) -> BatchLog:
    """Where the weekly counts are kept."""
    keys, values = ["week_start", "week_end", "course_id"], ["grades", "graded"]
    schema = ("week_start date, week_end date, course_id bigint, grades bigint, graded bigint, "
              "latest date, batch_id bigint")
    return BatchLog(spark, output, schema, lambda updates: _latest(updates, keys, values, F.max("latest").alias("latest")))


def read_weekly_counts(spark: SparkSession, output: str, lateness_days: int = 30) -> DataFrame:
    """The current count of every week; ``closed`` weeks end before the watermark and change no more."""
    weeks = weekly_log(spark, output).read()
    watermark = weeks.agg(F.date_sub(F.max("latest"), lateness_days)).first()[0]
    return weeks.select("week_start", "week_end", "course_id", "grades", "graded",
                        (F.col("week_end") <= F.lit(watermark)).alias("closed"))


# ---------------------------------------------------------------------------
# Keeping the student layout current
# ---------------------------------------------------------------------------

STUDENT_KEY = ("student_id", "academic_history_id", "program_id", "year", "semester")


def student_cells(facts: DataFrame, term_dates: DataFrame, course_groups: DataFrame) -> DataFrame:
    """One narrow row per matched fact: its K5, group, column name, and grade if it is valid."""
    groups = course_groups.select("course_id", "group_id", "sia_code")
    matched = (facts.join(_dates(term_dates).drop("full_date"), "grade_date_id", "inner")
               .join(groups, ["course_id", "group_id"], "inner"))
    return matched.select(*STUDENT_KEY, "group_id", course_column_name("course_id", "sia_code").alias("column_name"),
                          F.when(is_valid_grade("grade"), F.struct("recorded_at", "grade")).alias("latest"))


def merge_cells(cells: DataFrame) -> DataFrame:
    """One row per K5 and column: the largest group, and the latest valid grade, ties to the larger one.

    Cells are dealt by K5, so that a reader can gather each K5's columns without moving them again.
    """
    return cells.repartition(*STUDENT_KEY).groupBy(*STUDENT_KEY, "column_name").agg(
        F.max("group_id").alias("group_id"), F.max("latest").alias("latest")).select(*cells.columns)


def student_cell_log(spark: SparkSession, output: str) -> BatchLog:
    """Where the streamed student layout is kept, as narrow cells."""
    schema = ("student_id bigint, academic_history_id bigint, program_id bigint, year int, semester int, "
              "group_id bigint, column_name string, latest struct<recorded_at:timestamp,grade:double>")
    return BatchLog(spark, output, schema, merge_cells)


def run_student_layout_stream(spark: SparkSession, stream_path: str, term_dates: DataFrame,
                              course_groups: DataFrame, checkpoint: str, output: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Upsert each micro-batch's cells into the stored student layout.

    A batch writes one narrow row per cell that its facts touch; cells are merged
    when the layout is read or compacted. Merging needs no state between batches,
    and a new course needs no new column.
    """
    facts = read_fact_stream(spark, stream_path, max_files_per_trigger)
    log = student_cell_log(spark, output)
    _run(spark, student_cells(facts, term_dates, course_groups).writeStream.foreachBatch(
        lambda batch, batch_id: log.write(merge_cells(batch), batch_id)).option("checkpointLocation", checkpoint))
    log.compact(COMPACT_AFTER)


def read_student_layout_stream(spark: SparkSession, output: str) -> DataFrame:
    """The current student layout: one row per K5, with a map of the filled cells."""
    filled = F.collect_list(F.when(F.col("latest").isNotNull(), F.struct("column_name", F.col("latest.grade").cast("float"))))
    return (student_cell_log(spark, output).read().groupBy(*STUDENT_KEY)
            .agg(F.max("group_id").alias("group_id"), F.map_from_entries(filled).alias("cells")))
