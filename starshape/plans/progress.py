"""Study progress over terms: how long entry cohorts stay, and which courses prepare for which."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.functions.columns import is_usable_grade
from starshape.operators.star import join_academic_history, join_term_dates
from starshape.sources.warehouse import Warehouse


def term_number() -> Column:
    """Terms counted in one row, two a year."""
    return (F.col("year") * 2 + F.col("semester") - 1).cast("int")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per program and entry term: how many histories still study, graduated or withdrew, term by term.

    A history enters in the first term with a fact of its own and belongs to its
    own program. It counts as graduated or withdrawn, by its status, from the
    term after its last one. Every cohort is followed to the latest term of any
    fact, also through terms in which nobody studies.
    """
    wh = Warehouse(spark, source_dir)
    terms = (join_term_dates(wh.grade_facts.select("academic_history_id", "grade_date_id"), wh.term_dates)
             .select("academic_history_id", term_number().alias("term")).distinct())
    status = F.lower(F.trim("status"))
    studied = (terms.groupBy("academic_history_id").agg(F.collect_set("term").alias("terms"))
               .join(wh.academic_histories.select("academic_history_id", "program_id", status.alias("status")),
                     "academic_history_id")
               .withColumns({"entry": F.array_min("terms"), "last": F.array_max("terms")}))

    def change(term: Column, studying: Column, graduated: Column, withdrawn: Column) -> Column:
        return F.struct(term.alias("term"), studying.alias("studying"), graduated.alias("graduated"),
                        withdrawn.alias("withdrawn"))

    def is_status(word: str) -> Column:
        return F.coalesce((F.col("status") == word).cast("int"), F.lit(0))

    none = F.lit(0)
    changes = F.concat(F.transform("terms", lambda t: change(t, F.lit(1), none, none)),
                       F.array(change(F.col("last") + 1, none, is_status("graduated"), is_status("withdrawn"))))
    counts = (studied.select("program_id", "entry", F.inline(changes)).groupBy("program_id", "entry", "term")
              .agg(*[F.sum(c).alias(c) for c in ("studying", "graduated", "withdrawn")]))
    # From here on there is one row per cohort and term. Every history leaves one term after its last.
    latest = counts.agg((F.max("term") - 1).alias("latest"))
    grid = (counts.where(F.col("term") == F.col("entry"))
            .select("program_id", "entry", F.col("studying").alias("cohort_size")).crossJoin(F.broadcast(latest))
            .select("program_id", "entry", "cohort_size", F.explode(F.sequence("entry", "latest")).alias("term")))
    so_far = Window.partitionBy("program_id", "entry").orderBy("term")
    studying = F.coalesce("studying", F.lit(0))
    return grid.join(counts, ["program_id", "entry", "term"], "left").select(
        "program_id", F.floor(F.col("entry") / 2).cast("int").alias("entry_year"),
        (F.col("entry") % 2 + 1).cast("int").alias("entry_semester"),
        (F.col("term") - F.col("entry")).alias("terms_since"), "cohort_size", studying.alias("studying"),
        F.coalesce(F.sum("graduated").over(so_far), F.lit(0)).alias("graduated"),
        F.coalesce(F.sum("withdrawn").over(so_far), F.lit(0)).alias("withdrawn"),
        (studying / F.col("cohort_size")).alias("retention"))


def course_preparation_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """First grades in a course, with and without another course first taken in an earlier term.

    A first attempt is the earliest term with a usable grade; of several grades
    in that term the latest recorded one counts, then the larger. Only pairs
    that some history took in this order are reported.
    """
    wh = Warehouse(spark, source_dir)
    facts = wh.grade_facts.where(is_usable_grade("grade")).select(
        "academic_history_id", "course_id", "grade_date_id", "grade", "recorded_at")
    first = F.max_by(F.struct(F.col("course_id").alias("course"), "term", F.col("grade").cast("decimal(18,6)").alias("grade")),
                     F.struct(-F.col("term"), "recorded_at", "grade")).alias("first")
    attempts = (join_term_dates(facts, wh.term_dates).withColumn("term", term_number())
                .groupBy("academic_history_id", "course_id").agg(first)
                .groupBy("academic_history_id").agg(F.collect_list("first").alias("attempts")))
    # A history has at most one attempt per catalog course. Each attempt also gives a row without an earlier
    # course, which counts it towards everyone who took the later one.
    earlier = F.transform(F.filter("attempts", lambda a: a["term"] < F.col("later.term")), lambda a: a["course"])
    pairs = (attempts.select("attempts", F.explode("attempts").alias("later"))
             .select("later", F.explode(F.concat(F.array(F.lit(None).cast("bigint")), earlier)).alias("earlier_course"))
             .groupBy("earlier_course", F.col("later.course").alias("later_course"))
             .agg(F.count(F.lit(1)).alias("prepared"), F.sum("later.grade").alias("total")))
    of_course = Window.partitionBy("later_course")
    everyone = F.col("earlier_course").isNull()
    rest = F.max(F.when(everyone, F.col("prepared"))).over(of_course) - F.col("prepared")
    rest_total = F.max(F.when(everyone, F.col("total"))).over(of_course) - F.col("total")
    return (pairs.withColumns({"unprepared": rest, "rest_total": rest_total.cast("double")}).where(~everyone)
            .select("earlier_course", "later_course", "prepared", "unprepared",
                    (F.col("total").cast("double") / F.col("prepared")).alias("prepared_avg"),
                    F.when(F.col("unprepared") > 0, F.col("rest_total") / F.col("unprepared")).alias("unprepared_avg")))
