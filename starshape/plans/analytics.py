"""Grade analytics over current facts: term, course, program, professor and history views.

"Current facts" keep one row per corrected cell (see
:func:`starshape.operators.facts.current_facts`); a "usable" grade is not null,
not NaN and on the 0.0 to 5.0 scale. Aggregates are hash aggregates with
partial aggregation, so a hot course (one course holds a tenth of the facts)
is combined on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.functions.columns import PASS_MARK, is_usable_grade, usable_grade
from starshape.operators.facts import current_facts
from starshape.operators.ranking import top_k_per_group
from starshape.operators.star import join_course_groups, join_term_dates
from starshape.sources.warehouse import Warehouse


def _current(wh: Warehouse, *columns: str) -> DataFrame:
    return current_facts(wh.grade_facts, columns)


def _mean_or_null(total, count):
    return F.when(count > 0, total / count)


def avg_by_term_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per term and course: distinct students, usable grades and their mean, min and max."""
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(_current(wh, "student_id", "course_id", "grade_date_id", "grade"), wh.term_dates)
    g = usable_grade("grade")
    return (facts.groupBy("year", "semester", "course_id")
            .agg(F.count_distinct("student_id").alias("students"),
                 F.count(g).alias("graded"),
                 F.avg(g).alias("avg_grade"),
                 F.min(g).alias("min_grade"),
                 F.max(g).alias("max_grade")))


def avg_by_program_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact program and course over all terms: histories, usable grades and their mean."""
    wh = Warehouse(spark, source_dir)
    facts = _current(wh, "program_id", "course_id", "academic_history_id", "grade")
    g = usable_grade("grade")
    return (facts.groupBy("program_id", "course_id")
            .agg(F.count_distinct("academic_history_id").alias("histories"),
                 F.count(g).alias("graded"),
                 F.avg(g).alias("avg_grade")))


def approval_rate_by_course_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and term: decided facts (approved not null), approvals and their share."""
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(_current(wh, "course_id", "grade_date_id", "approved"), wh.term_dates)
    decided = facts.where(F.col("approved").isNotNull())
    return (decided.groupBy("course_id", "year", "semester")
            .agg(F.count("*").alias("decided"),
                 F.count_if(F.col("approved") == 1).alias("approved"))
            .withColumn("approval_rate", F.col("approved") / F.col("decided")))


def professor_grade_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per professor: courses, groups and students taught, mean usable grade and pass share."""
    wh = Warehouse(spark, source_dir)
    facts = _current(wh, "professor_id", "course_id", "group_id", "student_id", "grade", "approved")
    facts = facts.where(F.col("professor_id").isNotNull())
    g = usable_grade("grade")
    approved = F.col("approved")
    return (facts.groupBy("professor_id")
            .agg(F.count_distinct("course_id").alias("courses"),
                 F.count_distinct("course_id", "group_id").alias("groups"),
                 F.count_distinct("student_id").alias("students"),
                 F.count(g).alias("graded"),
                 F.avg(g).alias("avg_grade"),
                 _mean_or_null(F.count_if(approved == 1), F.count(approved)).alias("approval_rate")))


def group_enrollment_vs_seats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per group and term: distinct enrolled students against the group's seats."""
    wh = Warehouse(spark, source_dir)
    facts = wh.grade_facts.select("course_id", "group_id", "student_id", "grade_date_id")
    per_term = (join_term_dates(facts, wh.term_dates)
                .groupBy("course_id", "group_id", "year", "semester")
                .agg(F.count_distinct("student_id").alias("enrolled")))
    joined = join_course_groups(per_term, wh.course_groups, ["seats"])
    return joined.select(
        "course_id", "group_id", "year", "semester", "enrolled", "seats",
        F.when(F.col("seats").isNotNull(), F.col("enrolled") > F.col("seats")).alias("over_capacity"))


def latest_attempts(wh: Warehouse) -> DataFrame:
    """Per (academic_history_id, course_id): the latest attempt with a usable grade, with credits.

    Latest means the largest ``grade_date_id``, then the latest
    ``recorded_at``, then the larger grade.
    """
    facts = wh.grade_facts.select("academic_history_id", "student_id", "course_id", "group_id",
                                  "grade_date_id", "recorded_at", "grade")
    facts = join_course_groups(facts.where(is_usable_grade("grade")), wh.course_groups, ["credits"])
    latest = F.max_by(F.struct("grade", "credits", "student_id"),
                      F.struct("grade_date_id", "recorded_at", "grade"))
    return (facts.groupBy("academic_history_id", "course_id").agg(latest.alias("_l"))
            .select("academic_history_id", "course_id", F.col("_l.student_id").alias("student_id"),
                    F.col("_l.grade").alias("grade"), F.col("_l.credits").alias("credits")))


def history_averages(wh: Warehouse) -> DataFrame:
    """Credit-weighted average of each history over the latest attempt of each course."""
    attempts = latest_attempts(wh)
    credits = F.sum("credits")
    # Summed exactly in decimal, so equal averages rank as ties whatever the summation order.
    weighted = F.sum(F.col("grade").cast("decimal(18,6)") * F.col("credits")).cast("double")
    return (attempts.groupBy("academic_history_id")
            .agg(F.count("*").alias("courses"),
                 credits.alias("credits"),
                 F.when(credits != 0, weighted / credits).alias("weighted_average"),
                 F.coalesce(F.sum(F.when(F.col("grade") >= PASS_MARK, F.col("credits"))),
                            F.lit(0)).cast("bigint").alias("passed_credits"),
                 F.max("student_id").alias("student_id")))


def history_weighted_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per history: courses, credits, credit-weighted average of latest attempts, credits passed."""
    wh = Warehouse(spark, source_dir)
    return history_averages(wh).select(
        "academic_history_id", "courses", F.col("credits").cast("bigint").alias("credits"),
        "weighted_average", "passed_credits")


def top_students_by_program(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` histories with the highest credit-weighted average in each program."""
    wh = Warehouse(spark, source_dir)
    averages = history_averages(wh).where(F.col("weighted_average").isNotNull())
    with_program = averages.select("academic_history_id", "weighted_average").join(
        wh.academic_histories.select("academic_history_id", "program_id", "student_id"),
        "academic_history_id", "inner")
    ranked = top_k_per_group(with_program, ["program_id"],
                             [F.col("weighted_average").desc(), F.col("academic_history_id").asc()], k)
    return ranked.select("program_id", "rank", "academic_history_id", "student_id", "weighted_average")


def _term_credits(wh: Warehouse) -> DataFrame:
    facts = _current(wh, "student_id", "academic_history_id", "course_id", "group_id",
                     "grade_date_id", "grade")
    facts = join_term_dates(facts.where(is_usable_grade("grade")), wh.term_dates)
    return join_course_groups(facts, wh.course_groups, ["credits"])


def student_term_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per history and term: kept facts, credits and the credit-weighted term average."""
    wh = Warehouse(spark, source_dir)
    facts = _term_credits(wh)
    credits = F.sum("credits")
    return (facts.groupBy("academic_history_id", "year", "semester")
            .agg(F.max("student_id").alias("student_id"),
                 F.count("*").alias("courses"),
                 credits.cast("bigint").alias("credits"),
                 F.when(credits != 0, F.sum(F.col("grade") * F.col("credits")) / credits)
                 .alias("term_average"))
            .select("student_id", "academic_history_id", "year", "semester", "courses",
                    "credits", "term_average"))


def student_running_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per history and term: the term's credit-weighted average and the cumulative one so far.

    The window runs over one history's terms only, a handful of rows.
    """
    wh = Warehouse(spark, source_dir)
    facts = _term_credits(wh)
    per_term = (facts.groupBy("academic_history_id", "year", "semester")
                .agg(F.sum("credits").alias("term_credits"),
                     F.sum(F.col("grade") * F.col("credits")).alias("_points")))
    w = (Window.partitionBy("academic_history_id").orderBy("year", "semester")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum_credits = F.sum("term_credits").over(w)
    cum_points = F.sum("_points").over(w)
    return per_term.select(
        "academic_history_id", "year", "semester",
        F.col("term_credits").cast("bigint").alias("term_credits"),
        F.when(F.col("term_credits") != 0, F.col("_points") / F.col("term_credits")).alias("term_average"),
        cum_credits.cast("bigint").alias("cumulative_credits"),
        F.when(cum_credits != 0, cum_points / cum_credits).alias("cumulative_average"))


def grade_histogram_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable current grades per course in half-point bins 0.0 to 4.5 (5.0 falls in 4.5)."""
    wh = Warehouse(spark, source_dir)
    facts = _current(wh, "course_id", "grade").where(is_usable_grade("grade"))
    bin_low = F.least(F.floor(F.col("grade") * 2) / 2, F.lit(4.5)).cast("double")
    return facts.groupBy("course_id", bin_low.alias("bin_low")).agg(F.count("*").alias("grades"))


def program_term_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean usable current grade per program and term, per program, and overall."""
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(_current(wh, "program_id", "grade_date_id", "grade"), wh.term_dates)
    facts = facts.where(is_usable_grade("grade"))
    rolled = facts.groupingSets(
        [["program_id", "year", "semester"], ["program_id"], []],
        "program_id", "year", "semester",
    ).agg(F.count("*").alias("graded"), F.avg("grade").alias("avg_grade"),
          F.grouping_id().alias("_level"))
    level = (F.when(F.col("_level") == 0, "term")
             .when(F.col("_level") == 3, "program")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "program_id", "year", "semester", "graded", "avg_grade")


def enrollment_by_program_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per history program and term: distinct students, histories and course enrolments.

    Courses are counted per history first, then histories per student, each over tasks that grow in number
    with the facts, so no task holds the distinct ids of a whole program.
    """
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(
        wh.grade_facts.select("student_id", "academic_history_id", "course_id", "grade_date_id"),
        wh.term_dates)
    facts = facts.join(wh.academic_histories.select("academic_history_id", "program_id"),
                       "academic_history_id", "inner")
    term, tasks = ["program_id", "year", "semester"], wh.fact_tasks()
    per_history = (facts.repartition(tasks, "academic_history_id").groupBy(*term, "academic_history_id")
                   .agg(F.size(F.collect_set("course_id")).alias("courses"), F.collect_set("student_id").alias("ids")))
    # A history whose facts name several students counts once, with the first of them.
    listed = per_history.select(*term, "courses", F.posexplode_outer("ids").alias("place", "student_id"))
    once = F.coalesce("place", F.lit(0)) == 0
    per_student = (listed.repartition(tasks, "student_id").groupBy(*term, "student_id")
                   .agg(F.count_if(once).alias("histories"), F.sum(F.when(once, F.col("courses")).otherwise(0)).alias("enrolments")))
    return per_student.groupBy(*term).agg(F.count("student_id").alias("students"), F.sum("histories").alias("histories"),
                                          F.sum("enrolments").alias("enrolments"))


def approx_grade_quantiles_by_course(spark: SparkSession, source_dir: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of usable current grades per course.

    ``percentile_approx`` keeps a bounded sketch per course (rank error about
    1/accuracy), so a hot course never gathers its grades in one place.
    """
    wh = Warehouse(spark, source_dir)
    facts = _current(wh, "course_id", "grade").where(is_usable_grade("grade"))
    q = F.percentile_approx("grade", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (facts.groupBy("course_id")
            .agg(F.count("*").alias("graded"), q.alias("_q"))
            .select("course_id", "graded", *[F.col("_q")[i].alias(n)
                                             for i, n in enumerate(("p25", "p50", "p75", "p90"))]))


def approx_distinct_students_by_course_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and term: exact fact count and a HyperLogLog estimate of distinct students.

    The sketches stay small where a group has few students, so what each task
    sends follows its data.
    """
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(wh.grade_facts.select("course_id", "student_id", "grade_date_id"),
                            wh.term_dates)
    return (facts.groupBy("course_id", "year", "semester")
            .agg(F.count("*").alias("facts"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("student_id", 14)).cast("double").alias("students_estimate")))


def course_term_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each course's mean usable grade per term and its change from the previous term with grades."""
    wh = Warehouse(spark, source_dir)
    facts = join_term_dates(_current(wh, "course_id", "grade_date_id", "grade"), wh.term_dates)
    per_term = (facts.where(is_usable_grade("grade"))
                .groupBy("course_id", "year", "semester").agg(F.avg("grade").alias("avg_grade")))
    previous = F.lag("avg_grade").over(Window.partitionBy("course_id").orderBy("year", "semester"))
    return (per_term.withColumn("previous_avg", previous)
            .withColumn("change", F.col("avg_grade") - F.col("previous_avg")))


def rank_in_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competition rank of each kept fact by grade within its course group and term."""
    wh = Warehouse(spark, source_dir)
    facts = _current(wh, "course_id", "group_id", "academic_history_id", "student_id",
                     "grade_date_id", "grade")
    facts = join_term_dates(facts.where(is_usable_grade("grade")), wh.term_dates)
    group = Window.partitionBy("course_id", "group_id", "year", "semester")
    ranked = facts.withColumns({"rank": F.rank().over(group.orderBy(F.desc("grade"))),
                                "group_size": F.count(F.lit(1)).over(group)})
    return ranked.select("course_id", "group_id", "year", "semester", "academic_history_id",
                         "student_id", "grade_date_id", "grade", "rank", "group_size")


def professor_course_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per professor and term: distinct groups, distinct students and credits of those groups."""
    wh = Warehouse(spark, source_dir)
    facts = wh.grade_facts.where(F.col("professor_id").isNotNull()).select(
        "professor_id", "course_id", "group_id", "student_id", "grade_date_id")
    facts = join_course_groups(join_term_dates(facts, wh.term_dates), wh.course_groups, ["credits"])
    key = ["professor_id", "year", "semester"]
    groups = (facts.groupBy(*key, "course_id", "group_id").agg(F.max("credits").alias("credits"))
              .groupBy(*key).agg(F.count("*").alias("groups"),
                                 F.sum("credits").cast("bigint").alias("credits")))
    students = facts.groupBy(*key).agg(F.count_distinct("student_id").alias("students"))
    return groups.join(students, key).select(*key, "groups", "students", "credits")


CREDIT_COLUMNS = ("mandatory_disciplinary_credits", "mandatory_fundamental_credits",
                  "optional_disciplinary_credits", "optional_fundamental_credits",
                  "free_choice_credits")


def history_credit_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per history: passed courses and credits against the credits its program requires.

    Any passing fact passes a course, also one whose group is not known. The
    credits are the largest of the groups the history took the course in, 0 if unknown.
    """
    wh = Warehouse(spark, source_dir)
    credits = wh.course_groups.select("course_id", "group_id", "credits")
    passed = (wh.grade_facts.select("academic_history_id", "course_id", "group_id", "approved")
              .join(credits, ["course_id", "group_id"], "left")
              .groupBy("academic_history_id", "course_id")
              .agg(F.max("credits").alias("credits"), F.max(F.col("approved") == 1).alias("passed"))
              .where("passed")
              .groupBy("academic_history_id")
              .agg(F.count("*").alias("passed_courses"), F.sum("credits").alias("passed_credits")))
    required = wh.study_programs.select(
        "program_id",
        sum((F.coalesce(F.col(c), F.lit(0)) for c in CREDIT_COLUMNS), F.lit(0)).cast("bigint")
        .alias("required"))
    histories = wh.academic_histories.select("academic_history_id", "program_id")
    out = (histories.join(passed, "academic_history_id", "left")
           .join(required, "program_id", "left"))
    passed_credits = F.coalesce(F.col("passed_credits"), F.lit(0)).cast("bigint")
    return out.select(
        "academic_history_id", "program_id",
        F.coalesce(F.col("passed_courses"), F.lit(0)).cast("bigint").alias("passed_courses"),
        passed_credits.alias("passed_credits"),
        "required",
        F.when(F.col("required") != 0, passed_credits / F.col("required")).alias("progress"))
