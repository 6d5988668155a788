"""Document collections: the warehouse as nested and flat JSON documents.

Five collections, each a DataFrame with a fixed field order:

- ``students``: one document per student with facts, holding
  ``academic_histories[]``, each with its ``grades[]``.
- ``courses``: one document per course with ``groups[]``.
- ``professors`` and ``programs``: flat copies of their dimensions.
- ``alt_grades``: one flat 20-field document per student, history and course.

Dates become ``yyyy-MM-dd`` text (a null date stays null); a NaN grade becomes
null, so no NaN token is ever written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshape.functions.columns import date_to_string, nan_to_null, to_document
from starshape.operators.documents import (dedup_keep_first, first_per_group, nest_children, order_documents,
                                           sorted_struct_list)
from starshape.operators.lookup import labelled_matches, lookup
from starshape.operators.star import grades_denormalized as denormalize
from starshape.operators.star import grades_long as long_rows
from starshape.session import cache_folder, path_exists, run_folder, session_conf, write_marker
from starshape.sources.jsonl import SHUFFLED_READS, read_collection, write_jsonl
from starshape.sources.warehouse import Warehouse

_B, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENT_FIELDS = ("student_id", "name", "birthdate", "nationality", "gender", "country", "city")
# Student attributes that group a nested student document; a null in one of
# them leaves the student out of the nested collection (birthdate does not).
STUDENT_GROUPING_FIELDS = ("name", "nationality", "gender", "country", "city")
GRADE_FIELDS = ("course_name", "course_id", "group_id", "group_number", "professor_id",
                "credits", "grade", "approved")
# Order used to pick one grade per student, history and course.
FIRST_GRADE_ORDER = ("grade_date_id", "group_id", "professor_id", "grade", "approved")

FLAT_GRADE_SCHEMA = _struct(
    ("student_id", _B), ("name", _S), ("birthdate", _S), ("nationality", _S), ("gender", _S),
    ("country", _S), ("city", _S), ("academic_history_id", _B), ("program_id", _B),
    ("history_start_date", _S), ("history_end_date", _S), ("history_status", _S),
    ("course_name", _S), ("course_id", _B), ("group_id", _B), ("group_number", _I),
    ("professor_id", _B), ("credits", _I), ("grade", _D), ("approved", _I),
)
GRADE_SCHEMA = _struct(
    ("course_name", _S), ("course_id", _B), ("group_id", _B), ("group_number", _I),
    ("professor_id", _B), ("credits", _I), ("grade", _D), ("approved", _I),
)
HISTORY_SCHEMA = _struct(
    ("academic_history_id", _B), ("program_id", _B), ("start_date", _S), ("end_date", _S),
    ("status", _S),
).add("grades", T.ArrayType(GRADE_SCHEMA, True), True)
STUDENT_SCHEMA = _struct(
    ("student_id", _B), ("name", _S), ("birthdate", _S), ("nationality", _S), ("gender", _S),
    ("country", _S), ("city", _S),
).add("academic_histories", T.ArrayType(HISTORY_SCHEMA, True), True)
GROUP_SCHEMA = _struct(("group_id", _B), ("group_number", _I), ("seats", _I),
                       ("hourly_intensity_am", _I), ("hourly_intensity_pm", _I))
COURSE_SCHEMA = _struct(
    ("course_id", _B), ("sia_code", _S), ("name", _S), ("credits", _I), ("hourly_intensity", _I),
).add("groups", T.ArrayType(GROUP_SCHEMA, True), True)
PROFESSOR_SCHEMA = _struct(
    ("professor_id", _B), ("name", _S), ("birthdate", _S), ("nationality", _S), ("gender", _S),
    ("status", _S), ("entrance_date", _S), ("retirement_date", _S),
)
PROGRAM_SCHEMA = _struct(
    ("program_id", _B), ("sia_code", _S), ("name", _S), ("education_level", _S),
    ("department", _S), ("faculty", _S), ("campus", _S),
    ("mandatory_disciplinary_credits", _I), ("mandatory_fundamental_credits", _I),
    ("optional_disciplinary_credits", _I), ("optional_fundamental_credits", _I),
    ("free_choice_credits", _I),
)
COLLECTION_SCHEMAS = {
    "students": STUDENT_SCHEMA, "courses": COURSE_SCHEMA, "professors": PROFESSOR_SCHEMA,
    "programs": PROGRAM_SCHEMA, "alt_grades": FLAT_GRADE_SCHEMA,
}


def first_grades(wh: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Denormalized facts (those given, or all) reduced to one row per student, history and course.

    The row kept is the first by grade date, group, professor, grade and
    approval (ascending, nulls and NaN last). It is chosen among the facts whose
    group exists, before any attribute is joined: all facts of one document share
    their student and history, so the other joins keep or drop them together. The
    narrow facts are clustered by history once, for this choice and the history join,
    and then by student. Both times the number of tasks grows with the facts: sorted
    rows compress so well that Spark, which goes by the compressed size, would put
    too many of them into one task to sort them in memory.
    """
    tasks = wh.fact_tasks()
    facts = (wh.grade_facts if facts is None else facts).select("student_id", "academic_history_id", "course_id",
                                                                "group_id", "professor_id", "grade_date_id", "grade", "approved")
    known = facts.join(wh.course_groups.select("course_id", "group_id"), ["course_id", "group_id"], "left_semi")
    first = dedup_keep_first(known.repartition(tasks, "academic_history_id"),
                             ["academic_history_id", "student_id", "course_id"], FIRST_GRADE_ORDER)
    return denormalize(first, wh.students, wh.academic_histories, wh.course_groups, tasks)


def flat_documents_of(first: DataFrame) -> DataFrame:
    """The 20 flat-document fields of de-duplicated denormalized rows."""
    return first.select(
        "student_id", "name", date_to_string("birthdate").alias("birthdate"), "nationality",
        "gender", "country", "city", "academic_history_id", "program_id",
        date_to_string("history_start_date").alias("history_start_date"),
        date_to_string("history_end_date").alias("history_end_date"),
        "history_status", "course_name", "course_id", "group_id", "group_number",
        "professor_id", "credits", nan_to_null("grade").alias("grade"), "approved")


def written_collection(docs: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write ``docs`` as the JSON Lines collection ``name`` and return it as read back."""
    spark = docs.sparkSession
    path = f"{target or run_folder(spark, name)}/{name}"
    write_jsonl(docs, path)
    return read_collection(spark, path, COLLECTION_SCHEMAS[name])


def flat_grade_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the ``alt_grades`` collection: one flat document per student, academic history and course."""
    return written_collection(flat_documents_of(first_grades(Warehouse(spark, source_dir))), "alt_grades", target)


def student_documents_of(flat: DataFrame, tasks: int, drop_null_keys: bool = True) -> DataFrame:
    """Nest flat grade documents: student -> academic_histories[] -> grades[].

    Histories are ordered by id and grades by course. With ``drop_null_keys``
    a student with a null name, nationality, gender, country or city has no
    document, as when grouping on those attributes.
    """
    if drop_null_keys:
        flat = flat.na.drop(how="any", subset=list(STUDENT_GROUPING_FIELDS))
    # A document holds all of one student's grades, so its rows meet in one
    # task anyway; clustering by student once lets both nesting aggregates
    # reuse the same shuffle. Documents that come clustered into as many tasks
    # are not shuffled again.
    histories = nest_children(
        flat.repartition(tasks, "student_id"), ["student_id", "academic_history_id"],
        ["program_id", "history_start_date", "history_end_date", "history_status",
         *STUDENT_FIELDS[1:]],
        list(GRADE_FIELDS), "grades", ["course_id"])
    history = F.struct(
        F.col("academic_history_id"), F.col("program_id"),
        F.col("history_start_date").alias("start_date"),
        F.col("history_end_date").alias("end_date"),
        F.col("history_status").alias("status"), F.col("grades"))
    students = histories.groupBy("student_id").agg(
        F.first(F.struct(*STUDENT_FIELDS[1:])).alias("_s"),
        sorted_struct_list([history.alias("h")], ["academic_history_id"]).alias("_h"))
    return students.select(
        "student_id", *[F.col(f"_s.{c}").alias(c) for c in STUDENT_FIELDS[1:]],
        F.transform("_h", lambda x: x["h"]).alias("academic_histories"))


def student_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One nested document per student with facts and complete grouping attributes."""
    wh = Warehouse(spark, source_dir)
    return student_documents_of(flat_documents_of(first_grades(wh)), wh.fact_tasks())


def student_json_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each student document as the exact compact JSON line written to the collection."""
    docs = student_documents(spark, source_dir)
    return docs.select("student_id", to_document(*docs.columns).alias("json"))


COURSE_FIELDS = ("sia_code", "name", "credits", "hourly_intensity")


def course_documents_of(course_groups: DataFrame) -> DataFrame:
    """One document per course: attributes of its smallest group row, and all its groups.

    Both come from one aggregate per course, so the group rows are shuffled
    once and no join is needed.
    """
    groups = F.array_sort(F.collect_list(F.struct(
        "group_id", "group_number", "seats", "hourly_intensity_am", "hourly_intensity_pm"))).alias("groups")
    return first_per_group(course_groups, ["course_id"], COURSE_FIELDS, ["group_id"], [groups])


def course_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the ``courses`` collection."""
    return written_collection(course_documents_of(Warehouse(spark, source_dir).course_groups), "courses", target)


def professor_documents_of(professors: DataFrame) -> DataFrame:
    return professors.select(
        "professor_id", "name", date_to_string("birthdate").alias("birthdate"), "nationality",
        "gender", "status", date_to_string("entrance_date").alias("entrance_date"),
        date_to_string("retirement_date").alias("retirement_date"))


def professor_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the ``professors`` collection: one flat document per professor, dates as text."""
    return written_collection(professor_documents_of(Warehouse(spark, source_dir).professors), "professors", target)


def program_documents(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the ``programs`` collection: one flat document per study program, values unchanged."""
    programs = Warehouse(spark, source_dir).study_programs.select(*PROGRAM_SCHEMA.fieldNames())
    return written_collection(programs, "programs", target)


def grades_denormalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts joined with student, history and course-group attributes; one row per fact."""
    wh = Warehouse(spark, source_dir)
    return denormalize(wh.grade_facts, wh.students, wh.academic_histories, wh.course_groups)


def grades_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts joined to term dates and course groups: the long rows the wide layouts pivot."""
    wh = Warehouse(spark, source_dir)
    return long_rows(wh.grade_facts, wh.term_dates, wh.course_groups)


def collections_of(wh: Warehouse) -> dict[str, DataFrame]:
    """The five collections of one warehouse, by name."""
    flat = flat_documents_of(first_grades(wh))
    return {
        "students": student_documents_of(flat, wh.fact_tasks()),
        "courses": course_documents_of(wh.course_groups),
        "professors": professor_documents_of(wh.professors),
        "programs": wh.study_programs.select(*PROGRAM_SCHEMA.fieldNames()),
        "alt_grades": flat,
    }


COLLECTION_KEYS = {
    "students": ("student_id",), "courses": ("course_id",), "professors": ("professor_id",), "programs": ("program_id",),
    "alt_grades": ("student_id", "academic_history_id", "course_id"),
}


def export_documents(wh: Warehouse, target: str, in_key_order: bool = False) -> dict[str, str]:
    """Write the five collections as JSON Lines under ``target``, replacing earlier output.

    The flat collection is written first and read back for the nested one, so
    the star join and de-duplication run once. ``in_key_order`` writes each
    collection in the order of its key, over the names and the lines of its files.
    """
    paths, tasks = {name: f"{target}/{name}" for name in COLLECTION_SCHEMAS}, wh.fact_tasks()

    def write(name: str, docs: DataFrame, tasks: int | None = None) -> None:
        write_jsonl(order_documents(docs, COLLECTION_KEYS[name] if in_key_order else None, tasks), paths[name])

    write("alt_grades", flat_documents_of(first_grades(wh)), tasks)
    with session_conf(wh.spark, SHUFFLED_READS):
        write("students", student_documents_of(read_collection(wh.spark, paths["alt_grades"], FLAT_GRADE_SCHEMA), tasks), tasks)
    write("courses", course_documents_of(wh.course_groups))
    write("professors", professor_documents_of(wh.professors))
    write("programs", wh.study_programs.select(*PROGRAM_SCHEMA.fieldNames()))
    return paths


def document_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Export the five collections and report each one's document count, read back from disk."""
    wh = Warehouse(spark, source_dir)
    paths = export_documents(wh, target or run_folder(spark, "document_export"))
    parts = [read_collection(spark, path, COLLECTION_SCHEMAS[name])
             .agg(F.count("*").alias("documents")).select(F.lit(name).alias("collection"), "documents")
             for name, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# The ids that flat grade documents are looked up by; each has a copy sorted by it.
READ_KEYS = ("academic_history_id", "group_id")


def write_read_copy(docs: DataFrame, path: str, key: str, tasks: int) -> None:
    """A Parquet copy of a collection for lookups on ``key``, ranged and sorted by it.

    A lookup skips every row group whose min/max statistics exclude the id.
    Documents of one id lie together; the other ids order them further, so that
    an id with very many documents spreads over several ranges, one for each of ``tasks``.
    """
    order = [key, *[k for k in ("student_id", *READ_KEYS, "course_id") if k != key]]
    order_documents(docs, order, tasks).write.mode("overwrite").parquet(path)


def stored_flat_collection(spark: SparkSession, source_dir: str, key: str = READ_KEYS[0]) -> DataFrame:
    """The exported flat grades collection of this source, exported once and then reused.

    The JSON Lines collection is what the export produces; reads go to a Parquet
    copy made from it as read back and sorted by ``key``, the way a document store
    answers from an index rather than by parsing documents. Each copy is made when
    its key is first asked for.
    """
    wh = Warehouse(spark, source_dir)
    fingerprint = wh.fingerprint(("grade_facts", "students", "academic_histories", "course_groups"))
    root = cache_folder(spark, "flat_grade_copies", fingerprint)
    path = f"{root}/alt_grades"
    exported, copied = f"{root}/_EXPORTED", f"{root}/_COPIED_{key}"
    if not path_exists(spark, exported):
        write_jsonl(flat_documents_of(first_grades(wh)), path)
        write_marker(spark, exported, "done")
    if not path_exists(spark, copied):
        with session_conf(spark, SHUFFLED_READS):
            write_read_copy(read_collection(spark, path, FLAT_GRADE_SCHEMA), f"{path}_by_{key}", key, wh.fact_tasks())
        write_marker(spark, copied, "done")
    return spark.read.schema(FLAT_GRADE_SCHEMA).parquet(f"{path}_by_{key}")


# The four document reads: group 1298 by aggregation-match and by find (the
# same filter), history 113 by aggregation-match and history 134 by find.
DOCUMENT_FILTERS = (
    ("group_1298", {"group_id": 1298}),
    ("history_113", {"academic_history_id": 113}),
    ("history_134", {"academic_history_id": 134}),
)


def grades_collection_reads(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the flat collection, read it back with its schema, and answer the document filters."""
    wh = Warehouse(spark, source_dir)
    path = f"{target or run_folder(spark, 'grades_collection')}/alt_grades"
    write_jsonl(flat_documents_of(first_grades(wh)), path)
    docs = read_collection(spark, path, FLAT_GRADE_SCHEMA)
    return labelled_matches(docs, DOCUMENT_FILTERS)


def grades_by_group(spark: SparkSession, source_dir: str, group_id: int = 1298) -> DataFrame:
    """Flat grade documents of one group id, in any course."""
    return lookup(stored_flat_collection(spark, source_dir, "group_id"), group_id=group_id)


def grades_by_history(spark: SparkSession, source_dir: str, history_id: int) -> DataFrame:
    """Flat grade documents of one academic history."""
    return lookup(stored_flat_collection(spark, source_dir), academic_history_id=history_id)


def grades_by_history_113(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat grade documents of academic history 113 (the aggregation-match read)."""
    return grades_by_history(spark, source_dir, 113)


def grades_by_history_134(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat grade documents of academic history 134 (the find read)."""
    return grades_by_history(spark, source_dir, 134)


def students_left_out_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students with flat grade documents but no nested document, and which attributes are null."""
    flat = flat_documents_of(first_grades(Warehouse(spark, source_dir)))
    counts = (flat.select("student_id", *STUDENT_GROUPING_FIELDS)
              .where(" OR ".join(f"{c} IS NULL" for c in STUDENT_GROUPING_FIELDS))
              .groupBy("student_id", *STUDENT_GROUPING_FIELDS).agg(F.count("*").alias("documents")))
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in STUDENT_GROUPING_FIELDS])
    return counts.select("student_id", F.filter(names, lambda x: x.isNotNull()).alias("null_fields"),
                         "documents")
