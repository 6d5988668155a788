"""Documents: de-duplication order, nesting, JSON text and the collection round trip."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import re
import shutil

import pytest
from pyspark.sql import functions as F

from starshape.plans import documents
from starshape.session import folder_names, session_conf
from starshape.sources import warehouse as warehouse_source
from starshape.sources.jsonl import read_collection, write_jsonl
from starshape.sources.warehouse import Warehouse
from tests.builders import fact, group_row, history_row, student_row, write_warehouse

GROUPS = [group_row(1, "100", name="Álgebra", group=1), group_row(2, "200", name="Cálculo", group=1)]


def warehouse(spark, facts, students=None, histories=None):
    return write_warehouse(spark, {
        "grade_facts": facts, "course_groups": GROUPS,
        "students": students or [student_row(1)],
        "academic_histories": histories or [history_row(10, 1, 2)],
    })


def test_retaken_course_keeps_the_earlier_grade_in_documents(spark):
    folder = warehouse(spark, [fact(date=20220301, grade=4.0), fact(date=20210301, grade=2.0)])
    rows = documents.flat_grade_documents(spark, folder).collect()
    assert len(rows) == 1 and rows[0].grade == 2.0


def test_documents_take_the_history_program(spark):
    folder = warehouse(spark, [fact(program=1)])
    assert documents.flat_grade_documents(spark, folder).first().program_id == 2
    nested = documents.student_documents(spark, folder).first()
    assert nested.academic_histories[0].program_id == 2


def test_null_grouping_attribute_leaves_only_the_nested_document_out(spark):
    students = [student_row(1, city=None), student_row(2, birthdate=None)]
    histories = [history_row(10, 1), history_row(20, 2)]
    folder = warehouse(spark, [fact(student=1, history=10), fact(student=2, history=20)], students, histories)
    flat = {r.student_id for r in documents.flat_grade_documents(spark, folder).collect()}
    nested = {r.student_id for r in documents.student_documents(spark, folder).collect()}
    assert flat == {1, 2} and nested == {2}
    left_out = documents.students_left_out_of_documents(spark, folder).collect()
    assert [(r.student_id, r.null_fields, r.documents) for r in left_out] == [(1, ["city"], 1)]


def test_json_text_keeps_nulls_unicode_and_no_nan(spark):
    folder = warehouse(spark, [fact(grade=float("nan"), course=2), fact(course=1, grade=3.5)],
                       histories=[history_row(10, 1, 2, end=None)])
    line = documents.student_json_text(spark, folder).first().json
    assert "Bogotá" in line and "\\u" not in line
    assert "NaN" not in line
    doc = json.loads(line)
    history = doc["academic_histories"][0]
    assert history["end_date"] is None and "end_date" in history
    assert [g["course_id"] for g in history["grades"]] == [1, 2]
    assert history["grades"][1]["grade"] is None
    assert doc["academic_histories"][0]["academic_history_id"] == 10


def test_json_text_parses_back_to_the_document(spark, sf001):
    docs = documents.student_documents(spark, sf001)
    text = documents.student_json_text(spark, sf001)
    parsed = text.select(F.from_json("json", docs.schema).alias("d")).select("d.*")
    assert sorted(map(str, parsed.collect())) == sorted(map(str, docs.collect()))


def test_exploding_nested_documents_gives_the_flat_ones(spark, sf001):
    nested = documents.student_documents(spark, sf001)
    exploded = (nested.select("student_id", F.explode("academic_histories").alias("h"))
                .select("student_id", "h.academic_history_id", F.explode("h.grades").alias("g"))
                .select("student_id", "academic_history_id", "g.course_id", "g.grade"))
    flat = (documents.flat_grade_documents(spark, sf001)
            .na.drop(subset=list(documents.STUDENT_GROUPING_FIELDS))
            .select("student_id", "academic_history_id", "course_id", "grade"))
    assert exploded.exceptAll(flat).count() == 0 and flat.exceptAll(exploded).count() == 0


def test_collection_round_trip_gives_the_same_rows(spark, sf001, tmp_path):
    flat = documents.flat_grade_documents(spark, sf001)
    write_jsonl(flat, str(tmp_path / "alt_grades"))
    back = read_collection(spark, str(tmp_path / "alt_grades"), documents.FLAT_GRADE_SCHEMA)
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0


def test_malformed_line_is_an_error(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.json").write_text('{"student_id": 1}\n{"student_id": \n', encoding="utf-8")
    import pytest
    from pyspark.errors import PySparkException
    with pytest.raises(Exception):
        read_collection(spark, str(path), documents.FLAT_GRADE_SCHEMA).collect()
    assert PySparkException


def test_course_documents_use_the_smallest_group_and_sort_groups(spark):
    groups = [group_row(1, "100", name="Name B ", group=5, seats=None), group_row(1, "100", name="Name A", group=2)]
    folder = write_warehouse(spark, {"course_groups": groups})
    doc = documents.course_documents(spark, folder).first()
    assert doc.name == "Name A"
    assert [g.group_id for g in doc.groups] == [2, 5] and doc.groups[1].seats is None


def test_professor_dates_are_iso_text_and_null_stays_null(spark):
    folder = write_warehouse(spark, {"professors": [
        (1, "P", dt.date(1960, 5, 1), None, "M", "active", dt.date(1990, 1, 2), None)]})
    row = documents.professor_documents(spark, folder).first()
    assert row.birthdate == "1960-05-01" and row.retirement_date is None


def test_export_counts_match_the_collections(spark, sf001, tmp_path):
    counts = {r.collection: r.documents for r in
              documents.document_export(spark, sf001, str(tmp_path / "export")).collect()}
    assert counts["alt_grades"] == documents.flat_grade_documents(spark, sf001).count()
    assert counts["students"] == documents.student_documents(spark, sf001).count()
    assert counts["courses"] == documents.course_documents(spark, sf001).count()
    text = "".join(gzip.open(p, "rt", encoding="utf-8").read() for p in (tmp_path / "export" / "students").glob("part-*"))
    assert "NaN" not in text


def test_history_lookup_reaches_the_scan_as_a_pushed_filter(spark, sf001):
    plan = documents.grades_by_history_113(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "EqualTo(academic_history_id,113)" in plan


def test_first_row_attributes_and_extra_aggregates_come_from_one_grouping(spark):
    from starshape.operators.documents import first_per_group

    rows = [(1, 3, "c"), (1, 2, "b"), (1, 2, "b"), (2, None, "x"), (2, 5, None), (3, None, "only")]
    df = spark.createDataFrame(rows, "k int, g int, name string")
    out = first_per_group(df, ["k"], ["name"], ["g"], [F.count("*").alias("rows")])
    assert out.columns == ["k", "name", "rows"]
    got = {r.k: (r.name, r.rows) for r in out.collect()}
    # A null ordering value sorts first, as in ascending struct order.
    assert got == {1: ("b", 3), 2: ("x", 2), 3: ("only", 1)}


def test_lookups_read_only_files_that_can_hold_the_id(spark, sf01):
    for key in documents.READ_KEYS:
        docs = documents.stored_flat_collection(spark, sf01, key).withColumn("file", F.input_file_name())
        spans = docs.groupBy("file").agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
        wanted = docs.groupBy(key).count().orderBy("count", key).first()[key]
        # The statistics of all other files exclude the id, so a scan skips their row groups.
        assert len(spans) == 8 and sum(s.low <= wanted <= s.high for s in spans) <= 2


def test_collections_in_key_order(spark, sf001, tmp_path):
    paths = documents.export_documents(Warehouse(spark, sf001), str(tmp_path), in_key_order=True)
    for name, path in paths.items():
        files = sorted(glob.glob(f"{path}/part-*"))
        keys = [tuple(json.loads(line)[k] for k in documents.COLLECTION_KEYS[name]) for f in files for line in gzip.open(f, "rt", encoding="utf-8")]
        assert keys == sorted(keys) and len(files) > 1


def test_collection_files_are_compressed(spark, tmp_path):
    folder = write_warehouse(spark, {"professors": [(i, "Ana", None, None, "F", "active", None, None) for i in range(500)]})
    assert documents.professor_documents(spark, folder, str(tmp_path)).count() == 500
    written = b"".join(p.read_bytes() for p in (tmp_path / "professors").glob("part-*"))
    assert len(written) < 10_000


def test_a_lookup_makes_only_the_copy_it_reads(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact()], "course_groups": [group_row()], "students": [student_row()],
                                     "academic_histories": [history_row()]})
    path = documents.stored_flat_collection(spark, folder, "group_id").inputFiles()[0].rsplit("/", 2)[0]
    assert "alt_grades_by_group_id" in folder_names(spark, path) and "alt_grades_by_academic_history_id" not in folder_names(spark, path)
    assert documents.grades_by_history(spark, folder, 10).count() == 1


def clustered_by(plan_of, column):
    """Over how many tasks the rows of a plan are dealt by ``column``, each time that they are."""
    return {int(n) for n in re.findall(rf"hashpartitioning\({column}#\d+L?, (\d+)\)", plan_of._jdf.queryExecution().executedPlan().toString())}


@pytest.fixture
def many_tasks(spark, sf001, tmp_path, monkeypatch):
    """A warehouse whose facts are many for the size of a task, and whose dimensions are too large to broadcast."""
    monkeypatch.setattr(warehouse_source, "FACT_BYTES_PER_TASK", 2_000)
    # A copy of its own, so that no collection stored by another test is read.
    wh = Warehouse(spark, shutil.copytree(sf001, str(tmp_path / "source")))
    assert wh.fact_tasks() > 8
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield wh


def test_documents_meet_their_students_in_tasks_that_grow_with_the_facts(many_tasks):
    assert clustered_by(documents.first_grades(many_tasks), "student_id") == {many_tasks.fact_tasks()}


def test_documents_are_nested_in_tasks_that_grow_with_the_facts(spark, many_tasks, tmp_path):
    write_jsonl(documents.flat_documents_of(documents.first_grades(many_tasks)), str(tmp_path / "flat"))
    flat = read_collection(spark, str(tmp_path / "flat"), documents.FLAT_GRADE_SCHEMA)
    nested = documents.student_documents_of(flat, many_tasks.fact_tasks())
    assert clustered_by(nested, "student_id") == {many_tasks.fact_tasks()}


@pytest.mark.parametrize("key", documents.READ_KEYS)
def test_copies_for_lookups_are_sorted_in_tasks_that_grow_with_the_facts(spark, many_tasks, key):
    assert len(documents.stored_flat_collection(spark, many_tasks.source_dir, key).inputFiles()) > 8


def test_a_copy_for_lookups_is_shuffled_from_tasks_of_a_few_files(spark, many_tasks):
    # With small tables broadcast, the collection gets a file from each of the many tasks.
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        documents.stored_flat_collection(spark, many_tasks.source_dir, "academic_history_id")
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("copy by group", "")
    try:
        # However few cores there are, no task reads many of the collection's files.
        with session_conf(spark, {"spark.sql.files.minPartitionNum": "1"}):
            documents.stored_flat_collection(spark, many_tasks.source_dir, "group_id")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("copy by group") for s in tracker.getJobInfo(j).stageIds]
    tasks = [s.numTasks for s in stages if s]
    assert tasks and min(tasks) >= many_tasks.fact_tasks() / 4
