"""Stored results: changed sources, default file systems, and runs that died half-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starshape import session
from starshape.plans import documents, extracts, quality
from starshape.sources.warehouse import Warehouse


def test_a_changed_file_of_equal_length_changes_the_fingerprint(spark, tmp_path):
    part = tmp_path / "students.parquet" / "part-0"
    part.parent.mkdir()
    part.write_bytes(b"one")
    before = Warehouse(spark, str(tmp_path)).fingerprint(("students",))
    assert Warehouse(spark, str(tmp_path)).fingerprint(("students",)) == before
    part.write_bytes(b"two")
    os.utime(part, (1, 1))
    assert Warehouse(spark, str(tmp_path)).fingerprint(("students",)) != before


def test_paths_without_a_scheme_follow_the_default_file_system(spark, tmp_path):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    default = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.tested.link./data", f"file://{tmp_path}")
    conf.set("fs.defaultFS", "viewfs://tested/")
    try:
        session.write_marker(spark, "/data/run/done", "v1")
        assert session.read_marker(spark, "/data/run/done") == "v1"
        assert session.folder_names(spark, "/data/run") == ["done"]
    finally:
        conf.set("fs.defaultFS", default)
    assert (tmp_path / "run" / "done").read_text() == "v1"


def test_document_jobs_leave_their_collections(spark, sf001, tmp_path):
    for name, job in (("courses", documents.course_documents), ("programs", documents.program_documents),
                      ("professors", documents.professor_documents), ("alt_grades", documents.flat_grade_documents)):
        assert job(spark, sf001, str(tmp_path)).count() == spark.read.text(str(tmp_path / name)).count() > 0


def test_quarantined_and_clean_facts_account_for_all(spark, sf001, tmp_path):
    facts = Warehouse(spark, sf001).grade_facts
    failing = quality.fact_quarantine(spark, sf001, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean=true"))
    rest = facts.exceptAll(clean.select(*facts.columns))
    assert clean.count() + rest.count() == facts.count()
    assert rest.distinct().count() == failing.select(*facts.columns).distinct().count() > 0


def test_snapshot_fails_on_a_missing_column(spark, sf001, tmp_path):
    for name in ("grade_facts", "academic_histories", "course_groups", "professors", "term_dates", "study_programs"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    Warehouse(spark, sf001).students.drop("city").write.parquet(str(tmp_path / "students.parquet"))
    with pytest.raises(ValueError, match="city"):
        extracts.warehouse_snapshot(spark, str(tmp_path), str(tmp_path / "lake"))


def test_positions_of_rows_with_other_columns(spark):
    from pyspark.sql import Window

    from starshape.operators.ranking import partition_position

    rows = spark.range(20000).select((F.col("id") % 3).alias("part"), F.xxhash64("id").alias("key"), F.col("id").alias("other"))
    got = partition_position(rows, ["part"], ["key"])
    right = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    assert got.count() == 20000
    assert got.withColumn("right", right).where("right <> position").count() == 0
