"""Wide layouts: pivot, merge, naming, reload, upsert and reruns on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starshape.operators.wide import ColumnNameCollisionError, pivot_wide, sparse_cells
from starshape.plans import layouts, workloads
from starshape.session import folder_names, session_conf
from starshape.sources import warehouse
from starshape.sources.warehouse import Warehouse
from tests.builders import T0, fact, group_row, write_warehouse

GROUPS = [group_row(1, "100", group=1), group_row(1, "100", group=2), group_row(1, "100", group=3),
          group_row(2, "200-B", group=1), group_row(2, "200-B", group=2),
          group_row(29, "1000048-B", group=9)]


def student_rows(spark, facts, groups=GROUPS):
    folder = write_warehouse(spark, {"grade_facts": facts, "course_groups": groups})
    wh = Warehouse(spark, folder)
    stored = layouts.migrate_wide(wh, f"{folder}/layouts")
    return stored, [r.asDict() for r in stored.student().collect()]


def test_groups_of_one_term_merge_cell_by_cell(spark):
    stored, rows = student_rows(spark, [fact(course=1, group=1, grade=4.0),
                                        fact(course=2, group=2, grade=3.0)])
    assert len(rows) == 1
    row = rows[0]
    assert row["group_id"] == 2
    assert row["grades_1_100"] == pytest.approx(4.0)
    assert row["grades_2_200_b"] == pytest.approx(3.0)


def test_largest_group_with_a_value_wins(spark):
    _, rows = student_rows(spark, [fact(course=1, group=1, grade=4.5), fact(course=1, group=2, grade=2.0),
                                   fact(course=1, group=3, grade=None)])
    assert len(rows) == 1
    assert rows[0]["group_id"] == 3
    assert rows[0]["grades_1_100"] == pytest.approx(2.0)


def test_strict_pivot_rejects_repeated_cells_and_max_keeps_larger(spark):
    long = spark.createDataFrame([(1, "a", 2.0), (1, "a", 3.5), (2, "b", None)], "k long, c string, v double")
    with pytest.raises(PySparkException, match="duplicate wide cell"):
        pivot_wide(long, ["k"], "c", "v", ["a", "b"], "error").collect()
    rows = {r.k: r for r in pivot_wide(long, ["k"], "c", "v", ["a", "b"], "max").collect()}
    assert rows[1].a == pytest.approx(3.5)
    assert rows[2].a is None and rows[2].b is None


def test_all_null_rows_are_kept_with_an_empty_map(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(grade=None, approved=None)], "course_groups": GROUPS})
    stored = layouts.migrate_wide(Warehouse(spark, folder), f"{folder}/layouts")
    term = layouts.layout_cells(stored.term(), layouts.K6, stored.value_columns).collect()
    assert len(term) == 1 and term[0].cells == {}


def test_maps_from_narrow_cells_equal_the_wide_layouts(spark, sf001):
    stored = layouts.stored_layouts(spark, sf001)

    def rows(df):
        return sorted((tuple(r[:-1]), sorted(r.cells.items())) for r in df.collect())

    assert rows(stored.term_maps()) == rows(layouts.layout_cells(stored.term(), layouts.K6, stored.value_columns))
    assert rows(stored.student_maps()) == rows(layouts.layout_cells(
        stored.student(), (*layouts.STUDENT_KEY, "group_id"), stored.value_columns))


def test_a_catalog_of_five_thousand_courses(spark):
    groups = [group_row(c, str(c), group=g) for c in range(1, 5001) for g in (1, 2)]
    facts = [fact(course=c, group=1, grade=c % 50 / 10) for c in range(1, 5001)]
    facts += [fact(course=7, group=2, grade=None), fact(course=8, group=2, grade=1.5)]
    folder = write_warehouse(spark, {"grade_facts": facts, "course_groups": groups})
    row, = layouts.store_cells(Warehouse(spark, folder), f"{folder}/layouts").student_maps().collect()
    want = {f"grades_{c}_{c}": c % 50 / 10 for c in range(1, 5001)} | {"grades_8_8": 1.5}
    assert row.group_id == 2
    assert row.cells == pytest.approx(want)


def test_course_without_grades_still_has_its_column(spark):
    stored, rows = student_rows(spark, [fact(course=1, group=1, grade=4.0)])
    assert "grades_29_1000048_b" in stored.value_columns
    assert rows[0]["grades_29_1000048_b"] is None


def test_colliding_column_names_fail(spark):
    groups = [group_row(1, "1-B", group=1), group_row(1, "1_b", group=2)]
    folder = write_warehouse(spark, {"grade_facts": [fact()], "course_groups": groups})
    with pytest.raises(ColumnNameCollisionError):
        layouts.migrate_wide(Warehouse(spark, folder), f"{folder}/layouts")
    with pytest.raises(PySparkException, match="two catalog courses"):
        workloads.course_catalog(spark, folder).collect()


def test_retake_gives_two_wide_rows(spark):
    stored, rows = student_rows(spark, [fact(date=20210301, grade=2.0), fact(date=20220301, grade=4.0)])
    assert sorted(r["year"] for r in rows) == [2021, 2022]


def test_wide_rows_take_the_fact_program(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(program=1)], "course_groups": GROUPS,
                                     "academic_histories": [(10, 1, 2, dt.date(2020, 1, 1), None, "active")]})
    stored = layouts.migrate_wide(Warehouse(spark, folder), f"{folder}/layouts")
    assert [r.program_id for r in stored.term().collect()] == [1]


def test_orphan_facts_are_absent_from_wide_tables(spark):
    stored, rows = student_rows(spark, [fact(grade=4.0), fact(date=19000101, course=2, grade=3.0),
                                        fact(course=1, group=99, grade=1.0)])
    assert len(rows) == 1
    assert rows[0]["grades_2_200_b"] is None


def test_rerun_leaves_identical_layouts(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(grade=4.0), fact(course=2, group=2, grade=1.5)],
                                     "course_groups": GROUPS})
    wh = Warehouse(spark, folder)
    first = layouts.layout_summary(layouts.migrate_wide(wh, f"{folder}/layouts")).collect()
    stored = layouts.migrate_wide(wh, f"{folder}/layouts")
    assert layouts.layout_summary(stored).collect() == first
    assert stored.term().count() == 2


def test_null_key_fails_the_migration(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(program=None)], "course_groups": GROUPS})
    with pytest.raises(PySparkException, match="null key"):
        layouts.migrate_wide(Warehouse(spark, folder), f"{folder}/layouts")


def test_reload_drops_terms_absent_from_the_new_extract(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(date=20170301), fact(date=20210301)],
                                     "course_groups": GROUPS,
                                     "term_dates": [(20170301, dt.date(2017, 3, 1), 2017, 1),
                                                    (20210301, dt.date(2021, 3, 1), 2021, 1)]})
    rows = layouts.layout_reload(spark, folder, target=f"{folder}/reload").collect()
    assert [r.year for r in rows] == [2021]


def test_upsert_keeps_omitted_cells_and_replaces_supplied_ones(spark):
    late = T0.replace(year=2022, month=3)
    facts = [fact(course=1, grade=1.0), fact(course=2, group=1, grade=2.0),
             fact(course=1, grade=None, recorded=late), fact(course=2, group=1, grade=3.0, recorded=late),
             fact(student=2, history=20, course=1, grade=5.0, recorded=late)]
    folder = write_warehouse(spark, {"grade_facts": facts, "course_groups": GROUPS})
    rows = {r.student_id: r for r in layouts.wide_upsert_load(spark, folder, target=f"{folder}/up").collect()}
    assert rows[1].cells == pytest.approx({"grades_1_100": 1.0, "grades_2_200_b": 3.0})
    assert rows[2].cells == pytest.approx({"grades_1_100": 5.0})


def test_upsert_is_idempotent(spark):
    late = T0.replace(year=2022, month=3)
    facts = [fact(course=1, grade=1.0), fact(course=2, group=1, grade=3.0, recorded=late)]
    folder = write_warehouse(spark, {"grade_facts": facts, "course_groups": GROUPS})
    wh = Warehouse(spark, folder)
    courses = layouts.catalog_courses(wh.course_groups)
    names = [c.column_name for c in courses]
    root = f"{folder}/idem"
    table = layouts.table_name(root)
    layouts.write_student_buckets(layouts.student_layout_of(wh, courses, wh.grade_facts.where("grade = 1.0")),
                                  f"{root}/v0", 4, table)
    incoming = layouts.student_layout_of(wh, courses, wh.grade_facts.where("grade = 3.0"))
    layouts.upsert_student_layout(spark, table, incoming, names, root, "v1", 4)
    once = sorted(map(tuple, spark.table(table).collect()))
    layouts.upsert_student_layout(spark, table, incoming, names, root, "v2", 4)
    assert sorted(map(tuple, spark.table(table).collect())) == once


def test_upsert_rewrites_only_the_buckets_it_touches(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(student=i, history=i) for i in range(60)], "course_groups": GROUPS})
    wh, root = Warehouse(spark, folder), f"{folder}/touched"
    courses, table = layouts.catalog_courses(wh.course_groups), layouts.table_name(root)
    names = [c.column_name for c in courses]
    first = [n for n in names if "_1_" in n]
    rows = layouts.student_layout_of(wh, courses, wh.grade_facts)
    layouts.write_student_buckets(rows.where("student_id > 0").select(*layouts.STUDENT_KEY, "group_id", *first), f"{root}/v0", 8, table)
    before = {r.student_id: r for r in spark.table(table).withColumn("file", F.input_file_name()).collect()}
    # Student 7 gets another grade and a course that the table has no column for; student 0 is new.
    changed = rows.where("student_id IN (0, 7)").withColumns({first[0]: F.lit(1.5).cast("float"), "grades_2_200_b": F.lit(2.0).cast("float")})
    layouts.upsert_student_layout(spark, table, changed, names, root, "v1", 8)
    after = {r.student_id: r for r in spark.table(table).withColumn("file", F.input_file_name()).collect()}
    assert after.keys() == set(range(60))
    touched = {after[0].bucket, after[7].bucket}
    for i in range(1, 60):
        assert (after[i].file == before[i].file) == (after[i].bucket not in touched)
        assert after[i][first[0]] == (1.5 if i == 7 else 4.0) and after[i]["grades_2_200_b"] == (2.0 if i == 7 else None)


def test_upsert_shuffles_neither_side(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact(student=i, history=i) for i in range(60)], "course_groups": GROUPS})
    wh = Warehouse(spark, folder)
    courses = layouts.catalog_courses(wh.course_groups)
    for name in ("plan_a", "plan_b"):
        layouts.write_student_buckets(layouts.student_layout_of(wh, courses, wh.grade_facts), f"{folder}/{name}", 8, f"grades_wide.{name}")
    sides = (spark.table(f"grades_wide.{name}") for name in ("plan_a", "plan_b"))
    with session_conf(spark, {**layouts.BUCKET_JOIN, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not _shuffles(layouts.merged_buckets(*sides, [c.column_name for c in courses], {1, 2, 3}))


def test_unpivot_of_pivot_returns_the_filled_input(spark):
    long = spark.createDataFrame([(1, "a", 2.0), (1, "b", None), (2, "b", 1.5)], "k long, c string, v double")
    wide = pivot_wide(long, ["k"], "c", "v", ["a", "b"], "max")
    cells = sorted((r.k, r.column_name, r.grade) for r in sparse_cells(wide, ["k"], ["a", "b"]).collect())
    assert cells == [(1, "a", 2.0), (2, "b", 1.5)]


def test_term_lookup_prunes_partitions(spark, sf001):
    plan = workloads.term_lookup(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_average_by_student_needs_no_shuffle(spark, sf001):
    plan = workloads.avg_by_student(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_averages_give_zero_or_null_for_empty_groups(spark):
    df = spark.createDataFrame([(1, None), (2, 3.0)], "k int, c float")
    rows = {r.k: r for r in workloads.averages(df, ["k"], ["c"]).collect()}
    assert rows[1].avg_c == 0.0 and rows[2].avg_c == 3.0
    rows = {r.k: r for r in workloads.averages(df, ["k"], ["c"], empty=None).collect()}
    assert rows[1].avg_c is None


def test_result_does_not_depend_on_partition_count(spark, sf001):
    base = sorted(map(tuple, workloads.wide_rows_in_memory(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, workloads.wide_rows_in_memory(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base


def test_positions_are_dense_within_each_term(spark, sf001):
    df = workloads.clustered_row_order(spark, sf001)
    bad = (df.groupBy("year", "semester")
           .agg(F.min("position").alias("lo"), F.max("position").alias("hi"),
                F.count("*").alias("n"), F.max("partition_rows").alias("size"))
           .where("lo != 1 OR hi != n OR size != n"))
    assert bad.count() == 0


def _shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip() for line in plan.splitlines()
            if "Exchange" in line and "BroadcastExchange" not in line]


def test_pivot_shuffles_the_long_rows_once(spark, sf001):
    long = layouts.checked_long(*(Warehouse(spark, sf001).table(t)
                                  for t in ("grade_facts", "term_dates", "course_groups")))
    wide = pivot_wide(long, layouts.K6, "column_name", "grade", ["a", "b"], "max")
    assert len(_shuffles(wide)) == 1


def test_term_layout_rows_are_pivoted_inside_their_write_ranges(spark, sf001):
    wide = layouts.wide_rows(Warehouse(spark, sf001), layout=layouts.TERM)
    shuffles = _shuffles(wide.sortWithinPartitions(*layouts.TERM.order))
    assert len(shuffles) == 1 and "rangepartitioning(year" in shuffles[0]


def test_a_term_lookup_builds_only_the_term_layout(spark):
    folder = write_warehouse(spark, {"grade_facts": [fact()], "course_groups": GROUPS})
    assert workloads.term_lookup(spark, folder).count() == 1
    root = layouts.stored_layouts(spark, folder, []).root
    assert "term" in folder_names(spark, root) and not {"program", "student"} & set(folder_names(spark, root))
    assert workloads.student_lookup(spark, folder, [1]).count() == 1


def test_buckets_and_ranges_grow_in_number_with_the_facts(spark, sf001, monkeypatch):
    monkeypatch.setattr(warehouse, "FACT_BYTES_PER_TASK", 2000)
    wh = Warehouse(spark, sf001)
    assert layouts.default_buckets(wh) > 8
    assert layouts.wide_rows(wh, layout=layouts.TERM).rdd.getNumPartitions() > 8


def test_wide_rows_are_neither_sorted_nor_grouped(spark, sf001):
    name = workloads.AVERAGED_COLUMNS[0]
    with session_conf(spark, {**layouts.WIDE_CODEGEN, "spark.sql.debug.maxToStringFields": "500"}):
        plan = layouts.wide_rows(Warehouse(spark, sf001), layout=layouts.TERM)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if name in line]
    assert steps and all("Project" in step for step in steps)
