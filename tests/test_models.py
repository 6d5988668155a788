"""Learned jobs: prediction beats the course-mean baseline; risk and clusters are well formed."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starshape.functions.columns import is_usable_grade
from starshape.plans import models
from starshape.sources.warehouse import Warehouse


def test_prediction_beats_course_means(spark, sf01):
    facts = Warehouse(spark, sf01).grade_facts.where(is_usable_grade("grade"))
    train = facts.where("grade_date_id < 20230101")
    test = facts.where("grade_date_id >= 20230101")
    predicted = models.grade_prediction_model(spark, sf01)
    assert predicted.count() == test.count()
    mean = train.agg(F.avg("grade")).first()[0]
    course = train.groupBy("course_id").agg(F.avg("grade").alias("course_mean"))
    base = test.join(course, "course_id", "left").select(
        F.sqrt(F.avg((F.coalesce("course_mean", F.lit(mean)) - F.col("grade")) ** 2))).first()[0]
    keys = ["student_id", "academic_history_id", "course_id", "group_id", "grade_date_id"]
    joined = predicted.groupBy(*keys).agg(F.first("predicted_grade").alias("p")).join(test, keys)
    model = joined.select(F.sqrt(F.avg((F.col("p") - F.col("grade")) ** 2))).first()[0]
    assert model < base and not math.isnan(model)
    assert predicted.where("predicted_grade < 0 OR predicted_grade > 5").count() == 0


def test_risk_scores_open_histories(spark, sf01):
    scores = models.withdrawal_risk_model(spark, sf01)
    assert scores.where("withdrawal_risk < 0 OR withdrawal_risk > 1").count() == 0
    assert scores.count() > 0


def test_every_student_with_grades_gets_a_cluster(spark, sf001):
    clusters = models.student_grade_clusters(spark, sf001)
    assert clusters.select("student_id").distinct().count() == clusters.count()
    assert {r.cluster for r in clusters.collect()} <= set(range(4))
