"""Learned views of the grades: grade prediction, withdrawal risk and student clusters.

All three are distributed Spark jobs: features are aggregates and joins, and
the models are either additive bias terms computed with aggregates or
``pyspark.ml`` estimators that train with distributed tree aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.functions.columns import GRADE_MAX, GRADE_MIN, PASS_MARK, is_usable_grade
from starshape.operators.facts import current_facts
from starshape.session import run_folder
from starshape.sources.warehouse import Warehouse

SCORING_FROM_DATE_ID = 20230101
# Shrinkage (in pseudo-grades) that pulls small groups' biases towards zero.
COURSE_SHRINKAGE = 5.0
STUDENT_SHRINKAGE = 3.0


def fit_grade_biases(train: DataFrame) -> tuple[float, DataFrame, DataFrame]:
    """Fit grade ~ mean + course bias + student bias on usable training facts.

    Each bias is a shrunk mean residual, computed by one aggregate. Returns
    the global mean, per-course and per-student bias tables.
    """
    mean = train.agg(F.avg("grade")).first()[0]
    mu = F.lit(float(mean if mean is not None else 0.0))
    course = (train.groupBy("course_id")
              .agg((F.sum(F.col("grade") - mu) / (F.count("*") + COURSE_SHRINKAGE)).alias("course_bias")))
    residual = train.join(course, "course_id").withColumn(
        "_r", F.col("grade") - mu - F.col("course_bias"))
    student = (residual.groupBy("student_id")
               .agg((F.sum("_r") / (F.count("*") + STUDENT_SHRINKAGE)).alias("student_bias")))
    return float(mean if mean is not None else 0.0), course, student


def grade_prediction_model(spark: SparkSession, source_dir: str,
                           scoring_from: int = SCORING_FROM_DATE_ID) -> DataFrame:
    """Predict grades of facts from ``scoring_from`` on, learned from earlier usable facts only.

    A scoring fact's own grade never enters the model: the biases come from
    training facts alone. Predictions are clipped to the 0.0 to 5.0 scale.
    """
    wh = Warehouse(spark, source_dir)
    usable = wh.grade_facts.where(is_usable_grade("grade")).select(
        "student_id", "academic_history_id", "course_id", "group_id", "grade_date_id", "grade")
    train = usable.where(F.col("grade_date_id") < scoring_from)
    score = usable.where(F.col("grade_date_id") >= scoring_from).drop("grade")
    mean, course, student = fit_grade_biases(train)
    raw = (F.lit(mean) + F.coalesce(F.col("course_bias"), F.lit(0.0))
           + F.coalesce(F.col("student_bias"), F.lit(0.0)))
    predicted = F.least(F.greatest(raw, F.lit(GRADE_MIN)), F.lit(GRADE_MAX))
    return (score.join(course, "course_id", "left").join(student, "student_id", "left")
            .select("student_id", "academic_history_id", "course_id", "group_id", "grade_date_id",
                    predicted.alias("predicted_grade")))


def _written(features: DataFrame, name: str) -> DataFrame:
    """Keep features in the shared folder, so that scaling, fitting and scoring don't each derive them from all facts."""
    path = run_folder(features.sparkSession, name)
    features.write.parquet(path)
    return features.sparkSession.read.schema(features.schema).parquet(path)


def history_features(wh: Warehouse) -> DataFrame:
    """Per academic history: activity and performance features from its facts."""
    facts = current_facts(wh.grade_facts, ["academic_history_id", "course_id", "grade_date_id", "grade", "approved"])
    g = F.when(is_usable_grade("grade"), F.col("grade"))
    per_history = facts.groupBy("academic_history_id").agg(
        F.count("*").alias("facts"),
        F.count_distinct("course_id").alias("courses"),
        F.avg(g).alias("avg_grade"),
        F.avg(F.when(g.isNotNull(), (g < PASS_MARK).cast("double"))).alias("fail_share"),
        F.avg(F.col("approved").cast("double")).alias("approved_share"),
        F.count_distinct(F.floor(F.col("grade_date_id") / 10000)).alias("active_years"),
        F.max("grade_date_id").alias("last_date_id"))
    histories = wh.academic_histories.select(
        "academic_history_id", "student_id", "program_id", "end_date",
        F.lower(F.regexp_replace("status", r"^\s+|\s+$", "")).alias("status_key"))
    joined = histories.join(per_history, "academic_history_id", "left")
    return joined.select(
        "academic_history_id", "student_id", "program_id", "end_date", "status_key",
        F.coalesce("facts", F.lit(0)).cast("double").alias("facts"),
        F.coalesce("courses", F.lit(0)).cast("double").alias("courses"),
        F.coalesce("avg_grade", F.lit(0.0)).alias("avg_grade"),
        F.col("avg_grade").isNull().cast("double").alias("no_grades"),
        F.coalesce("fail_share", F.lit(0.0)).alias("fail_share"),
        F.coalesce("approved_share", F.lit(0.0)).alias("approved_share"),
        F.coalesce("active_years", F.lit(0)).cast("double").alias("active_years"))


RISK_FEATURES = ("facts", "courses", "avg_grade", "no_grades", "fail_share", "approved_share",
                 "active_years")


def withdrawal_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score open histories for withdrawal risk with a logistic model of finished ones.

    Finished histories labelled ``withdrawn`` (1) or ``graduated`` (0), after
    trimming and lower-casing the status, train the model; histories still
    open (no end date, not finished) are scored with the withdrawal probability.
    """
    wh = Warehouse(spark, source_dir)
    features = _written(history_features(wh), "history-features")
    labelled = (features.where(F.col("status_key").isin("withdrawn", "graduated"))
                .withColumn("label", (F.col("status_key") == "withdrawn").cast("double")))
    finished = F.coalesce(F.col("status_key").isin("withdrawn", "graduated"), F.lit(False))
    open_ = features.where(F.col("end_date").isNull() & ~finished)
    assembler = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(labelled)
    scored = model.transform(open_)
    return scored.select("academic_history_id", "student_id", "program_id",
                         vector_to_array("probability")[1].alias("withdrawal_risk"),
                         F.col("prediction").cast("int").alias("predicted_withdrawal"))


CLUSTER_FEATURES = ("avg_grade", "grade_spread", "pass_share", "courses")


def student_profiles(wh: Warehouse) -> DataFrame:
    """Per student with usable grades: mean, spread, pass share and number of courses."""
    facts = current_facts(wh.grade_facts, ["student_id", "course_id", "grade"]).where(is_usable_grade("grade"))
    return (facts.groupBy("student_id")
            .agg(F.avg("grade").alias("avg_grade"),
                 F.coalesce(F.stddev_pop("grade"), F.lit(0.0)).alias("grade_spread"),
                 F.avg((F.col("grade") >= PASS_MARK).cast("double")).alias("pass_share"),
                 F.count_distinct("course_id").cast("double").alias("courses")))


def student_grade_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster students by grade profile with k-means on standardized features."""
    wh = Warehouse(spark, source_dir)
    profiles = _written(student_profiles(wh), "student-profiles")
    assembler = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select(
        "student_id", F.col("cluster").cast("int").alias("cluster"), *CLUSTER_FEATURES)
