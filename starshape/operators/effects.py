"""Additive effects of histories, courses and professors on a grade, by conjugate gradients.

Every fact has a deviation from the mean grade, one history, one course and at
most one professor. The effects minimise the squared differences between the
deviations and the sums of effects, plus the squares of all effects, while the
effects of each kind, weighted by facts, add up to zero.

A history's best effect follows from those of its courses and professors, so
only these are unknowns; a history's part is put in as its facts are summed.
What is left is a linear system that is solved by conjugate gradients, scaled by the
facts of each unknown and projected onto the vectors that keep the constraints.
Each step is two aggregates over ``links``, the narrow table of which history
met which course and professor how often. It is bucketed by history, so the first
aggregate moves nothing and the second moves one partial sum per task and
unknown. Vectors stay distributed; only dot products reach the driver.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starshape.session import remove_run_folder, run_folder

HISTORY = "academic_history_id"
KINDS = ("course", "professor")


class NotConvergedError(RuntimeError):
    """The residual was still too large after the last step allowed."""


def _stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _links(facts: DataFrame) -> DataFrame:
    """How often each history met each course and professor, with the history's own totals.

    ``taken`` and ``total`` are the facts of the history and the sum of their deviations.
    """
    nodes = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_id").alias("id")) for k in KINDS]))
    met = (facts.select(HISTORY, "deviation", nodes.alias("node")).where("node.id IS NOT NULL")
           .groupBy(HISTORY, "node.kind", "node.id")
           .agg(F.count(F.lit(1)).alias("facts"), F.sum("deviation").alias("deviation")))
    # Every fact has one course, so the course rows add up to the history's totals.
    own, course = Window.partitionBy(HISTORY), F.col("kind") == "course"
    return met.withColumns({"taken": F.sum(F.when(course, F.col("facts"))).over(own),
                            "total": F.sum(F.when(course, F.col("deviation"))).over(own)})


def _pairs(facts: DataFrame) -> DataFrame:
    """How often each course and professor met, from the view of both."""
    met = facts.where("professor_id IS NOT NULL").groupBy("course_id", "professor_id").agg(F.count(F.lit(1)).alias("facts"))
    views = F.explode(F.array(*[
        F.struct(F.lit(a).alias("kind"), F.col(f"{a}_id").alias("id"), F.lit(b).alias("other"), F.col(f"{b}_id").alias("other_id"))
        for a, b in (KINDS, KINDS[::-1])]))
    return met.select(views.alias("view"), "facts").select("view.*", "facts")


def _with_product(vector: DataFrame, links: DataFrame, pairs: DataFrame, shift: float) -> DataFrame:
    """``vector`` with ``q``, the system's matrix times the direction ``p``.

    ``shift`` is what keeps the histories' effects at a sum of zero.
    """
    values = vector.select("kind", "id", (F.col("p") * F.col("scale")).alias("value"))
    met = F.col("facts") * F.col("value")
    history = F.sum(met).over(Window.partitionBy(HISTORY)) / (F.col("taken") + 1)
    back = links.join(values, ["kind", "id"]).select("kind", "id", (-F.col("facts") * history).alias("part"))
    others = values.withColumnsRenamed({"kind": "other", "id": "other_id"})
    across = pairs.join(others, ["other", "other_id"]).select("kind", "id", met.alias("part"))
    sums = back.unionByName(across).groupBy("kind", "id").agg(F.sum("part").alias("sum"))
    own = (F.col("facts") + 1) * F.col("p") * F.col("scale")
    return vector.join(sums, ["kind", "id"]).withColumn(
        "q", F.col("scale") * (own + F.col("sum") + F.lit(shift) * F.col("weight"))).drop("sum")


def _dots(vector: DataFrame, *products: str) -> dict[str, float]:
    """Dot products of columns, each given by two letters, and per kind those with the constraint ``c``."""
    def dot(pair: str) -> Column:
        return F.col(pair[0]) * F.col(pair[1])

    sums = [F.sum(dot(p)).alias(p) for p in products if "c" not in p]
    sums += [F.sum(F.when(F.col("kind") == k, dot(p))).alias(f"{p}_{k}") for p in products if "c" in p for k in KINDS]
    return {name: value or 0.0 for name, value in vector.agg(*sums).first().asDict().items()}


def _on_constraint(dots: dict[str, float], column: str) -> dict[str, float]:
    """How much of the constraint of each kind a column holds."""
    return {k: dots[f"c{column}_{k}"] / dots[f"cc_{k}"] if dots[f"cc_{k}"] else 0.0 for k in KINDS}


def _projected(column: str, held: dict[str, float]) -> Column:
    """A column without its part along the constraint of its kind."""
    part = F.when(F.col("kind") == KINDS[0], held[KINDS[0]]).otherwise(held[KINDS[1]])
    return F.col(column) - F.col("c") * part


def fit_effects(facts: DataFrame, tolerance: float = 1e-6, max_steps: int = 300) -> DataFrame:
    """The effect of every history, course and professor: ``kind``, ``id``, ``facts``, ``effect``.

    ``facts`` has ``academic_history_id``, ``course_id``, ``professor_id`` (null: no
    effect) and ``deviation``. Steps end when the residual is ``tolerance`` times
    the first one; after ``max_steps`` the fit fails. An empty table has no effects.
    """
    spark = facts.sparkSession
    facts, facts_path = _stored(facts.select(HISTORY, "course_id", "professor_id", "deviation"), "effect-facts")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, links_path = f"effect_links_{uuid.uuid4().hex[:12]}", run_folder(spark, "effect-links")
    (_links(facts).write.bucketBy(buckets, HISTORY).sortBy(HISTORY)
     .option("path", links_path).format("parquet").saveAsTable(table))
    links = spark.table(table)
    pairs, pairs_path = _stored(_pairs(facts), "effect-pairs")

    # ``weight`` and ``back`` are what the histories' best effects take from a node, per unit and from the deviations.
    nodes, nodes_path = _stored(links.groupBy("kind", "id").agg(
        F.sum("facts").alias("facts"), F.sum("deviation").alias("deviation"),
        F.sum(F.col("facts") * F.col("taken") / (F.col("taken") + 1)).alias("weight"),
        F.sum(F.col("facts") * F.col("total") / (F.col("taken") + 1)).alias("back")), "effect-nodes")
    sums = nodes.where("kind = 'course'").agg(F.sum("weight"), F.sum("back")).first()
    unit, pull = sums[0] or 1.0, sums[1] or 0.0
    scale = 1 / F.sqrt(F.col("facts") + 1)
    vector = nodes.select(
        "kind", "id", "facts", "weight", scale.alias("scale"), (scale * F.col("facts")).alias("c"), (scale * F.col("weight")).alias("g"),
        F.lit(0.0).alias("x"), (scale * (F.col("deviation") - F.col("back") + F.lit(pull / unit) * F.col("weight"))).alias("r"))
    vector = vector.withColumn("r", _projected("r", _on_constraint(_dots(vector, "cc", "cr"), "r"))).withColumn("p", F.col("r"))
    first = _dots(vector, "rr", "gp")
    left, along, old = first["rr"], first["gp"], nodes_path
    for _ in range(max_steps):
        if left <= tolerance ** 2 * first["rr"]:
            break
        vector, path = _stored(_with_product(vector, links, pairs, along / unit), "effect-step")
        remove_run_folder(spark, old)
        old = path
        d = _dots(vector, "rr", "pq", "rq", "qq", "gr", "gq", "gp", "cc", "cq", "cg")
        held = _on_constraint(d, "q")
        step = d["rr"] / d["pq"]
        left = max(0.0, d["rr"] - 2 * step * d["rq"] + step ** 2 * (d["qq"] - sum(held[k] * d[f"cq_{k}"] for k in KINDS)))
        turn = left / d["rr"]
        along = d["gr"] - step * (d["gq"] - sum(held[k] * d[f"cg_{k}"] for k in KINDS)) + turn * d["gp"]
        vector = (vector.withColumns({"x": F.col("x") + step * F.col("p"), "r": F.col("r") - step * _projected("q", held)})
                  .withColumn("p", F.col("r") + turn * F.col("p")).drop("q"))
    else:
        raise NotConvergedError(f"residual {math.sqrt(left / first['rr'])} after {max_steps} steps")

    effects = vector.select("kind", "id", "facts", (F.col("x") * F.col("scale")).alias("effect"))
    shift = (pull - _dots(vector, "gx")["gx"]) / unit
    met = links.join(effects.select("kind", "id", "effect"), ["kind", "id"]).groupBy(F.col(HISTORY).alias("id")).agg(
        F.first("taken").alias("facts"), F.first("total").alias("total"), F.sum(F.col("facts") * F.col("effect")).alias("met"))
    histories = met.select(F.lit("history").alias("kind"), "id", "facts", (
        (F.col("total") - F.col("met") - F.lit(shift) * F.col("facts")) / (F.col("facts") + 1)).alias("effect"))
    result, _ = _stored(effects.unionByName(histories), "effects")
    spark.sql(f"DROP TABLE {table}")
    for path in (facts_path, links_path, pairs_path, old):
        remove_run_folder(spark, path)
    return result
