"""Mixing sources to target weights: rake token weights to marginals, then sample documents by calibrated probabilities.

Documents are counted in cells of source, language and topic. Iterative
proportional fitting scales the cells' tokens until their sums over each single
dimension meet the targets. A cell's weight is its fitted over its present
tokens. Cells with too many tokens are sampled with their weight as the
probability; cells with too few are kept whole and say how often to repeat
them. The tokens of the sample, times their repeats, are expected to meet every
target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored

DIMENSIONS = ("source", "lang", "topic")
ADDED = ("topic", "tokens", "weight", "probability", "kept", "repeats")


def topic_of(text: Column) -> Column:
    """What a text is made of: ``table``, ``list``, ``prose`` or ``empty``."""
    lines = F.regexp_count(text, F.lit("\n")) + 1
    return (F.when(F.coalesce(F.trim(text), F.lit("")) == "", "empty")
            .when(F.regexp_count(text, F.lit(r" \| ")) >= 2 * lines, "table")
            .when(F.char_length(text) < 60 * lines, "list").otherwise("prose"))


def token_count(text: Column) -> Column:
    """Tokens by a rule of thumb: four bytes each, at least one per document."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def flattened_targets(cells: DataFrame, flatten: float) -> DataFrame:
    """Target shares per value of each dimension: present shares to the power ``flatten``, which lifts small ones."""
    values = cells.select("tokens", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])).alias("v"))
    sums = values.groupBy("v.dimension", "v.value").agg(F.pow(F.sum("tokens").cast("double"), F.lit(flatten)).alias("part"))
    return sums.select("dimension", "value",
                       (F.col("part") / F.sum("part").over(Window.partitionBy("dimension"))).alias("share"))


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = 0.001, max_rounds: int = 60) -> DataFrame:
    """``cells`` with ``fitted``: tokens whose shares per source, language and topic meet ``targets``.

    ``cells`` has one row per (source, lang, topic) with ``tokens``; ``targets``
    has ``dimension``, ``value`` and ``share``. A value without a target gets
    no share. A round scales the cells once per dimension; rounds end when no
    marginal is off by more than ``tolerance``, or after ``max_rounds``.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    goals = cells.withColumn("fitted", F.col("tokens") / F.lit(float(total)))
    for d in DIMENSIONS:
        own = targets.where(F.col("dimension") == d).select(F.col("value").alias(d), F.col("share").alias(f"_{d}"))
        goals = goals.join(own, d, "left").fillna(0.0, [f"_{d}"])
    fitted = stored(goals, "raked")
    for _ in range(0, max_rounds, 5):
        for _ in range(5):
            for d in DIMENSIONS:
                now = F.sum("fitted").over(Window.partitionBy(d))
                fitted = fitted.withColumn("fitted", F.when(now > 0, F.col("fitted") * F.col(f"_{d}") / now).otherwise(0.0))
        fitted = stored(fitted, "raked")
        off = [fitted.groupBy(d).agg(F.abs(F.sum("fitted") - F.first(f"_{d}")).alias("off")) for d in DIMENSIONS[:-1]]
        if (off[0].select("off").union(off[1].select("off")).agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return fitted.select(*DIMENSIONS, "tokens", (F.col("fitted") * F.lit(float(total))).alias("fitted"))


def _draw(seed: int) -> Column:
    """A number from 0 to 1 for each document, by its id and text."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))


def mix_documents(docs: DataFrame, targets: DataFrame | None = None, flatten: float = 0.8, seed: int = 17) -> DataFrame:
    """``docs`` with ``topic``, ``tokens``, ``weight``, ``probability``, ``kept`` and ``repeats``.

    Without ``targets`` (see ``rake``) the present shares are flattened by the
    power ``flatten``. ``probability`` is the weight up to 1, ``kept`` tells
    whether the sample has the document, and ``repeats`` is the weight from 1 on.
    Whether a document stays depends on its id, its text and ``seed`` alone, so a
    repeated task decides alike; repeated rows share their fate. Null
    sources and languages form the value ``unknown``; null texts count one token
    under the topic ``empty``. Columns of ``docs`` named like an added one are
    replaced. An empty table gives an empty result.
    """
    named = docs.drop(*ADDED).withColumns({
        "_source": F.coalesce("source", F.lit("unknown")), "_lang": F.coalesce("lang", F.lit("unknown")),
        "topic": topic_of(F.col("text")), "tokens": token_count(F.col("text"))})
    cells = stored(named.groupBy(F.col("_source").alias("source"), F.col("_lang").alias("lang"), "topic")
                   .agg(F.sum("tokens").alias("tokens")), "mix-cells")
    fitted = rake(cells, flattened_targets(cells, flatten) if targets is None else targets)
    weight = F.col("fitted") / F.col("tokens")
    rates = stored(fitted.select(F.col("source").alias("_source"), F.col("lang").alias("_lang"), "topic",
                                 weight.alias("weight")), "mix-rates")
    return (named.join(rates, ["_source", "_lang", "topic"])
            .withColumn("probability", F.least("weight", F.lit(1.0)))
            .withColumns({"kept": _draw(seed) < F.col("probability"), "repeats": F.greatest("weight", F.lit(1.0))})
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight, probability and decision for every document."""
    docs = corpus_table(spark, sf_dir, "documents")
    return mix_documents(docs.select("doc_id", "source", "lang", "text")).drop("text")


def sample_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The sample of ``mix_documents`` with its repeats as rows, with the columns of ``docs``.

    A document stands there as often as its weight says. The fraction that is
    left of a weight is the probability of one more row.
    """
    own = [f"_in_{c}" if c in ADDED else c for c in docs.columns]
    whole = F.floor("weight").cast("int")
    times = whole + (_draw(seed) < F.col("weight") - whole).cast("int")
    mixed = mix_documents(docs.toDF(*own), seed=seed).withColumn("_times", times).where("_times > 0")
    return mixed.select(*own, F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*own).toDF(*docs.columns)
