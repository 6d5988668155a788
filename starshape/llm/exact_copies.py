"""Exact de-duplication: group documents by a 128-bit content hash, compare the bytes inside each group, keep one.

Texts travel once, after each task has combined its own copies, so a text that
makes up a large part of the corpus arrives as one row per task. The rows then
look up their group; adaptive execution splits that join where one group holds
many rows, since both sides are plain scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_copies(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` with its copy group: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are; a null text counts as empty, so all
    null and empty texts form one group. ``keep`` is ``smallest`` or
    ``largest``: which id of a group stays. An id is taken to name one
    document: rows that repeat the kept id with the same text are all marked
    kept. A null id stays only if its group has no other. Columns of ``docs``
    named like an added one are replaced. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_column), F.lit(""))
    hashed = docs.drop(*ADDED).withColumns({"_md5": F.unhex(F.md5(text)), "text_sha256": F.sha2(text, 256)})
    chosen = (F.min if keep == "smallest" else F.max)(id_column)
    # Grouping on the text as well compares bytes: texts that only share a hash form groups of their own.
    groups = (docs.select(id_column, text.alias("_text"))
              .groupBy(F.unhex(F.md5("_text")).alias("_md5"), "_text")
              .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("_md5", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (hashed.join(stored(groups, "copy-groups"), ["_md5", "text_sha256"])
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id")))
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``.

    Of rows that repeat both the kept id and its text, any one stays.
    """
    renamed = docs.select(*[F.col(c).alias(f"_in_{i}") for i, c in enumerate(docs.columns)])
    ids = f"_in_{docs.columns.index('doc_id')}", f"_in_{docs.columns.index('text')}"
    marked = mark_copies(renamed, keep, *ids).where("kept")
    # Only a text that stands there more than once can have several kept rows, so the others need not move.
    once = marked.where("group_size = 1").unionByName(marked.where("group_size > 1").dropDuplicates(["text_sha256"]))
    return once.select(*[F.col(f"_in_{i}").alias(c) for i, c in enumerate(docs.columns)])


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The copy group of every document; of equal texts the one with the largest id stays."""
    docs = corpus_table(spark, sf_dir, "documents")
    return mark_copies(docs.select("doc_id", "text"), keep="largest").drop("text")
