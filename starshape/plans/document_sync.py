"""Keeping the exported flat grades collection up to date from newly recorded facts.

A document depends only on the facts of its own student, history and course, so
only documents that new facts belong to are built again and compared with the
stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.functions.columns import utc_timestamp
from starshape.plans.documents import COLLECTION_KEYS, FLAT_GRADE_SCHEMA, first_grades, flat_documents_of
from starshape.session import run_folder
from starshape.sources.jsonl import read_collection, write_jsonl
from starshape.sources.warehouse import Warehouse

KEY = list(COLLECTION_KEYS["alt_grades"])
FIELDS = FLAT_GRADE_SCHEMA.fieldNames()


def changed_documents(wh: Warehouse, stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Documents that ``stored`` lacks (``added``) or holds otherwise (``replaced``), each as it should be now.

    ``new_facts`` are the facts recorded since ``stored`` was written; the
    warehouse has them too.
    """
    touched = new_facts.select(*KEY).distinct()
    current = flat_documents_of(first_grades(wh, wh.grade_facts.join(touched, KEY, "left_semi")))
    # Compared within the touched keys only, so that the rest of the collection is not shuffled whole.
    old = stored.join(touched, KEY, "left_semi").select(*KEY, F.struct(*FIELDS).alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(~F.struct(*FIELDS).eqNullSafe(F.col("old")), "replaced")
    return current.join(old, KEY, "left").withColumn("change", change).where("change IS NOT NULL").select("change", *FIELDS)


def apply_changes(stored: DataFrame, changes: DataFrame, path: str) -> None:
    """Write the collection with ``changes`` put in by key to ``path``. Applying them again alters nothing."""
    kept = stored.join(changes.select(*KEY), KEY, "left_anti").select(*FIELDS)
    write_jsonl(kept.unionByName(changes.select(*FIELDS)), path)


def document_sync(spark: SparkSession, source_dir: str, cutoff: str = "2022-01-01 00:00:00",
                  target: str | None = None) -> DataFrame:
    """Export the facts recorded before ``cutoff``, then bring the collection up to date and report what changed."""
    wh, moment = Warehouse(spark, source_dir), utc_timestamp(cutoff)
    root = target or run_folder(spark, "document_sync")
    facts = wh.grade_facts
    write_jsonl(flat_documents_of(first_grades(wh, facts.where(F.col("recorded_at") < moment))), f"{root}/v0")
    stored = read_collection(spark, f"{root}/v0", FLAT_GRADE_SCHEMA)
    changed_documents(wh, stored, facts.where(F.col("recorded_at") >= moment)).write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    apply_changes(stored, changes, f"{root}/v1")
    return changes
