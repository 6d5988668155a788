"""Synchronised collections equal a fresh export."""

from __future__ import annotations

import pytest

from starshape.plans.document_sync import KEY, apply_changes, document_sync
from starshape.plans.documents import FLAT_GRADE_SCHEMA, first_grades, flat_documents_of
from starshape.sources.jsonl import read_collection
from starshape.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_lead_to_the_new_collection(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    changes = [r.asDict() for r in document_sync(spark, path, target=str(tmp_path)).collect()]

    def documents(rows):
        found = [r.asDict() for r in rows.collect()]
        assert len(found) == len({tuple(d[k] for k in KEY) for d in found})
        return {tuple(d[k] for k in KEY): d for d in found}

    old, synced = (documents(read_collection(spark, str(tmp_path / v), FLAT_GRADE_SCHEMA)) for v in ("v0", "v1"))
    new = documents(flat_documents_of(first_grades(Warehouse(spark, path))))
    assert synced == new
    want = {k: "replaced" if k in old else "added" for k, d in new.items() if old.get(k) != d}
    assert {tuple(c[k] for k in KEY): c["change"] for c in changes} == want and len(changes) == len(want)
    assert set(want.values()) == {"added", "replaced"}
    # Applying the same changes again alters nothing.
    stored = read_collection(spark, str(tmp_path / "v1"), FLAT_GRADE_SCHEMA)
    apply_changes(stored, spark.read.parquet(str(tmp_path / "changes")), str(tmp_path / "v2"))
    assert documents(read_collection(spark, str(tmp_path / "v2"), FLAT_GRADE_SCHEMA)) == new
