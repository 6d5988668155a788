"""The whole pipeline over made-up documents: what each stage should drop is gone, and all else is packed."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = {"en": "the of and water river house garden where people walked", "es": "el de los agua rio casa jardin donde gente camino"}


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    pick = random.Random(8)
    texts = [(lang, " ".join(pick.choices([w + s for w in WORDS[lang].split() for s in ("", "a", "en", "ir")], k=120)))
             for lang in ("en", "es") * 60]
    copies, near = texts[:5], [(lang, text + " changed") for lang, text in texts[5:10]]
    odd = [("en", None), ("en", ""), (None, "1234 5678 !")]
    rows = [(i, text, lang, f"s{i % 3}", len(text or "")) for i, (lang, text) in enumerate([*texts, *copies, *near, *odd])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {p.doc_id for p in pieces}
    # Of each text and its copies one stays at most, and texts without letters have no language.
    assert packed <= set(range(len(texts))) | set(range(125, 130))
    assert not any(5 + i in packed and 125 + i in packed for i in range(5))
    assert len(packed) > 100
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048
