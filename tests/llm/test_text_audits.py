"""Quality rules, periodic runs and the source audit on small made-up rows, against brute force."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starshape.llm import periodic_runs, quality_rules, source_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def made_up_texts() -> list[tuple]:
    """Invented texts with repeats of every kind, among them odd rows and one text of over a MiB."""
    pick = random.Random(11)
    texts = ["", " \n\t\x0b", "one", "a a a a", "a b " * 3, "a b " * 4, "x " * 6, "Ünï# ünï# $ " * 9, None, None,
             "tic tac\n" * 30 + "end", "tick\r\n\r\ntick\r\n tock", "(* & |" + " <b> é" * 12, "a\x00b c " * 5]
    for size in (9, 30, 120, 400):
        for words in ("a b", "a b c", "the of and to in is", "über är 日本語 x<y 5%"):
            texts += [" ".join(pick.choices(words.split(), k=size)) for _ in range(3)]
            part = pick.choices(words.split(), k=pick.randint(1, 9))
            texts.append(" ".join(["start", *(part * (size // len(part))), "end", *part * 4]))
    prose = " ".join(pick.choices([f"word{i}" for i in range(5000)], k=130_000))
    texts += [prose + " tail" * 9, texts[20], texts[20]]
    rows = [(i, text, pick.choice(["en", "en", "de", None]), pick.choice(["web", "books", "é", None]), "x")
            for i, text in enumerate(texts)]
    return [*rows, (len(rows), "7 - 8", "none", "web", "x"), (len(rows) + 1, None, "none", "books", "x"), rows[20]]


@pytest.fixture(scope="module")
def docs(spark):
    # "Kept", as an input column, clashes with an added one.
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string, lang string, source string, Kept string").repartition(3)


def counted_by_hand(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    places = collections.defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_quality_counts(docs):
    judged = quality_rules.judge_texts(docs).collect()
    assert sorted(tuple(r)[:7] for r in judged) == sorted((r[0], *counted_by_hand(r[1])) for r in made_up_texts())
    assert all(not (r.kept and r.base_failed) and r.kept == (not r.broken) for r in judged)


def test_quality_rules_are_read_from_the_table(spark):
    prose = "The river runs by the old mill and the people of the town walk there in the evening."
    texts = spark.createDataFrame([(1, prose), (2, prose.replace(" ", " # ")), (3, prose.upper().replace(" ", "! ")),
                                   (4, "qua sitor belum " * 2 + "fed gorim hul kest")], "doc_id long, text string")
    assert {r.doc_id: r.broken for r in quality_rules.judge_texts(texts).collect()} == {
        1: [], 2: ["symbols"], 3: ["exclamations"], 4: ["no_stop_words"]}
    short = [quality_rules.Rule("few", "n_words", "min", 18.5)]
    assert [r.broken for r in quality_rules.judge_texts(texts.where("doc_id = 1"), short, []).collect()] == [["few"]]


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                # Periods come in rising order, so the smallest one stays.
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_hand(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_periodic_runs(docs):
    found = periodic_runs.periodic_runs(docs.where("length(text) < 100000 OR text IS NULL")).collect()
    expected = []
    for doc_id, text, *_ in made_up_texts():
        if len(text or "") < 100_000:
            words = WORD.findall(text or "")
            runs = runs_by_hand(words)
            expected.append((doc_id, len(words), runs, collapsed_by_hand(words, runs)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted(expected)


def test_runs_of_a_very_long_text(docs):
    found = periodic_runs.periodic_runs(docs.where("length(text) > 1000000")).collect()
    assert [(r.n_words, [tuple(x) for x in r.runs]) for r in found] == [(130_009, [(130_000, 9, 1)])]


def test_runs_of_random_words():
    pick = np.random.default_rng(5)
    for size in (0, 1, 5, 40, 300):
        for kinds in (1, 2, 3):
            words = pick.integers(0, kinds, size)
            assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == runs_by_hand(words.tolist())


def audit_by_hand(rows: list[tuple], min_documents: int) -> set[tuple]:
    counts, held, groups = collections.Counter(), collections.Counter(), set()
    for _, text, lang, source, *_ in rows:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(UPPER))
        groups.add((lang, source))
        counts.update((lang, source, t) for t in terms)
        held.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (name, t), n in held.items() if name == lang and n >= min_documents]
        sources = sorted(s for name, s in groups if name == lang)

        def rates(of):
            n = {t: sum(counts[lang, s, t] for s in of) for t in kept}
            return {t: 1 + 10 ** 9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        own, whole = {s: rates([s]) for s in sources}, rates(sources)
        for s in sources:
            pairs = [(o, sum(abs(own[s][t] - own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, own[s][t] - whole[t]) for t in kept if counts[lang, s, t] and own[s][t] > whole[t]]
            for part, items, top in (("pair", pairs, len(pairs)), ("term", terms, 50)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("min_documents", [1, 3])
def test_source_audit(docs, min_documents, monkeypatch):
    # Small blocks, so that terms are dealt over several of them.
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", 20)
    found = source_audit.audit_sources(docs, min_documents).collect()
    assert {tuple(r) for r in found} == audit_by_hand(made_up_texts(), min_documents)
    assert len(found) == len({tuple(r)[:4] for r in found})


def test_skyband_holds_whatever_fewer_than_k_dominate():
    pick = np.random.default_rng(3)
    for top in (1, 7):
        own, whole = pick.integers(1, 60, 1500), pick.integers(1, 60, 1500)
        over = [((own[:i] >= own[i]) & (whole[:i] <= whole[i])).sum() for i in range(1500)]
        assert source_audit.skyband(own, whole, top).tolist() == [i for i, n in enumerate(over) if n < top]


def test_skybands_are_merged_batch_by_batch(monkeypatch):
    monkeypatch.setattr(source_audit, "MERGED_ROWS", 40)
    pick = np.random.default_rng(9)
    rows = [("en", f"s{i % 2}", f"t{i:05}", int(a), int(a + b)) for i, (a, b) in enumerate(pick.integers(0, 90, (2000, 2)))]
    table = pa.table(list(zip(*rows)), names=["lang", "source", "term", "count", "lang_count"])
    found = [r["term"] for part in source_audit._skybands(iter(table.to_batches(70))) for r in part.to_pylist()]
    expected = []
    for source in ("s0", "s1"):
        own = [r for r in rows if r[1] == source]
        expected += [own[i][2] for i in source_audit.skyband(np.array([r[3] for r in own]), np.array([r[4] for r in own]), 50)]
    assert sorted(found) == sorted(expected)


def test_term_counts_are_summed_within_bounded_memory(monkeypatch):
    monkeypatch.setattr(source_audit, "HELD_ROWS", 10)
    texts = [f"t{chr(97 + i % 26)} The the" for i in range(80)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 80), pa.array(["web"] * 80), pa.array(texts)], ["lang", "source", "text"])
    counts = collections.Counter()
    for part in source_audit._term_counts(iter([batch] * 3)):
        for row in part.to_pylist():
            counts[row["term"]] += row["count"]
    assert counts == collections.Counter(t for text in texts for t in text.lower().split() * 3)


@pytest.mark.parametrize("operator", [quality_rules.judge_texts, periodic_runs.periodic_runs, source_audit.audit_sources])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
