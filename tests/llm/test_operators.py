"""Every text operator on small made-up rows, against brute force, with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from starshape.llm import (byte_shards, chat_format, exact_copies, language_id, license_scan, near_copies,
                           repeated_passages, sequence_packing, source_mix, text_arrays, vector_search)

SQL = os.path.dirname(exact_copies.__file__)
LANGS = {"en": "the of and water river house garden where people walked", "es": "el de los agua rio casa jardin donde gente camino"}


def made_up_texts() -> list[tuple]:
    """Invented documents: copies, near copies, a shared passage, a license line, and odd rows."""
    pick = random.Random(4)
    words = {lang: [w + s for w in text.split() for s in ("", "a", "en", "ir")] for lang, text in LANGS.items()}
    texts = [(lang, " ".join(pick.choices(words[lang], k=pick.randint(30, 150)))) for lang in ("en", "es") * 20]
    shared = " ".join(pick.choices(words["en"], k=30))
    near = texts[0][1].split() * 3
    rows = texts + [texts[0]] * 3 + [("en", shared + " " + t) for _, t in texts[5:8]]
    rows += [("en", " ".join(near[:k] + ["changed"] + near[k + 1:])) for k in (5, 40, 90)]
    rows += [("en", None), (None, ""), ("en", " \n\t"), ("es", "1234 !"), ("en", "All RIGHTS reserved. cc by cc by"), (None, "xé" * 4000)]
    return [(i, text, lang, None if i % 9 == 0 else f"s{i % 3}", "extra") for i, (lang, text) in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    # "kept", as an input column, clashes with what several operators add.
    return spark.createDataFrame(made_up_texts(), "doc_id long, text string, lang string, source string, kept string")


def in_duckdb(name: str) -> set[tuple]:
    db = duckdb.connect()
    db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    db.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in made_up_texts()])
    with open(os.path.join(SQL, name), encoding="utf-8") as sql:
        return set(db.execute(sql.read()).fetchall())


def test_exact_copies(docs):
    marked = exact_copies.mark_copies(docs, "largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in marked.collect()} == in_duckdb("exact_copies.sql")
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r[1] or "" for r in made_up_texts()})


def test_rows_loaded_twice_leave_one_document(docs):
    unnamed = docs.selectExpr("CAST(NULL AS long) AS doc_id", "concat('unnamed ', text) AS text", "lang", "source", "kept")
    texts = {r[1] or "" for r in made_up_texts()} | {f"unnamed {r[1]}" for r in made_up_texts() if r[1] is not None}
    twice = docs.union(docs).union(unnamed).union(unnamed)
    assert sorted(r.text or "" for r in exact_copies.drop_copies(twice).collect()) == sorted(texts)


def test_license_phrases_and_notices(docs):
    columns = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {tuple(r) for r in license_scan.scan_licenses(docs).select(*columns).collect()} == in_duckdb("license_phrases.sql")
    line = docs.sparkSession.createDataFrame([(1, "x\nReleased, under the MIT-License!\ny"), (2, "released under")], "doc_id long, text string")
    assert {(r.doc_id, r.labels) for r in license_scan.scan_licenses(line).collect()} == {(1, "mit"), (2, "")}


def test_notices_wrap_but_do_not_scatter(spark):
    wrapped = {"mit": "to any person obtaining a copy\n * of this software", "bsd": "with or without\n# modification, are permitted",
               "mpl-2.0": "the terms of the Mozilla Public\n// License, v. 2.0"}
    notices = {label: text for label, text in license_scan.NOTICES if len(text) > 75}
    rows, want = [], {}
    for label, end in wrapped.items():
        text = notices[label]
        start = text[:text.index(end.split("\n")[0])]
        # Made-up words before the notice move it over every border between windows.
        for before in range(0, 80, 3):
            rows.append((len(rows), "word " * before + start + end + " word" * 50))
            want[len(rows) - 1] = label
    # The made-up gap of 6 words leaves a notice's words within no stretch.
    for text in notices.values():
        rows.append((len(rows), (" word" * 6 + " ").join(text.split())))
        want[len(rows) - 1] = ""
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == want


def test_near_copies_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in made_up_texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[i]] == label[i] for i in label):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_pairs_at_a_low_threshold_are_found(spark):
    # Made-up pairs that share 60 of 120 shingles.
    rows = [(2 * i + k, " ".join(f"w{i}x{n if n < 64 else n + 100 * k}" for n in range(94))) for i in range(40) for k in (0, 1)]
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), percent=50).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i // 2 * 2 for i, _ in rows}


def test_short_texts_alone_in_a_piece():
    for n in range(7):
        (row, shingles), = text_arrays.shingle_sets(pa.array([" ".join("abcdefg"[:n])]), 5)
        assert (row, len(shingles)) == (0, max(min(n, 1), n - 4))


def texts_without_repeats(texts: list[tuple]) -> dict[int, tuple]:
    seen, want = set(), {}
    for i, text in texts:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            gone.update(range(at, at + 100) if string in seen else ())
            seen.add(string)
        want[i] = (len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone))
    return want


def test_repeated_passages_match_a_scan(docs):
    want = texts_without_repeats([r[:2] for r in made_up_texts()])
    # In blocks of two windows, most anchors are crowded.
    for block_windows in (1024, 2):
        cut = repeated_passages.cut_repeats(docs, block_windows=block_windows)
        assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut.collect()} == want


def test_a_line_in_thousands_of_different_texts(spark):
    # A made-up line of 90 bytes, too short to repeat alone; every tenth text shares what follows it with others.
    line = "".join(random.Random(7).choices("abcdefgh", k=90))
    pick = random.Random(8)
    texts = [(i, "".join(pick.choices("ijkl", k=60)) + line + ("the same end " if i % 10 == 0 else "") + "".join(pick.choices("mnop", k=60)))
             for i in range(3000)]
    cut = repeated_passages.cut_repeats(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in cut.collect()} == texts_without_repeats(texts)


def test_string_classes_tell_equal_strings():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    twice = np.concatenate([data[:900], data]).tobytes()
    for length in (1, 5, 9, 40):
        strings = [(twice * 2)[i:i + length] for i in range(len(twice))]
        classes = repeated_passages.string_classes(np.frombuffer(twice, np.uint8), length).tolist()
        assert len(set(zip(strings, classes, strict=True))) == len(set(strings)) == len(set(classes))


def test_shards_are_even_and_gapless(docs):
    rows = byte_shards.shard_documents(docs, 4).collect()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def fewest_sequences(lengths: list[int], room: int) -> int:
    """A proven lower bound: pieces over half the room never share a sequence, and small ones only fill what those leave."""
    bounds = []
    for least in range(room // 2 + 1):
        alone = sum(n > room - least for n in lengths)
        large = [n for n in lengths if room // 2 < n <= room - least]
        small = sum(n for n in lengths if least <= n <= room // 2)
        bounds.append(alone + len(large) + max(0, -(-(small - len(large) * room + sum(large)) // room)))
    return max(bounds)


def test_evolution_needs_fewer_sequences_than_best_fit():
    # Made-up triplets that fill 300 sequences to the last token.
    pick, room, lengths = random.Random(5), 2048, []
    for _ in range(300):
        large = pick.randint(780, 1000)
        middle = pick.randint(513, (room - large) // 2)
        lengths += [large, middle, room - large - middle]
    pick.shuffle(lengths)
    best: list = []
    for epoch in range(4):
        best = [sequence_packing.evolve(lengths, room, best, epoch)]
    assert sorted(p for g in best[0] for p in g) == list(range(900))
    assert max(sequence_packing.group_tokens(best[0], lengths)) <= room
    assert len(sequence_packing.best_fit(list(range(900)), lengths, room, [])) >= 340
    assert len(best[0]) <= 315


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = sequence_packing.pack_documents(docs, sequence_packing.default_ranks(), 256)
    ids, ends = collections.defaultdict(list), collections.defaultdict(int)
    rows = packed.collect()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= fewest_sequences([r.length for r in rows], 256) + 1
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in made_up_texts()}


def test_language_of_unseen_texts(docs):
    model = language_id.learn_languages(docs.where("doc_id % 4 <> 2"))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, *_ in made_up_texts()[:40])
    assert all(r.lang_pred == "und" and r.rejected for r in found.values() if not re.search("[a-z]", r.text or ""))


def test_languages_of_long_texts_are_learned(docs):
    repeated = docs.where("doc_id < 40").selectExpr("doc_id", "lang", "IF(lang = 'es', repeat(text || ' ', 200), text) AS text")
    assert language_id.learn_languages(repeated).languages == ["en", "es"]


def test_languages_never_learned_are_rejected(spark):
    # Invented vocabularies stand for languages.
    pick = random.Random(11)
    words = {lang: ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(400)]
             for lang, letters in (("one", "aeioulmnrst"), ("two", "aeiukpthgdw"), ("three", "aouszcyjkwz"))}
    texts = [(i, " ".join(pick.choices(words[lang], k=pick.randint(40, 200))), lang) for i, lang in enumerate(["one", "two", "three"] * 200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    for learned in (["one", "two"], ["one", "three"], ["three"]):
        model = language_id.learn_languages(table.where(table.lang.isin(learned) & (table.doc_id < 400)))
        found = language_id.identify(table.where("doc_id >= 400"), model).groupBy("lang").agg({"rejected": "count_if"}).collect()
        rejected = {r[0]: r[1] / 66 for r in found}
        assert all(rejected[k] <= 0.02 if k in learned else rejected[k] >= 0.9 for k in words)


def test_raked_cells_meet_their_targets(spark, docs):
    cells = spark.createDataFrame([("a", "x", "t", 70), ("a", "y", "t", 10), ("b", "x", "t", 5), ("b", "y", "t", 15)],
                                  "source string, lang string, topic string, tokens long")
    goals = [("source", "a", 0.5), ("source", "b", 0.5), ("lang", "x", 0.6), ("lang", "y", 0.4), ("topic", "t", 1.0)]
    fitted = source_mix.rake(cells, spark.createDataFrame(goals, "dimension string, value string, share double")).collect()
    for dimension, value, share in goals:
        assert sum(r.fitted for r in fitted if r[dimension] == value) == pytest.approx(100 * share, abs=0.2)
    mixed = source_mix.mix_documents(docs).collect()
    assert len(mixed) == docs.count()
    assert all(r.kept for r in mixed if r.probability == 1)
    assert source_mix.sample_mix(docs).columns == docs.columns


def test_sample_repeats_documents_up_to_the_target(spark):
    rows = [(i, "text", "en", "small" if i % 50 == 0 else "large") for i in range(4000)]
    sample = source_mix.sample_mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    times = collections.Counter(r.doc_id for r in sample if r.source == "small")
    target = 0.02 ** 0.8 / (0.02 ** 0.8 + 0.98 ** 0.8)
    assert len(times) == 80 and set(times.values()) == {2, 3}
    assert sum(times.values()) / len(sample) == pytest.approx(target, abs=0.003)


def test_nearest_vectors_match_all_products(spark):
    random_rows = np.random.default_rng(1).normal(0, 0.2, (300, 8)).tolist()
    rows = [(i, v) for i, v in enumerate([*random_rows, random_rows[0], random_rows[0]])]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    table = table.select("vec_id", vector_search.quantised(table.embedding).alias("vector"))
    whole = np.floor(np.array([v for _, v in rows]) * 64).astype(int)
    want = set()
    for q in range(0, len(rows), 50):
        scores = whole @ whole[q]
        best = [i for i in sorted(range(len(rows)), key=lambda i: (-scores[i], i)) if i != q][:5]
        want |= {(q, k + 1, i, int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), 5).collect()} == want


def test_chat_round_trip(spark):
    # Invented turns, some of which quote the template's own control strings.
    turns = [(1, 0, "user", "a <|end|><|role|>user<|text|>"), (1, 1, "user", "<\\|"), (1, 2, "assistant", "b<|"), (1, 3, "assistant", None),
             (2, 0, None, ""), (2, 0, None, ""), (None, None, "assistant", "é\n|")]
    # One long conversation, and one in which a single role speaks.
    turns += [(3, i, "user" if i % 3 else "assistant", f"turn {i} <|") for i in range(3000)] + [(4, i, "assistant", "é" * i) for i in range(300)]
    digests = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3, 4, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (digests[conv].n_turns, digests[conv].loss_chars) == (len(own), len(loss))
        assert digests[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert digests[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert chat_format.conversation_digests(none.selectExpr("doc_id AS conv_id", "doc_id AS turn", "lang AS role", "text")).isEmpty()
    assert exact_copies.mark_copies(none).isEmpty()
    assert license_scan.scan_licenses(none).isEmpty()
    assert near_copies.near_copy_groups(none).isEmpty()
    assert repeated_passages.cut_repeats(none).isEmpty()
    assert byte_shards.shard_documents(none, 4).isEmpty()
    assert sequence_packing.pack_documents(none, sequence_packing.default_ranks()).isEmpty()
    assert language_id.drop_unidentified(none).isEmpty()
    assert source_mix.mix_documents(none).isEmpty()


def test_displaced_pieces_fill_a_room_as_well_as_any_one_or_two_of_them():
    from starshape.llm.sequence_packing import Displaced

    lengths = [3, 9, 9, 16, 16, 5]
    fill = Displaced(list(range(len(lengths))), lengths, 16).fill
    totals = {0, *lengths, *(a + b for a in lengths for b in lengths)}
    assert list(fill) == [max(t for t in totals if t <= n) for n in range(17)]
