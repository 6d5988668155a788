"""License scan: exact phrases, and an exact containment join of texts with license notices.

A text carries a notice when some stretch of it holds at least ``containment``
of the notice's words. Stretches run across line breaks, since notices wrap, and
have twice as many words as the longest notice, so words scattered over a long
text do not add up to one.

Texts are cut into overlapping windows, so that every stretch lies whole in one.
To find all matches without comparing every window with every notice, the words
of the notices are ordered by how many windows of the corpus hold them, rarest
first. A notice of n words that needs m of them must share one of its n - m + 1
rarest (prefix filter) with a window that has at least m of the notice words
(length filter), and what follows the shared word on both sides must still
suffice (positional filter). Survivors are checked stretch by stretch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored

# Phrases and the label that each one gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Short notices by which texts state their license, with their SPDX-style labels.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
]

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ADDED = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def normalised(text: Column) -> Column:
    """Words in ASCII lower case with one space between them; null counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, BETWEEN_WORDS, " "))


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _phrase_places(words: Column, phrase: str) -> Column:
    """(count, first, last) of the word positions where ``phrase`` starts; places may overlap."""
    here = rf"(?<![^ ])(?={phrase}(?![^ ]))"
    found = F.struct(F.regexp_count(words, F.lit(here)).cast("long").alias("n"),
                     _spaces(F.regexp_extract(words, rf"(?s)^(.*?){here}", 1)).alias("first"),
                     _spaces(F.regexp_extract(words, rf"(?s)^(.*){here}", 1)).alias("last"))
    # Most texts hold no phrase; the plain search spares them the patterns.
    return F.when(F.contains(words, F.lit(phrase)), found)


def word_windows(texts: DataFrame, reach: int) -> DataFrame:
    """``text_id`` and ``words`` of overlapping windows: any ``reach`` words in a row lie whole in one.

    ``texts`` has ``text_id`` and ``text``. A window has up to twice ``reach``
    words and starts ``reach`` words after the one before it.
    """
    parts = F.regexp_extract_all(normalised(F.col("text")), F.lit(rf"[^ ]++(?: [^ ]++){{0,{reach - 1}}}"), F.lit(0))
    return (texts.select("text_id", parts.alias("parts"))
            .select("text_id", F.explode(F.transform("parts", lambda part, i: F.concat_ws(
                " ", part, F.get("parts", i + 1)))).alias("window"))
            .select("text_id", F.split("window", " ").alias("words")))


def matching_notices(texts: DataFrame, notices: DataFrame, reach: int, containment: float) -> DataFrame:
    """All pairs of a text and a notice with enough of the notice's words in some ``reach`` words of the text.

    ``texts`` has ``text_id`` and ``text``, ``notices`` has ``notice_id`` and
    ``words`` (an array). Returns ``text_id``, ``notice_id`` and ``share``, the
    largest part of the notice's distinct words that a stretch holds.
    """
    windows = word_windows(texts, reach)
    notice_words = notices.select("notice_id", F.explode(F.array_distinct("words")).alias("word"))
    vocabulary = notice_words.groupBy().agg(F.collect_set("word").alias("vocabulary"))
    counts = (windows.crossJoin(F.broadcast(vocabulary))
              .select(F.explode(F.array_intersect("words", "vocabulary")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("windows")))
    ranked = (notice_words.join(counts, "word", "left")
              .groupBy("notice_id").agg(F.sort_array(F.collect_list(F.struct(
                  F.coalesce("windows", F.lit(0)).alias("windows"), "word"))).alias("ranked")))
    needed = F.ceil(F.size("ranked") * F.lit(containment) - 1e-9).cast("int")
    notice = stored(ranked.select("notice_id", "ranked", F.size("ranked").alias("n"), needed.alias("needed")), "notices")
    prefix = (notice.select("notice_id", "n", "needed", F.posexplode("ranked").alias("at", "ranked_word"))
              .where(F.col("at") <= F.col("n") - F.col("needed"))
              .select("notice_id", "n", "needed", "at", "ranked_word.word"))
    order = notice.select(F.explode("ranked").alias("r")).select("r.*").distinct()
    order = order.groupBy().agg(F.transform(F.sort_array(F.collect_list(F.struct("windows", "word"))),
                                            lambda r: r["word"]).alias("order"))
    rare = prefix.groupBy().agg(F.collect_set("word").alias("rare"))
    # Few windows hold a rare word; only those go on.
    ordered = (windows.crossJoin(F.broadcast(rare)).where(F.arrays_overlap("words", "rare"))
               .crossJoin(F.broadcast(order)).select("text_id", "words", F.array_intersect("order", "words").alias("shared")))
    candidates = (ordered.select("text_id", "words", "shared", F.posexplode("shared").alias("shared_at", "word"))
                  .join(F.broadcast(prefix), "word")
                  .where(F.size("shared") >= F.col("needed"))
                  .where(1 + F.least(F.col("n") - F.col("at") - 1, F.size("shared") - F.col("shared_at") - 1)
                         >= F.col("needed")))
    full = notice.select("notice_id", F.transform("ranked", lambda r: r["word"]).alias("notice_words"))
    stretches = F.sequence(F.lit(1), F.greatest(F.size("words") - reach + 1, F.lit(1)))
    most = F.array_max(F.transform(stretches, lambda at: F.size(F.array_intersect(
        F.slice("words", at, reach), F.col("notice_words")))))
    return (candidates.join(F.broadcast(full), "notice_id")
            .where(F.size(F.array_intersect("shared", "notice_words")) >= F.col("needed"))
            .withColumn("most", most).where("most >= needed")
            .groupBy("text_id", "notice_id").agg(F.max(F.col("most") / F.col("n")).alias("share")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str]] | None = None, containment: float = 0.9) -> DataFrame:
    """``docs`` with the license phrases and notices that each text holds.

    ``n_words`` counts the words; ``n_base``, ``first_word`` and ``last_word``
    count and place the phrases (word positions from 0, null without any).
    ``base_labels`` are the phrases' labels, ``labels`` also those of the
    notices that the text carries, on one line or several; both sorted and
    comma-joined, empty without any. ``score`` is 1 with a phrase, else the
    largest share of a notice found, else 0. Null and empty texts have no
    words. Rows that repeat a ``doc_id`` share the labels found under that id;
    rows with a null id only get phrase labels. Columns of ``docs`` named like
    an added one are replaced. ``notices`` is a short list, broadcast to tasks.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("text_id"), "text")
    known = (spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(notices)],
                                   "notice_id int, label string, text string")
             .withColumn("words", F.split(normalised(F.col("text")), " ")))
    reach = 2 * known.agg(F.max(F.size("words"))).first()[0]
    found = (matching_notices(texts, known, reach, containment).join(F.broadcast(known.select("notice_id", "label")), "notice_id")
             .groupBy("text_id").agg(F.collect_set("label").alias("_notice_labels"), F.max("share").alias("_share")))
    found = stored(found.withColumnRenamed("text_id", "doc_id"), "license-notices")

    words = docs.drop(*ADDED).withColumn("_words", normalised(F.col("text")))
    places = words.withColumns({f"_p{i}": _phrase_places(F.col("_words"), p) for i, p in enumerate(phrases)})
    each = [F.col(f"_p{i}") for i in range(len(phrases))]
    base = F.filter(F.array(*[F.when(p["n"] > 0, F.lit(label)) for p, label in zip(each, phrases.values(), strict=True)]),
                    lambda x: x.isNotNull())
    real = F.filter(F.array(*each), lambda p: p["n"] > 0)
    placed = places.select(
        *[c for c in docs.columns if c not in ADDED],
        F.when(F.col("_words") == "", F.lit(0)).otherwise(_spaces(F.col("_words")) + 1).cast("long").alias("n_words"),
        reduce(lambda a, b: a + b, [F.coalesce(p["n"], F.lit(0)) for p in each]).cast("long").alias("n_base"),
        F.array_min(F.transform(real, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(real, lambda p: p["last"])).alias("last_word"),
        F.array_sort(F.array_distinct(base)).alias("_base"))
    none = F.array().cast("array<string>")
    return (placed.join(found, "doc_id", "left")
            .withColumns({"base_labels": F.array_join("_base", ","),
                          "labels": F.array_join(F.array_sort(F.array_union(
                              "_base", F.coalesce("_notice_labels", none))), ","),
                          "score": F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0)))})
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(corpus_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
