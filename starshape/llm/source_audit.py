"""Source divergence audit: how far the sources of a language lie apart, and the terms each one overuses.

Terms are counted per language and source. A term's rate is its smoothed share
among the terms that enough documents of the language hold.

The terms that a source overuses most come from dominance skybands. A term
cannot be among the first k if k others of its group are at least as frequent
in the source, at most as frequent in the language and earlier in the alphabet,
whatever the totals are. Every task therefore keeps only the terms that fewer than
k others dominate, these skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored
from starshape.llm.word_arrays import word_pieces

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP = 50
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
PIECE_BYTES = 1 << 21
# Counts that a task gathers before it hands them on.
HELD_ROWS = 1 << 19
# Terms that a task gathers before it looks for those that others dominate.
MERGED_ROWS = 1 << 17
# Rates that one block of terms holds while sources are compared.
BLOCK_CELLS = 1 << 17
COUNTS = "lang string, source string, term string, count long, documents long"
TERMS = "lang string, source string, term string, count long, lang_count long"


def _summed(counts: pa.Table) -> pa.Table:
    sums = counts.group_by(["lang", "source", "term"], use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
    return sums.select(["lang", "source", "term", "count_sum", "documents_sum"]).rename_columns(counts.column_names)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, summed up over many texts."""
    held, rows = [], 0
    for batch in batches:
        lang, source = (batch.column(i).cast(pa.large_string()) for i in (0, 1))
        for row, _, words, parents in word_pieces(pc.ascii_lower(batch.column(2)), BETWEEN, PIECE_BYTES):
            terms = words.dictionary_encode()
            pairs, counts = np.unique(parents * (len(terms.dictionary) + 1) + terms.indices.to_numpy(), return_counts=True)
            texts, names = np.divmod(pairs, len(terms.dictionary) + 1)
            one = pa.table({"lang": lang.take(pa.array(texts + row)), "source": source.take(pa.array(texts + row)),
                            "term": terms.dictionary.take(pa.array(names)), "count": counts, "documents": np.ones_like(counts)})
            held.append(_summed(one))
            rows += len(held[-1])
            if rows > HELD_ROWS:
                held = [_summed(pa.concat_tables(held))]
                rows = len(held[0])
                if rows > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
                    rows = 0
    if held:
        yield from _summed(pa.concat_tables(held)).to_batches()


def term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``count`` of each kept term per language and source, and its ``lang_count`` in the whole language.

    A language keeps the terms that at least ``min_documents`` of its documents hold.
    """
    # Dealt by language and term, one exchange serves the sums per source and those per language.
    sums = (docs.mapInArrow(_term_counts, COUNTS).repartition("lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    whole = Window.partitionBy("lang", "term")
    return (sums.withColumns({"lang_count": F.sum("count").over(whole), "documents": F.sum("documents").over(whole)})
            .where(F.col("documents") >= min_documents).select("lang", "source", "term", "count", "lang_count"))


def rate(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of ``total`` in parts of ``SCALE``, rounded down, plus 1; exact for any count. Without terms it means nothing."""
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, whole)


def skyband(source_counts: np.ndarray, lang_counts: np.ndarray, k: int) -> np.ndarray:
    """Positions of the points that fewer than ``k`` others dominate.

    Points are given in alphabetical order. One dominates another if it comes
    earlier, is at least as frequent in the source and at most as frequent in the
    language. Only points of the skyband need to be compared with: a point that a
    left-out one dominates is dominated by all that dominate that one too.
    """
    # In this order, whatever dominates a point stands before it.
    order = np.lexsort((np.arange(len(source_counts)), lang_counts, -source_counts))
    kept = np.zeros(0, np.int64)
    for block in np.array_split(order, max(1, len(order) // 512)):
        rivals = np.concatenate([kept, block])
        over = ((rivals[:, None] < block) & (source_counts[rivals][:, None] >= source_counts[block])
                & (lang_counts[rivals][:, None] <= lang_counts[block]))
        kept = np.concatenate([kept, block[over.sum(axis=0) < k]])
    return np.sort(kept)


def _merged(parts: list[pa.Table]) -> pa.Table:
    """The rows of each group's skyband."""
    rows = pa.concat_tables(parts).combine_chunks()
    rows = rows.sort_by([("lang", "ascending"), ("source", "ascending"), ("term", "ascending")])
    # Groups lie together now; a new one starts where language or source changes.
    keys = [rows.column(i).combine_chunks().dictionary_encode().indices.to_numpy() for i in (0, 1)]
    starts = np.flatnonzero(np.append(True, (np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0))[:len(rows)])
    count, lang_count = (rows.column(i).to_numpy() for i in (3, 4))
    kept = [a + skyband(count[a:b], lang_count[a:b], TOP) for a, b in zip(starts, [*starts[1:], len(rows)])]
    return rows.take(pa.array(np.concatenate([np.zeros(0, np.int64), *kept])))


def _skybands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The skyband of each group of a task. New rows are merged in when they outnumber what is held."""
    held, new, rows = [], [], 0
    for batch in batches:
        new.append(pa.Table.from_batches([batch]))
        rows += len(batch)
        if rows > max(MERGED_ROWS, sum(map(len, held))):
            held, new, rows = [_merged(held + new)], [], 0
    if held or new:
        yield from _merged(held + new).to_batches()


def overused_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``TOP`` terms of each group whose rate exceeds the language's the most: ``item`` and ``value``."""
    local = terms.mapInArrow(_skybands, TERMS)
    merged = local.repartition("lang", "source").mapInArrow(_skybands, TERMS)
    excess = rate(F.col("count"), F.col("total"), F.col("terms")) - rate(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    ranked = merged.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), excess.alias("value"))
    return _ranked(ranked.where("value > 0")).where(F.col("rank") <= TOP)


def _distances(key: tuple, terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Sums of absolute rate differences between the sources of a language over one block of terms."""
    sources = groups.column("source").combine_chunks()
    ids = terms.column("term").combine_chunks().dictionary_encode()
    rates = np.repeat(groups.column("absent").to_numpy()[:, None], len(ids.dictionary), axis=1)
    rates[pc.index_in(terms.column("source"), sources).to_numpy(), ids.indices.to_numpy()] = terms.column("rate").to_numpy()
    sums = [np.abs(rates - own).sum(axis=1) for own in rates]
    n = len(sources)
    return pa.table({"lang": groups.column("lang").take(pa.array(np.zeros(n * n, np.int64))),
                     "source": sources.take(pa.array(np.repeat(np.arange(n), n))),
                     "item": sources.take(pa.array(np.tile(np.arange(n), n))), "value": np.concatenate(sums)})


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """How far every two sources of a language lie apart, over all kept terms.

    Terms are dealt in blocks, each with a small matrix of rates, so no task
    needs all terms. The result has a row for every two sources by its purpose.
    """
    # A block's matrix has as many rates as the block has results, at least.
    sources = F.count(F.lit(1)).over(Window.partitionBy("lang"))
    sized = groups.withColumn("blocks", 1 + F.floor(
        F.col("terms") * sources / F.greatest(sources * sources, F.lit(BLOCK_CELLS))).cast("int"))
    rated = (terms.join(sized, ["lang", "source"])
             .select("lang", "source", "term", rate(F.col("count"), F.col("total"), F.col("terms")).alias("rate"),
                     F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block")))
    absent = sized.select("lang", "source", rate(F.lit(0), F.col("total"), F.col("terms")).alias("absent"),
                          F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    parts = absent.groupBy("lang", "block").cogroup(rated.groupBy("lang", "block"))
    sums = parts.applyInArrow(lambda key, own, rates: _distances(key, rates, own), "lang string, source string, item string, value long")
    return _ranked(sums.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Distances between the sources of each language (part ``pair``) and their most overused terms (part ``term``).

    Returns ``lang``, ``source``, ``part``, ``item`` (the other source, or the
    term), ``value`` and ``rank``. Terms are runs of letters, with A to Z in lower
    case. Null texts, languages and sources count as empty. A source without any
    term is compared like the others; where a language keeps no term, all
    distances are 0. Repeated rows count as often as they stand there. Equal
    values rank by ``item``. Columns other than ``text``, ``lang`` and ``source`` are not
    read. An empty table gives an empty result.
    """
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(term_counts(named, min_documents), "audit-terms")
    totals = terms.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = (terms.groupBy("lang", "term").agg(F.first("lang_count").alias("n"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total")))
    groups = stored(named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"]), "audit-groups")
    columns = ("lang", "source", "part", "item", "value", "rank")
    return (source_distances(terms, groups).withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(overused_terms(terms, groups).withColumn("part", F.lit("term")).select(*columns)))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(corpus_table(spark, sf_dir, "documents"))
