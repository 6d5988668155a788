"""Removing repeated passages: every byte covered by a string of fixed length that also starts earlier in the corpus.

The anchor of a string is the place in it with the smallest hash. It depends on
the string alone, so equal strings have equal anchors. An anchor's window is
the stretch of neighbouring strings that it is the anchor of. Of windows that are
the same, all but the earliest are repeats as a whole, which their hashes tell.

Different windows around the same anchor share some strings at most. They are
dealt by anchor into blocks of bounded size. Where an anchor has more windows
than a block holds, they are first split by more of the bytes around it, which
equal strings share too. Each block is indexed by its Burrows-Wheeler transform. Extending all its intervals backwards by one
byte at a time, shortest common prefix first, and stopping at the given
length, leaves one interval for each different string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.llm.tables import StepTables, corpus_table
from starshape.llm.text_arrays import PrefixHash, text_pieces

ANCHOR_BYTES = 32
# Small enough for the processor's cache.
PIECE_BYTES = 1 << 15
BLOCK_WINDOWS, TASK_BLOCKS = 1024, 16
BETWEEN_WINDOWS = b"\xff"  # never part of UTF-8
HALF = np.uint64(32)
PLACES = "doc_id long, first int, last int"


def sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """``best`` (a minimum or maximum) of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = best(values[:-size], values[size:]), size * 2
    return best(values[:len(values) - (width - size)], values[width - size:])


def _anchors(length: int):
    reach = length - ANCHOR_BYTES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_pieces(batch.column(1), PIECE_BYTES):
                if len(data) < length:
                    continue
                hashes = PrefixHash(data)
                own = hashes.of(slice(None, -ANCHOR_BYTES), slice(ANCHOR_BYTES, None))
                # Half a hash, then the place: the least of these in a string tells where its anchor is.
                places = np.arange(len(own), dtype=np.uint64)
                anchor = sliding(own >> HALF << HALF | places, reach, np.minimum) << HALF >> HALF
                starts = np.arange(len(anchor))
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
                whole = starts + length <= offsets[text + 1]
                starts, text, anchor = starts[whole], text[whole], anchor[whole].astype(np.int64)
                if not len(starts):
                    continue
                breaks = np.flatnonzero(np.diff(anchor) | np.diff(text)) + 1
                first, last = np.append(0, breaks), np.append(breaks, len(starts)) - 1
                at, text, first, last = anchor[first], text[first], starts[first], starts[last]
                # Where the anchor stands in its window is part of what windows share.
                window = hashes.of(first, last + length) + (at - first).astype(np.uint64)
                begin = offsets[text]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text]), *(pa.array(x.astype(np.int32)) for x in (first - begin, last - first, at - first)),
                     pa.array(own[at].view(np.int64)), pa.array(window.view(np.int64))], ["doc_id", "first", "reach", "at", "anchor", "window"])
    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, spots in zip(*(batch.column(c) for c in ("doc_id", "text", "spots")), strict=True):
                data, spots = text.as_py().encode(), spots.values
                first, last, at, anchor = (spots.field(c) for c in ("first", "last", "at", "anchor"))
                cut = [data[a:b + length] for a, b in zip(first.to_pylist(), last.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array([doc_id.as_py()] * len(cut), pa.int64()), first, at, anchor, pa.array(cut, pa.binary())],
                                                 ["doc_id", "first", "at", "anchor", "data"])
    return run


def sorted_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Where the rotations of ``data`` start, sorted by their first ``depth`` bytes or more."""
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(data, -k)
    width = 8
    while True:
        order = np.argsort(key)
        if width >= depth:
            return order
        rank = np.zeros(len(data), np.uint64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        key, width = rank << np.uint64(32) | np.roll(rank, -width), width * 2


def string_classes(data: np.ndarray, length: int) -> np.ndarray:
    """A number for every place of ``data``, the same where the next ``length`` bytes are the same.

    ``edge`` marks where intervals of the sorted rotations begin. All rotations of an
    interval share a prefix; put behind the byte before them, they form the
    intervals of prefixes that are longer by one.
    """
    order = sorted_rotations(data, length)
    transform = data[order - 1]
    behind = np.argsort(transform, kind="stable")
    new_byte = np.append(True, np.diff(transform[behind]) != 0)
    edge = np.zeros(len(data), bool)
    intervals = 0
    for _ in range(length):
        interval = np.cumsum(edge, dtype=np.int32)[behind]
        edge = new_byte.copy()
        edge[1:] |= interval[1:] != interval[:-1]
        before, intervals = intervals, int(np.count_nonzero(edge))
        if intervals == before:
            break
    classes = np.empty(len(data), np.int32)
    classes[order] = np.cumsum(edge)
    return classes


def _later_strings(length: int):
    def run(block: pa.Table) -> pa.Table:
        windows = block.column("data").to_pylist()
        sizes = np.array([len(w) for w in windows])
        strings = sizes - length + 1
        classes = string_classes(np.frombuffer(BETWEEN_WINDOWS.join([*windows, b""]), np.uint8), length)
        window = np.repeat(np.arange(len(windows)), strings)
        inside = np.arange(len(window)) - np.repeat(np.cumsum(strings) - strings, strings)
        string = classes[(np.cumsum(sizes + 1) - sizes - 1)[window] + inside]
        doc, start = block.column("doc_id").to_numpy()[window], block.column("first").to_numpy()[window] + inside
        order = np.lexsort((start, doc, string))
        string, doc, start = string[order], doc[order], start[order]
        heads = np.flatnonzero(np.append(True, np.diff(string) != 0))
        earliest = np.repeat(heads, np.diff(np.append(heads, len(string))))
        later = (doc != doc[earliest]) | (start != start[earliest])
        doc, start = doc[later], start[later]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        # One row for each run of neighbouring starts.
        breaks = np.flatnonzero((np.diff(doc) != 0) | (np.diff(start) > 1)) + 1
        first, last = np.append(0, breaks)[:len(doc)], np.append(breaks, len(doc))[:len(doc)] - 1
        return pa.table({"doc_id": doc[first], "first": start[first].astype(np.int32), "last": start[last].astype(np.int32)})
    return run


def split_windows(windows: DataFrame, length: int, known: int) -> DataFrame:
    """``windows`` whose strings share ``known`` bytes from ``at`` on, split into parts that share half of the others too.

    A string has at least half of its other bytes on one side of those it shares.
    Those with enough bytes before them form one part, the rest the other, so
    every string stays in just one part, and equal strings get the same ``anchor``.
    """
    more = -(-(length - known) // 2)
    last, border = F.octet_length("data") - length, F.col("at") - more

    def part(side: int, begin: Column, end: Column, stretch: Column) -> Column:
        shared = F.substring("data", stretch + 1, F.lit(known + more))
        return F.when(begin <= end, F.struct(
            (F.col("first") + begin).alias("first"), (F.col("at") - begin - (1 - side) * more).alias("at"),
            F.xxhash64(F.lit(side), shared).alias("anchor"), F.substring("data", begin + 1, end - begin + length).alias("data")))

    parts = F.array_compact(F.array(part(0, F.lit(0), F.least(border, last), border),
                                    part(1, F.greatest(border + 1, F.lit(0)), last, F.col("at"))))
    return windows.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*")


def shared_strings(windows: DataFrame, length: int, block_windows: int, steps: StepTables) -> DataFrame:
    """Runs of starts (``doc_id``, ``first``, ``last``) of strings in ``windows`` that another window has earlier.

    ``at`` tells where the ``anchor`` of a window stands in its ``data``. No anchor keeps more different windows than a block holds.
    """
    known, place = ANCHOR_BYTES, F.struct("doc_id", "first")
    indexed, copies = [], []
    while known < length:
        crowded = steps.store(windows.groupBy("anchor").count().where(F.col("count") > block_windows).select("anchor"), f"crowded-{known}")
        if crowded.isEmpty():
            break
        indexed.append(windows.join(crowded, "anchor", "left_anti"))
        parts = steps.store(split_windows(windows.join(crowded, "anchor", "left_semi"), length, known), f"parts-{known}")
        # As with whole windows: equal ones but the earliest are repeats, and a part without another of its anchor shares nothing.
        same = steps.store(parts.groupBy("anchor", "at", "data").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")),
                           f"different-parts-{known}")
        copies.append(parts.join(same.where("n > 1").drop("n"), ["anchor", "at", "data"]).where(place > F.col("earliest"))
                      .select("doc_id", "first", (F.col("first") + F.octet_length("data") - length).alias("last")))
        several = same.groupBy("anchor").count().where("count > 1").select("anchor")
        windows = steps.store(same.join(several, "anchor").select("earliest.*", "at", "anchor", "data"), f"windows-{known}")
        known += -(-(length - known) // 2)
    windows = reduce(DataFrame.unionByName, indexed, windows)
    blocks = -(-windows.count() // block_windows) or 1
    # Partitions by number of blocks: by size, small tables would be indexed in a single task.
    later = (windows.drop("at").withColumn("block", F.pmod(F.xxhash64("anchor"), F.lit(blocks)))
             .repartition(-(-blocks // TASK_BLOCKS), "block").groupBy("block").applyInArrow(_later_strings(length), PLACES))
    return reduce(DataFrame.unionByName, copies, later)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, repeats in zip(*(batch.column(c) for c in ("doc_id", "text", "repeats")), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if repeats.is_valid:
                    np.add.at(edges, repeats.values.field("first").to_numpy(), 1)
                    np.add.at(edges, repeats.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(edges)[:len(data)] > 0
                spans = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                out.append((doc_id.as_py(), len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 5, (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def cut_repeats(docs: DataFrame, length: int = 100, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes (``kept``) of every text.

    Texts are UTF-8 bytes, null counts as empty, and strings do not cross texts.
    A byte goes when a string of ``length`` bytes that covers it also starts
    earlier: in a text with a smaller id, or further ahead in the same one; overlaps
    count, and strings are judged on the texts as they came. ``n_spans`` counts
    the runs removed. An id names one text. Texts with a null id are left
    whole. A cut may fall inside a character, so ``kept`` is binary. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    steps = StepTables(docs.sparkSession)
    # ``reach`` and ``at`` count from the first string of a window to the last one and to the anchor.
    anchors = steps.store(named.mapInArrow(_anchors(length), "doc_id long, first int, reach int, at int, anchor long, window long"), "anchors")
    again = steps.store(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("window") < F.max("window")).alias("differ"))
                        .where("n > 1").select("anchor", "differ"), "repeated-anchors")
    known = steps.store(anchors.join(again, "anchor"), "repeated-windows")
    steps.drop("anchors", "repeated-anchors")
    place = F.struct("doc_id", "first", "reach", "at")
    earliest = steps.store(known.groupBy("anchor", "window", "differ").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")),
                           "earliest-windows")
    copies = steps.store(known.join(earliest.where("n > 1").select("anchor", "window", "earliest"), ["anchor", "window"])
                         .where(place > F.col("earliest")).select("doc_id", "first", (F.col("first") + F.col("reach")).alias("last")), "copies")
    steps.drop("repeated-windows")
    spots = earliest.where("differ").select("earliest.*", "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("first", (F.col("first") + F.col("reach")).alias("last"), "at", "anchor")).alias("spots"))
    windows = steps.store(named.join(spots, "doc_id").mapInArrow(
        _windows(length), "doc_id long, first int, at int, anchor long, data binary"), "windows")
    steps.drop("earliest-windows")
    repeats = steps.store(copies.unionByName(shared_strings(windows, length, block_windows, steps)).groupBy("doc_id")
                          .agg(F.collect_list(F.struct("first", "last")).alias("repeats")), "repeats")
    steps.drop(*steps.folders.keys() - {"repeats"})
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that stand earlier."""
    cut = cut_repeats(corpus_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
