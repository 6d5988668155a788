"""Periodic runs: stretches of a text that say the same words over and over, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words so that equal
stretches have equal names; a name of length 2n is a pair of names of length n.
Places where a factor stands twice within a window of twice its length form
arithmetic progressions, and their step is a period of the text there.
Neighbouring starts with one step extend each other to a whole run, which
neither end can prolong. A period belongs to the shortest factor that is at least
as long, so no run is found twice. Only factors that recur in their text are
named further, so ordinary prose costs little beyond the first few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshape.llm.word_arrays import word_pieces

MIN_WORDS = 6
MIN_REPEATS = 4
PIECE_BYTES = 1 << 20
BETWEEN = r"[\x20\x09-\x0D]+"


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of (start, length, period), sorted, for an array of non-negative numbers that name words.

    A run has ``MIN_REPEATS`` periods and ``MIN_WORDS`` words at least, its period
    is the smallest one, and no neighbouring word extends it.
    """
    found = [np.zeros((0, 3), np.int64)]
    at, names, length = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        gaps = at[order[1:]] - at[order[:-1]]
        near = same & (gaps <= length) & (2 * gaps > length)
        step = np.zeros(len(at), np.int64)
        step[order[:-1][near]] = gaps[near]
        found.append(_progressions(at[step > 0], step[step > 0], length))
        # The next factors join two neighbours of this length that both recur.
        recurs = np.append(same, False) | np.append(False, same)
        named = np.full(len(words) + length, -1)
        named[at[order[recurs]]] = np.cumsum(np.append(True, ~same))[recurs]
        at = np.flatnonzero((named[:len(words)] >= 0) & (named[length:] >= 0))
        names = named[at] * (len(words) + 1) + named[at + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(starts: np.ndarray, steps: np.ndarray, length: int) -> np.ndarray:
    """Runs from the places where a factor of ``length`` words recurs after ``steps`` words."""
    new = np.append(True, (np.diff(starts) != 1) | (np.diff(steps) != 0))[:len(starts)]
    first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(starts)])
    runs = np.column_stack([starts[first], starts[last] - starts[first] + steps[first] + length, steps[first]])
    return runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, rows, words, parents in word_pieces(batch.column(1), BETWEEN, PIECE_BYTES):
            names = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            # Words of different texts get different names, so nothing recurs across texts.
            runs = find_runs(parents * (names.max(initial=0) + 1) + names)
            bounds = np.searchsorted(parents, np.arange(rows + 1))
            owner = parents[runs[:, 0]]
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(repeated[:-1]) == 0
            own = pa.LargeListArray.from_arrays(np.searchsorted(parents[kept], np.arange(rows + 1)), words.filter(pa.array(kept)))
            spans = pa.StructArray.from_arrays([runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2]], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, rows), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), spans),
                 pc.binary_join(own, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Returns the id, ``n_words``, ``runs`` (start and length in words from 0, and
    period, by start) and ``collapsed``, the words that stay joined by blanks. Words
    are separated by ASCII white space. A null or blank text has no words and no
    runs. Rows are read one by one, so repeated rows come back repeated. Other
    columns are left out, whatever their names. An empty table gives an empty
    result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(id_column, text_column).mapInArrow(_documents, schema).withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    # Longest first; of equal ones the earliest, then the one with the shortest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", "runs", "collapsed", longest.alias("top")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.before")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.short")).alias("period"), F.floor(1000 * F.col("top.length") / -F.col("top.short")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
