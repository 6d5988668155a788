"""Sharding by histogram sort: shards of near equal bytes, in the order of a content hash, with one exchange.

The sort key is (hash of the text, id), so the order is random with respect to
source and age, and equal texts stand together. Boundaries are found before
anything moves: every task counts the exact bytes and rows below candidate keys,
and the candidates close in on the boundaries until they are near enough. A
large shard is cut into several parts the same way; since the rows below each
part are known, every part numbers its rows alone.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored

PROBES = 24  # candidates for each boundary and pass
ADDED = ("size", "shard", "slot")


class KeySpace:
    """Pairs of a 64-bit hash and an id as one whole number, in the same order."""

    def __init__(self, least_id: int, most_id: int):
        self.least_id, self.ids = least_id, most_id - least_id + 1
        self.end = (1 << 64) * self.ids

    def pairs(self, keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        return (np.array([k // self.ids - (1 << 63) for k in keys], np.int64),
                np.array([k % self.ids + self.least_id for k in keys], np.int64))


def keys_at_or_below(hashes: np.ndarray, ids: np.ndarray, to_hash: np.ndarray, to_id: np.ndarray) -> np.ndarray:
    """For each (hash, id), how many of the sorted keys are not above it."""
    low, high = np.searchsorted(to_hash, hashes, "left"), np.searchsorted(to_hash, hashes, "right")
    out, tied = low.copy(), np.flatnonzero(high > low)
    for start in np.unique(low[tied]):
        rows = tied[low[tied] == start]
        out[rows] += np.searchsorted(to_id[start:high[rows[0]]], ids[rows], "right")
    return out


def _histogram(to_hash: np.ndarray, to_id: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(to_hash) + 1, np.int64), np.zeros(len(to_hash) + 1, np.int64)
        for batch in batches:
            hashes, ids, sizes = (c.to_numpy() for c in batch.columns)
            at = keys_at_or_below(hashes, ids, to_hash, to_id)
            np.add.at(size, at, sizes)
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["at", "size", "rows"])
    return run


def find_boundaries(keys: DataFrame, space: KeySpace, total: tuple[int, int], parts: int, tolerance: int) -> list[tuple[int, int, int]]:
    """(key, bytes below, rows below) of ``parts - 1`` boundaries, each within ``tolerance`` bytes of its place or as near as rows allow."""
    known = {0: (0, 0), space.end: total}
    goals = [total[0] * k // parts for k in range(1, parts)]
    while True:
        at = sorted(known)
        below = [known[k][0] for k in at]
        probes: set[int] = set()
        found = []
        for goal in goals:
            i = min(bisect_right(below, goal), len(at) - 1)
            low, high = at[i - 1], at[i]
            near = min((low, high), key=lambda k: abs(known[k][0] - goal))
            found.append((near, *known[near]))
            if abs(known[near][0] - goal) > tolerance and known[high][1] - known[low][1] > 1:
                probes.update(low + (high - low) * j // (PROBES + 1) for j in range(1, PROBES + 1))
        probes -= known.keys()
        if not probes:
            return found
        ordered = sorted(probes)
        counts = {r["at"]: (r["size"], r["rows"]) for r in keys.mapInArrow(_histogram(*space.pairs(ordered)), "at long, size long, rows long")
                  .groupBy("at").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect()}
        size = rows = 0
        for i, key in enumerate(ordered):
            size, rows = size + counts.get(i, (0, 0))[0], rows + counts.get(i, (0, 0))[1]
            known[key] = (size, rows)


def shard_documents(docs: DataFrame, shards: int, part_bytes: int = 256 << 20, precision: float = 0.001) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the text's UTF-8 bytes plus 16 for the row. Shards differ in bytes by about
    ``precision`` of a shard, or by one document where documents are larger
    than that. Equal texts stand in one shard unless a boundary falls into their
    group. Null texts count as empty and null ids come first. Rows that repeat
    id and text share a shard. Columns of ``docs`` named like an added one are replaced; with few
    rows some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.drop(*ADDED).withColumns({"_hash": F.xxhash64(text), "size": F.octet_length(text).cast("long") + 16})
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))
    keys = stored(keyed.select("_hash", ids.alias("id"), "size"), "shard-keys")
    n, size, least, most = keys.agg(F.count(F.lit(1)), F.sum("size"), F.min("id"), F.max("id")).first()
    space = KeySpace(least or 0, most or 0)
    per_shard = min(1000, -(-(size or 0) // (shards * part_bytes)) or 1)
    parts = shards * per_shard
    bounds = find_boundaries(keys, space, (size or 0, n), parts, int((size or 0) / shards * precision))
    to_hash, to_id = space.pairs([min(b[0], space.end - 1) for b in bounds])
    starts = np.array([0, *[b[2] for b in bounds]])
    firsts = starts - starts[np.arange(parts) // per_shard * per_shard]

    @F.pandas_udf("part int, first long")
    def place(hashes: pd.Series, own: pd.Series) -> pd.DataFrame:
        part = keys_at_or_below(hashes.to_numpy(), own.to_numpy(), to_hash, to_id)
        return pd.DataFrame({"part": part.astype(np.int32), "first": firsts[part]})

    placed = keyed.withColumn("_id", ids).withColumn("_at", place("_hash", "_id")).withColumn("_part", F.col("_at.part"))
    order = Window.partitionBy("_part").orderBy("_hash", "_id")
    return (placed.withColumn("slot", F.row_number().over(order) - 1 + F.col("_at.first"))
            .withColumn("shard", F.floor(F.col("_part") / per_shard).cast("int"))
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    sharded = shard_documents(corpus_table(spark, sf_dir, "documents").select("doc_id", "text"), 40)
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
