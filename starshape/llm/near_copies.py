"""Near-duplicate documents: MinHash with tensored tables, links confirmed on full shingle sets.

Two small collections of minhash groups are computed for each document. A table
key joins one group of the first with one of the second, so 12 + 12 groups
(96 minhashes) give 144 tables. There are as many groups as it takes for a pair
at the threshold to meet in some table with a probability of 0.9997; mostly it
meets in many.

Documents with equal sets are one node from the start. Documents that meet in a
table are candidates; each connected set of candidates is compared in full, in
blocks of bounded size where it is large, so neither a frequent passage nor a
large group of copies puts its pairs into rows or into one task. Each block
reports only the links that span its components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.llm.components import connected_components
from starshape.llm.tables import corpus_table, stored
from starshape.llm.text_arrays import mixed, shingle_sets

MEETING, MOST_GROUPS = 0.9997, 32
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 400, 1_000_000
ID_BITS = 1 << 26  # 8 MiB


def group_shape(percent: int) -> tuple[int, int]:
    """(groups in each collection, minhashes in each group) by which a pair at the threshold meets as likely as ``MEETING``.

    Groups get smaller where it would take more than ``MOST_GROUPS`` of them.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent is over 0 and at most 100")
    for per_group in (4, 3, 2, 1):
        equal = (percent / 100) ** per_group
        groups = 1 if equal == 1 else math.ceil(math.log(1 - math.sqrt(MEETING)) / math.log(1 - equal))
        if groups <= MOST_GROUPS:
            break
    return groups, per_group


@lru_cache(maxsize=4)
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    factors = random.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, random.integers(0, 1 << 32, n, dtype=np.uint32)


def minhash_groups(shingles: np.ndarray, groups: int, per_group: int) -> np.ndarray:
    """The minhashes of a set, combined in groups: the first half for one collection, the rest for the other."""
    factors, terms = _hash_functions(2 * groups * per_group)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (short[at:at + 2048, None] * factors + terms).min(axis=0))
    combined = np.zeros(2 * groups, np.uint64)
    for column in least.reshape(-1, per_group).T:
        combined = mixed(combined + column + np.uint64(1))
    return combined.view(np.int64)


def set_digest(shingles: np.ndarray) -> bytes:
    """16 bytes that tell sets apart."""
    return mixed(shingles).sum(dtype=np.uint64).tobytes() + mixed(~shingles).sum(dtype=np.uint64).tobytes()


def _signatures(shingle_words: int, n_groups: int, per_group: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch.column(1), shingle_words)]
            groups = np.array([minhash_groups(s, n_groups, per_group) for s in sets], np.int64).reshape(-1, n_groups)
            lists = pa.ListArray.from_arrays(np.arange(0, groups.size + 1, n_groups, dtype=np.int32), groups.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_digest(s) for s in sets], pa.binary()),
                 lists[::2], lists[1::2]] if sets else [batch.column(0), *[pa.array([], t) for t in (
                     pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))]],
                ["doc_id", "n_shingles", "set_digest", "first", "second"])
    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # An id may stand on several texts; only the one that was signed counts.
            digests = batch.column("set_digest").to_pylist()
            own = {i: s for i, s in shingle_sets(batch.column("text"), shingle_words) if set_digest(s) == digests[i]}
            rows = batch.take(pa.array(list(own), pa.int64())).select(["doc_id", "component", "blocks", "block"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([s.tobytes() for s in own.values()], pa.binary())],
                                             ["doc_id", "component", "blocks", "block", "shingles"])
    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(root, member) positions that connect all sets linked by a Jaccard similarity of ``percent`` or more."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[shingle]
    use = shared[shingle]
    owner, column = owner[use], column[use]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (1 << 22) // len(sets))
    for at in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [at, at + step])
        part = np.zeros((len(sets), min(step, int(shared.sum()) - at)), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    free, links = np.ones(len(sets), bool), []
    for root in range(len(sets)):
        if not free[root]:
            continue
        free[root], front = False, [root]
        while front:
            found = np.flatnonzero(linked[front].any(axis=0) & free)
            free[found] = False
            links += [(root, int(i)) for i in found]
            front = found.tolist()
    return links


def _block_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_pylist()
        links = spanning_links([np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles").combine_chunks()], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.int64()), "b": pa.array([ids[j] for _, j in links], pa.int64())})
    return run


def candidates(nodes: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect the nodes which share a table key."""
    first = nodes.select("doc_id", F.posexplode("first").alias("i", "x"))
    # Only where the first half of a key is shared can the whole key be.
    shared = stored(first.groupBy("i", "x").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("i", "x"), "half-keys")
    halves = stored(first.join(shared, ["i", "x"]).select("doc_id", "i", "x"), "half-matches")
    keys = (halves.join(nodes.select("doc_id", "second"), "doc_id").select("doc_id", "i", "x", F.posexplode("second").alias("j", "y"))
            .select("doc_id", F.xxhash64("i", "x", "j", "y").alias("key")))
    hubs = stored(keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                  .where("hub < last").select("key", "hub"), "table-hubs")
    return keys.join(hubs, "key").where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()


def likely_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and a few others, found without moving any row.

    The ids set bits in a map of at most ``ID_BITS`` bits, which is the size that is
    broadcast. Beyond as many ids the map fills up and lets more of the others pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS)) + 1
    maps = stored(ids.groupBy(F.bitmap_bucket_number(bit).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")), "candidate-bits")
    own = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (own / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (own % 8).cast("int")) == 1
    return docs.withColumn("_part", F.bitmap_bucket_number(bit)).join(F.broadcast(maps), "_part").where(marked).drop("_part", "_bits")


def near_copy_groups(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are runs without white space, with A-Z in lower case. A document's
    set holds its distinct shingles of ``shingle_words`` words, or all its words
    as one when it has fewer. Two documents are linked when their sets' Jaccard
    similarity is ``percent`` or more; ``component_id`` is the smallest id that
    links reach, and that document is kept. Null, empty and blank texts have
    empty sets and are linked with nothing. An id is taken to name one
    document, so repeated rows share a decision; rows with a null id are kept and
    have no component. Other columns of ``docs`` are ignored.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures(shingle_words, *group_shape(percent)), "doc_id long, n_shingles long, set_digest binary, first array<long>, second array<long>"),
        "minhash")
    nodes = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_digest", "n_shingles")
                   .agg(F.min("doc_id").alias("doc_id"), F.min_by("first", "doc_id").alias("first"),
                        F.min_by("second", "doc_id").alias("second")), "distinct-sets")
    groups = stored(connected_components(candidates(nodes)).withColumnRenamed("node", "doc_id"), "candidate-groups")
    sized = groups.join(nodes.select("doc_id", "set_digest", "n_shingles"), "doc_id")
    blocks = stored(sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")),
        "block-counts")
    members = stored(sized.join(blocks, "component").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).drop("n_shingles"), "block-members")
    likely = likely_rows(docs.select(F.col("doc_id").cast("long"), "text"), members)
    sets = stored(likely.join(members, "doc_id").mapInArrow(
        _full_sets(shingle_words), "doc_id long, component long, blocks int, block int, shingles binary"), "full-sets")
    # Every two blocks of a group meet once.
    other = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (other.select("doc_id", "shingles", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .groupBy("component", "low", "high").applyInArrow(_block_links(percent), "a long, b long"))
    linked = connected_components(links)
    named = stored(nodes.select("set_digest", "n_shingles", "doc_id")
                   .join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                   .select("set_digest", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "set-components")
    own = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (signed.select("doc_id", "n_shingles", "set_digest").join(named, ["set_digest", "n_shingles"], "left")
            .withColumn("component_id", F.when(own, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document at a similarity of 0.85."""
    return near_copy_groups(corpus_table(spark, sf_dir, "documents"), percent=85)


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with the columns of ``docs``; rows with a null id stay."""
    gone = near_copy_groups(docs, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
