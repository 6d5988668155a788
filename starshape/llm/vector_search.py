"""Exact nearest vectors by inner product, from an impact-ordered index read score by score.

The index of a block of rows holds, for each dimension and value, the rows with
that value: a posting segment, whose impact on a query is the product of the
two numbers. Segments are processed from the largest impact down, and only
while they raise scores. What a row can still gain bounds its score from
above; when the rows above the best known k-th score are few, or no impact is
left, they are scored in full. So no row is left out without proof.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored

ROW_BLOCK, QUERY_BLOCK = 16_384, 512


def quantised(vector: Column) -> Column:
    """floor(64 * x) of every component; null for a vector that is null or holds a null or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(wide, lambda x: F.floor(x * 64)))


class ImpactIndex:
    """Posting segments of a block of whole-number vectors, by magnitude of their value."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.segments: list[tuple[int, int, int, np.ndarray]] = []
        for d in range(rows.shape[1]):
            order = np.argsort(rows[:, d], kind="stable")
            values, starts = np.unique(rows[order, d], return_index=True)
            self.segments += [(abs(int(v)), d, int(v), part) for v, part in
                              zip(values, np.split(order, starts[1:]), strict=True) if v]
        self.segments.sort(key=lambda s: (-s[0], s[1], s[2]))

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, scores) of each query's k best, ties to smaller ids; ``own`` is the query's own id, which is left out."""
        gained = np.zeros((len(self.rows), len(queries)), np.int64 if self._large(queries) else np.int32)
        positive = np.maximum(queries, 0).T.astype(gained.dtype), np.maximum(-queries, 0).T.astype(gained.dtype)
        reach = np.abs(queries).sum(axis=1)
        done: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        largest = self.segments[0][0] if self.segments else 0
        stops = {largest // 4, largest // 8, 0}
        for i, (size, d, value, rows) in enumerate(self.segments):
            gained[rows] += positive[value < 0][d] * size
            following = self.segments[i + 1][0] if i + 1 < len(self.segments) else 0
            for stop in [s for s in stops if following <= s]:
                stops.remove(stop)
                for q in [q for q in range(len(queries)) if q not in done]:
                    # No row can gain more from what is left than the next impact in every dimension.
                    found = self._proved(gained[:, q] + reach[q] * following, queries[q], own[q], ids, k,
                                         len(self.rows) if not following else 20 * k)
                    if found:
                        done[q] = found
            if len(done) == len(queries):
                break
        nothing = np.zeros(len(self.rows), np.int64)
        return [done.get(q) or self._proved(nothing, queries[q], own[q], ids, k, len(self.rows)) for q in range(len(queries))]

    def _large(self, queries: np.ndarray) -> bool:
        return float(np.abs(self.rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * self.rows.shape[1] >= 2 ** 31

    def _proved(self, bounds, query, own, ids, k, most):
        others = len(ids) - 1 if own in ids else len(ids)
        if others > k:
            top = np.argpartition(-bounds, k)[:k + 1]
            sure = np.sort((self.rows[top] @ query)[ids[top] != own])[-k:]
            rows = np.flatnonzero(bounds >= sure[0])
        else:
            rows = np.arange(len(ids))
        if len(rows) > most:
            return None
        rows = rows[ids[rows] != own]
        scores = self.rows[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        return rows[best], scores[best]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(lists), width), np.int64)
    for i, x in enumerate(lists.to_pylist()):
        out[i, :len(x)] = x
    return out


def _search_blocks(k: int):
    def run(key, rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        width = max(max(map(len, t.column("vector").to_pylist())) for t in (rows, queries))
        ids, own = rows.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        found = ImpactIndex(_matrix(rows.column("vector"), width)).search(_matrix(queries.column("vector"), width), own, ids, k)
        return pa.table({"query_id": np.repeat(own, [len(r) for r, _ in found]),
                         "vec_id": ids[np.concatenate([r for r, _ in found]).astype(np.int64)],
                         "score": np.concatenate([s for _, s in found]).astype(np.int64)})
    return run


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` rows with the largest inner products.

    Both tables have ``vec_id`` and ``vector`` (whole numbers). A query does not
    find rows with its own id; all rows come back if there are fewer than ``k``.
    Equal scores go to the smaller id. Null vectors and ids take no part, and missing
    trailing components count as zero. Every block of queries meets every block
    of rows once; each pair of blocks is a task's group of bounded size.
    """
    rows = stored(rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector"), "vector-rows")
    queries = stored(queries.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector"), "vector-queries")
    row_blocks, query_blocks = -(-rows.count() // ROW_BLOCK) or 1, -(-queries.count() // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumns({"row_block": block(row_blocks), "query_block": every(query_blocks)})
    right = queries.withColumns({"query_block": block(query_blocks), "row_block": every(row_blocks)})
    found = left.groupBy("row_block", "query_block").cogroup(right.groupBy("row_block", "query_block")).applyInArrow(
        _search_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector."""
    vectors = corpus_table(spark, sf_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)
