"""Packing documents into fixed-length training sequences with a grouping genetic algorithm.

A solution is a set of sequences, each a group of pieces. Crossover takes whole
well-filled sequences from one parent and removes the sequences of the other that
hold the same pieces. Displaced pieces first take the place of others where they fill
a sequence better; what is left is placed by best fit. Pieces are
dealt at random into blocks of bounded size. Each block has several islands,
each a task's row of its own, that evolve apart for an epoch and then send
their best solution to the next island. A block is done as soon as it needs no
more sequences than its tokens do. The emptiest sequences of all blocks are
opened again and packed together, so blocks cost next to nothing.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table, stored

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT, CLOSING_ID = "<|endoftext|>", 0
BLOCK_PIECES, ISLANDS, EPOCHS, GENERATIONS = 4096, 3, 4, 20
PARENTS, SWAPPED, TRIED = 6, 3, 12  # solutions on an island; pieces that may leave a sequence at once, and of how many
TASK_ISLANDS = 2  # an island is much work on few bytes, so tasks are not dealt by size

Groups = list[list[int]]


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str):
    """The byte-level vocabulary in a file of ranks; its end-of-text string has the id after the last rank."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _pieces(ranks_path: str, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), CLOSING_ID).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % longest + 1, len(ids) + 1, longest)]
                out += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out, strict=True) if out else [()] * 5, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids"])
    return run


def tokenized_pieces(docs: DataFrame, ranks_path: str, longest: int = 2048) -> DataFrame:
    """Token ids of every text in pieces of at most ``longest``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    A text ends with the id 0. Only longer texts are cut, and then every piece
    but the first is full. ``ids`` holds little-endian 32-bit numbers. Null texts
    count as empty and are one piece with the closing id.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(ranks_path, longest), "doc_id long, piece int, start long, length long, ids binary")


def group_tokens(groups: Groups, lengths: list[int]) -> list[int]:
    """The tokens in each group."""
    return [sum([lengths[p] for p in g]) for g in groups]


def best_fit(pieces: list[int], lengths: list[int], room: int, groups: Groups) -> Groups:
    """Add ``pieces``, longest first, each to the fullest group that has room for it."""
    groups = [list(g) for g in groups]
    free = sorted((room - tokens, i) for i, tokens in enumerate(group_tokens(groups, lengths)))
    for p in sorted(pieces, key=lengths.__getitem__, reverse=True):
        need = lengths[p]
        at = bisect_left(free, (need, -1))
        if at < len(free):
            left, i = free.pop(at)
            groups[i].append(p)
        else:
            left, i = room, len(groups)
            groups.append([p])
        insort(free, (left - need, i))
    return groups


def quality(groups: Groups, lengths: list[int], room: int) -> tuple[int, float]:
    """Fewer groups are better, then fuller ones."""
    fill = np.array(group_tokens(groups, lengths)) / room
    return -len(groups), float((fill ** 2).sum())


def first_fit(lengths: list[int], room: int, random: np.random.Generator) -> Groups:
    """All pieces in random order, each in the first group that has room for it."""
    groups: Groups = []
    free = np.full(len(lengths), room)
    for p in random.permutation(len(lengths)).tolist():
        i = int(np.argmax(free >= lengths[p]))
        free[i] -= lengths[p]
        if i == len(groups):
            groups.append([])
        groups[i].append(p)
    return groups


class Displaced:
    """Pieces without a group, by length, and how well one or two of them fill a given room."""

    def __init__(self, pieces: list[int], lengths: list[int], room: int):
        self.of_length: Groups = [[] for _ in range(room + 1)]
        for p in pieces:
            self.of_length[lengths[p]].append(p)
        self.measure()

    def measure(self) -> None:
        """``fill[n]`` is the largest total of one or two pieces that is at most ``n``."""
        there = np.array([bool(x) for x in self.of_length], float)
        # Twice the room, often a power of two, is much faster to transform than a length with a large prime factor. Only
        # two pieces that fill the room each would wrap around, to a total of 0, which counts for nothing.
        size = 2 * (len(there) - 1)
        spectrum = np.fft.rfft(there, size)
        pairs = np.fft.irfft(spectrum * spectrum, size)[:len(there)] > 0.5
        self.fill = np.maximum.accumulate(np.where(pairs | (there > 0), np.arange(len(there)), 0))

    def take(self, total: int) -> list[int]:
        """One or two pieces of this total, or none if they are gone since the last ``measure``."""
        if self.of_length[total]:
            return [self.of_length[total].pop()]
        for n in range(total // 2, 0, -1):
            one, other = self.of_length[n], self.of_length[total - n]
            if one and other and (one is not other or len(one) > 1):
                return [one.pop(), other.pop()]
        return []


@lru_cache(maxsize=TRIED + 1)
def leaving_choices(n: int) -> np.ndarray:
    """Every choice of up to ``SWAPPED`` of ``n`` pieces, smallest first: a row each, with 1 for those that leave."""
    chosen = [c for k in range(SWAPPED + 1) for c in combinations(range(n), k)]
    return np.array([[i in c for i in range(n)] for c in chosen], float)


def replace_pieces(groups: Groups, displaced: list[int], lengths: list[int], room: int, random: np.random.Generator) -> tuple[Groups, list[int]]:
    """``groups``, each with up to ``SWAPPED`` pieces replaced by displaced ones that fill it better, and what is displaced then."""
    stock, out = Displaced(displaced, lengths, room), []
    for g in groups:
        free = room - sum([lengths[p] for p in g])
        gain, leaving, total = 0, [], 0
        tried = g if len(g) <= TRIED else random.choice(g, TRIED, replace=False).tolist()
        if free:
            choices = leaving_choices(len(tried))
            tokens = choices @ np.array([lengths[p] for p in tried], float)
            fills = stock.fill[free + tokens.astype(np.int64)]
            best = int(np.argmax(fills - tokens))
            gain, total = int(fills[best] - tokens[best]), int(fills[best])
            leaving = [p for p, leaves in zip(tried, choices[best], strict=True) if leaves]
        coming = stock.take(total) if gain else []
        if coming:
            for p in leaving:
                stock.of_length[lengths[p]].append(p)
            g = [p for p in g if p not in leaving] + coming
        elif gain:
            stock.measure()
        out.append(g)
    return out, [p for pieces in stock.of_length for p in pieces]


def cross(one: Groups, other: Groups, lengths: list[int], room: int, random: np.random.Generator) -> Groups:
    """A child of ``one`` with some of the best-filled groups of ``other``."""
    fill = np.array(group_tokens(other, lengths)) + random.random(len(other)) * room * 0.02
    injected = [other[i] for i in np.argsort(-fill)[:max(1, int(len(other) * random.uniform(0.2, 0.6)))]]
    taken = {p for g in injected for p in g}
    whole = [g for g in one if taken.isdisjoint(g)]
    displaced = [p for g in one if not taken.isdisjoint(g) for p in g if p not in taken]
    # The emptiest groups are opened as well, or nothing could ever close them.
    whole = [whole[i] for i in np.argsort(-np.array(group_tokens(whole, lengths), np.int64), kind="stable")]
    opened = whole[len(whole) - len(whole) // 20 - 1:] if whole else []
    kept, displaced = replace_pieces(injected + whole[:len(whole) - len(opened)], displaced + [p for g in opened for p in g], lengths, room, random)
    return best_fit(displaced, lengths, room, kept)


def evolve(lengths: list[int], room: int, elites: list[Groups], seed: int) -> Groups:
    """One epoch of an island: the best solution found from ``elites``, or else from plain best fit, and random ones."""
    random = np.random.default_rng(seed)
    fewest = -(-sum(lengths) // room)
    pool = list(elites) or [best_fit(list(range(len(lengths))), lengths, room, [])]
    if min(map(len, pool)) > fewest:
        pool += [first_fit(lengths, room, random) for _ in range(PARENTS - len(pool))]
    rated = sorted(((quality(g, lengths, room), i, g) for i, g in enumerate(pool)), reverse=True)
    for k in range(GENERATIONS):
        if len(rated[0][2]) <= fewest:
            break
        a, b = random.choice(len(rated), 2, replace=False)
        child = cross(rated[min(a, b)][2], rated[max(a, b)][2], lengths, room, random)
        rated = sorted([*rated, (quality(child, lengths, room), -k - 1, child)], reverse=True)[:PARENTS]
    return rated[0][2]


def _epoch(room: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = row["lengths"]
                elites = []
                for groups in row["elites"]:
                    numbers = np.array(groups)
                    order = np.argsort(numbers, kind="stable")
                    elites.append([g.tolist() for g in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)])
                best = evolve(lengths, room, elites, hash((row["block"], row["island"], epoch)) & 0x7FFFFFFF)
                groups = np.zeros(len(lengths), np.int32)
                for i, g in enumerate(best):
                    groups[g] = i
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]], pa.int64()), pa.array([row["island"]], pa.int32()), pa.array([groups], pa.list_(pa.int32())),
                     pa.array([len(best)], pa.int32()), pa.array([len(best) * room - sum(lengths) < room])],
                    ["block", "island", "groups", "n", "done"])
    return run


def solve_blocks(pieces: DataFrame, room: int) -> DataFrame:
    """``item``, ``length``, ``block`` and ``seat`` (the sequence inside the block) for each ``item`` and ``length``."""
    n = pieces.count()
    blocks = max(1, -(-n // BLOCK_PIECES))
    dealt = stored(pieces.groupBy(F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"))
                   .agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("items")), "packing-blocks")
    lengths = dealt.select("block", F.col("items.length").alias("lengths"))
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    start = lengths.select("block", islands, "lengths", F.array().cast("array<array<int>>").alias("elites"))
    solved: DataFrame | None = None
    for epoch in range(EPOCHS):
        found = stored(start.repartition(-(-blocks * ISLANDS // TASK_ISLANDS), "block", "island").mapInArrow(
            _epoch(room, epoch), "block long, island int, groups array<int>, n int, done boolean"), "packing-epoch")
        best = found.groupBy("block").agg(F.min_by("groups", F.struct("n", "island")).alias("groups"), F.max("done").alias("done"))
        ended = best if epoch == EPOCHS - 1 else best.where("done")
        solved = ended if solved is None else solved.unionByName(ended)
        open_blocks = best.where("NOT done").select("block")
        if epoch == EPOCHS - 1 or open_blocks.isEmpty():
            break
        # Every island goes on with its own best solution and that of the island before it.
        own = found.join(open_blocks, "block")
        sent = own.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("groups").alias("guest"))
        start = (own.join(sent, ["block", "island"]).join(lengths, "block")
                 .select("block", "island", "lengths", F.array("groups", "guest").alias("elites")))
    seats = solved.select("block", "groups").join(dealt, "block")
    return (seats.select("block", F.explode(F.arrays_zip("items", "groups")).alias("x"))
            .select("x.items.item", "x.items.length", "block", F.col("x.groups").alias("seat")))


def pack(pieces: DataFrame, room: int = 2048) -> DataFrame:
    """``sequence_id`` and ``offset`` for every ``item`` of ``length`` at most ``room``; offsets have no gaps.

    ``item`` is a whole number and names one row. Full pieces are sequences of
    their own. An empty table gives an empty result.
    """
    full = pieces.where(F.col("length") >= room).select(
        "item", (F.col("item") * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    first = stored(solve_blocks(pieces.where(F.col("length") < room), room), "packed-blocks")
    # Each block leaves one sequence's worth of room at most; its emptiest sequences are packed again with the others'.
    filled = first.groupBy("block", "seat").agg(F.sum("length").alias("filled")).where(F.col("filled") < room * 0.97)
    marked = first.join(filled, ["block", "seat"], "left")
    again = solve_blocks(stored(marked.where("filled IS NOT NULL").select("item", "length"), "emptiest"), room)
    seated = marked.where("filled IS NULL").select("item", "length", "block", "seat").unionByName(
        again.withColumn("block", -1 - F.col("block")))
    groups = seated.groupBy("block", "seat").agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("items"))
    # A group's first item names the sequence; doubled, and odd, so that full pieces keep their own names.
    placed = groups.select((F.col("items")[0]["item"] * 2 + 1).alias("sequence_id"), "items", F.posexplode("items").alias("at", "x"))
    before = F.aggregate(F.slice("items", 1, F.col("at")), F.lit(0).cast("long"), lambda total, x: total + x["length"])
    return full.unionByName(placed.select("x.item", "sequence_id", before.alias("offset")))


def pack_documents(docs: DataFrame, ranks_path: str, room: int = 2048) -> DataFrame:
    """The token pieces of every text with the sequence and offset that each one gets.

    See ``tokenized_pieces`` for the pieces and for null and empty texts.
    Repeated rows are packed as often as they stand there. Other columns of ``docs`` are ignored.
    """
    pieces = stored(tokenized_pieces(docs, ranks_path, room).withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    seats = stored(pack(pieces.select("item", "length"), room), "seats")
    return pieces.join(seats, "item").drop("item")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, as one binary value each."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.transform(parts, lambda p: p["ids"]), F.lit(b""), lambda a, b: F.concat(a, b))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    pieces = stored(tokenized_pieces(corpus_table(spark, sf_dir, "documents"), default_ranks())
                    .withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    seats = stored(pack(pieces.select("item", "length")), "seats")
    digests = pieces.select("item", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(seats, "item").drop("item")
