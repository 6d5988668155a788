"""Language identification: averaged hashed subword embeddings with a linear softmax, trained here by gradient descent.

Subwords are byte n-grams, hashed into buckets. A text's vector is the mean of
its buckets' embeddings; since the softmax is linear, embeddings and weights
fold into one table of scores per bucket, and prediction is a table lookup per
n-gram over the whole text.

The softmax only tells learned languages apart, so it is sure of texts in other
ones too. The table therefore also says how common each bucket is in each
language, and a text whose n-grams are too rare in its likeliest language is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshape.llm.tables import corpus_table
from starshape.llm.text_arrays import text_pieces

BUCKET_BITS, WIDTH, NGRAMS = 15, 16, (2, 3, 4)
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def ngram_buckets(data: np.ndarray) -> list[np.ndarray]:
    """The buckets of all byte n-grams, one array for each n; position i is the n-gram that starts there."""
    folded, out = _FOLD[data], []
    run = np.zeros(len(data), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        run = run[:max(0, len(data) - n + 1)] * np.uint32(0x01000193) + folded[n - 1:] + np.uint32(n)
        if n in NGRAMS:
            out.append((run * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return out


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, their shares) of one text."""
    found = np.concatenate(ngram_buckets(np.frombuffer(text.encode(), np.uint8)))
    buckets, counts = np.unique(found, return_counts=True)
    return buckets, counts / max(1, len(found))


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # for each bucket, a score for each language, then the logarithm of its share in each
    sharpness: float  # fitted on texts that training did not see
    least_score: float  # texts below it are rejected
    least_familiar: np.ndarray  # for each language; texts whose mean logarithm is below it are rejected

    def familiar(self, means: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Whether texts of these ``means`` look like texts of ``language``."""
        return means[np.arange(len(means)), len(self.languages) + language] >= self.least_familiar[language]

    def scores(self, means: np.ndarray) -> np.ndarray:
        raised = means[:, :len(self.languages)] * self.sharpness
        raised = np.exp(raised - raised.max(axis=1, keepdims=True))
        return raised / raised.sum(axis=1, keepdims=True)


def familiarity(rows: list[tuple], languages: int) -> np.ndarray:
    """The logarithm of each bucket's share in each language; a tenth is spread over all buckets, so none is impossible."""
    shares = np.zeros((1 << BUCKET_BITS, languages))
    for (buckets, own), language in rows:
        shares[buckets, language] += own
    return np.log(0.9 * shares / np.maximum(shares.sum(axis=0), 1e-9) + 0.1 / len(shares))


def least_familiarity(familiar: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """The border for each language, from held-back texts: three fifths of the way from its own to all others.

    Texts of the other learned languages stand for those in languages not learned; without any,
    n-grams at random do. A language without held-back texts has no border.
    """
    borders = np.full(familiar.shape[1], -np.inf)
    for k in np.unique(truth):
        own, others = familiar[truth == k, k], familiar[truth != k, k]
        borders[k] = 0.4 * np.median(own) + 0.6 * (np.median(others) if len(others) else -BUCKET_BITS * np.log(2))
    return borders


def train(texts: list[str], labels: list[str], epochs: int = 6, rejected: float = 0.001, seed: int = 3) -> LanguageModel:
    """Fit on four fifths of the texts and short stretches of them; calibrate on the rest.

    The confidence is sharpened to fit the held-back texts. A text is rejected
    when no language reaches half of the probability, or less if that would
    reject more than ``rejected`` of the held-back texts, and when it is not ``familiar``.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    held = order[:max(1, len(texts) // 5)]
    fit = order[len(held):] if len(texts) > 1 else order
    rows = []
    for i in fit:
        at = int(random.integers(0, max(1, len(texts[i]) - 40)))
        rows += [(features(part), languages.index(labels[i])) for part in (texts[i], texts[i][at:at + int(random.integers(10, 80))])]
    embeddings = random.normal(0, 1, (1 << BUCKET_BITS, WIDTH))
    weights = np.zeros((WIDTH, len(languages)))
    steps = np.full(weights.shape, 1e-6)
    for epoch in range(epochs):
        rate = 1.0 - epoch / epochs
        for k in random.permutation(len(rows)):
            (buckets, shares), label = rows[k]
            mean = shares @ embeddings[buckets]
            score = mean @ weights
            error = np.exp(score - score.max())
            error /= error.sum()
            error[label] -= 1
            change = np.outer(mean, error)
            embeddings[buckets] -= rate * 10 * np.outer(shares, weights @ error)
            steps += change * change
            weights -= rate * change / np.sqrt(steps)
    table = np.hstack([embeddings @ weights, familiarity(rows, len(languages))]).astype(np.float32)
    means = np.array([shares @ table[buckets] for buckets, shares in (features(texts[i]) for i in held)])
    truth = np.array([languages.index(labels[i]) for i in held])
    model = LanguageModel(languages, table, 1.0, 0.0, least_familiarity(means[:, len(languages):], truth))

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        return float(-np.log(model.scores(means)[np.arange(len(truth)), truth] + 1e-9).mean())

    model.sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    model.least_score = min(0.5, float(np.quantile(model.scores(means).max(axis=1), rejected)))
    return model


def learn_languages(docs: DataFrame, per_language: int = 600, longest: int = 20_000) -> LanguageModel | None:
    """Train on a bounded sample of the rows of ``docs`` with a ``lang``; null without any.

    The sample has about ``per_language`` texts of each language, drawn by a
    hash of id and text. Of a text over ``longest`` characters it has that many from
    the middle. Nothing but text and ``lang`` is used.
    """
    labelled = docs.where("lang IS NOT NULL AND octet_length(text) > 0")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    before = F.greatest(F.floor((F.char_length("text") - longest) / 2), F.lit(0)).cast("int")
    stretch = F.substring(F.col("text"), before + 1, F.lit(longest)).alias("text")
    sample = sorted((r["text"], r["lang"]) for r in labelled.where(draw < share[F.col("lang")]).select(stretch, "lang").collect())
    return train([t for t, _ in sample], [lang for _, lang in sample]) if sample else None


def _predictions(model: LanguageModel | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            lang, score, familiar = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
            for row, data, offsets in text_pieces(texts) if model else ():
                totals = np.zeros((len(offsets) - 1, model.table.shape[1]))
                counts = np.zeros(len(offsets) - 1)
                for n, buckets in zip(NGRAMS, ngram_buckets(data), strict=True):
                    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                        if b - a >= n:
                            totals[i] += np.bincount(buckets[a:b - n + 1], minlength=1 << BUCKET_BITS) @ model.table \
                                if b - a > 1 << BUCKET_BITS else model.table[buckets[a:b - n + 1]].sum(axis=0)
                            counts[i] += b - a - n + 1
                means = totals / np.maximum(counts, 1)[:, None]
                found = model.scores(means)
                best, rows = found.argmax(axis=1), slice(row, row + len(counts))
                lang[rows], score[rows] = np.array(model.languages, object)[best], found.max(axis=1)
                # A text of a single byte has no n-gram to judge it by.
                familiar[rows] = model.familiar(means, best) | (counts == 0)
            lang[~letters], score[~letters] = UNKNOWN, 0.0
            rejected = ~letters | ~familiar | (score < model.least_score) if model else ~letters
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)],
                                             [*batch.schema.names, "lang_pred", "score", "rejected"])
    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``, from the whole text alone.

    Texts without a letter, empty and null ones get ``und``, score 0 and are
    rejected; others get the likeliest language and are rejected only when its
    score is too low or the text does not look like texts of that language. Without a model nothing is known: ``und``, score 0, and only
    texts without letters are rejected. Columns of ``docs`` named like an added
    one are replaced.
    """
    own = docs.drop("lang_pred", "score", "rejected")
    ordered = own.select(*[c for c in own.columns if c != "text"], "text")
    schema = T.StructType([*ordered.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return ordered.mapInArrow(_predictions(model), schema)


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language is clear, with the columns of ``docs``; learned from their own labels.

    Null texts and those without a letter go. Repeated rows are judged alike, and an empty table stays empty.
    """
    # Columns get plain names meanwhile, so none can clash with an added one.
    model = learn_languages(docs)
    renamed = docs.select(*[F.col(c).alias("text" if c == "text" else f"_in_{i}") for i, c in enumerate(docs.columns)])
    kept = identify(renamed, model).where("NOT rejected")
    return kept.select(*[F.col("text" if c == "text" else f"_in_{i}").alias(c) for i, c in enumerate(docs.columns)])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = corpus_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
