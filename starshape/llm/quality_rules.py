"""Quality rules: a table of thresholds, compiled into expressions over measures of each text.

A rule names a measure, whether its bound is the least or the most allowed, and
the bound. Measures are lengths, and shares of symbols, stop words and lines.
Everything is built from Spark functions, in one pass over the texts without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshape.llm.tables import corpus_table

WHITE = " \t\n\x0b\f\r"
WINDOW = 5  # words that must recur together to count as repeated


class Rule(NamedTuple):
    name: str
    measure: str
    limit: str  # "min" or "max"
    bound: float


# Without these, a text is too short or repeats itself too much.
BASE_RULES = [
    Rule("too_short", "n_words", "min", 10),
    Rule("repeats_words", "repeat_word_percent", "max", 20),
]
RULES = [
    Rule("short_words", "word_length", "min", 2),
    Rule("long_words", "word_length", "max", 20),
    Rule("symbols", "symbols_per_word", "max", 0.1),
    Rule("exclamations", "exclamations_per_word", "max", 0.2),
    Rule("no_stop_words", "stop_word_share", "min", 0.02),
    Rule("duplicate_lines", "dup_line_share", "max", 0.3),
    Rule("cut_lines", "cut_line_share", "max", 0.3),
]

# Frequent function words of English, German, Spanish, French, Italian and Portuguese.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "al como con de del el en la las lo los no para por que se su un una y "
    "au ce dans des du elle est et il le les ne pas pour qui sur une "
    "che da di e gli i non per sono do em na os um uma ").split()


def held(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that stands in the text more than once, its first place included.

    Windows are sorted by hash, so that equal ones become neighbours; the words
    themselves are compared where hashes agree.
    """
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)])),
                     1, F.size(words) - WINDOW + 1)

    def same(a: Column, b: Column) -> Column:
        equal = a["hash"] == b["hash"]
        for k in range(WINDOW):
            equal &= F.get(words, a["at"] + k) == F.get(words, b["at"] + k)
        # A null stands for the neighbour that the first and the last window lack.
        return F.coalesce(equal, F.lit(False))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def in_repeats(h: Column) -> Column:
        windows = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        starts = held(windows, lambda w: F.transform(
            F.filter(w, lambda x, i: same(x, F.get(w, i - 1)) | same(x, F.get(w, i + 1))), lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(held(F.sort_array(starts), covered))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(held(hashes, in_repeats)).cast("long")


def text_measures(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and every measure of each text. Shares are null where there is nothing to take a share of."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    cut = docs.select(
        F.col(id_column), text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias("lines"))
    stop = F.filter("words", lambda w: F.btrim(F.lower(w), F.lit(".,;:!?()")).isin(*STOP_WORDS))
    counted = cut.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        (F.char_length("text") - F.char_length(F.replace("text", F.lit("!")))).alias("exclamations"),
        F.size(stop).alias("stop_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("lines", lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))).alias("cut_lines"))
    words, lines = (F.when(F.col(c) > 0, F.col(c)) for c in ("n_words", "n_lines"))
    return counted.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("exclamations") / words,
        "stop_word_share": F.col("stop_words") / words,
        "repeat_word_percent": 100 * F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / lines,
        "cut_line_share": F.col("cut_lines") / lines})


def broken(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of measures breaks, in the order of the table."""
    return F.array_compact(F.array(*[
        F.when(F.col(r.measure) < r.bound if r.limit == "min" else F.col(r.measure) > r.bound, F.lit(r.name)) for r in rules]))


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES, base_rules: Sequence[Rule] = BASE_RULES,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of every text, the rules it breaks, and whether it stays.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``broken``. A text stays if it
    breaks no rule. A null or blank text has no words and fails as too short.
    Rows are judged one by one, so repeated rows and ids come back repeated. Other
    columns of ``docs`` are left out, whatever their names. An empty table gives
    an empty result.
    """
    judged = text_measures(docs, id_column, text_column).withColumns({"base": broken(base_rules), "other": broken(rules)})
    return judged.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("base") > 0).alias("base_failed"), (F.size("base") + F.size("other") == 0).alias("kept"),
        F.concat("base", "other").alias("broken"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document."""
    return judge_texts(corpus_table(spark, sf_dir, "documents"))
