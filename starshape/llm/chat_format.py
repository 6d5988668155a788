"""Chat formatting: turn rows become one training text per conversation, with a loss mask.

The template is::

    <|role|>user<|text|>first turn<|text|>next turn of the same role<|end|><|role|>assistant...

Adjacent turns of one role share a block, and each text keeps its own mark, so
the turns can be read back. Inside roles and texts a backslash goes between
``<`` and ``|`` (one more where backslashes already stand there), so no text
can hold a control string and the change can be undone. The mask is a list of
runs over the formatted text, in characters; only assistant texts carry loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; other columns are
    ignored. Turns are ordered by number, ties by role and then text; null
    numbers come first. Repeated rows are turns of their own. Null roles and
    texts count as empty, and a null ``conv_id`` is a conversation. A
    conversation is one row of the result, so its turns meet in one task.
    ``loss_mask`` lists runs of (``length``, ``loss``) that cover ``formatted``.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        """What goes before a turn's text, and the text; neighbours of one role share a block."""
        before = F.get("turns", i - 1)["role"]
        opened = F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT))
        mark = F.when(i == 0, opened).when(before == t["role"], F.lit(TEXT)).otherwise(F.concat(F.lit(END), opened))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), end).alias("pieces"))
            .select("conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
                    F.transform("pieces", lambda p: F.struct(
                        F.char_length(p["text"]).alias("length"), p["loss"].alias("loss"))).alias("loss_mask")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def turns_of(block: Column) -> Column:
        parts = F.split(F.substring_index(block, END, 1), r"<\|text\|>", -1)
        return F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda text: F.struct(
            unescape(F.substring_index(block, TEXT, 1)).alias("role"), unescape(text).alias("text")))

    blocks = F.split(formatted, r"<\|role\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, 2, F.size(blocks) - 1), turns_of))


def loss_text(turns: Column, loss_mask: Column) -> Column:
    """The text under the loss mask, unescaped, from the turns that ``read_turns`` found.

    Every second run of the mask is a turn's text. One that differs in length from its text is an error.
    """
    def masked(t: Column, i: Column) -> Column:
        run = F.get(loss_mask, 2 * i + 1)
        fits = run["length"] == F.char_length(escape(t["text"]))
        return F.when(~F.coalesce(fits, F.lit(False)), F.raise_error(F.lit("the loss mask does not fit the text"))).when(
            run["loss"], t["text"]).otherwise("")

    return F.array_join(F.transform(turns, masked), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text and its mask."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), "loss_mask", F.char_length("formatted").cast("long").alias("formatted_chars"))
    read = read.withColumn("loss", loss_text(F.col("turns"), F.col("loss_mask")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
