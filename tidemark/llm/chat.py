"""Chat transcripts as training text: one example per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
"""What follows the first character of a control string: the template's own and those of common chat models."""


def escape(text: Column) -> Column:
    """Break every control string inside a text with a backslash; :func:`unescape` restores the text."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    joined = F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1")
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn: all turns before it as context, and only that reply trainable.

    ``turns`` has conv_id, turn, role and text. The result has conv_id, example (from 0),
    text, and the code-point range loss_start (from 0) to loss_end (exclusive) of the
    trainable reply. A conversation that does not end with an assistant turn has one more
    example, with an empty range, so that its last turns are not lost.

    Turns are ordered by number, nulls first; equal numbers by role and text. A null role
    or text is an empty one, rows without conv_id form one conversation, repeated rows are
    turns of their own, and other columns are ignored.
    """
    said = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    talks = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    talks = talks.withColumn("parts", F.transform("said", lambda t: F.struct(
        F.concat(F.lit(START), escape(t.role), F.lit(MESSAGE)).alias("head"), escape(t.text).alias("body"),
        (t.role == "assistant").alias("reply"))))
    marked = talks.select("conv_id", "parts", F.posexplode("parts").alias("at", "last"))
    marked = marked.where(F.col("last.reply") | (F.col("at") == F.size("parts") - 1))
    before = F.array_join(F.transform(F.slice("parts", F.lit(1), F.col("at")),
                                      lambda p: F.concat(p.head, p.body, F.lit(END))), "")
    examples = marked.select("conv_id", "at", "last", F.concat(before, "last.head").alias("context"))
    start = F.length("context")
    return examples.select(
        "conv_id", F.col("at").alias("example"), F.concat("context", "last.body", F.lit(END)).alias("text"),
        start.alias("loss_start"),
        F.when(F.col("last.reply"), start + F.length("last.body")).otherwise(start).alias("loss_end"))


def example_digests(examples: DataFrame) -> DataFrame:
    """Read the conversations back from their examples, one row each, as counts and digests.

    turns_sha256 covers role, line break, text, line break of each turn; loss_sha256 the
    trainable texts one after another.
    """
    learnt = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.withColumn("learnt", learnt).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "learnt"))),
                                 lambda e: e.learnt), "").alias("learnt"))
    turns = F.split("text", r"<\|end\|>")
    turns = F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.concat(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), MESSAGE, 1)), F.lit("\n"),
        unescape(F.substring_index(t, MESSAGE, -1)), F.lit("\n")))
    return whole.withColumn("turns", turns).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars")
