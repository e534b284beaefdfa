r"""Conversations as training texts, written in a grammar that reads back.

A turn is written as ``<turn>role``, a line break, the text and ``</turn>``.
Inside texts and roles these marks may not appear. A value that the parser
would read back unchanged is written as it stands; any other is escaped by
putting one more backslash behind the ``<`` of each mark (``</turn>`` becomes
``<\/turn>``, ``<\/turn>`` becomes ``<\\/turn>``), which the parser takes off
again. A line break in a role is written ``<nl>``. Every conversation is parsed after it is written, and the job stops
if the turns differ from the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END, BREAK = "<turn>", "</turn>", "<nl>"
TURNS = "array<struct<role:string,text:string>>"


def _escaped(value: Column) -> Column:
    return F.regexp_replace(value, r"<(\\*)(/?turn|nl)>", r"<\\$1$2>")


def _unescaped(value: Column) -> Column:
    return F.regexp_replace(value, r"<\\(\\*)(/?turn|nl)>", "<$1$2>")


def _written(value: Column) -> Column:
    """The value as it stands if the parser can read it back, else escaped."""
    plain = (~value.contains(START) & ~value.contains(END) & ~value.contains(BREAK)
             & (_unescaped(value) == value))
    return F.when(plain, value).otherwise(_escaped(value))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments``, an array of (text, learn) whose
    texts, joined, are the training text; ``learn`` marks what the model is
    trained to write, the texts of ``learn_role``.

    Turns follow their ``turn`` number, rows without one at the end; rows with
    equal numbers are ordered by role and text, and repeated rows all count.
    A null role or text is written as empty. A conversation is one training
    text and so one row, however long.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("unnumbered"), F.col("turn").alias("turn"),
        role.alias("role"), text.alias("text"),
        F.replace(_written(role), F.lit("\n"), F.lit(BREAK)).alias("role_written"),
        _written(text).alias("text_written")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    written = grouped.select(
        "conv_id", F.expr(f"cast(transform(turns, t -> struct(t.role, t.text)) as {TURNS})")
        .alias("source"),
        F.flatten(F.transform("turns", lambda t: F.array(
            _segment(F.concat(F.lit(START), t.role_written, F.lit("\n")), F.lit(False)),
            _segment(t.text_written, t.role == learn_role),
            _segment(F.lit(END), F.lit(False))))).alias("segments"))
    checked = F.when(parse_turns(training_text("segments")) == F.col("source"), F.col("segments"))
    return written.select("conv_id", F.coalesce(checked, F.raise_error(
        F.lit("a conversation does not read back as it was"))).alias("segments"))


def _segment(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("learn"))


def training_text(segments: str) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.col(segments).getField("text"), "")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    whole = F.slice(F.split(formatted, END), F.lit(1), F.size(F.split(formatted, END)) - 1)
    return F.transform(whole, lambda turn: F.struct(
        _unescaped(F.replace(F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1),
                             F.lit(BREAK), F.lit("\n"))).alias("role"),
        _unescaped(F.substr(turn, F.locate("\n", turn) + 1)).alias("text")))


def learned_text(segments: str) -> Column:
    """Everything the model is trained to write, unescaped, in order."""
    learned = F.filter(segments, lambda s: s.learn)
    return F.array_join(F.transform(learned, lambda s: _unescaped(s.text)), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its training text: the number of turns
    and a digest of roles and texts; the length and digest of what the model
    learns to write; and the length of the whole training text."""
    read = format_conversations(turns).select(
        "conv_id", parse_turns(training_text("segments")).alias("turns"),
        learned_text("segments").alias("learned"),
        F.length(training_text("segments")).cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of all stored conversations after formatting."""
    return conversation_digests(spark.read.parquet(f"{source_dir}/conversations.parquet"))
