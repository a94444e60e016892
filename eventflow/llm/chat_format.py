"""Chat training examples: one for every assistant reply.

Each assistant turn becomes an example of its own.  All turns before it are context and only the
reply is trainable.  Turns after the last reply, which no reply follows, form a closing example
without anything to train on, so no turn is lost.

A turn is written as ``<|start|>role<|message|>text<|end|>``.  Texts and roles may hold these
strings themselves: every ``<|`` in them, also one with backslashes between its two characters,
gets one more backslash, which ``unescape`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_examples(turns: DataFrame) -> DataFrame:
    """``conv_id, example, text, loss_start, loss_chars``, one row per assistant turn.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Null texts and roles
    count as empty.  Rows with the same turn number stay separate turns, ordered by role and
    text.  ``loss_start`` is the number of code points before the trainable reply and
    ``loss_chars`` its length; both are 0 in a closing example.
    """
    ordered = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    rendered = F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(START), escape(t["role"]), F.lit(MESSAGE)).alias("head"),
        escape(t["text"]).alias("body")))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count),
                    lambda i: F.element_at("turns", i)["reply"] | (i == count))
    target = F.element_at("turns", F.col("last"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("last") - 1),
                                       lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    before = F.concat("context", "target.head")
    return (turns.groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", rendered.alias("turns"))
            .select("conv_id", "turns", F.posexplode(ends).alias("example", "last"))
            .select("conv_id", "example", target.alias("target"), context.alias("context"))
            .select("conv_id", "example",
                    F.concat(before, "target.body", F.lit(END)).alias("text"),
                    F.when(F.col("target.reply"), F.length(before)).otherwise(0).alias("loss_start"),
                    F.when(F.col("target.reply"), F.length("target.body")).otherwise(0).alias("loss_chars")))


def read_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of every turn in an example's text."""
    def turn(piece: Column) -> Column:
        parts = F.split(F.substring(piece, len(START) + 1, 2**31 - 1), r"<\|message\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    pieces = F.split(text, r"<\|end\|>", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, line feed, text, line feed of every
    turn), ``loss_chars, loss_sha256`` (over all trainable text in order) and ``formatted_chars``
    (over all examples), to compare a written training set with its source.
    """
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_chars")))
    whole = F.array_join(F.transform(read_turns(F.col("longest")), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (reply_examples(turns)
            .withColumn("trained", trained)
            .groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("longest"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "trained"))),
                                          lambda e: e["trained"]), "").alias("trained"),
                 F.sum(F.length("text").cast("long")).alias("formatted_chars"))
            .select("conv_id", F.size(read_turns(F.col("longest"))).cast("long").alias("n_turns"),
                    F.sha2(whole, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"))
