"""Conversations as training examples: one per assistant turn.

Every assistant turn becomes its own example. All turns before it are context,
and only its reply is trained on. Control strings inside the turns' texts are
escaped reversibly, so no text can open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and each escaped form gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turn(turn: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"), escape(turn["text"]), F.lit(END + "\n"))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``example``, ``last``, ``formatted``, ``loss_start`` and ``loss_length``.

    ``conversations`` holds ``conv_id``, ``turn``, ``role`` and ``text``. The
    loss is taken on ``loss_length`` characters of ``formatted`` from
    ``loss_start`` (0-based). Turns after the last reply, and conversations
    without any, end up in one more example without a loss, so the ``last``
    example of a conversation always holds all of it. Missing roles and texts
    are empty, repeated turns are kept, turns without a number come first, and
    rows without a conversation id form one conversation.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", "turns", F.transform("turns", format_turn).alias("pieces"))
    n = F.size("turns")
    ends = F.filter(
        F.sequence(F.lit(1), n), lambda k: (k == n) | (F.element_at("turns", k)["role"] == "assistant")
    )
    examples = whole.select("conv_id", "turns", "pieces", F.posexplode(ends).alias("example", "end"))
    reply = F.element_at("turns", F.col("end"))
    formatted = F.array_join(F.slice("pieces", F.lit(1), F.col("end")), "")
    length = F.when(reply["role"] == "assistant", F.length(escape(reply["text"]))).otherwise(0)
    return examples.select(
        "conv_id",
        "example",
        (F.col("end") == n).alias("last"),
        formatted.alias("formatted"),
        length.alias("loss_length"),
    ).select(
        "*", (F.length("formatted") - len(END) - 1 - F.col("loss_length")).alias("loss_start")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        split = F.instr(piece, "\n")
        body = F.substring(piece, split + 1, F.length(piece) - split - len(END) - 1)
        return F.struct(
            F.url_decode(F.substring(piece, F.lit(1), split - 1)).alias("role"), unescape(body).alias("text")
        )

    pieces = F.split(formatted, r"<\|im_start\|>", -1)
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation, checksums of what its examples hold when read back.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` all
    text under the loss masks in order.
    """
    masked = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = F.struct(
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("sha256"),
        F.length("formatted").cast("long").alias("chars"),
    )
    examples = training_examples(conversations).select(
        "conv_id", "example", unescape(masked).alias("loss"), F.when(F.col("last"), whole).alias("whole")
    )
    read = examples.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "loss")))["loss"], "").alias("loss"),
    )
    return read.select(
        "conv_id",
        "whole.n_turns",
        F.col("whole.sha256").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.col("whole.chars").alias("formatted_chars"),
    )
