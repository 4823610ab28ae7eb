"""Chat transcripts as training examples, one for each reply of the assistant.

An example is the conversation up to a reply as ``prompt`` and the reply as ``target``, the only part to
train on. A turn is written as ``<|im_start|>role``, a line end, its text and ``<|im_end|>`` with a line
end. Control strings inside a text get a backslash after their ``<``, so no text can open or close a
turn, and :func:`unescape` gives back every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``<|`` becomes ``<\\|``; one that already holds backslashes gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role is one line: a line end in it is written as a control string that no text can hold."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def format_replies(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row for each assistant turn: the conversation's id, ``example``, ``prompt`` and ``target``.

    ``example`` counts a conversation's examples from 0. ``prompt`` holds all turns before the reply and
    its opening, ``target`` the reply and its end mark. Turns after the last reply, or a conversation
    without one, make a last example whose ``target`` is null, so every turn is in the output.

    A null role or text is empty. Turns of equal number stand in order of role and text; repeated rows
    are turns of their own. Rows with a null id are one conversation. Other columns are ignored, and an
    empty table gives an empty result.
    """
    turn = F.struct(
        F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conversation_column).alias("conversation")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opened = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("opening"),
        F.concat(escape(t["text"]), F.lit(END + "\n")).alias("body")))
    replies = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: F.get("turns", i)["role"] == TRAINED_ROLE)
    ends_with_reply = F.get("turns", F.size("turns") - 1)["role"] == TRAINED_ROLE
    targets = F.when(ends_with_reply, replies).otherwise(F.concat(replies, F.array(F.size("turns"))))
    examples = whole.select("conversation", opened.alias("turns"), targets.alias("targets")).select(
        "conversation", "turns", F.posexplode("targets").alias("example", "at"))
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("at")), lambda t: F.concat(t["opening"], t["body"])), "")
    reply = F.get("turns", F.col("at"))
    return examples.select(
        F.col("conversation").alias(conversation_column), "example",
        F.concat(before, F.coalesce(reply["opening"], F.lit(""))).alias("prompt"), reply["body"].alias("target"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda p: F.struct(
        _unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1, F.char_length(p) - F.instr(p, "\n") - len(END + "\n"))).alias("text")))


def trained_text(target: Column) -> Column:
    """The reply that a ``target`` trains on, as it was said; its end mark is left out."""
    return unescape(F.substring(target, F.lit(1), F.char_length(target) - len(END + "\n")))
