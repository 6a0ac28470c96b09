r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: the text of all turns up to
and including it, with only that reply under the loss mask. A turn is written as

    ### role
    text</turn>

and control strings inside roles and texts are escaped, so no text can open or
close a turn: ``\`` becomes ``\s``, ``###`` becomes ``\h`` and ``</turn>``
becomes ``\e`` (in roles also a line feed becomes ``\n``).

Turns that follow the last assistant reply are kept in one more example without
a trainable part, so a conversation can be read back whole from its row with
``last`` set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\s"))
    return F.replace(F.replace(text, F.lit("###"), F.lit("\\h")), F.lit(TURN_END), F.lit("\\e"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("\\e"), F.lit(TURN_END)), F.lit("\\h"), F.lit("###"))
    return F.replace(text, F.lit("\\s"), F.lit("\\"))


def prefix_examples(turns: DataFrame) -> DataFrame:
    """Examples of all conversations: conv_id, example, text, loss_start, loss_end, last.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty, null turn numbers come first, equal ones follow by role and text, and a
    null conv_id is a conversation of its own. ``loss_start`` and ``loss_end``
    are code-point offsets into ``text`` (equal where nothing is trainable).
    The stored size of a conversation is linear until its examples are exploded.
    """
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit("### "), F.replace(escape(role), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    conversations = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), body.alias("body"), head.alias("head")))).alias("turns")
    )
    # Each trainable turn's place, found in one pass over the turn lengths.
    places = F.expr(
        f"""aggregate(turns, named_struct('at', 0, 'cuts', cast(array() as array<struct<start:int,end:int,stop:int>>)),
        (s, t) -> named_struct(
            'at', s.at + length(t.head) + length(t.body) + {len(TURN_END) + 1},
            'cuts', if(t.role = 'assistant',
                concat(s.cuts, array(named_struct(
                    'start', s.at + length(t.head),
                    'end', s.at + length(t.head) + length(t.body),
                    'stop', s.at + length(t.head) + length(t.body) + {len(TURN_END) + 1}))),
                s.cuts)))"""
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END + "\n"))), "")
    cuts = F.expr(
        """if(coalesce(try_element_at(places.cuts, -1).stop, -1) = places.at, places.cuts,
        concat(places.cuts, array(named_struct('start', places.at, 'end', places.at, 'stop', places.at))))"""
    )
    return (
        conversations.select("conv_id", whole.alias("whole"), places.alias("places"))
        .select("conv_id", "whole", F.col("places.at").alias("size"), F.posexplode(cuts).alias("example", "cut"))
        .select(
            "conv_id", "example", F.col("whole").substr(F.lit(1), F.col("cut.stop")).alias("text"),
            F.col("cut.start").alias("loss_start"), F.col("cut.end").alias("loss_end"),
            (F.col("cut.stop") == F.col("size")).alias("last"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of structs (role, text)."""
    parts = F.split(text, TURN_END + "\n", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape(F.replace(F.substring_index(t, "\n", 1).substr(F.lit(5), F.length(t)), F.lit("\\n"), F.lit("\n"))).alias("role"),
            unescape(t.substr(F.instr(t, "\n") + 1, F.length(t))).alias("text"),
        ),
    )


def read_reply(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The trainable reply of an example, unescaped."""
    return unescape(text.substr(loss_start + 1, loss_end - loss_start))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask, read from the examples."""
    reply = read_reply(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    # One reply per example and one turn list per conversation: linear in the conversation's size.
    read = examples.select(
        "conv_id", "example", reply.alias("reply"), F.length("text").alias("chars"),
        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"),
    ).select("conv_id", "example", "reply", "chars", F.size("turns").alias("n"), F.sha2(written, 256).alias("digest"), F.col("turns").isNotNull().alias("last"))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "")
    return read.groupBy("conv_id").agg(
        F.max(F.when(F.col("last"), F.col("n"))).cast("long").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        replies.alias("replies"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"), "formatted_chars",
    )
