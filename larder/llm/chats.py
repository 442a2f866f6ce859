"""Format conversations for fine-tuning, one example per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn reads <|role|>text</s>. These strings, and those of the other common
#: chat template, never stand in a text or role as they are: a backslash goes
#: before their last part, after any backslashes that are there already.
END = "</s>"
OPENS, CLOSES = r"(<|\[|\|)", r"(?=\||>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Break up control strings; ``unescape`` gives the text back exactly."""
    return F.regexp_replace(text, OPENS + r"(\\*)" + CLOSES, r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, OPENS + r"(\\*)\\" + CLOSES, "$1$2")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Training examples (conv_id, example, formatted, loss_start, loss_length) of conversations.

    Takes conv_id, turn, role and text. Each assistant turn ends an example of
    its own: all turns before it are context, and only its text is trained on,
    at ``loss_start`` (from 0) over ``loss_length`` characters. Turns after the
    last reply, or a conversation without one, come as a last example with
    nothing to train on, so no turn is lost.

    Null roles and texts are empty. Turns with equal numbers are ordered by role
    and text; null turns come first. One conversation is put together in one
    row, as its last example holds all of it.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"),
                F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>")).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: F.element_at("turns", k)["reply"] | (k == F.size("turns")),
    )
    examples = chats.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.element_at("turns", F.col("end"))
    context = F.array_join(
        F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))), ""
    )
    examples = examples.select("conv_id", "example", F.concat(context, last["head"]).alias("prompt"), last.alias("last"))
    return examples.select(
        "conv_id",
        "example",
        F.concat("prompt", "last.body", F.lit(END)).alias("formatted"),
        F.length("prompt").alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).alias("loss_length"),
    )


def summarise_examples(examples: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns and trained text, as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text and line
    feed per turn), loss_chars and loss_sha256 (all trained text, in order) and
    formatted_chars, the length of all the conversation's examples.
    """
    trained = unescape(F.expr("substring(formatted, loss_start + 1, loss_length)"))
    chats = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("all"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    turns = F.slice(F.split("all", END), 1, F.size(F.split("all", END)) - 1)
    told = F.transform(
        turns,
        lambda t: F.concat(
            unescape(F.substr(t, F.lit(3), F.instr(t, F.lit("|>")) - 3)),
            F.lit("\n"),
            unescape(F.substr(t, F.instr(t, F.lit("|>")) + 2)),
            F.lit("\n"),
        ),
    )
    trained = F.array_join(F.col("trained.text"), "")
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
