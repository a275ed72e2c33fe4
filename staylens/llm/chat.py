r"""Chat training examples: one per assistant turn, with all earlier turns as context.

A turn is written as ``### role: text</turn>`` and a line break. Inside roles and
texts the characters that control strings need are escaped (``\`` as ``\b``, ``<`` as
``\l``, ``#`` as ``\h``, ``:`` in roles as ``\c``), so no text can imitate a turn and
every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BETWEEN, CLOSE = "### ", ": ", "</turn>\n"
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("#", "\\h"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def examples(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``example``, ``last``, ``text``, ``loss_start`` and ``loss_length``.

    The mask is a stretch of ``text`` in characters (the first is 1) and covers the
    reply alone. When turns follow the last reply, or there is none, a closing example
    without a trainable part holds the whole conversation, so nothing is lost.
    ``last`` marks the example that holds all turns. Turns are ordered by ``turn``, then
    role and text; repeated rows are all kept; null roles and texts are empty. Needs
    ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    conversation must fit in a row, as its last example does.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("turn"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def written(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), F.replace(escaped(turn["role"]), F.lit(":"), F.lit("\\c")), F.lit(BETWEEN))
        body = escaped(turn["text"])
        return F.struct(
            F.concat(head, body, F.lit(CLOSE)).alias("text"),
            F.length(body).alias("length"),
            (turn["role"] == "assistant").alias("reply"),
        )

    turns = turns.select("conv_id", F.transform("turns", written).alias("turns"))
    wanted = F.transform(
        "turns", lambda turn, at: F.when(turn["reply"] | (at == F.size("turns") - 1), F.struct((at + 1).alias("n"), turn.alias("turn")))
    )
    targets = turns.select("conv_id", "turns", F.explode_outer(F.array_compact(wanted)).alias("target"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("target.n")), lambda turn: turn["text"]), "")
    shown = targets.select("conv_id", "target", (F.col("target.n") == F.size("turns")).alias("last"), context.alias("text"))
    length = F.when(F.col("target.turn.reply"), F.col("target.turn.length")).otherwise(0)
    return shown.select(
        "conv_id",
        F.col("target.n").alias("example"),
        "last",
        "text",
        (F.length("text") - len(CLOSE) - length + 1).alias("loss_start"),
        length.alias("loss_length"),
    )


def turns_of(text: Column) -> Column:
    """The (role, text) turns that an example's text was made of."""

    def parsed(turn: Column) -> Column:
        colon = F.instr(turn, BETWEEN)
        role = F.substring(turn, F.lit(len(OPEN) + 1), colon - len(OPEN) - 1)
        return F.struct(
            unescaped(F.replace(role, F.lit("\\c"), F.lit(":"))).alias("role"),
            unescaped(F.substring(turn, colon + len(BETWEEN), F.length(turn))).alias("text"),
        )

    return F.transform(F.filter(F.split(text, CLOSE), lambda turn: turn != ""), parsed)


def trained_text(text: Column, start: Column, length: Column) -> Column:
    """The reply under an example's loss mask, unescaped."""
    return unescaped(F.substring(text, start, length))


def digests(formatted: DataFrame) -> DataFrame:
    """Turns and trainable text of each conversation as read back from its examples."""
    turns = F.transform(turns_of(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select(
        "conv_id",
        F.when(F.col("last"), F.sha2(F.array_join(turns, ""), 256)).alias("turns_sha256"),
        F.when(F.col("last"), F.col("example")).alias("n_turns"),
        F.length("text").alias("chars"),
        F.struct("example", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("text")).alias("loss"),
    )
    grouped = read.groupBy("conv_id").agg(
        F.max("n_turns").cast("bigint").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(F.array_sort(F.collect_list("loss")), lambda part: part["text"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return grouped.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
