"""Training examples from conversations: one per assistant reply, with all earlier turns as its context.

A turn reads ``<s>role``, a line break, its text, ``</s>``. Control strings inside roles and texts get a
backslash after their first character, and those that already have backslashes there get one more. So no
text can open or close a turn, and ``unescaped`` gives back every text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
#: What follows the first character of a control string, by that character.
CONTROL = {"<": r"\\*/?s>", r"\[": r"\\*/?INST\]"}


def escaped(text: Column) -> Column:
    """``text`` without control strings; null counts as empty."""
    pattern = "|".join(f"{first}(?={rest})" for first, rest in CONTROL.items())
    return F.regexp_replace(F.coalesce(text, F.lit("")), pattern, r"$0\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, "|".join(rf"(?<={first})\\(?={rest})" for first, rest in CONTROL.items()), "")


def chat_examples(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """One row per assistant turn of ``turns``, in which only that reply is trained.

    Columns: ``conv_id``; ``row_key``, see below; ``example``, the number of turns that it holds; ``text``, these turns
    as one string; ``target_start`` (from 0) and ``target_length``, the code points of ``text`` to train on;
    ``whole``, true where the example holds its whole conversation. A conversation that does not end in a reply
    gets one more example, with nothing to train, so that every turn is in the output.

    Turns are taken in the order of turn number, then role, then text, nulls first. Repeated rows are kept as turns of
    their own. A null role or text counts as empty. A turn without a conversation id forms a conversation of its
    own, which ``row_key`` tells from others (it is null elsewhere). Further columns are ignored, and an empty
    table gives an empty result. A conversation has to fit into one string.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    row_key = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id())
    talks = (turns.select(F.col(id_col).alias("conv_id"), row_key.alias("row_key"), turn.alias("turn"))
             .groupBy("conv_id", "row_key").agg(F.sort_array(F.collect_list("turn")).alias("turns")))

    def formatted(t: Column) -> Column:
        return F.struct(F.concat(F.lit(OPEN), escaped(t.role), F.lit("\n"), escaped(t.text), F.lit(CLOSE)).alias("text"),
                        F.when(t.role == "assistant", F.char_length(escaped(t.text))).alias("reply"))

    talks = talks.select("conv_id", "row_key", F.transform("turns", formatted).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda k: F.get("turns", k - 1).reply.isNotNull() | (k == F.size("turns")))
    prefixes = talks.select("*", F.explode(ends).alias("example"))
    reply = F.get("turns", F.col("example") - 1).reply
    text = F.array_join(F.slice("turns.text", F.lit(1), F.col("example")), "")
    return prefixes.select(
        "conv_id", "row_key", "example", text.alias("text"),
        F.when(reply.isNull(), F.char_length(text)).otherwise(F.char_length(text) - len(CLOSE) - reply).alias("target_start"),
        F.coalesce(reply, F.lit(0)).alias("target_length"), (F.col("example") == F.size("turns")).alias("whole"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the examples, and return counts and checksums of each.

    ``turns_sha256`` covers role, line break, text and line break of every turn, and ``loss_sha256`` all trained text
    in order. ``formatted_chars`` is the length of all examples of the conversation together.
    """
    examples = chat_examples(turns)
    spoken = F.transform(F.split("text", CLOSE), lambda t: F.concat(unescaped(F.substr(t, F.lit(len(OPEN) + 1))), F.lit("\n")))
    spoken = F.slice(spoken, F.lit(1), F.col("example"))
    target = unescaped(F.substr("text", F.col("target_start") + 1, F.col("target_length")))
    read = examples.select(
        "conv_id", "row_key", F.when(F.col("whole"), F.struct(F.col("example").cast("long").alias("n"), F.sha2(F.array_join(spoken, ""), 256).alias("sha"))).alias("turns"),
        F.struct("example", target.alias("text")).alias("target"), F.char_length("text").cast("long").alias("chars"))
    trained = F.array_join(F.sort_array("targets").text, "")
    return (read.groupBy("conv_id", "row_key")
            .agg(F.max("turns").alias("turns"), F.collect_list("target").alias("targets"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                    F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars"))
