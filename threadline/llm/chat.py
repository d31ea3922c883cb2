"""Conversations as one training text each, with a mask for the loss.

Grammar: a conversation is a sequence of turns ``<s>role LF text</s>``.  The
rendered text is parsed again and compared with the turns it came from.  Where
they differ, because a text holds a control string, control strings in texts
and roles are escaped: ``<s>``, ``</s>`` and ``<n>`` get a backslash after the
``<``, as do those that have some already, so one backslash less restores any
of them.  A line break inside a role is written ``<n>``.  The escaped text is
parsed and compared in turn; one that did not give its turns back would end the
job with an error.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*(?:/?s|n)>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*(?:/?s|n)>)", "<$1")


def _segments(turns: Column, safe: bool) -> Column:
    """The pieces of the rendered text; those with ``loss`` are trained on."""
    role = lambda t: F.replace(escape(t.role), F.lit("\n"), F.lit("<n>")) if safe else t.role
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        part(F.concat(F.lit(OPEN), role(t), F.lit("\n")), F.lit(False)),
        part(escape(t.text) if safe else t.text, t.role == TRAINED_ROLE),
        part(F.lit(CLOSE), F.lit(False)))))


def rendered(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def parse(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation.

    A part that does not follow the grammar gives a turn with a null role.
    """
    def turn(part: Column) -> Column:
        cut = F.instr(part, "\n")
        fits = part.startswith(OPEN) & (cut > 0)
        role = F.replace(F.substring(part, F.lit(len(OPEN) + 1), cut - len(OPEN) - 1), F.lit("<n>"), F.lit("\n"))
        return F.struct(F.when(fits, unescape(role)).alias("role"),
                        unescape(F.substring(part, cut + 1, F.length(part))).alias("text"))

    parts = F.split(formatted, CLOSE)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted and segments (text, loss) of every conversation.

    ``turns`` has conv_id, turn, role and text.  Turns go by number, ties and
    repeated rows by role and text; null roles and texts count as empty, and
    turns without a number come first.  An empty table gives no rows.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    same = F.coalesce(parse(rendered(F.col("segments"))) == source, F.lit(False))
    plain = whole.withColumn("segments", _segments(F.col("turns"), safe=False))
    escaped = plain.withColumn("plain", same).withColumn(
        "segments", F.when(F.col("plain"), F.col("segments")).otherwise(_segments(F.col("turns"), safe=True)))
    lost = F.raise_error(F.concat(F.lit("cannot be read back: conversation "), F.col("conv_id").cast("string")))
    chosen = escaped.withColumn("segments", F.when(F.col("plain") | same, F.col("segments")).otherwise(lost))
    return chosen.select("conv_id", rendered(F.col("segments")).alias("formatted"), "segments")


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: the number and a
    digest of the turns, and the length and a digest of all trained text."""
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text))
    read = formatted.select("conv_id", parse(F.col("formatted")).alias("turns"),
                            F.array_join(trained, "").alias("trained"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       digest(F.array_join(turns, "")).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       digest(F.col("trained")).alias("loss_sha256"), "formatted_chars")
