"""Chat transcripts rebuilt from event logs and rendered for training.

A log has one row for each event of a message: a ``delta`` adds text, an
``edit`` replaces all text so far, a ``regenerate`` discards it. A message
keeps the place of its first event. The rendered transcript marks every turn
as ``<turn ROLE>TEXT</turn>`` on a line; ``&`` and ``<`` inside texts are
escaped, so that no text can contain a mark, and can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    plain = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    return F.replace(plain, F.lit("&amp;"), F.lit("&"))


def fold_events(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Final messages of all logs: conversation, ``place``, ``role`` and ``text``.

    ``events`` has the conversation, ``message``, ``sequence``, ``kind``,
    ``role`` and ``text``. Events are folded for each message on its own, so a
    long conversation is shared among tasks. The role is that of the message's
    first event. Null texts count as empty; events of unknown kind change nothing.
    An event that arrives twice counts once; different ones with one sequence
    number are taken in the order of their texts.
    """
    restarts = F.max(F.when(F.col("kind").isin(EDIT, REGENERATE), F.col("sequence")))
    text = F.struct("sequence", F.coalesce("text", F.lit("")).alias("text"))
    grouped = events.groupBy(conversation, "message").agg(
        F.min("sequence").alias("place"), F.min_by("role", "sequence").alias("role"), restarts.alias("restart"),
        F.array_sort(F.collect_set(F.when(F.col("kind").isin(DELTA, EDIT), text))).alias("parts"))
    kept = F.filter("parts", lambda p: F.col("restart").isNull() | (p["sequence"] >= F.col("restart")))
    return grouped.select(conversation, "place", F.coalesce("role", F.lit("")).alias("role"),
                          F.array_join(F.transform(kept, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, conversation: str = "conv_id", learn: str = "assistant") -> DataFrame:
    """One row for each conversation: ``formatted`` and ``loss``, the spans to learn from.

    A span has the ``start`` (from 0) and ``length`` in characters of an escaped
    text of role ``learn``. Turns stand in order of ``place``, those that share one
    in the order of their rendered lines.
    """
    body = escape(F.col("text"))
    head = F.concat(F.lit("<turn "), F.replace(escape(F.col("role")), F.lit(">"), F.lit("&gt;")), F.lit(">"))
    lined = messages.select(conversation, "place", "role", F.length(head).alias("head"), F.length(body).alias("length"),
                            F.concat(head, body, F.lit(TURN_END)).alias("line"))
    before = Window.partitionBy(conversation).orderBy("place", "line").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("line")).over(before), F.lit(0)) + F.col("head")
    placed = lined.withColumn("start", start)
    span = F.when(F.col("role") == learn, F.struct("start", F.col("length").cast("long").alias("length")))
    return placed.groupBy(conversation).agg(
        F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"),
        F.array_sort(F.collect_list(span)).alias("loss")).select(
        conversation, F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered transcript, as an array of ``role`` and ``text``."""
    lines = F.split(formatted, TURN_END)
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line: F.struct(
        unescape(F.regexp_extract(line, "^<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.regexp_replace(line, "^<turn [^>]*>", "")).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss spans, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def transcript_digests(rendered: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a rendered transcript says when read back: counts, and SHA-256 digests of all turns and of the learned text."""
    turns = rendered.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", read_loss(F.col("formatted"), F.col("loss")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
