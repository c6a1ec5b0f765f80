"""Conversations as training text, with attachments and a loss mask.

A turn's content is a list of typed parts. Text parts are written as they are,
with control strings escaped; image, audio and document parts become numbered
placeholders, and a list beside the text records what each stands for and how
many tokens it expands to. Control strings inside texts are broken up
reversibly, so no text can end a turn or start another one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of attachments that placeholders name; any other is a ``file``.
ATTACHMENTS = ("image", "audio", "document")
TURN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
#: What starts control strings here and in other common templates.
CONTROL = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: A part of a message: ``kind`` is text, image, audio or document; ``ref`` and ``tokens`` belong to attachments.
PARTS = "array<struct<kind: string, text: string, ref: string, tokens: int>>"


def _broken_up(text: Column, control: Sequence[str]) -> Column:
    """``text`` with a mark after the first character of every control string."""
    for word in control:
        text = F.replace(text, F.lit(word), F.lit(f"{word[0]}~1{word[1:]}"))
    return text


def escaped(text: Column, control: Sequence[str] = CONTROL) -> Column:
    """``text`` without control strings, such that ``unescaped`` gives it back; null becomes empty."""
    return _broken_up(F.replace(F.coalesce(text, F.lit("")), F.lit("~"), F.lit("~0")), control)


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given: every tilde of the text itself is followed by a 0."""
    return F.replace(F.replace(text, F.lit("~1"), F.lit("")), F.lit("~0"), F.lit("~"))


def text_part(text: Column) -> Column:
    """Content that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.cast("string").alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, ``loss_spans``, ``attachments`` and ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    ``PARTS``). Turns are ordered by ``turn``, then role and content, so that
    ties and repeated rows give one defined text. ``loss_spans`` are the
    places (from 1) and lengths in characters of what the assistant says.
    A null role counts as empty; null parts as none. A whole conversation is
    one text, so it must fit into one row.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "parts")
    upto = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.select("conv_id", "turn", "role", F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    files = F.filter("parts", lambda p: F.coalesce(p["kind"] != "text", F.lit(False)))
    numbered = parts.withColumn("files", files).withColumn("before", F.coalesce(F.sum(F.size("files")).over(upto), F.lit(0)))

    def visit(part: Column, index: Column) -> Column:
        number = F.size(F.filter(F.slice("parts", F.lit(1), index), lambda p: F.coalesce(p["kind"] != "text", F.lit(False))))
        kind = F.when(part["kind"].isin(*ATTACHMENTS), part["kind"]).otherwise("file")
        mark = F.concat(F.lit("~2"), kind, F.lit(":"), (F.col("before") + number + 1).cast("string"), F.lit("~3"))
        text = F.replace(F.coalesce(part["text"], F.lit("")), F.lit("~"), F.lit("~0"))
        return F.when(F.coalesce(part["kind"] != "text", F.lit(False)), mark).otherwise(text)

    # Control strings are looked for after parts are joined, as they can be spread over several.
    body = _broken_up(F.array_join(F.transform("parts", visit), ""), CONTROL)
    for mark, written in (("~2", "<|"), ("~3", "|>")):
        body = F.replace(body, F.lit(mark), F.lit(written))
    said = numbered.withColumn("body", body)
    opening = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    said = said.withColumn("opening", opening).withColumn("written", F.concat("opening", "body", F.lit(CLOSE)))
    start = F.coalesce(F.sum(F.length("written")).over(upto), F.lit(0)) + F.length("opening") + 1
    span = F.struct(start.cast("long").alias("start"), F.length("body").cast("long").alias("length"))
    placed = said.select(
        "conv_id",
        F.struct(F.row_number().over(in_order).alias("at"), "written", F.when(F.col("role") == "assistant", span).alias("span"), "files").alias("turn"),
    )
    turn = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    attachments = F.transform(
        F.flatten(F.transform("turns", lambda t: t["files"])),
        lambda f, i: F.struct((i + 1).alias("number"), f["kind"].alias("kind"), f["ref"].alias("ref"), f["tokens"].alias("tokens")),
    )
    tokens = F.aggregate("attachments", F.lit(0).cast("long"), lambda total, f: total + F.coalesce(f["tokens"], F.lit(0)))
    return turn.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
    ).withColumn("attachment_tokens", tokens)


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as an array of structs ``(role, text)``."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substring_index(p, BODY, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(p, BODY, -1), CLOSE, 1)).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, read from the places in ``spans``."""
    return F.array_join(F.transform(spans, lambda s: unescaped(formatted.substr(s["start"].cast("int"), s["length"].cast("int")))), "")
