"""Render conversations in a turn-marked template, with a loss mask, so that they read back exactly.

A turn is written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. The rendered text is parsed again by fixed
rules and compared with the source turns. Where a text holds control strings
and the parser reads other turns, the conversation's content is escaped: every
``<|`` gets a backslash between its two characters, every ``<\\|`` one more, and
so on, so no control string is left and the parser can take the backslash out
again. Everything is built from SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
LINE_BREAK = "<|n|>"  # a line break inside a role
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def render(turns: Column, escaped: bool) -> Column:
    """Template text of an array of (role, text)."""
    def turn(t: Column) -> Column:
        role, text = t["role"], t["text"]
        if escaped:
            role, text = F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK)), escape(text)
        return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))

    return F.array_join(F.transform(turns, turn), "")


def _stretches(formatted: Column) -> Column:
    """What follows each start mark."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    return F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))


def _role(stretch: Column) -> Column:
    return F.substring_index(stretch, "\n", 1)


def _body(stretch: Column) -> Column:
    """From the first line break to the end mark, still escaped."""
    return F.substring_index(F.substring(stretch, F.length(_role(stretch)) + 2, F.length(stretch)), END, 1)


def parse(formatted: Column) -> Column:
    """The turns of a template text, as an array of (role, text)."""
    return F.transform(_stretches(formatted), lambda s: F.struct(
        unescape(F.replace(_role(s), F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
        unescape(_body(s)).alias("text")))


def loss_spans(formatted: Column) -> Column:
    """Where the texts to train on lie in a template text: (start, length) in characters, from 0."""
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def step(done: Column, s: Column) -> Column:
        begin = done["at"] + len(START)
        span = F.struct((begin + F.length(_role(s)) + 1).alias("start"), F.length(_body(s)).alias("length"))
        return F.struct((begin + F.length(s)).alias("at"), F.when(
            _role(s) == TRAINED_ROLE, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(_stretches(formatted), empty, step, lambda done: done["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under a loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``loss_spans`` and ``exact``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow ``turn``;
    ties, as from repeated rows, follow role and text and are all kept. Null
    roles and texts count as empty, and rows with a null ``conv_id`` make one
    conversation. ``exact`` tells that parsing gives back the source turns. A
    conversation becomes one text, so it has to fit in a row.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said")).select(
        "conv_id", F.transform("said", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = render(F.col("turns"), escaped=False)
    formatted = gathered.withColumn("plain", plain).withColumn("formatted", F.when(
        parse(F.col("plain")) == F.col("turns"), F.col("plain")).otherwise(render(F.col("turns"), escaped=True)))
    return formatted.select("conv_id", "formatted", loss_spans(F.col("formatted")).alias("loss_spans"),
                            (parse(F.col("formatted")) == F.col("turns")).alias("exact"))


def read_back(chats: DataFrame) -> DataFrame:
    """What the output of ``format_chats`` holds: turn count and digests of its turns and of its loss text.

    ``turns_sha256`` digests role, line break, text, line break of each turn.
    """
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", "formatted", parse(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
