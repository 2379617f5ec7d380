"""Turn messages that quote each other into reply-ordered conversations.

Lines that begin with ``>`` quote an earlier message, and each further ``>``
goes one reply further back. A message's own lines and its quoted passages are
normalised (letters and digits only, lower case) and hashed as a whole, by
paragraph and by line, so a quote may leave out parts of a message, mix several
or hold lines of its own. It comes from the message with which it shares most
text. What each message answers gives the tree of the conversation; the quotes
themselves are dropped. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.stages import saved
from wordtally.session import scratch_path

_MARKS = r"^((?:>[ \t]*)+)"


def _level(line: Column) -> Column:
    """Number of quote marks that a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def _passage(lines: Column, level: Column) -> Column:
    """The lines at one quote level, without their marks; others are left blank, which ends a paragraph."""
    return F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["text"]).otherwise("")), "\n")


def _body(lines: Column) -> Column:
    """A message's own lines."""
    own = F.filter(lines, lambda line: line["level"] == 0)
    return F.regexp_replace(F.array_join(F.transform(own, lambda line: line["text"]), "\n"), r"^\s+|\s+$", "")


def passage_parts(text: Column) -> Column:
    """``hash, size`` of a passage, its paragraphs and its lines, which white space, case and punctuation don't change."""
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    letters = F.transform(parts, lambda part: F.lower(F.regexp_replace(part, r"[^\p{L}\p{N}]+", "")))
    return F.transform(
        F.array_distinct(F.filter(letters, lambda part: part != "")),
        lambda part: F.struct(F.xxhash64(part).alias("hash"), F.length(part).alias("size")),
    )


def reply_paths(answers: DataFrame) -> DataFrame:
    """``conv_id, turn, path`` from the message that each one answers (``up``, null for none).

    In every round, a path takes on that of the message it begins below, so
    the number of rounds grows with the logarithm of the longest path.
    """
    paths = saved(answers.select("conv_id", "turn", "up", F.array("turn").alias("path")), "paths")
    while not paths.where("up is not null").isEmpty():
        above = paths.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"), F.col("path").alias("before"))
        paths = saved(
            paths.join(above, ["conv_id", "up"], "left").select(
                "conv_id", "turn", F.col("next").alias("up"),
                F.when(F.col("before").isNull(), F.col("path")).otherwise(F.concat("before", "path")).alias("path"),
            ),
            "paths",
        )
    return paths.drop("up")


def link_quotes(
    messages: DataFrame,
    *,
    conversation_col: str = "conv_id",
    order_col: str = "turn",
    text_col: str = "text",
    role_col: str | None = None,
) -> DataFrame:
    """``conv_id, turn, parent, path, body`` for every message, and its ``role`` if ``role_col`` names one.

    ``body`` is the text without quotes, ``parent`` the turn that it answers
    (null if it quotes nothing that is there), and ``path`` lists its
    ancestors from the first on and then itself: sorting a conversation by
    ``path`` puts replies below what they answer, however little they quote.
    If only a deeper level of its quotes is there, its path goes on from that.

    A passage only matches earlier messages of the same conversation. Text that
    several of them hold counts for the first; if a quote shares as much with
    two messages, it comes from the later one. Null text is an empty body. Rows without a
    conversation or turn keep their body and have no parent. Rows that repeat a
    conversation and turn give one row for each distinct text and role; they
    share one path, below the latest message that any of them answers.
    """
    lines = F.transform(
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\r?\n"),
        lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("text")),
    )
    role = F.lit(None).cast("string") if role_col is None else F.col(role_col)
    parsed = messages.select(
        F.col(conversation_col).alias("conv_id"), F.col(order_col).alias("turn"), role.alias("role"), lines.alias("lines")
    )
    deepest = F.array_max(F.transform("lines", lambda line: line["level"]))
    path = scratch_path(messages.sparkSession, "messages")
    parsed.select(
        "conv_id",
        "turn",
        "role",
        _body(F.col("lines")).alias("body"),
        passage_parts(_passage(F.col("lines"), F.lit(0))).alias("own"),
        F.when(deepest > 0, F.transform(
            F.sequence(F.lit(1), deepest),
            lambda level: passage_parts(_passage(F.col("lines"), level)),
        )).alias("quoted"),
    ).distinct().write.parquet(path)
    parsed = messages.sparkSession.read.parquet(path)
    # One row per distinct part and conversation, so common ones join no more than once.
    originals = parsed.select("conv_id", "turn", F.explode("own.hash").alias("hash")).groupBy("conv_id", "hash").agg(
        F.min("turn").alias("origin")
    )
    passages = parsed.where("quoted is not null").select(
        "conv_id", "turn", F.xxhash64("body").alias("of"), F.posexplode("quoted").alias("level", "parts")
    ).select("conv_id", "turn", "of", "level", F.inline("parts"))
    ancestors = (
        passages.join(originals, ["conv_id", "hash"])
        .where("origin < turn")
        .groupBy("conv_id", "turn", "of", "level", "origin")
        .agg(F.sum("size").alias("shared"))
        .groupBy("conv_id", "turn", "of", "level")
        .agg(F.max(F.struct("shared", "origin"))["origin"].alias("origin"))
        .groupBy("conv_id", "turn", "of")
        .agg(F.min(F.struct("level", "origin")).alias("nearest"))
    )
    keyed = parsed.select("conv_id", "turn", "role", "body", F.xxhash64("body").alias("of"))
    linked = saved(keyed.join(ancestors, ["conv_id", "turn", "of"], "left").drop("of"), "linked")
    paths = reply_paths(linked.groupBy("conv_id", "turn").agg(F.max("nearest.origin").alias("up")))
    return linked.join(paths, ["conv_id", "turn"], "left").select(
        "conv_id",
        "turn",
        *([] if role_col is None else ["role"]),
        F.when(F.col("nearest.level") == 0, F.col("nearest.origin")).alias("parent"),
        F.coalesce("path", F.array("turn")).alias("path"),
        "body",
    )
