"""Token operators: one row per token, the prefix filter and (word, 1) pairs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.tokens import DEFAULT_PREFIXES, kept_tokens, starts_with_any, tokens


def tokenize(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    *,
    word_col: str = "word",
    position_col: str | None = "token_no",
) -> DataFrame:
    """Explode ``text_col`` into one row per token occurrence.

    Keeps ``keys`` and adds ``position_col`` (0-based position among the
    line's tokens, int) when given. Null or delimiter-only text gives no rows.
    """
    arr = tokens(F.col(text_col))
    if position_col:
        return df.select(*keys, F.posexplode(arr).alias(position_col, word_col))
    return df.select(*keys, F.explode(arr).alias(word_col))


def prefix_filter(
    df: DataFrame, word_col: str = "word", prefixes: Iterable[str] | None = DEFAULT_PREFIXES
) -> DataFrame:
    """Keep rows whose ``word_col`` starts with one of ``prefixes``.

    Literal and case-sensitive. ``None`` disables the filter; an empty
    collection keeps nothing.
    """
    return df.where(starts_with_any(F.col(word_col), prefixes))


def kept_words(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str] = (),
    *,
    prefixes: Iterable[str] | None = DEFAULT_PREFIXES,
    word_col: str = "word",
) -> DataFrame:
    """Tokenize and filter in one regex pass: one row per kept token.

    Only tokens starting with a prefix are ever materialised, which is much
    cheaper than exploding every token and filtering afterwards.
    """
    return df.select(*keys, F.explode(kept_tokens(F.col(text_col), prefixes)).alias(word_col))


def emit_pairs(df: DataFrame, word_col: str = "word") -> DataFrame:
    """One ``(word, n=1)`` pair per row, ready for :func:`sum_by_key`."""
    return df.select(F.col(word_col).alias("word"), F.lit(1).cast("int").alias("n"))
