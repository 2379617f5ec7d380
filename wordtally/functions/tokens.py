"""Column expressions for whitespace tokens and prefix tests.

A token is a maximal run of characters other than the five delimiters below.
Everything else (vertical tab, no-break space, ideographic space, zero-width
space, punctuation, any case or Unicode form) stays inside the token, so
``hello`` and ``hello,`` are different words. All expressions here are
JVM-side regular expressions and run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token delimiters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"

# The same five characters as escapes inside a Java regex character class.
_DELIM_CLASS = r" \t\n\r\f"

TOKEN_PATTERN = rf"[^{_DELIM_CLASS}]+"
SPLIT_PATTERN = rf"[{_DELIM_CLASS}]+"

DEFAULT_PREFIXES = ("h", "b")


def java_quote(text: str) -> str:
    """Quote ``text`` so a Java regex matches it literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def usable_prefixes(prefixes: Iterable[str]) -> list[str]:
    """Distinct prefixes that can start a token.

    A prefix holding a delimiter can never begin a token, so it is dropped
    rather than allowed to match across token boundaries.
    """
    out: list[str] = []
    for p in prefixes:
        if any(d in p for d in DELIMITERS):
            continue
        if p not in out:
            out.append(p)
    return out


def kept_token_pattern(prefixes: Iterable[str]) -> str | None:
    """Regex that finds only the tokens starting with one of ``prefixes``.

    The lookbehind anchors each match at a token start (string start or just
    after a delimiter); the tail takes the rest of the token. Returns None when
    no prefix can match, meaning nothing is kept.
    """
    ps = usable_prefixes(prefixes)
    if not ps:
        return None
    if "" in ps:
        return TOKEN_PATTERN
    alt = "|".join(java_quote(p) for p in sorted(ps, key=len, reverse=True))
    return rf"(?<![^{_DELIM_CLASS}])(?:{alt})[^{_DELIM_CLASS}]*"


def tokens(text: Column) -> Column:
    """All tokens of ``text`` in order, as ``array<string>``; null text gives []."""
    parts = F.split(F.coalesce(text, F.lit("")), SPLIT_PATTERN)
    return F.filter(parts, lambda t: t != F.lit(""))


def kept_tokens(text: Column, prefixes: Iterable[str] | None = DEFAULT_PREFIXES) -> Column:
    """Tokens of ``text`` that start with one of ``prefixes``, in order.

    ``prefixes=None`` switches the filter off and keeps every token; an empty
    collection keeps nothing.
    """
    if prefixes is None:
        return tokens(text)
    pattern = kept_token_pattern(prefixes)
    if pattern is None:
        return F.array().cast("array<string>")
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def starts_with_any(word: Column, prefixes: Iterable[str] | None = DEFAULT_PREFIXES) -> Column:
    """True when ``word`` starts with one of ``prefixes`` (literal, case-sensitive)."""
    if prefixes is None:
        return F.lit(True)
    ps = usable_prefixes(prefixes)
    if not ps:
        return F.lit(False)
    cond = None
    for p in ps:
        c = word.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond
