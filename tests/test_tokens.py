"""Tokenizing, prefix filtering and the word count on hand-written text."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordtally.functions.tokens import kept_token_pattern, usable_prefixes
from wordtally.operators.tokens import emit_pairs, kept_words, prefix_filter, tokenize
from wordtally.operators.aggregate import sum_by_key
from wordtally.plans.job import word_count

CASES = [
    ("hello world", [("hello", 1)]),
    ("", []),
    ("world\n", []),
    ('hello Hello hello, "hello big Big h b abh hello\n',
     [("b", 1), ("big", 1), ("h", 1), ("hello", 2), ("hello,", 1)]),
    ("  ha\thb\x0cba  \n", [("ba", 1), ("ha", 1), ("hb", 1)]),
    ("h\x0bb h\xa0b h\u3000b h\u200bb",
     [("h\x0bb", 1), ("h\xa0b", 1), ("h\u200bb", 1), ("h\u3000b", 1)]),
    ("ha\nha\r\nha\rbb\n\nha", [("bb", 1), ("ha", 4)]),
    ("hz hZ h2 h10 b", [("b", 1), ("h10", 1), ("h2", 1), ("hZ", 1), ("hz", 1)]),
    ("h\U0001f600 h\uff5e", [("h\uff5e", 1), ("h\U0001f600", 1)]),
    ('he"llo b\\x b,c\n', [("b,c", 1), ("b\\x", 1), ("he\"llo", 1)]),
    ("\uff48ello (bo) Hb b\u00e9 be\u0301", [("be\u0301", 1), ("b\u00e9", 1)]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_word_count_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "line string")
    got = [tuple(r) for r in word_count(df).orderBy("word").collect()]
    assert got == expected


def test_null_text_gives_nothing(spark):
    df = spark.createDataFrame([(None,), ("hb",)], "line string")
    assert [tuple(r) for r in word_count(df).collect()] == [("hb", 1)]
    assert tokenize(df, "line").count() == 1


def test_tokenize_positions_and_filter(spark):
    df = spark.createDataFrame([(1, "  x hb\t\tHy b  ")], "id long, line string")
    toks = tokenize(df, "line", ["id"])
    assert [tuple(r) for r in toks.orderBy("token_no").collect()] == [
        (1, 0, "x"), (1, 1, "hb"), (1, 2, "Hy"), (1, 3, "b")
    ]
    kept = prefix_filter(toks)
    assert [r.token_no for r in kept.orderBy("token_no").collect()] == [1, 3]
    pairs = emit_pairs(kept)
    assert [tuple(r) for r in pairs.orderBy("word").collect()] == [("b", 1), ("hb", 1)]
    assert {f.name: f.dataType.simpleString() for f in pairs.schema} == {"word": "string", "n": "int"}


def test_prefix_sets():
    assert kept_token_pattern([]) is None
    assert usable_prefixes(["a b", "h", "h"]) == ["h"]


def test_prefix_off_and_empty(spark):
    df = spark.createDataFrame([("ab hb",)], "line string")
    assert sorted(r.word for r in kept_words(df, "line", prefixes=None).collect()) == ["ab", "hb"]
    assert kept_words(df, "line", prefixes=[]).count() == 0
    # A token matching two prefixes is kept once.
    assert kept_words(df, "line", prefixes=["h", "hb"]).count() == 1


def test_sum_is_exact_and_keeps_zero(spark):
    df = spark.createDataFrame([("h", 2147483647), ("h", 1), ("b", 2), ("b", -2)], "word string, n int")
    assert sorted(tuple(r) for r in sum_by_key(df).collect()) == [("b", 0), ("h", 2147483648)]


def brute_force(lines, prefixes=("h", "b")):
    c = Counter()
    for line in lines:
        for tok in re.split(r"[ \t\n\r\f]+", line or ""):
            if tok and any(tok.startswith(p) for p in prefixes):
                c[tok] += 1
    return sorted(c.items())


# Made-up text for the property test: mixes delimiters, look-alike spaces and prefixes.
ALPHABET = st.sampled_from(list("hbHBa, \t\n\r\f\x0b\xa0\u3000\u200b\u00e9") + ["e\u0301", "\U0001f600"])
LINES = st.lists(st.lists(ALPHABET, max_size=30).map("".join), max_size=8)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_word_count_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in word_count(df).collect())
    assert got == brute_force(lines)
    # Counts sum to the number of kept tokens, independent of partitioning.
    again = sorted(tuple(r) for r in word_count(df.repartition(3)).collect())
    assert again == got


def test_sort_by_key_ranges(spark):
    from wordtally.operators.aggregate import sort_by_key

    # Byte order, not locale or UTF-16 order.
    words = ["hz", "hZ", "h2", "h10", "h\u00e9", "h\uff5e", "h\U0001f600", "b"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    assert [r.word for r in sort_by_key(df).collect()] == sorted(words, key=lambda w: w.encode())
    parts = sort_by_key(df, num_partitions=3).rdd.glom().collect()
    flat = [r.word for part in parts for r in part]
    assert flat == sorted(words, key=lambda w: w.encode())
