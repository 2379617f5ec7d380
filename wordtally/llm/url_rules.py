"""Filter URLs by listed prefixes and by association rules mined from them.

URLs that a listed prefix covers are labelled by it. Their tokens (host labels,
path words, query keys, scheme) and labels are mined with FP-growth for token
combinations that go with a label. Tokens that the prefixes themselves test are
left out, as they only repeat the list. Rules above a support and a confidence,
and clearly more often right than the label's own share, judge the URLs that no
prefix covers, found through an inverted index from tokens to rules. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.joins import sized
from wordtally.session import read_table, scratch_path

ALLOW, BLOCK = "allow", "block"


class Prefix(NamedTuple):
    """Covers a host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


LISTED = (
    Prefix("com", "/", ALLOW),
    Prefix("example.com", "/en/", BLOCK),
    Prefix("www.example.com", "/en/", ALLOW),
    Prefix("net", "/es/", BLOCK),
    Prefix("net", "/fr/", BLOCK),
)

#: Share of labelled URLs that a token combination must occur in, and share of
#: those with its label.
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.6
#: How many times as frequent a label must be with a token combination as overall.
MIN_LIFT = 1.2
#: Standard errors by which a rule's confidence must lie above its label's share,
#: so that a few URLs that happen to agree make no rule.
MIN_ERRORS = 3.0

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL; numbers in paths count as one and the same."""
    labels = F.filter(F.split(host, r"\."), lambda t: t != "")
    parts = F.filter(F.split(path, "[/.]"), lambda t: t != "")
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), 1)
    return F.array_distinct(F.concat(
        F.transform(labels, lambda t: F.concat(F.lit("host "), t)),
        F.transform(parts, lambda t: F.concat(F.lit("path "), F.regexp_replace(t, "[0-9]+", "0"))),
        F.transform(keys, lambda t: F.concat(F.lit("query "), t)),
        F.array(F.concat(F.lit("scheme "), F.substring_index(F.coalesce(url, F.lit("")), "://", 1))),
    ))


def tested_tokens(listed: tuple[Prefix, ...] = LISTED) -> list[str]:
    """The tokens that decide whether a listed prefix covers a URL."""
    hosts = {f"host {t}" for p in listed for t in p.host.split(".") if t}
    return sorted(hosts | {f"path {t}" for p in listed for t in re.split("[/.]", re.sub("[0-9]+", "0", p.path)) if t})


def listed_prefix(host: Column, path: Column, listed: tuple[Prefix, ...] = LISTED) -> Column:
    """Struct ``rule, verdict`` of the longest listed prefix that covers a URL, or null."""
    longest_first = sorted(listed, key=lambda p: -len(p.host + p.path))
    return F.coalesce(*[
        F.when(
            ((host == p.host) | host.endswith(f".{p.host}")) & path.startswith(p.path),
            F.struct(F.lit(p.host + p.path).alias("rule"), F.lit(p.verdict).alias("verdict")),
        )
        for p in longest_first
    ], F.lit(None).cast("struct<rule:string,verdict:string>"))


def mine_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """``antecedent array<string>, label, confidence`` from rows of ``tokens, label``.

    The lower end of a rule's confidence (Wilson's interval) must reach the
    label's share of all rows.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("label "), F.col("label")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    label = F.regexp_extract(F.col("consequent")[0], "^label (.*)$", 1)
    p, z2 = F.col("confidence"), MIN_ERRORS**2
    n = F.col("support") * baskets.count() / p
    lowest = (p + z2 / (2 * n) - F.sqrt(z2 * (p * (1 - p) / n + z2 / (4 * n * n)))) / (1 + z2 / n)
    proven = (F.col("lift") >= min_lift) & (lowest >= p / F.col("lift"))
    return model.associationRules.where(proven).select("antecedent", label.alias("label"), "confidence").where(
        (F.col("label") != "") & ~F.exists("antecedent", lambda t: t.startswith("label "))
    )


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``token_set, label, confidence``: the most confident rule that each token set contains.

    Rules are found by their tokens; one matches when all of its tokens were
    found. Of equally confident rules, one that allows wins.
    """
    numbered = rules.select(
        F.xxhash64("antecedent", "label").alias("rule"), F.size("antecedent").alias("size"), "label", "confidence",
        F.explode("antecedent").alias("token"),
    )
    # Numbers as keys and fixed-size values keep these aggregates in hash tables.
    tokens = token_sets.select(F.xxhash64("tokens").alias("token_set"), F.explode("tokens").alias("token"))
    complete = (
        tokens.join(sized(numbered), "token")
        .groupBy("token_set", "rule", "size", "confidence", (F.col("label") == ALLOW).alias("allows"))
        .agg(F.count(F.lit(1)).alias("found"))
        .where("found = size")
    )
    best = complete.groupBy("token_set").agg(
        F.coalesce(F.max(F.when(F.col("allows"), F.col("confidence"))), F.lit(0.0)).alias("to_allow"),
        F.coalesce(F.max(F.when(~F.col("allows"), F.col("confidence"))), F.lit(0.0)).alias("to_block"),
    )
    return best.select(
        "token_set",
        F.when(F.col("to_allow") >= F.col("to_block"), ALLOW).otherwise(BLOCK).alias("label"),
        F.greatest("to_allow", "to_block").alias("confidence"),
    )


def filter_urls(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", listed: tuple[Prefix, ...] = LISTED
) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every row.

    A listed prefix decides where one covers the URL, and ``rule`` names it.
    Otherwise the most confident mined rule decides, whose confidence is given;
    if none matches, or nothing was labelled, the URL is allowed. Null URLs and
    those without ``://`` have an empty host and path. Every row, repeated ones
    too, gets its own verdict.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    path = scratch_path(spark, "urls")
    tokens = url_tokens(F.col("url"), F.col("host"), F.col("path"))
    tested = F.array(*[F.lit(t) for t in tested_tokens(listed)]).cast("array<string>")
    urls.select(
        "page_id", "host", "path", F.array_except(tokens, tested).alias("tokens"),
        listed_prefix(F.col("host"), F.col("path"), listed).alias("prefix"),
    ).write.parquet(path)
    urls = spark.read.parquet(path)
    covered, others = urls.where("prefix is not null"), urls.where("prefix is null")
    sure = covered.select(
        "page_id", "host", "path", "prefix.rule", "prefix.verdict", F.lit(None).cast("double").alias("confidence")
    )
    if covered.isEmpty():
        judged = others.withColumns({"label": F.lit(ALLOW), "confidence": F.lit(None).cast("double")})
    else:
        rules = mine_rules(covered.select("tokens", F.col("prefix.verdict").alias("label")))
        # URLs of one site mostly share their tokens, so each set is judged once.
        judged = others.withColumn("token_set", F.xxhash64("tokens")).join(
            sized(match_rules(others.select("tokens").distinct(), rules)), "token_set", "left"
        )
    return sure.unionByName(judged.select(
        "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
        F.coalesce("label", F.lit(ALLOW)).alias("verdict"), "confidence",
    ))


def filter_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every row of ``pages``."""
    return filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
