"""Ranked search against scores worked out for every document in plain Python."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from wordtally.llm import lexical_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id bigint, text string, rank string, score string, query string"


def terms(text: str | None) -> list[str]:
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def ranking(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for i, text in queries:
        asked[i].update(terms(text))
    out = []
    for query, wanted in asked.items():
        scored = []
        for i, c in counted:
            length = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                for t in wanted & c.keys()
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("pass_terms", [100_000, 40])
def test_ranks_all_documents(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(90)] + ["É", "é", "a　b", "Ⅷ"]
    likely = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(draw.choices(vocabulary, likely, k=draw.randint(1, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " ,;"), (403, "w1 " * 30_000), (None, "w1 w2"), (404, "W1-w2"), (405, "w1_w2"), (405, "w1_w2")]
    queries = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 12)))) for i in range(12)]
    queries += [(20, " ".join(vocabulary)), (21, None), (22, "?"), (23, "unknown"), (24, "w3"), (24, "W4 w3"), (25, "w5"), (25, "w5")]
    table = spark.createDataFrame([(*row, "x", "y", "z") for row in docs], DOCS).repartition(5)
    found = lexical_search.search(table, spark.createDataFrame(queries, "item_id int, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, queries, 7))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def test_a_block_adds_only_better_documents():
    """Masks over more than 64 terms, with documents already held from an earlier block."""
    draw = np.random.default_rng(2)
    gains = draw.integers(0, 900_000, (70, 300)) * (draw.random((70, 300)) < 0.2)
    weights, ids = draw.integers(0, 9000, 70), draw.permutation(300)
    scores = weights @ gains
    whole = lexical_search.best_first(ids, scores, 20)
    held = lexical_search.best_first(ids[:100], scores[:100], 20)
    found = lexical_search.search_block(ids[100:], gains[:, 100:], weights, held, 20)
    assert [part.tolist() for part in found] == [part.tolist() for part in whole]
