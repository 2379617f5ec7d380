"""Corpus jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tabletools import duck, rows
from wordtally.plans import corpus, documents

EXACT = [
    ("word_count_late_lines", corpus.word_count_late_lines, corpus.LATE_LINES_SQL),
    ("word_count_lines", corpus.word_count_lines, corpus.WORD_COUNT_LINES_SQL),
    ("word_count_all_words", corpus.word_count_all_words, corpus.WORD_COUNT_ALL_WORDS_SQL),
    ("word_count_by_file", corpus.word_count_by_file, corpus.WORD_COUNT_BY_FILE_SQL),
    ("word_count_prefixes", corpus.word_count_prefixes, corpus.WORD_COUNT_PREFIXES_SQL),
    ("tokenize", corpus.tokenize, corpus.TOKENIZE_SQL),
    ("prefix_filter", corpus.prefix_filter, corpus.PREFIX_FILTER_SQL),
    ("emit_pairs", corpus.emit_pairs, corpus.EMIT_PAIRS_SQL),
    ("sort_by_key", corpus.sort_by_key, corpus.SORT_BY_KEY_SQL),
    ("top_words", corpus.top_words, corpus.TOP_WORDS_SQL),
    ("tsv_sink", corpus.tsv_sink, corpus.TSV_SINK_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name,job,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql(spark, tables_dir, name, job, sql):
    expected = sorted(duck(tables_dir, ("corpus_lines",)).execute(sql).fetchall())
    assert rows(job(spark, tables_dir)) == expected


def test_sorted_outputs_come_in_order(spark, tables):
    got = corpus.word_count_lines(spark, tables).collect()
    words = [r.word.encode("utf-8") for r in got]
    assert words == sorted(words)
    ranked = corpus.sort_by_key(spark, tables).collect()
    assert [r.pos for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r.word.encode("utf-8") for r in ranked] == sorted(words)


def test_documents(spark, tables):
    expected = sorted(duck(tables, ("documents",)).execute(documents.WORD_COUNT_DOCUMENTS_SQL).fetchall())
    assert rows(documents.word_count_documents(spark, tables)) == expected


def test_multi_file_sorted_output(spark, tables, workdir):
    out = f"{workdir}/multi"
    got = corpus.sorted_tsv_multi_file(spark, tables, out).collect()
    exact = dict(duck(tables, ("corpus_lines",)).execute(corpus.WORD_COUNT_LINES_SQL).fetchall())
    assert {r.word: r.cnt for r in got} == exact
    assert sorted({r.file_no for r in got}) == list(range(8))
    last = {}
    for r in got:
        last.setdefault(r.file_no, []).append(r.word.encode("utf-8"))
    for i in range(1, 8):
        assert max(last[i - 1]) < min(last[i])
    # Lines within each file are written in order.
    for f in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        words = [ln.split(b"\t")[0] for ln in open(f"{out}/{f}", "rb").read().splitlines()]
        assert words == sorted(words)


def test_approximate_distinct(spark, tables):
    exact = len(duck(tables, ("corpus_lines",)).execute(corpus.WORD_COUNT_LINES_SQL).fetchall())
    est = corpus.distinct_words_approx(spark, tables).first().est_words
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_laws(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.1"
    exact = dict(duck(tables_dir, ("corpus_lines",)).execute(corpus.WORD_COUNT_LINES_SQL).fetchall())
    n = sum(exact.values())
    got = {r.word: r.est_cnt for r in corpus.frequent_words_approx(spark, tables_dir).collect()}
    for word, cnt in exact.items():
        if cnt >= 0.001 * n:
            assert word in got
        if cnt < 0.0008 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0002 * n
