"""Corrections of the count table: as SQL states them, and merged they restore the corpus counts."""

from __future__ import annotations

from tabletools import duck, rows
from wordtally.plans.corpus import WORD_COUNT_LINES_SQL
from wordtally.plans.corrections import COUNT_CORRECTIONS_SQL, count_corrections, write_as_run
from wordtally.plans.count_table import read_counts, upsert_counts


def test_merged_corrections_restore_the_corpus_counts(spark, tables, workdir):
    con = duck(tables, ("corpus_lines", "count_batches"))
    found = count_corrections(spark, tables)
    assert rows(found) == sorted(con.execute(COUNT_CORRECTIONS_SQL).fetchall())

    root = f"{workdir}/table"
    upsert_counts(spark, root, spark.read.parquet(f"{tables}/count_batches.parquet"))
    run = write_as_run(found, 10**9, f"{workdir}/run")
    upsert_counts(spark, root, run)
    upsert_counts(spark, root, run)  # delivered again
    kept = {r.word: r.cnt for r in read_counts(spark, root).collect() if r.word[:1] in ("h", "b")}
    assert {word: n for word, n in kept.items() if n} == dict(con.execute(WORD_COUNT_LINES_SQL).fetchall())
