"""The history of the count table: any arrival order gives the same rows."""

from __future__ import annotations

import itertools

import pytest

from tabletools import duck, rows
from wordtally.plans.count_history import COUNT_HISTORY_SQL, counts_at, read_history, update_history
from wordtally.plans.count_table import COUNT_TABLE_SQL

BATCHES = "batch_id bigint, word string, cnt int, emitted_at timestamp_ntz"


def by_key(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[::2])
def test_arrival_order_does_not_matter(spark, tables, workdir, order):
    con = duck(tables, ("count_batches",))
    batches = spark.read.parquet(f"{tables}/count_batches.parquet")
    for part in order:
        update_history(spark, f"{workdir}/history", batches.where(f"batch_id % 3 = {part}"))
    update_history(spark, f"{workdir}/history", batches)
    history = read_history(spark, f"{workdir}/history")
    assert by_key(history) == sorted(con.execute(COUNT_HISTORY_SQL).fetchall(), key=lambda r: (r[0], r[1]))
    table = {word: cnt for word, cnt, *_ in con.execute(COUNT_TABLE_SQL).fetchall()}
    assert {r.word: r.cnt for r in history.where("valid_to is null").collect()} == table


def test_late_run_and_stop_before_commit(spark, workdir):
    """Made-up counts: a tie in time, a negative correction and a run that arrives late."""
    root = f"{workdir}/history"
    run = lambda *r: spark.createDataFrame(r, BATCHES).selectExpr("batch_id", "word", "cnt", "emitted_at")
    from datetime import datetime as at

    assert read_history(spark, root).count() == 0
    update_history(spark, root, run((2, "hat", 5, at(2026, 3, 2)), (4, "hat", 0, at(2026, 3, 4)), (9, "bat", 2**31 - 1, at(2026, 3, 1))))
    run((7, "hat", 1, at(2026, 3, 1))).write.parquet(f"{root}/history/v=2")  # stopped before its commit
    assert read_history(spark, root).count() == 3
    update_history(spark, root, run((1, "hat", -7, at(2026, 3, 2)), (2, "hat", 5, at(2026, 3, 2))))
    history = read_history(spark, root)
    assert by_key(history.where("word = 'hat'")) == [
        ("hat", 1, at(2026, 3, 2), at(2026, 3, 2), -7),
        ("hat", 2, at(2026, 3, 2), at(2026, 3, 4), -2),
        ("hat", 4, at(2026, 3, 4), None, -2),
    ]
    assert rows(counts_at(history, "2026-03-02 12:00:00")) == [("bat", 2**31 - 1), ("hat", -2)]
    # Only the rows that changed were written.
    assert spark.read.parquet(f"{root}/history").where("v = 2 and word = 'hat'").count() == 3
    assert spark.read.parquet(f"{root}/history").where("v = 2 and word = 'bat'").count() == 0
