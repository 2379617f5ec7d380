"""The running count table: exact sums, skipped re-deliveries, crash-safe versions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabletools import duck, rows
from wordtally.plans.count_table import (
    COUNT_TABLE_SQL,
    SUM_BY_KEY_SQL,
    compact_counts,
    read_counts,
    sum_by_key,
    upsert_counts,
)


def test_sum_by_key_matches_sql(spark, tables):
    expected = sorted(duck(tables, ("count_batches",)).execute(SUM_BY_KEY_SQL).fetchall())
    assert rows(sum_by_key(spark, tables)) == expected


def test_upserts_in_any_grouping(spark, tables, workdir):
    batches = spark.read.parquet(f"{tables}/count_batches.parquet")
    expected = sorted(duck(tables, ("count_batches",)).execute(COUNT_TABLE_SQL).fetchall())
    ids = sorted(r.batch_id for r in batches.select("batch_id").distinct().collect())
    mid = ids[len(ids) // 2]

    forward = f"{workdir}/forward"
    upsert_counts(spark, forward, batches.where(F.col("batch_id") <= mid))
    upsert_counts(spark, forward, batches.where(F.col("batch_id") > mid))
    assert rows(read_counts(spark, forward)) == expected

    backward = f"{workdir}/backward"
    upsert_counts(spark, backward, batches.where(F.col("batch_id") > mid))
    upsert_counts(spark, backward, batches)  # re-delivers the first half
    upsert_counts(spark, backward, batches.where(F.col("batch_id") <= mid))
    assert rows(read_counts(spark, backward)) == expected


def test_stop_midway_then_resume(spark, tables, workdir):
    batches = spark.read.parquet(f"{tables}/count_batches.parquet")
    root = f"{workdir}/table"
    first_id = batches.agg(F.min("batch_id")).first()[0]
    upsert_counts(spark, root, batches.where(F.col("batch_id") == first_id))
    before = rows(read_counts(spark, root))
    # A run that stopped after writing its data but before committing.
    batches.limit(50).select("word", F.lit(1).cast("bigint").alias("cnt")).write.parquet(f"{root}/counts/v=2")
    assert rows(read_counts(spark, root)) == before
    upsert_counts(spark, root, batches)
    expected = sorted(duck(tables, ("count_batches",)).execute(COUNT_TABLE_SQL).fetchall())
    assert rows(read_counts(spark, root)) == expected
    assert os.path.isdir(f"{root}/_commits/v=2")


def test_compaction_changes_no_result(spark, workdir):
    root = f"{workdir}/table"
    runs = [[(b, "hat", 2**31 - 1), (b, f"b{b}", -b)] for b in range(5)]

    def merge(*batches):
        found = spark.createDataFrame([r for b in batches for r in runs[b]], "batch_id long, word string, cnt int")
        upsert_counts(spark, root, found.withColumn("emitted_at", F.lit("2026-03-01").cast("timestamp_ntz")))

    assert compact_counts(spark, root) == 0
    merge(0, 1)
    merge(1)  # adds nothing
    merge(2)
    before = rows(read_counts(spark, root))
    reading = read_counts(spark, root)
    # A compaction that stopped before its marker, with wrong rows.
    spark.createDataFrame([("hat", 1)], "word string, cnt long").write.parquet(f"{root}/snapshot/counts/v=3")
    assert rows(read_counts(spark, root)) == before
    assert compact_counts(spark, root) == compact_counts(spark, root) == 3
    assert rows(reading) == rows(read_counts(spark, root)) == before
    assert all("/snapshot/" in f for f in read_counts(spark, root).inputFiles())
    merge(0, 3)  # delivers the first run again
    merge(4, 2)
    compact_counts(spark, root)
    merge(*range(5))
    found = {r.word: (r.cnt, r.n_batches) for r in read_counts(spark, root).collect()}
    assert found == {"hat": (5 * (2**31 - 1), 5)} | {f"b{b}": (-b, 1) for b in range(5)}


def test_empty_table(spark, workdir):
    assert read_counts(spark, f"{workdir}/none").count() == 0


def test_first_upsert_without_rows(spark, tables, workdir):
    batches = spark.read.parquet(f"{tables}/count_batches.parquet")
    upsert_counts(spark, f"{workdir}/table", batches.limit(0))
    upsert_counts(spark, f"{workdir}/table", batches)
    expected = sorted(duck(tables, ("count_batches",)).execute(COUNT_TABLE_SQL).fetchall())
    assert rows(read_counts(spark, f"{workdir}/table")) == expected
