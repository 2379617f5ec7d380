"""The streaming count survives stops, restarts and late re-deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabletools import duck, rows
from wordtally.plans.corpus import WORD_COUNT_LINES_SQL
from wordtally.streaming.word_count import add_totals, read_totals, start_word_count_stream


def test_stream_in_sittings_equals_batch_count(spark, tables, workdir):
    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet")
    source, table, ck = f"{workdir}/in", f"{workdir}/table", f"{workdir}/ck"
    expected = sorted(duck(tables, ("corpus_lines",)).execute(WORD_COUNT_LINES_SQL).fetchall())

    # First sitting: the first half of the files, several micro-batches.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", epoch, F.col("ingested_at"))
    (cut,) = lines.select(at.alias("t")).approxQuantile("t", [0.5], 0.0)
    first = lines.where(at <= cut)
    first.repartition(3).write.mode("append").parquet(source)
    start_word_count_stream(spark, source, table, ck, max_files_per_trigger=1).awaitTermination()
    partial = rows(read_totals(spark, table))
    assert partial and partial != expected

    # Restart with nothing new: nothing changes.
    start_word_count_stream(spark, source, table, ck).awaitTermination()
    assert rows(read_totals(spark, table)) == partial

    # Second sitting: the rest, plus every first-half line delivered again.
    rest = lines.where(at > cut).unionByName(first)
    rest.repartition(2).write.mode("append").parquet(source)
    start_word_count_stream(spark, source, table, ck, max_files_per_trigger=1).awaitTermination()
    assert rows(read_totals(spark, table)) == expected

    # Another checkpoint can't continue this table.
    with pytest.raises(ValueError, match="another checkpoint"):
        start_word_count_stream(spark, source, table, f"{workdir}/other")
    # Nor can this checkpoint fill a new table, which would lack all finished batches.
    with pytest.raises(ValueError, match="lacks counts"):
        start_word_count_stream(spark, source, f"{workdir}/new", ck)


def test_replayed_micro_batch_changes_nothing(spark, workdir):
    table = f"{workdir}/table"
    for epoch, totals in enumerate([[("hat", 2), ("bat", 1)], [("hat", 5)]]):
        updates = spark.createDataFrame(totals, "word string, cnt long")
        add_totals(table, updates, epoch)
        add_totals(table, updates, epoch)
    assert rows(read_totals(spark, table)) == [("bat", 1), ("hat", 5)]
    assert spark.read.parquet(f"{table}/counts/v=1").count() == 1
