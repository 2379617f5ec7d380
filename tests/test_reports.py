"""Operational reports against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tabletools import duck, rows
from wordtally.plans import reports


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dataset_file_stats(spark, data_dir, sf):
    tables = f"{data_dir}/{sf}"
    expected = sorted(duck(tables, ("source_files", "file_blocks")).execute(reports.DATASET_FILE_STATS_SQL).fetchall())
    got = reports.dataset_file_stats(spark, tables)
    assert rows(got) == expected
    for r in got.collect():
        assert r.max_file_share is None or 0 < r.max_file_share <= 1


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_word_count_by_month(spark, data_dir, sf):
    tables = f"{data_dir}/{sf}"
    expected = sorted(duck(tables, ("corpus_lines",)).execute(reports.WORD_COUNT_BY_MONTH_SQL).fetchall())
    assert rows(reports.word_count_by_month(spark, tables)) == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_corpus_delivery_profile(spark, data_dir, sf):
    tables = f"{data_dir}/{sf}"
    expected = sorted(duck(tables, ("corpus_lines",)).execute(reports.CORPUS_DELIVERY_SQL).fetchall())
    got = reports.corpus_delivery_profile(spark, tables).collect()
    assert sorted(tuple(r)[:6] for r in got) == expected
    for r in got:
        assert r.lag_p50_s <= r.lag_p99_s


def test_delivery_lag_ignores_session_time_zone(spark, workdir):
    # Made-up lines: one file modified just before a daylight-saving jump.
    spark.sql(
        "SELECT 'hdfs://nn:1/corpus/x/f.txt' AS file_path, CAST(0 AS BIGINT) AS byte_offset, 'hb' AS line, "
        "timestamp_ntz'2026-03-08 01:30:00' AS file_mtime, timestamp_ntz'2026-03-08 03:30:00' AS ingested_at"
    ).write.parquet(f"{workdir}/corpus_lines.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = reports.corpus_delivery_profile(spark, workdir).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.area == "corpus/x" and row.lag_p50_s == 7200.0
