"""Corrections that bring the running count table back in line with the corpus."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.tokens import DEFAULT_PREFIXES, starts_with_any
from wordtally.plans.corpus import WORD_COUNT_LINES_SQL, corpus, word_counts
from wordtally.plans.count_table import COUNT_TABLE_SQL, sum_by_key
from wordtally.session import read_table, scratch_path

COUNT_CORRECTIONS_SQL = f"""
SELECT word, coalesce(t.cnt, 0) AS table_cnt, coalesce(c.cnt, 0) AS corpus_cnt,
       coalesce(c.cnt, 0) - coalesce(t.cnt, 0) AS correction
FROM (SELECT * FROM ({COUNT_TABLE_SQL}) WHERE starts_with(word, 'h') OR starts_with(word, 'b')) t
FULL JOIN ({WORD_COUNT_LINES_SQL}) c USING (word)
WHERE coalesce(c.cnt, 0) <> coalesce(t.cnt, 0)
"""


def find_corrections(
    table: DataFrame, counted: DataFrame, prefixes: Iterable[str] | None = DEFAULT_PREFIXES
) -> DataFrame:
    """``word, table_cnt, corpus_cnt, correction`` for every word whose two counts differ.

    Both inputs have one row per word (``word, cnt``); a word that one of them
    lacks counts 0 there. Words in ``table`` without one of the prefixes aren't
    this count's business and are left alone.
    """
    kept = table.where(starts_with_any(F.col("word"), prefixes)).select("word", F.col("cnt").alias("table_cnt"))
    both = kept.join(counted.select("word", F.col("cnt").alias("corpus_cnt")), "word", "full")
    both = both.select("word", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("table_cnt", "corpus_cnt")])
    return both.withColumn("correction", F.col("corpus_cnt") - F.col("table_cnt")).where("correction != 0")


def write_as_run(corrections: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write the corrections to ``path`` as one run that ``upsert_counts`` can merge; returns the run.

    Merging the written run twice corrects once, as with every other run.
    """
    spark = corrections.sparkSession
    corrections.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), "word", F.col("correction").alias("cnt"),
        F.localtimestamp().alias("emitted_at"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def count_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount the corpus, compare it with all earlier runs and write what corrects them as the next run."""
    last = read_table(spark, tables_dir, "count_batches").agg(F.max("batch_id")).first()[0]
    path = scratch_path(spark, "corrections")
    find_corrections(sum_by_key(spark, tables_dir), word_counts(corpus(spark, tables_dir))).write.parquet(path)
    corrections = spark.read.parquet(path)
    write_as_run(corrections, (last or 0) + 1, scratch_path(spark, "correcting-run"))
    return corrections
