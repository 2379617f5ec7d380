"""Every earlier state of the running count table, so past reports can be reproduced.

Each count that a run emitted for a word begins an interval, which the word's
next count ends; ``cnt`` is the word's total during it. Counts are ordered by when
they were emitted, so a run that arrives late corrects the rows after its own.

An update writes only the rows that it adds or changes, as a new version of the
table (``history/v=N``, committed by a marker written last). Readers take the
newest version of each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import sized
from wordtally.plans.count_table import distinct_counts
from wordtally.sources.versioned import commit, committed_version, version_path

HISTORY_SCHEMA = (
    "word string, batch_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, cnt bigint, added bigint, v int"
)

COUNT_HISTORY_SQL = """
SELECT word, batch_id, emitted_at AS valid_from,
       lead(emitted_at) OVER w AS valid_to, CAST(sum(cnt) OVER w AS BIGINT) AS cnt
FROM (SELECT batch_id, word, any_value(cnt) AS cnt, max(emitted_at) AS emitted_at
      FROM count_batches GROUP BY batch_id, word)
WINDOW w AS (PARTITION BY word ORDER BY emitted_at, batch_id)
"""


def with_intervals(counts: DataFrame) -> DataFrame:
    """``word, batch_id, valid_from, valid_to, cnt, added`` from single counts (``valid_from``, ``added``).

    A word has one row for each run that counted it, so its rows are as few as the runs.
    """
    order = Window.partitionBy("word").orderBy("valid_from", "batch_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "word", "batch_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        F.sum("added").over(upto).alias("cnt"), "added",
    )


def _rows(spark: SparkSession, root: str) -> DataFrame:
    version = committed_version(spark, root) or 0
    if not version:
        return spark.createDataFrame([], HISTORY_SCHEMA).drop("v")
    written = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/history").where(F.col("v") <= version)
    newest = F.max_by(F.struct("valid_from", "valid_to", "cnt", "added"), "v").alias("row")
    return written.groupBy("word", "batch_id").agg(newest).select("word", "batch_id", "row.*")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """``word, batch_id, valid_from, valid_to, cnt``; the last row of a word has no ``valid_to``."""
    return _rows(spark, root).drop("added")


def counts_at(history: DataFrame, moment: str) -> DataFrame:
    """``word, cnt`` as the count table stood at ``moment`` (a timestamp without time zone)."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.where(valid).select("word", "cnt")


def update_history(spark: SparkSession, root: str, batches: DataFrame) -> int:
    """Merge ``batches`` (``batch_id, word, cnt, emitted_at``) into the history at ``root``; returns its version.

    Only the words in ``batches`` are read again. Counts that the history has
    already are re-deliveries and change nothing. A run that stopped before its
    commit is redone.
    """
    version = (committed_version(spark, root) or 0) + 1
    incoming = distinct_counts(batches).select(
        "word", "batch_id", F.col("emitted_at").cast("timestamp_ntz").alias("valid_from"), F.col("cnt").cast("bigint").alias("added")
    ).persist()
    known = _rows(spark, root).join(sized(incoming.select("word").distinct()), "word", "left_semi").persist()
    fresh = incoming.join(known, ["word", "batch_id"], "left_anti")
    merged = with_intervals(known.select(*incoming.columns).union(fresh))
    merged.select(*known.columns).subtract(known).write.mode("overwrite").parquet(version_path(root, "history", version))
    commit(spark, root, version)
    known.unpersist()
    incoming.unpersist()
    return version
