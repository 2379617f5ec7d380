"""Running word-count table fed by the counts that earlier runs emitted.

``count_batches`` rows are ``batch_id, word, cnt, emitted_at``; a
``(batch_id, word)`` pair is one count, and repeats are re-deliveries that
must count once whenever they arrive.

Table layout under ``root`` (all Parquet, all on shared storage)::

    counts/v=N/               word, cnt, n_batches, last_emitted_at  (what version N added)
    merged/v=N/batch_id=B/    word                                   (pairs first merged by version N)
    _commits/v=N/             one marker row, written last
    snapshot/counts/v=N/      one row per word: the sum of versions 1 to N
    snapshot/merged/v=N/batch_id=B/   all pairs merged by them
    snapshot/_commits/v=N/    one marker row, written last

Version N exists only once its commit marker does. An upsert reads the
latest committed version, writes version N+1 with overwrite (so a run that
stopped halfway is simply redone) and commits last; readers never see a half
written version and a rerun never counts a pair twice. A run writes as much as
its batches hold, whatever the table's size; readers sum the versions per word.

Compaction puts a snapshot in the place of all versions up to its own, so
readers open it and the few versions after it. It deletes nothing: a reader
that began before goes on with the files that it knows. Once none is left, the
folders of versions up to the snapshot's can be removed by the storage's own retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators.aggregate import sum_by_key as sum_by_key_op
from wordtally.operators.joins import sized
from wordtally.session import read_table
from wordtally.sources.versioned import commit, committed_version, version_path

COUNTS_SCHEMA = "word string, cnt bigint, n_batches bigint, last_emitted_at timestamp_ntz, v int"

MERGED_SCHEMA = "word string, v int, batch_id bigint"

SNAPSHOT = "snapshot"

SUM_BY_KEY_SQL = """
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM (SELECT DISTINCT batch_id, word, cnt FROM count_batches)
GROUP BY word
"""

COUNT_TABLE_SQL = """
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS n_batches, max(emitted_at) AS last_emitted_at
FROM (SELECT batch_id, word, any_value(cnt) AS cnt, max(emitted_at) AS emitted_at
      FROM count_batches GROUP BY batch_id, word)
GROUP BY word
"""


def distinct_counts(batches: DataFrame) -> DataFrame:
    """One row per ``(batch_id, word)``: re-delivered copies collapse map-side first."""
    return batches.groupBy("batch_id", "word").agg(
        F.first("cnt").alias("cnt"), F.max("emitted_at").alias("emitted_at")
    )


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of ``cnt`` per word over distinct ``(batch_id, word)`` rows, exact ``bigint``.

    Two partial/final aggregates: the first (on ``batch_id, word``) spreads a
    word found in every batch over all tasks; the second sums per word.
    """
    batches = read_table(spark, tables_dir, "count_batches")
    return sum_by_key_op(distinct_counts(batches), "word", "cnt", "cnt")


def _committed_version(spark: SparkSession, root: str) -> int:
    return committed_version(spark, root) or 0


def _written(spark: SparkSession, root: str, part: str, schema: str, version: int) -> DataFrame:
    """All rows of ``part`` up to ``version``: the newest snapshot, and what was written after it.

    Only the folders that are needed are listed, so neither replaced versions
    nor half written ones cost anything.
    """
    snapshot = _committed_version(spark, f"{root}/{SNAPSHOT}")
    sources = [(f"{root}/{SNAPSHOT}", [snapshot] if snapshot else []), (root, range(snapshot + 1, version + 1))]
    rows = spark.createDataFrame([], schema)
    for base, versions in sources:
        if versions:
            # With a schema, as a version that added nothing has no files to infer one from.
            reader = spark.read.schema(schema).option("basePath", f"{base}/{part}")
            rows = rows.unionByName(reader.parquet(*[version_path(base, part, v) for v in versions]))
    return rows


def _summed(added: DataFrame) -> DataFrame:
    return added.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.sum("n_batches").alias("n_batches"), F.max("last_emitted_at").alias("last_emitted_at")
    )


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """The committed count table, one row per word (empty before the first upsert)."""
    return _summed(_written(spark, root, "counts", COUNTS_SCHEMA, _committed_version(spark, root)))


def _write_merged(pairs: DataFrame, path: str) -> None:
    """One folder per batch, so that an upsert reads only the batches it holds."""
    pairs.select("batch_id", "word").hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(path)


def compact_counts(spark: SparkSession, root: str) -> int:
    """Replace all committed versions of the table at ``root`` by one snapshot; returns its version.

    Readers and upserts may go on meanwhile: the snapshot holds the versions
    committed when it began, and counts only once its marker, written last,
    exists. A run that stopped midway is redone. Nothing happens if the newest
    version is in a snapshot already. One compaction may run at a time.
    """
    version = _committed_version(spark, root)
    snapshot_root = f"{root}/{SNAPSHOT}"
    if version > _committed_version(spark, snapshot_root):
        _summed(_written(spark, root, "counts", COUNTS_SCHEMA, version)).write.mode("overwrite").parquet(
            version_path(snapshot_root, "counts", version)
        )
        _write_merged(_written(spark, root, "merged", MERGED_SCHEMA, version), version_path(snapshot_root, "merged", version))
        commit(spark, snapshot_root, version)
    return version


def upsert_counts(spark: SparkSession, root: str, batches: DataFrame) -> int:
    """Merge ``batches`` into the count table at ``root``; returns the new version.

    Pairs already merged are found by streaming the merged-pairs history
    past the incoming keys (broadcast once measured small, so the history is
    scanned, not shuffled, and only its batch folders that the incoming rows
    touch need reading); the rest are summed per word and written as the new
    version's own counts.
    """
    version = _committed_version(spark, root)
    # Used for sizing, the history check and the merge: cached, and lost
    # blocks are recomputed from the same input.
    incoming = distinct_counts(batches.select("batch_id", "word", "cnt", "emitted_at")).persist()
    pair = ["batch_id", "word"]
    if version:
        history = _written(spark, root, "merged", MERGED_SCHEMA, version).select(*pair)
        seen = history.join(sized(incoming.select(*pair)), pair, "left_semi")
        fresh = incoming.join(seen, pair, "left_anti")
    else:
        fresh = incoming
    fresh = fresh.persist()
    added = fresh.groupBy("word").agg(
        F.sum(F.col("cnt").cast("bigint")).alias("cnt"),
        F.count(F.lit(1)).alias("n_batches"),
        F.max(F.col("emitted_at").cast("timestamp_ntz")).alias("last_emitted_at"),
    )
    new = version + 1
    added.write.mode("overwrite").parquet(version_path(root, "counts", new))
    _write_merged(fresh, version_path(root, "merged", new))
    commit(spark, root, new)
    fresh.unpersist()
    incoming.unpersist()
    return new
