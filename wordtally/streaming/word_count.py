"""Streaming h/b word count over arriving corpus lines.

Lines (``file_path, byte_offset, line, ...``) arrive as Parquet files in a
folder, in any order and any number of batches. The query keeps:

* a deduplication state of line keys (only lines with kept tokens), so a
  re-delivered line counts once however late it arrives; no watermark is
  set because late rows must never be dropped, and the state is the line
  key alone (in RocksDB unless another state store is set, partitioned
  across tasks);
* the running per-word totals as streaming aggregation state;
* an output table to which each micro-batch adds the totals that it changed,
  versioned by batch id and committed by a marker written last. Totals never
  fall, so a word's largest total is its current one.

All progress lives in the checkpoint folder, so stopping and restarting at
any point replays nothing twice and loses nothing: a replayed micro-batch
rewrites the same version with the same totals.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtally.functions.tokens import DEFAULT_PREFIXES, kept_tokens
from wordtally.operators.lines import rows_with_items
from wordtally.sources.versioned import commit, committed_version, version_path

LINES_SCHEMA = (
    "file_path string, byte_offset bigint, line string, file_mtime timestamp_ntz, ingested_at timestamp_ntz"
)
TOTALS_SCHEMA = "word string, cnt bigint, v int"

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_IN_MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless another store was chosen.

    The dedup state holds every line key seen so far; the default store keeps
    it all in executor memory, RocksDB keeps it on local disk with a bounded
    cache and checkpoints it to the checkpoint folder.
    """
    current = spark.conf.get(_STATE_PROVIDER, _IN_MEMORY_PROVIDER)
    if current.split(".")[-1] == _IN_MEMORY_PROVIDER.split(".")[-1]:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB_PROVIDER)


def read_totals(spark: SparkSession, table_root: str) -> DataFrame:
    """The latest committed running-count table: ``word, cnt``."""
    version = committed_version(spark, table_root)
    if version is None:
        changed = spark.createDataFrame([], TOTALS_SCHEMA)
    else:
        changed = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_root}/counts").where(F.col("v") <= version)
    return changed.groupBy("word").agg(F.max("cnt").alias("cnt"))


def add_totals(table_root: str, updates: DataFrame, epoch: int) -> None:
    """Write the totals that micro-batch ``epoch`` changed, unless it is committed already."""
    spark = updates.sparkSession
    version = committed_version(spark, table_root)
    if version is None or version < epoch:
        updates.select("word", F.col("cnt").cast("bigint").alias("cnt")).write.mode("overwrite").parquet(
            version_path(table_root, "counts", epoch)
        )
        commit(spark, table_root, epoch)


def running_counts(lines: DataFrame, prefixes: Iterable[str] | None = DEFAULT_PREFIXES) -> DataFrame:
    """Streaming totals per kept word over distinct line keys."""
    per_line = (
        lines.where(F.col("line").isNotNull())
        .select("file_path", "byte_offset", rows_with_items(kept_tokens(F.col("line"), prefixes), "words"))
        .dropDuplicates(["file_path", "byte_offset"])
    )
    return (
        per_line.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def _batches(spark: SparkSession, checkpoint: str, log: str) -> list[int]:
    """Numbers of the micro-batches that a stream's log still lists."""
    entries = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/{log}/[0-9]*")
    found = entries.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(entries)
    names = [status.getPath().getName() for status in found or []]
    return [int(name) for name in names if name.isdigit()]


def start_word_count_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    *,
    prefixes: Iterable[str] | None = DEFAULT_PREFIXES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream; returns the running query.

    ``available_now`` processes what has arrived (in as many micro-batches as
    ``max_files_per_trigger`` gives) and stops; otherwise it runs until
    stopped. Streaming state goes to RocksDB unless a state store is set.
    A table and a checkpoint that don't belong together are refused.
    """
    version = committed_version(spark, table_root)
    if version is not None and not _batches(spark, checkpoint, "offsets"):
        # Batches would be numbered from 0 again and taken for ones already counted.
        raise ValueError(f"{table_root} has counts from another checkpoint than {checkpoint}")
    finished = max(_batches(spark, checkpoint, "commits"), default=-1)
    if finished > (-1 if version is None else version):
        # These batches won't be read again, so their words would be missing.
        raise ValueError(f"{table_root} lacks counts that {checkpoint} has finished")
    use_disk_backed_state(spark)
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    counts = running_counts(reader.parquet(source_dir), prefixes)
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(partial(add_totals, table_root))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()
