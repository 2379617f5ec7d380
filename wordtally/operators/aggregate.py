"""Aggregation, ordering and ranking operators.

All aggregates here are partial-then-final hash aggregates, so a hot key is
collapsed inside each map task before the shuffle and never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.session import checkpoint_root


def count_words(df: DataFrame, word_col: str = "word", keys: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct ``(keys..., word)``: columns ``keys..., word, cnt bigint``."""
    return df.groupBy(*keys, F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def sum_by_key(df: DataFrame, key: str = "word", value: str = "n", out: str = "cnt") -> DataFrame:
    """True sum of ``value`` per ``key`` as exact ``bigint``.

    Groups summing to zero or a negative number are kept; empty input gives no
    rows.
    """
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def sort_by_key(df: DataFrame, key: str = "word", num_partitions: int | None = None) -> DataFrame:
    """Order rows by ``key`` in UTF-8 byte order.

    ``None`` gives one global sort; a number gives that many range partitions,
    each sorted, so that partition ``i`` holds only keys below partition
    ``i + 1`` (the layout for a multi-file sorted output).
    """
    if num_partitions is None:
        return df.orderBy(key)
    return df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)


def with_position(df: DataFrame, key: str = "word", pos_col: str = "pos") -> DataFrame:
    """Add the 1-based rank of each row when rows ascend by a unique ``key``.

    Distributed: rows are range partitioned and sorted, pinned by a checkpoint
    so partition contents cannot change between passes, then each partition's
    row count (one small row per partition) gives its starting offset. No step
    pulls the data into a single task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    # One row per partition: the broadcast side is bounded by the partition count.
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(
        pos_col, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    )
    return out.drop("_part", "_row", "_first", "_before").sortWithinPartitions(key)


def top_k(
    counts: DataFrame, k: int, count_col: str = "cnt", key: str = "word", rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` rows with the highest ``count_col``, ties by ``key`` ascending.

    Planned as a per-partition top-k merged in one task, so at most ``k`` rows
    per partition ever move; ``rank_col`` runs 1..k without gaps.
    """
    order = [F.col(count_col).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), key, count_col
    )
