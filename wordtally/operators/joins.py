"""Joins whose broadcast side is measured, never assumed, to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Serialized size of ``df`` (sum of each row's JSON length), by one scan."""
    row = df.select(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))).alias("b")).first()
    return int(row["b"] or 0)


def sized(small: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``small`` with a broadcast hint when it measures under ``limit_bytes``."""
    return F.broadcast(small) if measured_bytes(small) <= limit_bytes else small


def bounded(small: DataFrame, n_rows: int, row_bytes: int = 64) -> DataFrame:
    """``small`` with a broadcast hint if ``n_rows``, the most that it can have, fit the limit.

    Spares the scan of :func:`sized` where the size follows from what is already known.
    """
    return F.broadcast(small) if n_rows * row_bytes <= DEFAULT_BROADCAST_LIMIT else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    limit_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it proves small.

    ``small`` is measured first; under ``limit_bytes`` it is shipped to every
    task and ``big`` is joined where it was read, without a shuffle. Above the
    limit the join falls back to Spark's shuffle join, which scales with both
    sides.
    """
    return big.join(sized(small, limit_bytes), on, how)
