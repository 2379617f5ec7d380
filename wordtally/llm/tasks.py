"""Arrow functions that run in Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import wordtally


#: Bytes of rows that a task exchanges with Python at a time. Both sides hold several copies of them.
BATCH_BYTES = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have the session make small batches, unless it was given a size of its own."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def share_package(spark: SparkSession) -> None:
    """Let the Python workers on this machine import the package as the driver does.

    A local session may have been started from any folder. Workers on other
    machines get the package as a whole, through ``--py-files``.
    """
    root = str(Path(wordtally.__file__).parent.parent)
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(":") if p]
    if root not in paths:
        environment["PYTHONPATH"] = ":".join([*paths, root])


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``df.mapInArrow`` for a function of this package.

    Python processes outlive their tasks, so memory that Arrow holds in reserve
    is given back at the end of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    share_package(df.sparkSession)
    bound_batches(df.sparkSession)
    return df.mapInArrow(run, schema)
