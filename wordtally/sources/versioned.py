"""Versioned Parquet tables on shared storage, committed by a marker.

A table at ``root`` keeps each version's data under ``<root>/<part>/v=N`` and
a one-row marker under ``<root>/_commits/v=N`` written last. Version N is
visible only once its marker exists, so a writer that stops halfway leaves
nothing visible and simply rewrites the same version (in overwrite mode) on
its next run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def committed_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, or None before the first commit."""
    try:
        row = spark.read.parquet(f"{root}/_commits").agg(F.max("v").alias("v")).first()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return None if row["v"] is None else int(row["v"])


def version_path(root: str, part: str, version: int) -> str:
    return f"{root}/{part}/v={version}"


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Publish ``version``: write its marker after all of its data."""
    spark.createDataFrame([(version,)], "marker int").write.mode("overwrite").parquet(
        version_path(root, "_commits", version)
    )
