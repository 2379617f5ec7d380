"""Text file source: one row per line, the way the counting job reads input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.binary import is_hidden_name
from wordtally.sources.paths import listed_path_col, top_level, with_hidden_folders


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], *, recursive: bool = False
) -> DataFrame:
    """Raw text-source rows with file metadata, hidden files removed.

    Columns: ``path``, ``file_size``, ``split_start``, ``split_length`` and
    ``value`` (the line's stored bytes as an unvalidated string).

    The Hadoop line reader behind Spark's text source ends lines at LF, CR or
    CRLF, decompresses by extension (``.gz``), drops a UTF-8 byte order mark
    at the start of a file only, and splits large uncompressed files across
    tasks. Files named ``_*`` or ``.*`` are skipped at every depth; visible
    files in folders with such names are read.
    Paths are reported as stored (Spark's URI escaping undone).
    """
    # Always look below the inputs: otherwise a ``key=value`` subfolder would be
    # taken for the whole input and the files beside it left out.
    inputs = [paths] if isinstance(paths, str) else list(paths)
    folders = with_hidden_folders(spark, inputs) if recursive else inputs
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(folders)
    meta = F.col("_metadata")
    if not recursive:
        raw = raw.where(top_level(spark, inputs, listed_path_col(meta["file_path"])))
    return raw.where(~is_hidden_name(meta["file_name"])).select(
        listed_path_col(meta["file_path"]).alias("path"),
        meta["file_size"].alias("file_size"),
        meta["file_block_start"].alias("split_start"),
        meta["file_block_length"].alias("split_length"),
        F.col("value"),
    )


def text_scan(
    spark: SparkSession, paths: str | Sequence[str], *, recursive: bool = False
) -> DataFrame:
    """Read text files as ``path, line`` rows.

    Lines lose their terminators; blank lines and a final unterminated line
    are rows; invalid UTF-8 becomes U+FFFD. Subfolders are skipped unless
    ``recursive``.
    """
    lines = read_lines(spark, paths, recursive=recursive)
    return lines.select("path", F.make_valid_utf8("value").alias("line"))
