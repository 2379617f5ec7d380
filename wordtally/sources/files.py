"""Raw file datasets: ingest files as a table, and profile them.

Executors read the files in parallel (one row per file for ingest, one row
per line for profiles); the driver only holds the file listing that Spark
builds for any scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.binary import file_name, head_hex, is_hidden_name, raw_bytes
from wordtally.sources.paths import guard_overlap, listed_path, top_level, with_hidden_folders
from wordtally.sources.text import read_lines


#: Hexadecimal digits that fit into a 64-bit number with one more before them.
PACKED_DIGITS = 14


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def list_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    recursive: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Every visible file under ``paths`` with its exact bytes.

    Columns: ``path``, ``length`` (bigint), ``content`` (binary, compressed
    files left compressed), ``modified_at``. Files whose names start with ``_``
    or ``.`` are skipped at every depth; folders with such names are searched. Spark's binary file source never emits
    zero-length files, so those come from the scan's own file listing (paths
    only) and join back with empty content. ``glob`` keeps only file names
    matching the pattern (for example ``*.txt``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    inputs = _as_list(paths)
    scan = reader.load(with_hidden_folders(spark, inputs) if recursive else inputs)
    visible = scan.where(~is_hidden_name(file_name(F.col("path"))))
    listed = spark.createDataFrame([(listed_path(p),) for p in scan.inputFiles()], "path string")
    read_paths = visible.select(
        F.regexp_replace("path", "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/").alias("path")
    )
    empty = (
        listed.where(~is_hidden_name(file_name(F.col("path"))))
        .join(read_paths, "path", "left_anti")
        .select(
            "path",
            F.lit(0).cast("bigint").alias("length"),
            F.lit(b"").cast("binary").alias("content"),
            F.lit(None).cast("timestamp").alias("modified_at"),
        )
    )
    files = visible.select(
        "path", "length", "content", F.col("modificationTime").alias("modified_at")
    ).unionByName(empty)
    return files if recursive else files.where(top_level(spark, inputs, F.col("path")))


def file_ingest(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    *,
    recursive: bool = True,
    glob: str | None = None,
) -> DataFrame:
    """Load every visible file under ``paths`` into a Parquet table at ``output``.

    Rows: ``path, length, content, md5`` with bytes unchanged and the lowercase
    hex MD5 of the content. An ``output`` that overlaps an input (equal,
    containing it, or inside it when reading recursively) is refused before
    anything is written. The table is written in overwrite
    mode through Spark's commit protocol: a run stopped midway leaves no
    visible partial rows, and a rerun over the same folders leaves exactly one
    row per path. Returns the written table.
    """
    inputs = _as_list(paths)
    guard_overlap(spark, inputs, output, refuse_inside=recursive)
    files = list_files(spark, inputs, recursive=recursive, glob=glob)
    table = files.select("path", "length", "content", F.md5("content").alias("md5"))
    table.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def file_profile(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    recursive: bool = True,
    by: str = "file",
    head_bytes: int = 10,
) -> DataFrame:
    """Per file (or per engine input split) size, line count and head bytes.

    ``by="file"``: ``path, file_size, n_lines, head_hex``. ``by="split"`` adds
    ``split_start, split_length`` and groups per input split as Spark planned
    it (splits follow ``spark.sql.files.maxPartitionBytes``). Lines are read as
    the text scan reads them; ``head_hex`` is the first ``head_bytes`` raw
    bytes of the group's first line, uppercase hexadecimal. A file or split
    with no lines gives no row.

    Lines are first added up per split, where their read order picks the first
    one, and then the few splits per file. Every value on the way has a fixed
    width, the head bytes packed into numbers included, so Spark aggregates by
    hashing and sorts nothing; a huge file never piles up in one task.
    """
    if by not in ("file", "split"):
        raise ValueError("by must be 'file' or 'split'")
    parts = [f"_head{i}" for i in range(0, max(1, 2 * head_bytes), PACKED_DIGITS)]
    head = head_hex(raw_bytes(F.col("value")), head_bytes)
    lines = read_lines(spark, paths, recursive=recursive).select(
        "path",
        "file_size",
        "split_start",
        "split_length",
        *[_packed(F.substring(head, 1 + i * PACKED_DIGITS, PACKED_DIGITS)).alias(p) for i, p in enumerate(parts)],
        F.monotonically_increasing_id().alias("_row"),
    )
    keys = ["path", "file_size", "split_start", "split_length"]
    found = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.min_by(p, "_row").alias(p) for p in parts]
    )
    if by == "file":
        keys = keys[:2]
        found = found.groupBy(*keys).agg(
            F.sum("n_lines").alias("n_lines"), *[F.min_by(p, "split_start").alias(p) for p in parts]
        )
    return found.select(*keys, "n_lines", F.concat(*map(_unpacked, parts)).alias("head_hex"))


def _packed(digits: Column) -> Column:
    """Up to :data:`PACKED_DIGITS` hexadecimal digits as a number, behind a 1 that keeps leading zeros."""
    return F.conv(F.concat(F.lit("1"), digits), 16, 10).cast("bigint")


def _unpacked(number: str) -> Column:
    return F.substring(F.hex(number), 2, PACKED_DIGITS)
