"""Jobs over the stored-files tables ``source_files`` and ``file_blocks``.

``source_files`` holds one row per raw file (``file_id, dataset, path,
content, modified_at``); ``file_blocks`` lists each file's storage blocks
(``block_id, file_id, block_index, block_offset, block_length, hosts``).
Every job here reads a file's bytes where its row was read: blocks join to
files through a size-checked broadcast of the block list, so file contents
never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.binary import (
    byte_view,
    file_name,
    decompressed,
    has_bom,
    is_hidden_name,
    strip_bom,
    utf8_text,
    view_bytes,
)
from wordtally.functions.tokens import DEFAULT_PREFIXES
from wordtally.operators.joins import join_small
from wordtally.operators.lines import rows_where
from wordtally.operators.lines import split_lines as split_lines_op
from wordtally.plans.job import word_count_per
from wordtally.session import read_table, scratch_path
from wordtally.sources.packing import pack_lines, read_packed
from wordtally.sources.quarantine import accepted_files, quarantine


# The block list grows with total bytes / block size (about a million rows
# per 100 TB at 128 MB blocks), so a measured broadcast of up to this size
# keeps file contents from ever being shuffled; beyond it the join shuffles.
BLOCK_BROADCAST_LIMIT = 512 * 1024 * 1024


def stored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_files")


def file_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_blocks")


def split_lines(spark: SparkSession, tables_dir: str, max_line_bytes: int | None = None) -> DataFrame:
    """Each stored file's raw bytes as lines with byte lengths and offsets."""
    files = stored_files(spark, tables_dir).select("file_id", "content")
    return split_lines_op(files, "content", "file_id", max_line_bytes=max_line_bytes)


def split_lines_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`split_lines`, keeping at most 64 bytes of each line's text."""
    return split_lines(spark, tables_dir, max_line_bytes=64)


def split_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored block with its file path, placement and first ten raw bytes."""
    files = stored_files(spark, tables_dir).select("file_id", "path", "content")
    blocks = file_blocks(spark, tables_dir)
    joined = join_small(files, blocks, "file_id", limit_bytes=BLOCK_BROADCAST_LIMIT)
    head = F.col("content").substr(
        (F.col("block_offset") + 1).cast("int"), F.least(F.col("block_length"), F.lit(10)).cast("int")
    )
    return joined.select(
        "block_id", "path", "block_index", "block_offset", "block_length", "hosts",
        F.hex(head).alias("head_hex"),
    )


def _line_body_hex(content: Column, start: Column, n: int = 10) -> Column:
    """Hex of up to ``n`` bytes of the line starting at 0-based ``start``."""
    window = byte_view(content.substr((start + 1).cast("int"), F.lit(n)))
    return F.hex(view_bytes(F.regexp_extract(window, r"^[^\r\n]*", 0)))


def _block_lines(content: Column, off: Column, length: Column, size: Column) -> tuple[Column, Column]:
    """Lines belonging to one block and the hex head of its first line.

    A line starting at byte ``o`` belongs to the block holding byte ``o - 1``
    (the first block also gets the line at 0). So a block's lines are the
    line ends inside it (LF, or CR not followed by LF, looking one byte past
    the block), minus a terminator that ends the file, plus the first line
    for the block at offset 0.
    """
    block = byte_view(content.substr((off + 1).cast("int"), length.cast("int")))
    after = byte_view(content.substr((off + length + 1).cast("int"), F.lit(1)))
    probe = F.concat(block, F.when(after == "\n", F.lit("\n")).otherwise(F.lit("")))
    ends = F.regexp_count(block, F.lit("\n")) + F.regexp_count(probe, F.lit("\r(?!\n)"))
    last = F.substring(block, -1, 1)
    ends_file = (off + length == size) & last.isin("\n", "\r")
    first_block = off == 0
    n_lines = (ends - F.when(ends_file, 1).otherwise(0) + F.when(first_block, 1).otherwise(0)).cast("bigint")
    first_end = F.regexp_instr(probe, F.lit("\n|\r(?!\n)")) - 1
    start = F.when(first_block, F.when(has_bom(content), F.lit(3)).otherwise(F.lit(0))).otherwise(
        off + first_end + 1
    )
    return n_lines, _line_body_hex(content, start)


def split_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored block of visible files: lines it yields as an input split, head bytes.

    Uncompressed files are counted straight from the block's bytes, with no
    per-line rows at all. A ``.gz`` file cannot be split: its decompressed
    lines all belong to its first block. One scan of the files serves both
    kinds; only ``.gz`` bytes go to the Python decompressor, once per file.
    """
    files = stored_files(spark, tables_dir)
    visible = files.where(~is_hidden_name(file_name(F.col("path")))).select(
        "file_id",
        "path",
        decompressed(F.col("content"), F.col("path")).alias("text"),
        F.col("path").endswith(".gz").alias("is_gz"),
    )
    blocks = file_blocks(spark, tables_dir).select("block_id", "file_id", "block_offset", "block_length")
    joined = join_small(visible, blocks, "file_id", limit_bytes=BLOCK_BROADCAST_LIMIT).where(
        ~F.col("is_gz") | (F.col("block_offset") == 0)
    )
    gz, size = F.col("is_gz"), F.length("text")
    n_lines, head = _block_lines(
        F.col("text"),
        F.when(gz, F.lit(0).cast("bigint")).otherwise(F.col("block_offset")),
        F.when(gz, size.cast("bigint")).otherwise(F.col("block_length")),
        size,
    )
    fields = {
        "block_id": F.col("block_id"),
        "path": F.col("path"),
        "block_offset": F.col("block_offset"),
        "block_length": F.col("block_length"),
        "n_lines": F.when(F.length(strip_bom(F.col("text"))) > 0, n_lines).otherwise(F.lit(0).cast("bigint")),
        "head_hex": head,
    }
    return joined.select(rows_where(fields, lambda r: r["n_lines"] > 0))


def job_inputs(files: DataFrame) -> DataFrame:
    """The stored files that a counting run reads: visible ones directly inside their dataset's folder."""
    name = file_name(F.col("path"))
    return files.where((F.concat(F.col("dataset"), F.lit("/"), name) == F.col("path")) & ~is_hidden_name(name))


def count_stored_files(files: DataFrame, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """``dataset, word, cnt`` over stored files, read as the text scan would.

    ``.gz`` content is decompressed (Arrow-batched; only those rows' bytes go
    to Python, from the same single scan), a leading byte order mark is dropped and invalid UTF-8 replaced.
    Line terminators are token delimiters, so whole files are tokenized
    without splitting lines first.
    """
    raw = decompressed(F.col("content"), F.col("path"))
    text = files.select("dataset", "path", "content").select("dataset", utf8_text(strip_bom(raw)).alias("text"))
    counts = word_count_per(text, "dataset", "text", prefixes)
    return counts.withColumnRenamed("_key", "dataset").select("dataset", "word", "cnt")


def word_count_ingested(
    spark: SparkSession, tables_dir: str, prefixes=DEFAULT_PREFIXES
) -> DataFrame:
    """The h/b word count per dataset, straight from the stored-files table."""
    return count_stored_files(job_inputs(stored_files(spark, tables_dir)), prefixes)


def input_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check all input files and count only the readable ones; returns ``path, status, bad_offset``.

    The checked files and the counts are written beside the session's checkpoints.
    """
    path = scratch_path(spark, "checked-files")
    checked = quarantine(job_inputs(stored_files(spark, tables_dir)), path)
    count_stored_files(accepted_files(spark, path)).write.parquet(scratch_path(spark, "checked-counts"))
    return checked.select("path", "status", "bad_offset")


#: Size of the files that small text files are packed into.
PACKED_BYTES = 256 * 1024


def compact_text_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack each dataset's text into few files in a new folder; returns what these hold, line by line."""
    path = scratch_path(spark, "packed")
    pack_lines(job_inputs(stored_files(spark, tables_dir)), path, PACKED_BYTES)
    return read_packed(spark, path)
