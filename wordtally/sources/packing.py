"""Pack the lines of many small text files into few larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.binary import decompressed, strip_bom, utf8_text, view_bytes
from wordtally.operators.lines import LINE_BODY, raw_lines, start_offsets
from wordtally.session import scratch_path

_BOM = "﻿"


def _file_lines(files: DataFrame) -> DataFrame:
    """``dataset, path, lines, sizes, starts``: each file's lines, their bytes with a line end, and where they start."""
    raw = files.select("dataset", "path", strip_bom(decompressed(F.col("content"), F.col("path"))).alias("content"))
    lines = raw.select("dataset", "path", F.transform(
        raw_lines(F.col("content")), lambda line: utf8_text(view_bytes(F.regexp_extract(line, LINE_BODY, 0)))
    ).alias("lines"))
    sized = lines.where(F.size("lines") > 0).withColumn(
        "sizes", F.transform("lines", lambda line: (F.octet_length(line) + 1).cast("bigint"))
    )
    return sized.withColumn("starts", start_offsets("sizes"))


def pack_lines(files: DataFrame, output: str, target_bytes: int) -> None:
    """Write the lines of ``files`` (``dataset, path, content``) to new folders of text files below ``output``.

    Lines are those of the text scan, each written once, as UTF-8 ended by LF. A
    dataset's lines are laid end to end, and a new file begins with the first line that
    starts in the next ``target_bytes``. So no file exceeds them by more than
    its last line, and there are no more files than the bytes fill. The running totals
    need one row per input file; the lines themselves are only moved to their file's task.

    Readers drop a byte order mark at the start of a file. Where a file's first
    line begins with one, another is put before it.
    """
    spark = files.sparkSession
    path = scratch_path(spark, "lines")
    _file_lines(files).write.parquet(path)
    lines = spark.read.parquet(path)
    last = F.element_at("sizes", -1)
    totals = lines.select("dataset", "path", last.alias("last"), (F.element_at("starts", -1) + last).alias("total"))
    in_order = Window.partitionBy("dataset").orderBy("path")
    base = F.coalesce(F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = totals.withColumn("base", base).select(
        "dataset", "path", "total", "base", (F.col("base") - F.lag("last").over(in_order)).alias("previous")
    )
    # One row per dataset: which of all new files is its first.
    datasets = placed.groupBy("dataset").agg(F.ceil(F.sum("total") / target_bytes).alias("files"))
    before = Window.orderBy("dataset").rowsBetween(Window.unboundedPreceding, -1)
    datasets = datasets.withColumn("first_file", F.coalesce(F.sum("files").over(before), F.lit(0))).persist()
    n_files = datasets.agg(F.sum("files")).first()[0] or 1
    slots = placed.join(datasets, "dataset").drop("total", "files")
    slot = lambda start: F.floor(start / target_bytes)
    located = lines.join(slots, ["dataset", "path"]).select(
        "dataset", "base", "previous", "first_file", "starts", F.posexplode("lines").alias("i", "line")
    ).select(
        "dataset", "line", "first_file", (F.col("base") + F.col("starts")[F.col("i")]).alias("start"),
        F.when(F.col("i") > 0, F.col("base") + F.get("starts", F.col("i") - 1)).otherwise(F.col("previous")).alias("previous"),
    )
    opens = ~F.coalesce(slot(F.col("previous")) == slot(F.col("start")), F.lit(False))
    text = F.when(opens & F.col("line").startswith(_BOM), F.concat(F.lit(_BOM), "line")).otherwise(F.col("line"))
    new_files = located.select(
        "dataset", "start", text.alias("value"), (F.col("first_file") + slot(F.col("start"))).cast("int").alias("file")
    ).repartitionById(int(n_files), F.col("file"))
    new_files.sortWithinPartitions("dataset", "start").select("dataset", "value").write.partitionBy("dataset").text(output)
    datasets.unpersist()


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """``dataset, file_no, line`` of folders written by :func:`pack_lines`; files count from 0 by name."""
    raw = spark.read.schema("value string, dataset string").text(path).select(
        "dataset", F.col("_metadata.file_name").alias("name"), F.col("value").alias("line")
    )
    # One row per file.
    names = raw.select("dataset", "name").distinct().withColumn(
        "file_no", (F.row_number().over(Window.partitionBy("dataset").orderBy("name")) - 1).cast("int")
    )
    return raw.join(names, ["dataset", "name"]).select("dataset", "file_no", "line")
