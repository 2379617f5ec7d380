"""Sorted ``key<TAB>value`` text output, and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.aggregate import sort_by_key


def tsv_sink(
    df: DataFrame,
    path: str,
    *,
    key: str = "word",
    value: str = "cnt",
    num_files: int = 1,
    sep: str = "\t",
    compression: str | None = None,
    folder: str | None = None,
) -> None:
    """Replace ``path`` with ``key<sep>value<LF>`` lines in ascending key order.

    No header, quoting or escaping. With ``num_files=1`` one part file holds
    the whole, fully sorted output; with more, the rows are range partitioned
    on ``key`` so file ``i`` holds only keys below those of file ``i + 1`` and
    each file is sorted (large vocabularies write in parallel); with fewer keys
    than files, the last files are empty. Overwrite
    removes the old folder tree; the commit protocol publishes the part files
    and ``_SUCCESS`` only when every task has finished, so a failed run never
    leaves a half-written result visible.

    ``folder`` names an integer column: the rows of each of its values ``i`` go to
    a subfolder ``<folder>=i`` of their own, as one sorted file. All are written in
    one job, so that many small outputs cost little more than one.
    """
    if num_files < 1:
        raise ValueError("num_files must be at least 1")
    if folder and num_files > 1:
        raise ValueError("subfolders hold one file each")
    kept = [folder] if folder else []
    if folder:
        ordered = df.repartition(folder).sortWithinPartitions(folder, key)
    else:
        ordered = sort_by_key(df, key, num_partitions=num_files)
    lines = ordered.select(
        *kept, F.concat(F.col(key), F.lit(sep), F.col(value).cast("string")).alias("value")
    )
    (
        lines.write.mode("overwrite")
        .partitionBy(*kept)
        .option("compression", compression or "none")
        .text(path)
    )
    if not folder:
        _add_empty_files(df.sparkSession, path, num_files)


def _add_empty_files(spark: SparkSession, path: str, num_files: int) -> None:
    """Add what is missing to ``num_files`` part files: Spark writes none for an empty partition."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = sum(status.getPath().getName().startswith("part-") for status in files.listStatus(folder))
    for i in range(written, num_files):
        files.createNewFile(folder.suffix(f"/part-{i:05d}-none.txt"))


def add_missing_folders(spark: SparkSession, path: str, names: list[str]) -> None:
    """Give each named subfolder that Spark didn't write, for lack of rows, one empty part file."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = {status.getPath().getName() for status in files.listStatus(root)}
    for name in names:
        if name not in written:
            files.createNewFile(root.suffix(f"/{name}/part-00000-none.txt"))


def read_tsv(spark: SparkSession, path: str, *, sep: str = "\t") -> DataFrame:
    """Read a folder written by :func:`tsv_sink`.

    Columns: ``word``, ``cnt`` (bigint), ``line`` (the raw line) and
    ``file_no``: the 0-based position of the line's part file in file-name
    order. Part files number at most the writer's ``num_files``, so ranking
    their names is a bounded step. If the writer made subfolders, their column comes first.
    """
    text = spark.read.text(path)
    folders = [c for c in text.columns if c != "value"]
    raw = text.select(*folders, F.col("value").alias("line"), F.col("_metadata.file_name").alias("_f"))
    names = raw.select(*folders, "_f").distinct()
    by_name = Window.partitionBy(*folders).orderBy("_f")
    ranked = names.select(*folders, "_f", (F.row_number().over(by_name) - 1).cast("int").alias("file_no"))
    pos = F.instr(F.col("line"), sep)
    # The key may hold any byte but the separator never appears in the count,
    # so split at the last separator.
    last = F.length("line") - F.locate(sep, F.reverse("line")) + 1
    return raw.join(F.broadcast(ranked), [*folders, "_f"]).select(
        *folders,
        F.when(pos > 0, F.col("line").substr(F.lit(1), last - 1)).alias("word"),
        F.when(pos > 0, F.col("line").substr(last + 1, F.lit(1 << 30))).cast("bigint").alias("cnt"),
        "line",
        "file_no",
    )
