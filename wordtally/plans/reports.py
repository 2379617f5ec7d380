"""Operational reports around the counting workload.

* ``dataset_file_stats``: per input folder of the stored-files table, what the
  counting job will meet: visible, hidden, empty and compressed files, bytes,
  the largest file's share (skew) and blocks with fewer than two replicas.
* ``word_count_by_month``: the h/b count split by the month the source file
  was last modified, for trend reports on a growing corpus.
* ``corpus_delivery_profile``: per corpus area (first two path segments), how
  lines arrive: copies, null lines, late lines and the ingestion lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.binary import file_name, is_hidden_name
from wordtally.functions.tokens import DEFAULT_PREFIXES, kept_tokens
from wordtally.operators.aggregate import count_words
from wordtally.operators.lines import one_copy_per_key, rows_with_items
from wordtally.plans.corpus import LINE_KEY, corpus
from wordtally.session import read_table

DATASET_FILE_STATS_SQL = """
WITH f AS (
  SELECT file_id, dataset, octet_length(content) AS bytes, path,
         NOT (regexp_extract(path, '[^/]*$') LIKE '\\_%' ESCAPE '\\'
              OR regexp_extract(path, '[^/]*$') LIKE '.%') AS visible
  FROM source_files),
b AS (
  SELECT file_id, count(*) AS n_blocks, count(*) FILTER (WHERE len(hosts) < 2) AS n_under
  FROM file_blocks GROUP BY file_id)
SELECT dataset,
       count(*) AS n_files,
       count(*) FILTER (WHERE visible) AS n_visible,
       count(*) FILTER (WHERE NOT visible) AS n_hidden,
       count(*) FILTER (WHERE visible AND bytes = 0) AS n_empty,
       count(*) FILTER (WHERE visible AND ends_with(path, '.gz')) AS n_gz,
       CAST(coalesce(sum(bytes) FILTER (WHERE visible), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(max(bytes) FILTER (WHERE visible), 0) AS BIGINT) AS max_file_bytes,
       CAST(coalesce(sum(n_blocks) FILTER (WHERE visible), 0) AS BIGINT) AS n_blocks,
       CAST(coalesce(sum(n_under) FILTER (WHERE visible), 0) AS BIGINT) AS n_under_replicated,
       CASE WHEN sum(bytes) FILTER (WHERE visible) > 0
            THEN max(bytes) FILTER (WHERE visible) / sum(bytes) FILTER (WHERE visible) END AS max_file_share
FROM f LEFT JOIN b USING (file_id)
GROUP BY dataset
"""

WORD_COUNT_BY_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT file_path, byte_offset, line, file_mtime
               FROM corpus_lines WHERE line IS NOT NULL),
toks AS (SELECT strftime(file_mtime, '%Y-%m') AS month,
                unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM lines)
SELECT month, word, count(*) AS cnt FROM toks
WHERE starts_with(word, 'h') OR starts_with(word, 'b')
GROUP BY month, word
"""

CORPUS_DELIVERY_SQL = """
WITH c AS (
  SELECT regexp_extract(file_path, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/]*/[^/]*)', 1) AS area, *
  FROM corpus_lines),
d AS (SELECT DISTINCT area, file_path, byte_offset, line IS NULL AS is_null,
             epoch_us(ingested_at) - epoch_us(file_mtime) AS lag_us FROM c)
SELECT d.area,
       (SELECT count(*) FROM c WHERE c.area = d.area) AS n_rows,
       count(*) AS n_lines,
       (SELECT count(*) FROM c WHERE c.area = d.area) - count(*) AS n_copies,
       count(*) FILTER (WHERE is_null) AS n_null_lines,
       count(*) FILTER (WHERE lag_us > 86400000000) AS n_late_lines
FROM d GROUP BY d.area
"""


def dataset_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset folder: file kinds, bytes, skew and under-replicated blocks.

    A file's size is that of its blocks (none if it is empty), so contents
    aren't read. Blocks are reduced per file before the join, and both aggregates are
    partial, so a folder with a third of all files never lands whole in one
    task.
    """
    files = read_table(spark, tables_dir, "source_files").select(
        "file_id", "dataset", "path"
    )
    blocks = (
        read_table(spark, tables_dir, "file_blocks")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("n_blocks"),
            F.sum("block_length").alias("bytes"),
            F.sum((F.size("hosts") < 2).cast("int")).alias("n_under"),
        )
    )
    name = file_name(F.col("path"))
    visible = ~is_hidden_name(name)
    joined = files.join(blocks, "file_id", "left").withColumns(
        {"visible": visible, "bytes": F.coalesce("bytes", F.lit(0))}
    )

    def count_if(cond):
        return F.count(F.when(cond, True))

    def sum_if(col, cond):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    v = F.col("visible")
    stats = joined.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_files"),
        count_if(v).alias("n_visible"),
        count_if(~v).alias("n_hidden"),
        count_if(v & (F.col("bytes") == 0)).alias("n_empty"),
        count_if(v & F.col("path").endswith(".gz")).alias("n_gz"),
        sum_if("bytes", v).alias("total_bytes"),
        F.coalesce(F.max(F.when(v, F.col("bytes"))), F.lit(0)).cast("bigint").alias("max_file_bytes"),
        sum_if("n_blocks", v).alias("n_blocks"),
        sum_if("n_under", v).alias("n_under_replicated"),
    )
    return stats.withColumn(
        "max_file_share",
        F.when(F.col("total_bytes") > 0, F.col("max_file_bytes") / F.col("total_bytes")),
    )


def word_count_by_month(
    spark: SparkSession, tables_dir: str, prefixes=DEFAULT_PREFIXES
) -> DataFrame:
    """``month (yyyy-MM of file_mtime), word, cnt`` over distinct lines."""
    present = corpus(spark, tables_dir).where(F.col("line").isNotNull())
    keyed = present.withColumn(
        "month", F.date_format("file_mtime", "yyyy-MM")
    )
    words = rows_with_items(kept_tokens(F.col("line"), prefixes), "words")
    per_line = keyed.select(*LINE_KEY, "month", words)
    per_line = one_copy_per_key(per_line, LINE_KEY)
    return count_words(per_line.select("month", F.explode("words").alias("word")), keys=("month",))


def corpus_delivery_profile(spark: SparkSession, tables_dir: str, late_after_s: int = 86400) -> DataFrame:
    """Per corpus area: rows, distinct lines, copies, null and late lines, lag percentiles.

    Copies are counted by one aggregate on the line key (key and two small
    values per row, no text); percentiles are approximate
    (``percentile_approx``, mergeable per task).
    """
    rows = corpus(spark, tables_dir).select(
        F.regexp_extract("file_path", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/([^/]*/[^/]*)", 1).alias("area"),
        *LINE_KEY,
        F.col("line").isNull().alias("is_null"),
        # Difference of the stored wall-clock values, independent of the
        # session time zone (no daylight-saving jumps).
        F.timestamp_diff("MICROSECOND", F.col("file_mtime"), F.col("ingested_at")).alias("lag_us"),
    )
    # One shuffle on the line key: copies agree on every column, so grouping
    # on all of them counts each line's copies with a plain hash aggregate.
    lines = rows.groupBy(*LINE_KEY, "area", "is_null", "lag_us").agg(F.count(F.lit(1)).alias("copies"))
    lag_s = F.col("lag_us") / 1e6
    return lines.groupBy("area").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_copies"),
        F.count(F.when(F.col("is_null"), True)).alias("n_null_lines"),
        F.count(F.when(lag_s > late_after_s, True)).alias("n_late_lines"),
        F.percentile_approx(lag_s, 0.5).alias("lag_p50_s"),
        F.percentile_approx(lag_s, 0.99).alias("lag_p99_s"),
    )
