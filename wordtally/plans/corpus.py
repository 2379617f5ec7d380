"""Word-count jobs over the scanned corpus table ``corpus_lines``.

``corpus_lines`` holds one row per text line keyed by ``(file_path,
byte_offset)``; re-delivered lines arrive as exact copies and must count
once, and null lines give nothing.

Plan shape shared by the counting jobs: tokenize and prefix-filter inside the
scan task, drop lines with nothing kept, then dedup by line key carrying only
the kept tokens (the first shuffle moves a small fraction of the text), then
a partial/final hash aggregate by word (the second shuffle moves one row per
distinct word per task). The line key hashes ``file_path`` and
``byte_offset`` together, so one huge growing log is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.tokens import DEFAULT_PREFIXES, kept_tokens, tokens
from wordtally.operators.aggregate import count_words, top_k, with_position
from wordtally.operators.lines import one_copy_per_key, rows_with_items
from wordtally.operators.tokens import emit_pairs as emit_pairs_op
from wordtally.session import read_table, scratch_path
from wordtally.sources.tsv import read_tsv
from wordtally.sources.tsv import tsv_sink as write_tsv

LINE_KEY = ("file_path", "byte_offset")

# Exact reference SQL (DuckDB dialect) over the same tables, used by the tests.
_DISTINCT_LINES_SQL = """
  lines AS (SELECT DISTINCT file_path, byte_offset, line FROM corpus_lines WHERE line IS NOT NULL),
  toks AS (
    SELECT file_path, byte_offset,
           unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word
    FROM lines)"""

WORD_COUNT_LINES_SQL = f"""
WITH {_DISTINCT_LINES_SQL}
SELECT word, count(*) AS cnt FROM toks
WHERE starts_with(word, 'h') OR starts_with(word, 'b')
GROUP BY word ORDER BY word
"""

LATE_LINES_SQL = WORD_COUNT_LINES_SQL.replace(
    "FROM corpus_lines", "FROM (FROM corpus_lines WHERE ingested_at - file_mtime > INTERVAL 24 HOURS)"
)

WORD_COUNT_ALL_WORDS_SQL = f"""
WITH {_DISTINCT_LINES_SQL}
SELECT word, count(*) AS cnt FROM toks GROUP BY word ORDER BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH {_DISTINCT_LINES_SQL}
SELECT file_path, word, count(*) AS cnt FROM toks
WHERE starts_with(word, 'h') OR starts_with(word, 'b')
GROUP BY file_path, word
"""

WORD_COUNT_PREFIXES_SQL = f"""
WITH {_DISTINCT_LINES_SQL}
SELECT word, count(*) AS cnt FROM toks
WHERE starts_with(word, 'th') OR starts_with(word, 'st') OR starts_with(word, chr(233))
GROUP BY word ORDER BY word
"""

TOKENIZE_SQL = """
WITH lines AS (SELECT DISTINCT file_path, byte_offset, line FROM corpus_lines WHERE line IS NOT NULL),
arr AS (SELECT file_path, byte_offset, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS ws FROM lines)
SELECT file_path, byte_offset, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS token_no,
       unnest(ws) AS word
FROM arr
"""

PREFIX_FILTER_SQL = f"""
SELECT * FROM ({TOKENIZE_SQL}) t
WHERE starts_with(word, 'h') OR starts_with(word, 'b')
"""

EMIT_PAIRS_SQL = f"""
WITH {_DISTINCT_LINES_SQL}
SELECT word, CAST(1 AS INTEGER) AS n FROM toks
WHERE starts_with(word, 'h') OR starts_with(word, 'b')
"""

SORT_BY_KEY_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY word) AS pos FROM ({WORD_COUNT_LINES_SQL}) c
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM ({WORD_COUNT_LINES_SQL}) c
ORDER BY cnt DESC, word LIMIT 100
"""

TSV_SINK_SQL = f"""
SELECT concat(word, chr(9), CAST(cnt AS VARCHAR)) AS line FROM ({WORD_COUNT_LINES_SQL}) c
"""


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Non-null lines, one copy per ``(file_path, byte_offset)``."""
    kept = lines.where(F.col("line").isNotNull()).select(*LINE_KEY, "line")
    return one_copy_per_key(kept, LINE_KEY)


def kept_words_per_line(
    lines: DataFrame, prefixes: Iterable[str] | None = DEFAULT_PREFIXES, keys: tuple = LINE_KEY
) -> DataFrame:
    """Each distinct line's kept tokens as one array, lines with none dropped.

    With a prefix filter, tokenizing before the dedup shuffle means only line
    keys and the few kept tokens cross the network. Without one every token
    is kept, and the line text is more compact than its token array, so the
    lines are deduplicated first and tokenized after the shuffle.
    """
    present = lines.where(F.col("line").isNotNull())
    if prefixes is None:
        distinct = one_copy_per_key(present.select(*keys, "line"), keys)
        return distinct.select(*keys, rows_with_items(tokens(F.col("line")), "words"))
    arr = kept_tokens(F.col("line"), prefixes)
    return one_copy_per_key(present.select(*keys, rows_with_items(arr, "words")), keys)


def word_counts(
    lines: DataFrame, prefixes: Iterable[str] | None = DEFAULT_PREFIXES, by_file: bool = False
) -> DataFrame:
    """Distinct kept token counts over distinct lines (unsorted)."""
    per_line = kept_words_per_line(lines, prefixes)
    keys = ("file_path",) if by_file else ()
    words = per_line.select(*keys, F.explode("words").alias("word"))
    return count_words(words, keys=keys)


# ---------------------------------------------------------------- queries


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count h/b tokens over all distinct corpus lines, sorted by word."""
    return word_counts(corpus(spark, tables_dir)).orderBy("word")


def word_count_late_lines(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """As :func:`word_count_lines`, over lines that landed more than ``hours`` after their file's modification."""
    delay = F.make_dt_interval(hours=F.lit(hours))
    return word_counts(corpus(spark, tables_dir).where(F.col("ingested_at") > F.col("file_mtime") + delay))


def word_count_all_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every token (prefix filter off): the full vocabulary, sorted."""
    return word_counts(corpus(spark, tables_dir), prefixes=None).orderBy("word")


def word_count_prefixes(
    spark: SparkSession, tables_dir: str, prefixes: Iterable[str] = ("th", "st", "é")
) -> DataFrame:
    """Count tokens starting with any of ``prefixes`` (exact code points)."""
    return word_counts(corpus(spark, tables_dir), prefixes=prefixes).orderBy("word")


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """h/b token counts per corpus file: ``file_path, word, cnt``.

    Grouping on ``(file_path, word)`` with partial aggregation keeps the one
    huge log from overloading a task: its words hash to different partitions.
    """
    return word_counts(corpus(spark, tables_dir), by_file=True)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every distinct line with its 0-based position."""
    lines = distinct_lines(corpus(spark, tables_dir))
    return lines.select(
        *LINE_KEY, F.posexplode(tokens(F.col("line"))).alias("token_no", "word")
    )


def prefix_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept h/b tokens with their position among all tokens of the line.

    Positions are attached before the dedup shuffle and non-matching tokens
    dropped, so only kept ``(token_no, word)`` pairs move.
    """
    lines = corpus(spark, tables_dir)
    pos = F.filter(
        F.transform(tokens(F.col("line")), lambda w, i: F.struct(i.alias("token_no"), w.alias("word"))),
        lambda t: t["word"].startswith("h") | t["word"].startswith("b"),
    )
    per_line = lines.where(F.col("line").isNotNull()).select(
        *LINE_KEY, rows_with_items(pos, "kept")
    )
    per_line = one_copy_per_key(per_line, LINE_KEY)
    return per_line.select(*LINE_KEY, F.inline("kept")).select(
        *LINE_KEY, F.col("token_no").cast("int"), "word"
    )


def emit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(word, 1)`` pair per kept token occurrence of the distinct lines."""
    per_line = kept_words_per_line(corpus(spark, tables_dir))
    return emit_pairs_op(per_line.select(F.explode("words").alias("word")))


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in UTF-8 byte order with each word's 1-based position."""
    return with_position(word_counts(corpus(spark, tables_dir)), "word", "pos").select(
        "word", "cnt", "pos"
    )


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent h/b tokens: ``rank, word, cnt``."""
    return top_k(word_counts(corpus(spark, tables_dir)), k)


#: Sketches of all tasks are first merged into this many, side by side.
SKETCH_GROUPS = 64


def _in_sketch_groups(words: DataFrame) -> DataFrame:
    """``words`` with a group for each task's rows, so that no one task merges every task's sketch."""
    return words.withColumn("sketch_group", F.spark_partition_id() % SKETCH_GROUPS)


def distinct_words_approx(spark: SparkSession, tables_dir: str, log_registers: int = 13) -> DataFrame:
    """HyperLogLog estimate of the number of distinct h/b tokens.

    Re-delivered lines cannot change a set of distinct words, so no dedup
    shuffle is needed: one scan, per-task sketches, merged in two steps. The
    default of 2^13 registers has a standard error of 1.15%, which keeps a 5%
    error bound above four standard errors.
    """
    lines = corpus(spark, tables_dir).where(F.col("line").isNotNull())
    words = lines.select(F.explode(kept_tokens(F.col("line"))).alias("word"))
    sketches = _in_sketch_groups(words).groupBy("sketch_group").agg(
        F.hll_sketch_agg("word", log_registers).alias("sketch")
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.agg(F.coalesce(estimate.cast("double"), F.lit(0.0)).alias("est_words"))


def frequent_words_approx(
    spark: SparkSession,
    tables_dir: str,
    support: float = 0.001,
    max_tracked: int = 65536,
) -> DataFrame:
    """h/b tokens making up at least ``support`` of all kept tokens, approx counts.

    A frequent-items sketch of ``max_tracked`` counters per
    task bounds memory whatever the vocabulary size; its count error is a
    small fraction of N (about 3.5 / max_tracked). Reporting at a threshold
    of 0.9 x support keeps every true heavy hitter and no word far below it.
    At most 1 / (0.9 x support) words can pass, which bounds ``k``.
    """
    per_line = kept_words_per_line(corpus(spark, tables_dir))
    words = per_line.select(F.explode("words").alias("word"))
    k = int(1.0 / (0.9 * support)) + 1
    sketches = _in_sketch_groups(words).groupBy("sketch_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(word, {int(max_tracked)})").alias("sketch"),
    )
    summary = sketches.agg(
        F.sum("n").alias("n"),
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {int(max_tracked)}), {k})").alias("top"),
    )
    items = summary.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_cnt"), "n"
    )
    return items.where(F.col("est_cnt") >= 0.9 * support * F.col("n")).select("word", "est_cnt")


def tsv_sink(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the corpus word counts as one sorted ``word<TAB>cnt`` file; read the lines back.

    ``output`` defaults to a new folder under the shared checkpoint folder.
    """
    out = output or scratch_path(spark, "word-counts-tsv")
    write_tsv(word_counts(corpus(spark, tables_dir)), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def sorted_tsv_multi_file(
    spark: SparkSession, tables_dir: str, output: str | None = None, num_files: int = 8
) -> DataFrame:
    """Write the corpus word counts as ``num_files`` range-partitioned sorted files.

    Returns the rows read back: ``word, cnt, file_no``.
    """
    out = output or scratch_path(spark, "word-counts-tsv")
    write_tsv(word_counts(corpus(spark, tables_dir)), out, num_files=num_files)
    return read_tsv(spark, out).select("word", "cnt", "file_no")
