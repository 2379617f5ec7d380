"""The word-count job: text files in, sorted ``word<TAB>count`` files out.

``python -m wordtally [-D key=value ...] input output`` runs it through
``spark-submit`` in any deployment mode (cluster, client or ``local[*]``).
``-D`` options become Hadoop settings of the session; ``wordtally.output.files``
sets the number of output files (default 1, one fully sorted file) and
``wordtally.prefixes`` a comma-separated prefix list (default ``h,b``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.tokens import DEFAULT_PREFIXES, kept_tokens
from wordtally.operators.aggregate import count_words
from wordtally.sources.paths import OverlapError, guard_overlap, matching, parent
from wordtally.sources.text import text_scan
from wordtally.sources.tsv import add_missing_folders, tsv_sink

USAGE = "usage: wordtally [-D key=value ...] <input> <output>"


def word_count(
    df: DataFrame, text_col: str = "line", prefixes: Iterable[str] | None = DEFAULT_PREFIXES
) -> DataFrame:
    """``word, cnt`` for the kept tokens of a string column (unsorted).

    Tokenize and filter run in one regex pass in the scan task; counting is a
    partial then final hash aggregate, so each task ships one row per distinct
    word instead of one per occurrence.
    """
    words = df.select(F.explode(kept_tokens(F.col(text_col), prefixes)).alias("word"))
    return count_words(words)


def word_count_per(
    df: DataFrame, key: str | Column, text_col: str = "line",
    prefixes: Iterable[str] | None = DEFAULT_PREFIXES,
) -> DataFrame:
    """Like :func:`word_count`, separately for each value of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    words = df.select(k.alias("_key"), F.explode(kept_tokens(F.col(text_col), prefixes)).alias("word"))
    return count_words(words, keys=("_key",))


def run_word_count(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    *,
    prefixes: Iterable[str] | None = DEFAULT_PREFIXES,
    num_files: int = 1,
    each: bool = False,
) -> str:
    """Count kept tokens in the text files at ``input_path`` into ``output_path``.

    The scan reads top-level files only (as the text source does), skips
    hidden names, decompresses ``.gz`` and drops a leading byte order mark.
    An output that equals or contains an input file is refused before
    anything is deleted; then the output folder is replaced. Returns the
    qualified output path.

    With ``each``, every input folder is counted on its own: the ``i``-th one
    (from 0) into the subfolder ``input=i`` of the output. All folders are read,
    counted and written together, so the number of Spark jobs doesn't grow with theirs.
    """
    inputs = [input_path] if isinstance(input_path, str) else list(input_path)
    lines = text_scan(spark, inputs)
    guard_overlap(spark, inputs, output_path)
    if each:
        _count_each(spark, lines, inputs, output_path, prefixes)
    else:
        tsv_sink(word_count(lines, "line", prefixes), output_path, num_files=num_files)
    return output_path


def _count_each(
    spark: SparkSession, lines: DataFrame, inputs: list[str], output_path: str, prefixes: Iterable[str] | None
) -> None:
    places = []
    for i, item in enumerate(inputs):
        for location, is_folder in matching(spark, item).items():
            if not is_folder:
                raise ValueError(f"{location} is not a folder")
            places.append((location, i))
    numbered = spark.createDataFrame(places, "_key string, input int")
    counts = word_count_per(lines, parent(F.col("path")), "line", prefixes).join(F.broadcast(numbered), "_key")
    # A glob may name several folders.
    summed = counts.groupBy("input", "word").agg(F.sum("cnt").alias("cnt"))
    tsv_sink(summed, output_path, folder="input")
    add_missing_folders(spark, output_path, [f"input={i}" for i in range(len(inputs))])


def parse_argv(argv: Sequence[str]) -> tuple[dict[str, str], list[str] | None]:
    """Split launch arguments into ``-D`` options and the remaining arguments.

    ``-D key=value`` and ``-Dkey=value`` set an option (key before the first
    '=', later repeats win); everything else is positional. A ``-D`` with
    nothing after it makes the launch incomplete: the positional list is
    ``None`` (the options parsed so far are still returned).
    """
    options: dict[str, str] = {}
    rest: list[str] = []
    i = 0
    while i < len(argv):
        arg = argv[i]
        if arg == "-D":
            if i + 1 >= len(argv):
                return options, None
            spec, i = argv[i + 1], i + 2
        elif arg.startswith("-D") and len(arg) > 2:
            spec, i = arg[2:], i + 1
        else:
            rest.append(arg)
            i += 1
            continue
        key, _, value = spec.partition("=")
        options.pop(key, None)
        options[key] = value
    return options, rest


def main(argv: Sequence[str] | None = None) -> int:
    """Command-line entry; returns the process exit status."""
    args = list(sys.argv[1:] if argv is None else argv)
    options, rest = parse_argv(args)
    if rest is None or len(rest) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName("wordtally word count")
    for key, value in options.items():
        builder = builder.config(key if key.startswith("spark.") else f"spark.hadoop.{key}", value)
    spark = builder.getOrCreate()
    prefixes = options.get("wordtally.prefixes")
    num_files = int(options.get("wordtally.output.files", "1") or 1)
    try:
        run_word_count(
            spark,
            rest[0],
            rest[1],
            prefixes=DEFAULT_PREFIXES if prefixes is None else [p for p in prefixes.split(",") if p],
            num_files=max(num_files, 1),
        )
    except OverlapError as err:
        print(f"refused: {err}", file=sys.stderr)
        return 3
    except Exception as err:  # any job failure must give a non-zero exit status
        print(f"job failed: {err}", file=sys.stderr)
        return 1
    return 0
