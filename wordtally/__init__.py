"""wordtally: batch text counting on Spark DataFrames.

Scan text files or table columns, split them into whitespace tokens, keep the
tokens that start with given prefixes (``h`` and ``b`` by default), count
them and write sorted ``word<TAB>count`` files; plus the companion jobs that
split raw files into lines, ingest and profile file datasets, validate job
launches, keep a running count table and count a stream.
"""

__version__ = "0.1.0"

from wordtally.operators.aggregate import count_words, sort_by_key, sum_by_key, top_k, with_position
from wordtally.operators.lines import split_lines
from wordtally.operators.tokens import emit_pairs, kept_words, prefix_filter, tokenize
from wordtally.plans.job import main, run_word_count, word_count
from wordtally.sources.files import file_ingest, file_profile, list_files
from wordtally.sources.text import text_scan
from wordtally.sources.tsv import read_tsv, tsv_sink

__all__ = [
    "count_words",
    "emit_pairs",
    "file_ingest",
    "file_profile",
    "kept_words",
    "list_files",
    "main",
    "prefix_filter",
    "read_tsv",
    "run_word_count",
    "sort_by_key",
    "split_lines",
    "sum_by_key",
    "text_scan",
    "tokenize",
    "top_k",
    "tsv_sink",
    "with_position",
    "word_count",
]
