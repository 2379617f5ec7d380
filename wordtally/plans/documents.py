"""The h/b word count over a document table's text column.

Each document counts on its own (identical texts under different ids count
twice), so no dedup shuffle is needed: tokenize and filter in the scan task,
then one partial/final aggregate by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.plans.job import word_count
from wordtally.session import read_table

WORD_COUNT_DOCUMENTS_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS word FROM documents)
WHERE starts_with(word, 'h') OR starts_with(word, 'b')
GROUP BY word ORDER BY word
"""


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt`` of h/b tokens over ``documents.text``, sorted by word."""
    return word_count(read_table(spark, tables_dir, "documents"), "text").orderBy("word")
