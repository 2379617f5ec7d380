"""Count the tokens of each section of a document in one encoding of the whole.

A document is encoded once, as a model would read it. Its tokens are then
attributed to sections by where they lie in the text. Encoding sections apart
would give other tokens at their borders, and counts that don't add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.bpe import load_bpe, read_tokenizer, steps
from wordtally.llm.tasks import map_batches
from wordtally.session import read_table

COUNTS_SCHEMA = "doc_id bigint, n_tokens bigint, section_tokens array<int>"


def section_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the last may lack one."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute(token_sizes: np.ndarray, ends: np.ndarray, crossing: str = "first") -> np.ndarray:
    """Number of tokens per section, from the tokens' and sections' places in bytes.

    A token that crosses a border counts whole, for the section of its first
    byte or, with ``crossing="last"``, of its last byte.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing must be 'first' or 'last'")
    token_ends = np.cumsum(token_sizes)
    at = token_ends - (token_sizes if crossing == "first" else 1)
    return np.bincount(np.searchsorted(ends, at, side="right"), minlength=len(ends))


def count_section_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    crossing: str = "first",
) -> DataFrame:
    """``doc_id, n_tokens, section_tokens`` for every row; sections are lines.

    ``section_tokens`` has the count of each line in order and adds up to
    ``n_tokens``. Null and empty texts have no tokens and one empty section. An
    empty table gives no rows.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        sizes = np.zeros(max(bpe.token_bytes) + 1, dtype=np.int64)
        for token, content in bpe.token_bytes.items():
            sizes[token] = len(content)
        for batch in batches:
            totals, sections = [], []
            for texts in steps(batch["text"]):
                for text, ids in zip(texts, bpe.encode_batch(texts)):
                    totals.append(len(ids))
                    sections.append(attribute(sizes[ids], section_ends(text.encode()), crossing))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(sections, pa.list_(pa.int32()))],
                names=["doc_id", "n_tokens", "section_tokens"],
            )
        bpe.forget()

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, count, COUNTS_SCHEMA)


def count_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every row of ``documents``, in total and line by line."""
    return count_section_tokens(read_table(spark, tables_dir, "documents"))
