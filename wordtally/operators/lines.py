"""Line operators: split raw bytes into lines, and one copy per line key."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtally.functions.binary import byte_view, utf8_text, view_bytes

# A line: bytes other than CR/LF with their terminator (CRLF, lone CR, lone LF),
# or a final run without one. A trailing terminator therefore starts no line.
LINE_PATTERN = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"
LINE_BODY = r"^[^\r\n]*"


def _make_start_offsets():
    # Built inside a factory so the function ships to Python workers by value.
    def start_offsets_series(lengths: pd.Series) -> pd.Series:
        import numpy as onp

        def one(values):
            if values is None:
                return None
            arr = onp.asarray(values, dtype=onp.int64)
            out = onp.zeros(len(arr), dtype=onp.int64)
            if len(arr) > 1:
                onp.cumsum(arr[:-1], out=out[1:])
            return out

        return lengths.map(one)

    return F.pandas_udf(start_offsets_series, T.ArrayType(T.LongType()))


#: Exclusive prefix sums of each row's length array (the line start offsets).
start_offsets = _make_start_offsets()


def raw_lines(content: Column) -> Column:
    """The lines of binary ``content``, terminators kept, in the one-char-per-byte view."""
    return F.regexp_extract_all(F.coalesce(byte_view(content), F.lit("")), F.lit(LINE_PATTERN), 0)


def split_lines(
    df: DataFrame,
    content_col: str,
    id_col: str,
    *,
    max_line_bytes: int | None = None,
) -> DataFrame:
    """One row per line of the raw bytes in ``content_col``.

    Columns: ``id_col``, ``line_no`` (int, from 0), ``line`` (text without its
    terminator, invalid UTF-8 replaced by U+FFFD), ``bytes_consumed`` (line
    bytes plus its 1- or 2-byte terminator) and ``byte_offset`` (bytes consumed
    by earlier lines of the same row). ``max_line_bytes`` truncates the text to
    that many bytes (a character cut in half becomes U+FFFD) while
    ``bytes_consumed`` and offsets still count the whole line.

    Each row's lines are computed inside the task that read the row: regex
    splitting on the JVM, offsets as an Arrow-batched prefix sum over the small
    length array only. No shuffle is needed because a row never spans tasks.
    """
    staged = df.select(F.col(id_col), raw_lines(F.col(content_col)).alias("_raw")).select(
        id_col, "_raw", F.transform("_raw", lambda r: F.length(r).cast("bigint")).alias("_len")
    )
    staged = staged.withColumn("_off", start_offsets("_len"))
    exploded = staged.select(
        id_col, F.posexplode(F.arrays_zip("_raw", "_len", "_off")).alias("line_no", "_l")
    )
    body = F.regexp_extract(F.col("_l._raw"), LINE_BODY, 0)
    if max_line_bytes is not None:
        body = F.substring(body, 1, int(max_line_bytes))
    return exploded.select(
        id_col,
        F.col("line_no").cast("int").alias("line_no"),
        utf8_text(view_bytes(body)).alias("line"),
        F.col("_l._len").alias("bytes_consumed"),
        F.col("_l._off").alias("byte_offset"),
    )


def rows_with_items(items: Column, name: str) -> Column:
    """Generator column: ``items`` as ``name`` for rows where it is non-empty, else no row.

    Select it beside the row's other columns. Wrapping the array in a
    one-element array and filtering inside the generator computes ``items``
    exactly once and leaves no separate Filter for the optimizer to push below
    a repartition (which would evaluate the expression twice, and before the
    work was spread over tasks). The other columns pass through unchanged, so
    a partitioning on them still holds after the generator.
    """
    return F.explode(F.filter(F.array(items), lambda a: F.size(a) > 0)).alias(name)


def rows_where(fields: dict[str, Column], keep) -> Column:
    """Generator: the row ``fields`` when ``keep(row)`` holds, else no row.

    Like :func:`rows_with_items`, the fields are computed once and the
    condition is applied inside the generator, so the optimizer cannot push
    a copy of an expensive field expression into a filter or join condition.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return F.inline(F.filter(packed, keep))


def one_copy_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per ``keys`` where rows sharing a key are exact copies.

    Implemented as a hash aggregate over every column (valid because copies
    agree on all of them), which dedups map-side before the shuffle and keeps
    a fully hash-based plan for any column type. The shuffle hashes the key
    columns together, so one huge file is spread over all tasks.
    """
    other = [c for c in df.columns if c not in keys]
    return df.select(*keys, *other).distinct()
