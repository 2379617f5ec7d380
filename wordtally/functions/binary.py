"""Column expressions over raw bytes.

Spark has no byte-level regular expressions, so byte work goes through a
Latin-1 view: decoding bytes as ISO-8859-1 maps each byte to exactly one
character, which makes character positions and lengths equal byte positions
and lengths, and encoding back as ISO-8859-1 restores the bytes unchanged.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UTF-8 byte order mark, EF BB BF.
UTF8_BOM = bytes.fromhex("EFBBBF")

_MAX_LEN = 2147483647


def byte_view(content: Column) -> Column:
    """Binary -> string with one character per byte (ISO-8859-1)."""
    return F.decode(content, "ISO-8859-1")


def view_bytes(view: Column) -> Column:
    """Inverse of :func:`byte_view`: the original bytes."""
    return F.encode(view, "ISO-8859-1")


def utf8_text(content: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def raw_bytes(text: Column) -> Column:
    """The stored bytes of a string value, unvalidated."""
    return text.cast("binary")


def head_hex(content: Column, n: int | Column = 10) -> Column:
    """The first ``n`` bytes (fewer if shorter) as uppercase hexadecimal."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.hex(F.substring(content, F.lit(1), n_col))


def has_bom(content: Column) -> Column:
    return F.substring(content, 1, 3) == F.lit(UTF8_BOM)


def strip_bom(content: Column) -> Column:
    """Drop a UTF-8 byte order mark at the start of the bytes only."""
    return F.when(has_bom(content), F.substring(content, F.lit(4), F.lit(_MAX_LEN))).otherwise(content)


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def is_hidden_name(name: Column) -> Column:
    """Names starting with '_' or '.' mark hidden or bookkeeping files."""
    return name.startswith("_") | name.startswith(".")


def _make_gunzip():
    # Built inside a factory so the function ships to Python workers by value
    # and workers need nothing but the standard library and pandas.
    def gunzip_series(content: pd.Series) -> pd.Series:
        import gzip as gz

        return content.map(lambda b: None if b is None else (gz.decompress(b) if len(b) else b""))

    return F.pandas_udf(gunzip_series, T.BinaryType())


#: Decompress gzip bytes (all members); null stays null. Arrow-batched.
gunzip = _make_gunzip()


def decompressed(content: Column, path: Column) -> Column:
    """``content`` with ``.gz`` files decompressed, other files unchanged.

    Only ``.gz`` rows send their bytes to Python: the helper gets null for
    every other row, so one scan serves both kinds of file.
    """
    is_gz = path.endswith(".gz")
    return F.coalesce(gunzip(F.when(is_gz, content)), content)
