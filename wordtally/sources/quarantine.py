"""Set aside files that aren't readable text before their words are counted."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_TYPE = T.StructType().add("status", T.StringType()).add("bad_offset", T.LongType())


def _make_check():
    # Built inside a factory so the function ships to Python workers by value.
    def check_series(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import codecs
        import zlib

        step = 1 << 20

        def pieces(data, is_gz):
            """The text of a file, a bounded piece at a time; fails on anything but whole gzip members."""
            if not is_gz:
                for begin in range(0, len(data), step):
                    yield data[begin : begin + step]
                return
            member = None
            for begin in range(0, len(data), 1 << 16):
                rest, text = data[begin : begin + (1 << 16)], b""
                while rest or (member and len(text) == step):
                    member = member or zlib.decompressobj(wbits=31)
                    text = member.decompress(rest, step)
                    yield text
                    rest = member.unconsumed_tail
                    if member.eof:
                        rest, member = member.unused_data, None
            if member:
                raise zlib.error("incomplete member")

        def check(data, is_gz):
            decoder = codecs.getincrementaldecoder("utf-8")()
            read, bad = 0, None
            try:
                for piece in pieces(data, is_gz):
                    if bad is None:
                        held = len(decoder.getstate()[0])
                        try:
                            decoder.decode(piece)
                        except UnicodeDecodeError as error:
                            bad = read - held + error.start
                    read += len(piece)
            except zlib.error:
                return "damaged", None
            # A character that the end cuts off is held back by the decoder.
            held = len(decoder.getstate()[0])
            if bad is None and held:
                bad = read - held
            return ("ok", None) if bad is None else ("not_text", bad)

        for contents, are_gz in batches:
            rows = [check(data or b"", is_gz) for data, is_gz in zip(contents, are_gz)]
            found = pd.DataFrame(rows, columns=["status", "bad_offset"])
            yield found.astype({"bad_offset": "Int64"})

    return F.pandas_udf(check_series, CHECK_TYPE)


_check = _make_check()


def check_files(files: DataFrame) -> DataFrame:
    """``files`` (``path, content`` and others) with ``status`` and ``bad_offset``.

    ``damaged``: the path ends in ``.gz``, and the content isn't one or more complete,
    intact gzip members and nothing else. ``not_text``: the text, decompressed if
    need be, isn't valid UTF-8 throughout; ``bad_offset`` is the length of its longest
    valid prefix in bytes. ``ok``: all others, empty files and null content included.
    """
    checked = files.withColumn("_check", _check("content", F.coalesce(F.col("path").endswith(".gz"), F.lit(False))))
    return checked.select(*files.columns, "_check.*")


def quarantine(files: DataFrame, path: str) -> DataFrame:
    """Write ``files`` to the new table ``path``, parted by the status of :func:`check_files`; returns the table.

    Refused files keep their bytes, so they can be looked into and delivered
    again. :func:`accepted_files` reads only what may be counted.
    """
    checked = check_files(files)
    checked.write.partitionBy("status").parquet(path)
    return files.sparkSession.read.schema(checked.schema).parquet(path)


def accepted_files(spark: SparkSession, path: str) -> DataFrame:
    """The readable files of a table written by :func:`quarantine`."""
    return spark.read.option("basePath", path).parquet(path).where("status = 'ok'").drop("status", "bad_offset")
