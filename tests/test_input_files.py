"""Checking stored files before they are counted, and packing their lines into fewer files."""

from __future__ import annotations

import gzip
import os

from tabletools import rows
from wordtally.plans import stored_files
from wordtally.sources.packing import pack_lines, read_packed
from wordtally.sources.quarantine import accepted_files, quarantine
from wordtally.sources.text import text_scan

FILES = "dataset string, path string, content binary"


def test_refused_files_are_set_aside(spark, workdir):
    """Made-up contents, among them deliberately damaged ones."""
    text, big = gzip.compress(b"hat bat"), "é".encode() * 700_000
    cases = {
        "plain.txt": (b"hat\r\n\xef\xbf\xbd", "ok", None),
        "empty.gz": (b"", "ok", None),
        "empty-member.gz": (gzip.compress(b""), "ok", None),
        "two.gz": (text + text, "ok", None),
        "zeros.gz": (gzip.compress(bytes(5_000_000)), "ok", None),
        "big.txt": (big, "ok", None),
        "big-cut.txt": (b"x" + big[:-1], "not_text", len(big) - 1),
        "split.gz": (gzip.compress(b"x" + big + b"\xff" + big), "not_text", len(big) + 1),
        "surrogate.txt": (b"ab\xed\xa0\x80", "not_text", 2),
        "overlong.txt": (b"\xc0\x80", "not_text", 0),
        "cut.gz": (text[:-3], "damaged", None),
        "garbage.gz": (text + b"more", "damaged", None),
        "padded.gz": (text + b"\0\0", "damaged", None),
        "checksum.gz": (text[:-8] + b"\0" * 8, "damaged", None),
        "text.gz": (b"hat", "damaged", None),
    }
    files = spark.createDataFrame([("d", f"d/{name}", content) for name, (content, *_) in cases.items()], FILES)
    checked = quarantine(files, f"{workdir}/checked")
    assert {r.path[2:]: (bytes(r.content), r.status, r.bad_offset) for r in checked.collect()} == cases
    good = accepted_files(spark, f"{workdir}/checked")
    assert {r.path[2:] for r in good.collect()} == {name for name, case in cases.items() if case[1] == "ok"}
    counted = stored_files.count_stored_files(good.where("path like '%two.gz' or path like '%plain%'"))
    assert rows(counted) == [("d", "bat", 1), ("d", "bathat", 1), ("d", "hat", 2)]


def test_table_is_checked_as_python_decodes_it(spark, tables):
    contents = {r.path: r.content for r in spark.read.parquet(f"{tables}/source_files.parquet").collect()}
    for path, status, bad in rows(stored_files.input_quarantine(spark, tables)):
        text = gzip.decompress(contents[path]) if path.endswith(".gz") and contents[path] else bytes(contents[path])
        try:
            text.decode()
            assert (status, bad) == ("ok", None)
        except UnicodeDecodeError as error:
            assert (status, bad) == ("not_text", error.start)


def test_packed_files_hold_the_same_lines(spark, workdir):
    mark = "﻿".encode()
    contents = [b"hat\r\n\r\nbat\rend", mark + mark + b"hat\n" + mark + b"bat", gzip.compress(b"hat \xff\n" * 9), b"", b"b" * 300 + b"\nh"]
    os.makedirs(f"{workdir}/in")
    files = []
    for i, content in enumerate(contents):
        path = f"{workdir}/in/{i}.{'gz' if i == 2 else 'txt'}"
        with open(path, "wb") as file:
            file.write(content)
        files.append(("a=b/c d", path, content))
    pack_lines(spark.createDataFrame([*files, ("other", "x/1", b"\n")], FILES), f"{workdir}/out", 40)
    packed = read_packed(spark, f"{workdir}/out")
    scanned = sorted(r.line for r in text_scan(spark, f"{workdir}/in").collect())
    assert sorted(r.line for r in packed.where("dataset != 'other'").collect()) == scanned
    assert rows(packed.where("dataset = 'other'")) == [("other", 0, "")]
    total = sum(len(line.encode()) + 1 for line in scanned)
    (folder,) = [f"{workdir}/out/{name}" for name in os.listdir(f"{workdir}/out") if "c d" in name]
    sizes = [os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.startswith("part-")]
    assert len(sizes) <= -(-total // 40) and max(sizes) <= 40 + 301


def test_packed_folders_give_the_same_counts(spark, tables):
    packed = stored_files.compact_text_folders(spark, tables)
    counts = stored_files.word_count_per(packed, "dataset", "line").select("_key", "word", "cnt")
    assert rows(counts) == rows(stored_files.word_count_ingested(spark, tables))
