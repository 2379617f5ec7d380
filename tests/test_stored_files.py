"""Jobs over the stored-files tables, against brute-force Python."""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabletools import rows
from wordtally.operators.lines import split_lines
from wordtally.plans import stored_files

SPLIT_CASES = [
    (b"ha\nhb\r\nba\r\rhz", None, [(0, "ha", 3, 0), (1, "hb", 4, 3), (2, "ba", 3, 7), (3, "", 1, 10), (4, "hz", 2, 11)]),
    ("h\xe9\n".encode(), None, [(0, "h\xe9", 4, 0)]),
    (b"\r\r\n", None, [(0, "", 1, 0), (1, "", 2, 1)]),
    ("a b\u0085c".encode(), None, [(0, "a b\u0085c", 8, 0)]),
    (b"", None, []),
    (None, None, []),
    (b"hello\nbig", 3, [(0, "hel", 6, 0), (1, "big", 3, 6)]),
    ("h\xe9llo".encode(), 2, [(0, "h�", 6, 0)]),
]


@pytest.mark.parametrize("content,cap,expected", SPLIT_CASES)
def test_split_lines_cases(spark, content, cap, expected):
    df = spark.createDataFrame([(7, content)], "id long, content binary")
    got = split_lines(df, "content", "id", max_line_bytes=cap).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == expected


def raw_lines(b: bytes) -> list[bytes]:
    return re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", b)


@pytest.fixture(scope="module")
def source(tables):
    return pq.read_table(f"{tables}/source_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def blocks(tables):
    return pq.read_table(f"{tables}/file_blocks.parquet").to_pylist()


@pytest.mark.parametrize("cap", [None, 64])
def test_split_lines_table(spark, tables, source, cap):
    expected = []
    for r in source:
        off = 0
        for i, line in enumerate(raw_lines(r["content"])):
            body = re.match(rb"[^\r\n]*", line).group(0)
            body = body[:cap] if cap else body
            expected.append((r["file_id"], i, body.decode("utf-8", "replace"), len(line), off))
            off += len(line)
    job = stored_files.split_lines_capped if cap else stored_files.split_lines
    got = rows(job(spark, tables))
    assert got == sorted(expected)
    per_file = Counter()
    for fid, _, _, consumed, _ in got:
        per_file[fid] += consumed
    assert all(per_file[r["file_id"]] == len(r["content"]) for r in source if r["content"])


def test_split_probe(spark, tables, source, blocks):
    files = {r["file_id"]: r for r in source}
    expected = sorted(
        (b["block_id"], files[b["file_id"]]["path"], b["block_index"], b["block_offset"], b["block_length"],
         tuple(b["hosts"]),
         files[b["file_id"]]["content"][b["block_offset"]:b["block_offset"] + min(10, b["block_length"])].hex().upper())
        for b in blocks if b["file_id"] in files
    )
    got = sorted(tuple(r[:5]) + (tuple(r[5]), r[6]) for r in stored_files.split_probe(spark, tables).collect())
    assert got == expected


def first_line_hex(text: bytes) -> str:
    if text.startswith(b"\xef\xbb\xbf"):
        text = text[3:]
    return re.match(rb"[^\r\n]*", text).group(0)[:10].hex().upper()


def test_split_profile(spark, tables, source, blocks):
    files = {r["file_id"]: r for r in source}
    expected = []
    for b in blocks:
        f = files.get(b["file_id"])
        if f is None or f["path"].rsplit("/", 1)[1].startswith(("_", ".")):
            continue
        content = f["content"]
        if f["path"].endswith(".gz"):
            text = gzip.decompress(content)
            if b["block_offset"] == 0 and raw_lines(text):
                expected.append((b["block_id"], f["path"], 0, b["block_length"], len(raw_lines(text)),
                                 first_line_hex(text)))
            continue
        starts, o = [], 0
        for line in raw_lines(content):
            starts.append(o)
            o += len(line)
        lo, hi = b["block_offset"], b["block_offset"] + b["block_length"]
        mine = [s for s in starts if (s == 0 and lo == 0) or (s > 0 and lo <= s - 1 < hi)]
        if mine:
            head = first_line_hex(content) if mine[0] == 0 else re.match(rb"[^\r\n]*", content[mine[0]:]).group(0)[:10].hex().upper()
            expected.append((b["block_id"], f["path"], lo, b["block_length"], len(mine), head))
    assert rows(stored_files.split_profile(spark, tables)) == sorted(expected)


def test_split_profile_counts_block_edges(spark, workdir):
    # Blocks of 4 bytes over "ab\r\ncd\re\n": a CRLF split across blocks, a lone CR, a final LF.
    import pyarrow as pa
    content = b"ab\r\ncd\re\n"
    pq.write_table(pa.table({"file_id": [1], "dataset": ["/d"], "path": ["/d/f.txt"], "content": [content],
                             "modified_at": pa.array([0], pa.timestamp("us"))}), f"{workdir}/source_files.parquet")
    pq.write_table(pa.table({"block_id": [10, 11, 12], "file_id": [1, 1, 1], "block_index": pa.array([0, 1, 2], pa.int32()),
                             "block_offset": [0, 4, 8], "block_length": [4, 4, 1], "hosts": [[], [], []]}),
                   f"{workdir}/file_blocks.parquet")
    got = rows(stored_files.split_profile(spark, workdir))
    # Lines start at 0, 4 (after CRLF ending at byte 3) and 7 (after the CR at 6); the LF at 8 ends the file.
    assert got == [(10, "/d/f.txt", 0, 4, 2, "6162"), (11, "/d/f.txt", 4, 4, 1, "65")]


def test_word_count_ingested(spark, tables, source):
    counts = Counter()
    for r in source:
        name = r["path"].rsplit("/", 1)[1]
        if name.startswith(("_", ".")) or r["path"] != f"{r['dataset']}/{name}":
            continue
        data = gzip.decompress(r["content"]) if r["path"].endswith(".gz") else r["content"]
        if data.startswith(b"\xef\xbb\xbf"):
            data = data[3:]
        for tok in re.split(r"[ \t\n\r\f]+", data.decode("utf-8", "replace")):
            if tok[:1] in ("h", "b"):
                counts[(r["dataset"], tok)] += 1
    assert rows(stored_files.word_count_ingested(spark, tables)) == sorted((d, w, c) for (d, w), c in counts.items())


# Made-up byte strings mixing terminators, a BOM, invalid UTF-8 and multibyte text.
PIECES = [b"\r", b"\n", b"\r\n", b"a", b"hb", b" ", b"\xef\xbb\xbf", b"\xff", b"\xc3\xa9", b"\xe2\x80\xa8"]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(chunks=st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map(b"".join), min_size=1, max_size=6),
       cap=st.sampled_from([None, 1, 2, 4]))
def test_split_lines_property(spark, chunks, cap):
    df = spark.createDataFrame(list(enumerate(chunks)), "id long, content binary")
    got = sorted(tuple(r) for r in split_lines(df, "content", "id", max_line_bytes=cap).collect())
    expected = []
    for i, data in enumerate(chunks):
        off = 0
        for n, line in enumerate(raw_lines(data)):
            body = re.match(rb"[^\r\n]*", line).group(0)
            body = body[:cap] if cap else body
            expected.append((i, n, body.decode("utf-8", "replace"), len(line), off))
            off += len(line)
        assert off == len(data)
    assert got == sorted(expected)
