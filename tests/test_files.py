"""File sources and sinks on small folders built by each test."""

from __future__ import annotations

import gzip
import hashlib
import os
import subprocess
import sys

import pytest

from wordtally.plans.job import main, parse_argv, run_word_count
from wordtally.sources.files import file_ingest, file_profile, list_files
from wordtally.sources.paths import OverlapError, guard_overlap
from wordtally.sources.text import text_scan
from wordtally.sources.tsv import read_tsv, tsv_sink


def write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


@pytest.fixture
def folder(workdir):
    d = f"{workdir}/in"
    write(f"{d}/a.txt", b"\xef\xbb\xbfhi\r\nho\rx\n\xef\xbb\xbfmid\n")
    write(f"{d}/z.gz", gzip.compress(b"\xef\xbb\xbfgz1\ngz2\r\n"))
    write(f"{d}/e.txt", b"")
    write(f"{d}/_x", b"hidden\n")
    write(f"{d}/.y", b"hidden\n")
    write(f"{d}/sub/n.txt", b"bsub\n")
    return d


def scan(spark, path, **kw):
    return sorted((os.path.basename(r.path), r.line) for r in text_scan(spark, path, **kw).collect())


def test_text_scan(spark, folder):
    expected = [("a.txt", "hi"), ("a.txt", "ho"), ("a.txt", "x"), ("a.txt", "﻿mid"),
                ("z.gz", "gz1"), ("z.gz", "gz2")]
    assert scan(spark, folder) == sorted(expected)
    assert scan(spark, folder, recursive=True) == sorted(expected + [("n.txt", "bsub")])


def test_visible_files_in_hidden_folders(spark, folder, workdir):
    write(f"{folder}/_hid/b.txt", b"in hidden\n")
    write(f"{folder}/_hid/.c", b"no\n")
    write(f"{folder}/sub/.deep/_er/x[1]/.y*/d.txt", b"deeper\n")
    write(f"{folder}/_k=v/e2.txt", b"kept\n")
    write(f"{folder}/_hid/none.txt", b"")
    read = {"a.txt", "z.gz", "n.txt", "b.txt", "d.txt", "e2.txt"}
    lines = scan(spark, folder, recursive=True)
    assert {name for name, _ in lines} == read and len(lines) == 10
    assert {n for n, _ in scan(spark, folder)} == {"a.txt", "z.gz"}
    assert sorted(os.path.basename(r.path) for r in file_profile(spark, folder).collect()) == sorted(read)
    table = file_ingest(spark, folder, f"{workdir}/table").collect()
    assert sorted(os.path.basename(r.path) for r in table) == sorted(read | {"e.txt", "none.txt"})


def test_paths_keep_their_spelling(spark, workdir):
    odd = f"{workdir}/odd names/a b+c%41\u00e9.txt"
    write(odd, b"hb\n")
    assert [r.path for r in text_scan(spark, f"{workdir}/odd names").collect()] == [f"file:{odd}"]
    assert [r.path for r in list_files(spark, f"{workdir}/odd names").collect()] == [f"file:{odd}"]
    write(f"{workdir}/odd names/empty", b"")
    assert len(list_files(spark, f"{workdir}/odd names").collect()) == 2


def test_partition_style_folders_add_no_columns(spark, workdir):
    write(f"{workdir}/parted/day=1/a.txt", b"hb\n")
    write(f"{workdir}/parted/day=2/b.txt", b"bh\n")
    df = text_scan(spark, f"{workdir}/parted", recursive=True)
    assert df.columns == ["path", "line"]
    assert sorted(r.line for r in df.collect()) == ["bh", "hb"]
    files = list_files(spark, f"{workdir}/parted")
    assert files.columns == ["path", "length", "content", "modified_at"] and files.count() == 2


def test_top_level_files_beside_partition_style_folders(spark, workdir):
    write(f"{workdir}/mixed/top.txt", b"top\n")
    write(f"{workdir}/mixed/day=1/a.txt", b"below\n")
    write(f"{workdir}/plain/b.txt", b"plain\n")
    assert scan(spark, f"{workdir}/mixed") == [("top.txt", "top")]
    both = text_scan(spark, [f"{workdir}/mixed", f"{workdir}/plain"])
    assert sorted(r.line for r in both.collect()) == ["plain", "top"]
    assert scan(spark, f"{workdir}/mixed/top.txt") == [("top.txt", "top")]
    assert scan(spark, f"{workdir}/m*") == [("top.txt", "top")]
    assert [r.path.rsplit("/", 1)[1] for r in list_files(spark, f"{workdir}/mixed", recursive=False).collect()] == ["top.txt"]
    run_word_count(spark, f"{workdir}/mixed", f"{workdir}/counts", prefixes=None)
    assert [r.line for r in read_tsv(spark, f"{workdir}/counts").collect()] == ["top\t1"]


def test_invalid_utf8_becomes_replacement(spark, workdir):
    write(f"{workdir}/bad/a.txt", b"h\xff h\xfe\n")
    assert scan(spark, f"{workdir}/bad") == [("a.txt", "h� h�")]


def test_ingest_keeps_bytes_and_empty_files(spark, folder, workdir):
    out = f"{workdir}/table"
    got = {os.path.basename(r.path): r for r in file_ingest(spark, folder, out).collect()}
    assert sorted(got) == ["a.txt", "e.txt", "n.txt", "z.gz"]
    raw = open(f"{folder}/z.gz", "rb").read()
    assert bytes(got["z.gz"].content) == raw and got["z.gz"].md5 == hashlib.md5(raw).hexdigest()
    assert got["e.txt"].length == 0 and bytes(got["e.txt"].content) == b""
    # A rerun leaves one row per path.
    again = file_ingest(spark, folder, out)
    assert again.count() == 4 and again.select("path").distinct().count() == 4


def test_ingest_after_interrupted_run(spark, folder, workdir):
    import shutil

    out = f"{workdir}/table"
    file_ingest(spark, folder, out)
    part = sorted(p for p in os.listdir(out) if p.startswith("part-"))[0]
    # Leftovers of a run stopped before its commit: task output still under _temporary.
    attempt = f"{out}/_temporary/0/_temporary/attempt_0"
    os.makedirs(attempt)
    shutil.copy(f"{out}/{part}", f"{attempt}/{part}")
    assert spark.read.parquet(out).count() == 4
    again = file_ingest(spark, folder, out)
    assert again.count() == 4 and again.select("path").distinct().count() == 4


def test_ingest_refuses_overlap(spark, folder):
    with pytest.raises(OverlapError):
        file_ingest(spark, folder, folder)
    with pytest.raises(OverlapError):
        file_ingest(spark, f"{folder}/sub", folder + "/")
    with pytest.raises(OverlapError):
        file_ingest(spark, folder, f"{folder}/sub/../table")
    assert os.path.exists(f"{folder}/a.txt")


def test_list_files_skips_hidden(spark, folder):
    names = sorted(os.path.basename(r.path) for r in list_files(spark, folder).collect())
    assert names == ["a.txt", "e.txt", "n.txt", "z.gz"]


def test_list_files_glob(spark, folder):
    names = sorted(os.path.basename(r.path) for r in list_files(spark, folder, glob="*.txt").collect())
    assert names == ["a.txt", "e.txt", "n.txt"]


def test_file_profile(spark, folder):
    got = {os.path.basename(r.path): tuple(r)[1:] for r in file_profile(spark, folder).collect()}
    size = os.path.getsize
    assert got == {
        "a.txt": (size(f"{folder}/a.txt"), 4, "6869"),
        "z.gz": (size(f"{folder}/z.gz"), 2, "677A31"),
        "n.txt": (5, 1, "62737562"),
    }


def test_file_profile_sorts_nothing(spark, workdir):
    write(f"{workdir}/heads/a.txt", bytes(range(12, 40)) + b"\nb\n")
    write(f"{workdir}/heads/b.txt", b"\nhat\n")
    for by in ("file", "split"):
        for size in (0, 3, 7, 10, 25):
            profile = file_profile(spark, f"{workdir}/heads", by=by, head_bytes=size)
            # Byte 13 is a line end.
            assert sorted((r.n_lines, r.head_hex) for r in profile.collect()) == [(2, ""), (3, "0C"[: 2 * size])]
    assert "Sort" not in profile._jdf.queryExecution().executedPlan().toString()


def test_file_profile_by_split(spark, workdir):
    data = b"".join(b"%02d hello big\n" % i for i in range(12))
    write(f"{workdir}/splits/f.txt", data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = sorted(
            (r.split_start, r.split_length, r.n_lines, r.head_hex)
            for r in file_profile(spark, f"{workdir}/splits", by="split").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [g[:3] for g in got] == [(0, 64, 5), (64, 64, 5), (128, 28, 2)]
    assert sum(g[2] for g in got) == 12


@pytest.mark.parametrize("n_words", [0, 3, 40])
def test_tsv_sink_writes_every_file(spark, workdir, n_words):
    out = f"{workdir}/out"
    words = [(f"h{i:02d}", i) for i in range(n_words)]
    tsv_sink(spark.createDataFrame(words, "word string, cnt long"), out, num_files=8)
    assert len([name for name in os.listdir(out) if name.startswith("part-")]) == 8
    found = read_tsv(spark, out).orderBy("file_no", "word").collect()
    assert [(r.word, r.cnt) for r in found] == words


def test_tsv_sink_replaces_folder_and_writes_plain_lines(spark, workdir):
    out = f"{workdir}/out"
    write(f"{out}/stale/x", b"old")
    df = spark.createDataFrame([("he\"llo", 1), ("b,c", 2), ("b\\x", 3)], "word string, cnt bigint")
    tsv_sink(df, out)
    visible = sorted(p for p in os.listdir(out) if not p.startswith("."))
    assert len(visible) == 2 and "_SUCCESS" in visible
    part = [p for p in visible if p.startswith("part-")][0]
    assert open(f"{out}/{part}", "rb").read() == b'b,c\t2\nb\\x\t3\nhe"llo\t1\n'
    assert sorted((r.word, r.cnt) for r in read_tsv(spark, out).collect()) == [
        ("b,c", 2), ("b\\x", 3), ("he\"llo", 1)
    ]


# Input file bytes -> exact bytes of the written result.
JOB_CASES = [
    (b"hello world", b"hello\t1\n"),
    (b"", b""),
    (b"world\n", b""),
    (b"ha\nha\r\nha\rbb\n\nha", b"bb\t1\nha\t4\n"),
    (b"hz hZ h2 h10 b", b"b\t1\nh10\t1\nh2\t1\nhZ\t1\nhz\t1\n"),
    (b"h\xf0\x9f\x98\x80 h\xef\xbd\x9e", "h～\t1\nh\U0001f600\t1\n".encode()),
    (b"\xef\xbb\xbfhi\n\xef\xbb\xbfho\n", b"hi\t1\n"),
    (b"h\xff h\xfe\n", "h�\t2\n".encode()),
]


@pytest.mark.parametrize("data,expected", JOB_CASES)
def test_run_word_count_bytes(spark, workdir, data, expected):
    src = write(f"{workdir}/job/in/data.txt", data)
    out = f"{workdir}/job/out"
    run_word_count(spark, os.path.dirname(src), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert b"".join(open(f"{out}/{p}", "rb").read() for p in parts) == expected


def test_run_word_count_many_sorted_files(spark, workdir):
    words = [f"h{i:03d}" for i in range(200)] + [f"b{i:03d}" for i in range(200)]
    src = write(f"{workdir}/many/in/data.txt", " ".join(words).encode())
    out = f"{workdir}/many/out"
    run_word_count(spark, os.path.dirname(src), out, num_files=3)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 3
    seen = [open(f"{out}/{p}", "rb").read().splitlines() for p in parts]
    flat = [line.split(b"\t")[0] for part in seen for line in part]
    assert flat == sorted(w.encode() for w in words)


def test_run_word_count_of_each_folder(spark, workdir):
    """Every folder gets its own sorted output, and more folders don't take more Spark jobs."""
    def jobs_for(n: int) -> int:
        for i in range(n):
            write(f"{workdir}/{n}/in %{i}/a.txt", f"hi b{i} é\nho hi".encode())
            write(f"{workdir}/{n}/in %{i}/sub/b.txt", b"hidden below")
        write(f"{workdir}/{n}/none/a.txt", b"no such words")
        inputs = [f"{workdir}/{n}/none", *(f"{workdir}/{n}/in %{i}" for i in range(n)), f"{workdir}/{n}/in*"]
        group = f"folders-{n}"
        spark.sparkContext.setJobGroup(group, group)
        out = run_word_count(spark, inputs, f"{workdir}/out-{n}", each=True)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        written = []
        for i in range(n + 2):
            (part,) = (p for p in os.listdir(f"{out}/input={i}") if p.startswith("part-"))
            written.append(open(f"{out}/input={i}/{part}").read())
        every = "".join(f"{w}\t1\n" for w in sorted(f"b{i}" for i in range(n))) + f"hi\t{2 * n}\nho\t{n}\n"
        assert written == ["", *(f"b{i}\t1\nhi\t2\nho\t1\n" for i in range(n)), every]
        found = read_tsv(spark, out).where("word = 'ho'").orderBy("input").collect()
        assert [(r.input, r.cnt, r.file_no) for r in found] == [*((i + 1, 1, 0) for i in range(n)), (n + 1, n, 0)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(12) <= jobs_for(2) + 1
    with pytest.raises(ValueError):
        run_word_count(spark, f"{workdir}/2/none/a.txt", f"{workdir}/2/more", each=True)


def test_run_word_count_refuses_output_over_input(spark, workdir):
    src = write(f"{workdir}/guard/in/data.txt", b"hello\n")
    with pytest.raises(OverlapError):
        run_word_count(spark, os.path.dirname(src), f"{workdir}/guard")
    with pytest.raises(OverlapError):
        run_word_count(spark, os.path.dirname(src), f"{workdir}/guard/in/./")
    assert open(src, "rb").read() == b"hello\n"


def test_guard_handles_globs(spark, workdir):
    with pytest.raises(OverlapError):
        guard_overlap(spark, [f"{workdir}/data/2026*"], f"{workdir}/data")
    with pytest.raises(OverlapError):
        guard_overlap(spark, [f"{workdir}/data/2026*"], f"{workdir}/data/out")
    guard_overlap(spark, [f"{workdir}/data/in"], f"{workdir}/data/out")


def test_parse_argv():
    opts, rest = parse_argv(["-D", "a=1", "-Db=2=3", "-D", "a=4", "in", "out"])
    assert opts == {"a": "4", "b": "2=3"} and rest == ["in", "out"]
    assert parse_argv(["-Da=1", "x", "-D"]) == ({"a": "1"}, None)


def test_cli_options_and_refusal_in_process(spark, workdir):
    words = " ".join(f"h{i:03d}" for i in range(100))
    src = write(f"{workdir}/inproc/in/data.txt", words.encode())
    out = f"{workdir}/inproc/out"
    assert main(["-D", "wordtally.output.files=2", os.path.dirname(src), out]) == 0
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 2
    assert main([os.path.dirname(src), f"{workdir}/inproc"]) == 3
    assert os.path.exists(src)


def test_cli_usage_error_exit_status():
    assert main(["-D", "a=b", "only-input"]) == 2


def test_cli_runs_end_to_end(workdir):
    src = write(f"{workdir}/cli/in/data.txt", b"hello big world\n")
    out = f"{workdir}/cli/out"
    env = dict(os.environ, PYTHONPATH=os.pathsep.join(p for p in sys.path if p))
    code = subprocess.run(
        [sys.executable, "-m", "wordtally", "-D", "spark.master=local[2]", "-Dspark.ui.enabled=false",
         os.path.dirname(src), out],
        env=env, capture_output=True, timeout=300,
    ).returncode
    assert code == 0
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert b"".join(open(f"{out}/{p}", "rb").read() for p in parts) == b"big\t1\nhello\t1\n"
    refused = subprocess.run(
        [sys.executable, "-m", "wordtally", "-D", "spark.master=local[2]", os.path.dirname(src), f"{workdir}/cli"],
        env=env, capture_output=True, timeout=300,
    ).returncode
    assert refused != 0 and os.path.exists(src)
