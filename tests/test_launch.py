"""Launch validation: the table job against the written rules, and agreement with the CLI."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordtally.plans.job import parse_argv
from wordtally.plans.launch import check_launches, launch_check


def qualify(path: str, user: str | None):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)$", path)
    if m:
        root, body = f"{m.group(1).lower()}://{m.group(2).lower()}", m.group(3)
    elif path.startswith("/"):
        root, body = "hdfs://nn-alpha:8020", path
    elif user is None:
        return None
    else:
        root, body = "hdfs://nn-alpha:8020", f"/user/{user}/{path}"
    segs: list[str] = []
    for s in body.split("/"):
        if s == "..":
            segs = segs[:-1]
        elif s not in ("", "."):
            segs.append(s)
    return root, segs


def inside(p: str, folder: str) -> bool:
    return p == folder or p.startswith(folder.rstrip("/") + "/")


def expected_row(argv, user):
    opts, rest = parse_argv(argv)
    if rest is None or len(rest) != 2:
        return None, None, opts, "usage_error"
    qi, qo = qualify(rest[0], user), qualify(rest[1], user)
    if qi is None or qo is None:
        return None, None, opts, "usage_error"
    i, o = f"{qi[0]}/" + "/".join(qi[1]), f"{qo[0]}/" + "/".join(qo[1])
    status = "overlap" if inside(i, o) else "ok"
    globs = [k for k, s in enumerate(qi[1]) if re.search(r"[*?\[{]", s)]
    if globs:
        base = f"{qi[0]}/" + "/".join(qi[1][: globs[0]])
        if inside(o, base) or inside(base, o):
            status = "overlap"
    return i, o, opts, status


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_launch_check_follows_rules(spark, data_dir, sf):
    tables = f"{data_dir}/{sf}"
    requests = pq.read_table(f"{tables}/job_requests.parquet").to_pylist()
    got = {r.request_id: (r.input_path, r.output_path, dict(r.options), r.status)
           for r in launch_check(spark, tables).collect()}
    assert got == {r["request_id"]: expected_row(r["argv"], r["user_name"]) for r in requests}


def test_handpicked(spark):
    # Made-up launches covering each rule.
    cases = [
        (1, "u", ["-D", "k=1", "-Dk=2", "in", "out"]),
        (2, None, ["in", "out"]),
        (3, "u", ["/data/in/2026*", "/data"]),
        (4, "u", ["/data/in/2026*", "/data/in/x"]),
        (5, "u", ["hdfs://NN-Alpha:8020/a/./b/../c/", "/a"]),
        (6, "u", ["/a", "/a/b"]),
        (7, "u", ["/a", "/b", "--verbose"]),
        (8, "u", ["/a", "-D"]),
    ]
    df = check_launches(
        spark.createDataFrame(cases, "request_id long, user_name string, argv array<string>")
    )
    got = {r.request_id: (r.input_path, r.output_path, r.options, r.status) for r in df.collect()}
    assert got[1] == ("hdfs://nn-alpha:8020/user/u/in", "hdfs://nn-alpha:8020/user/u/out", {"k": "2"}, "ok")
    assert got[2][3] == "usage_error" and got[2][0] is None
    assert got[3][3] == "overlap" and got[4][3] == "overlap"
    assert got[5] == ("hdfs://nn-alpha:8020/a/c", "hdfs://nn-alpha:8020/a", {}, "overlap")
    assert got[6][3] == "ok"
    assert got[7][3] == "usage_error" and got[8][3] == "usage_error"


# Made-up argument lists mixing options, dangling -D, dots, globs and schemes.
ARGS = st.sampled_from([
    "-D", "-Dk=1", "-Dk=2", "k=3", "-Dx", "a=b=c", "in", "out", "/data/in", "/data", "../x", "./y/",
    "hdfs://NN:1/a", "/data/in/2026*", "--verbose", "",
])


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(argvs=st.lists(st.lists(ARGS, max_size=6), min_size=1, max_size=10),
       user=st.sampled_from([None, "u"]))
def test_table_check_agrees_with_rules(spark, argvs, user):
    df = spark.createDataFrame(
        [(i, user, a) for i, a in enumerate(argvs)], "request_id long, user_name string, argv array<string>"
    )
    got = {r.request_id: (r.input_path, r.output_path, dict(r.options), r.status)
           for r in check_launches(df).collect()}
    assert got == {i: expected_row(a, user) for i, a in enumerate(argvs)}
