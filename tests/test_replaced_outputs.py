"""Which later launch deleted an output, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from wordtally.plans import launch


def first_replacements(writes: list[tuple]) -> list[tuple]:
    ordered, out = sorted(writes, key=lambda w: (w[1], w[0])), []
    for i, (request, _, path) in enumerate(ordered):
        later = (w for w in ordered[i + 1 :] if path == w[2] or path.startswith(w[2].rstrip("/") + "/"))
        by = next(later, (None, None))
        out.append((request, path, by[0], by[1]))
    return sorted(out)


def test_equals_all_pairs(spark):
    """Made-up launches with one very common folder, the root, ties in time and look-alike names."""
    draw, start = random.Random(4), datetime(2026, 3, 1)
    paths = ["h://n/out", "h://n/out/a", "h://n/out/ab", "h://n/out/a/b", "h://n/out/*", "h://m/out/a", "h://n/other/x/y"]
    writes = [
        (i, start + timedelta(hours=draw.randrange(300)), draw.choices(paths, [1, 40, 5, 5, 2, 5, 5])[0]) for i in range(600)
    ] + [(1000, start + timedelta(hours=150), "h://n/")]
    table = spark.createDataFrame(writes, "request_id bigint, submitted_at timestamp_ntz, output_path string")
    assert sorted(map(tuple, launch.find_replacements(table).collect()), key=lambda r: r[0]) == first_replacements(writes)


def test_tables(spark, tables):
    requests = {r.request_id: r for r in spark.read.parquet(f"{tables}/job_requests.parquet").collect()}
    checked = launch.launch_check(spark, tables).collect()
    accepted = [(r.request_id, requests[r.request_id].submitted_at, r.output_path) for r in checked if r.status == "ok"]
    found = launch.replaced_outputs(spark, tables).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == first_replacements(accepted)
    summary = Counter((requests[r.request_id].launcher, r.status) for r in checked)
    assert {(r.launcher, r.status): r.n_requests for r in launch.launch_check_summary(spark, tables).collect()} == summary
