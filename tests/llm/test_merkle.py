"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from wordtally.llm import merkle

COLUMNS = ("doc_id", "source", "text")
SCHEMA = "doc_id bigint, source string, text string, n bigint, pos bigint, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """The root, and each node's siblings on both sides from the bottom up."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, place):
            first = i - i % 16
            proof.append((nodes[first:i], nodes[i + 1 : first + 16]))
        place = [i // 16 for i in place]
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows: list[tuple], received: dict) -> list[tuple]:
    nulls_first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (nulls_first(r[1]), nulls_first(r[0]), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf(row) for row in group]) for group in groups.values()]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, proofs), top in zip(groups.values(), trees, tops):
        for row, proof in zip(group, proofs):
            steps = [*proof, *top]
            node = received.get(row, leaf(row))
            for left, right in steps:
                node = node and digest(*left, node, *right)
            siblings = digest(*(h for left, right in steps for h in left + right))
            out.append((row[0], leaf(row), subroot, root, siblings, node, node == root))
    return out


def table(spark, rows):
    """Made-up rows with extra columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, 7, 7, "x") for row in rows], SCHEMA)


@pytest.mark.parametrize("size", [16, 17, 4200])
def test_proofs_and_changed_rows(spark, size):
    rows = [(i * 7 % size, "big", f"text {i}") for i in range(size)]
    rows += [(size + i, f"s{i:02}", "é") for i in range(18)]
    rows += [(None, None, None), (None, None, ""), (-1, "Z", "x" * 50_000)]
    rows += [(-2, "Z", "b"), (-2, "Z", "b"), (-3, "Z", "same id"), (-3, "Z", "other")]
    changed, lost = (size, "s00", "é"), (size + 1, "s01", "é")
    copy = [(size, "s00", "É") if row == changed else row for row in rows if row != lost]
    found = merkle.verify_copy(table(spark, rows), table(spark, copy), columns=COLUMNS).collect()
    wanted = expected(rows, {changed: leaf((size, "s00", "É")), lost: None})
    key = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(wanted, key=key)
    assert sum(not row.verified for row in found) == 2


def test_lone_row_and_empty_table(spark, workdir):
    one = table(spark, [(1, None, "only")])
    (row,) = merkle.verify_copy(one, one, columns=COLUMNS).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert merkle.verify_copy(one.limit(0), one, columns=COLUMNS).count() == 0
    merkle.write_manifest(one.limit(0), f"{workdir}/empty", columns=COLUMNS)
    assert merkle.manifest_root(spark, f"{workdir}/empty") is None


def test_only_every_second_level_is_stored(spark, workdir):
    rows = table(spark, [(i, "a", "t") for i in range(300)])
    merkle.write_manifest(rows, f"{workdir}/manifest", columns=COLUMNS)
    sizes = {r["level"]: r["count"] for r in spark.read.parquet(f"{workdir}/manifest/rows").groupBy("level").count().collect()}
    assert sizes == {0: 300, 2: 2, 4: 1}
