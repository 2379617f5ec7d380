"""Groups of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordtally.llm import jaccard_join, near_dedup, similar_sets
from wordtally.llm.components import connected_components
from wordtally.llm.tasks import BATCH_BYTES, map_batches

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id bigint, text string, n bigint, bucket string, rep string"


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    width = min(width, len(words))
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1)) if words else frozenset()


def grouped(docs: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = {i: shingles(text, width) for i, text in docs if i is not None}
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            common = len(sets[i] & sets[j])
            if common and i < j and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return sorted((i or 0, len(shingles(text, width)), label.get(i, 0)) for i, text in docs)


def edited(draw: random.Random, words: list[str], edits: int) -> str:
    """``words`` with some replaced, added or left out; the few new words make edits coincide."""
    words = list(words)
    for _ in range(edits):
        at = draw.randrange(len(words))
        words[at : at + 1] = draw.choice([[f"n{draw.randrange(9)}"], [f"u{draw.random()}"], [], [words[at], "more"]])
    return " ".join(words)


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: crowded groups of near copies and variants of one, a passage that many share, and odd rows."""
    draw = random.Random(8)
    base = [f"w{draw.randrange(400)}" for _ in range(90)]
    variant = edited(draw, base, 12).split()
    texts = [" ".join(base), *(edited(draw, base, draw.randint(1, 7)) for _ in range(110))]
    texts += [edited(draw, variant, draw.randint(0, 5)) for _ in range(50)]
    texts += [" ".join([*(f"x{draw.random()}" for _ in range(40)), *base[:25]]) for _ in range(40)]
    texts += [" ".join(base[: draw.randint(60, 90)]) for _ in range(40)]
    texts += [None, "", " \n", "a b", "A b", "a", "a", "b a", "a b c d", "a b c d e", "x " * 9000]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return [*rows, (None, "a b"), (0, texts[0])]


@pytest.mark.parametrize("rounds", [2, 5])
def test_groups_equal_all_pairs(spark, docs, monkeypatch, rounds):
    monkeypatch.setattr(similar_sets, "ROUNDS", rounds)
    table = spark.createDataFrame([(*row, 7, "x", "y") for row in docs], DOCS).repartition(3)
    joined = jaccard_join.similar_groups(table).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in joined) == grouped(docs, 4, 85)
    near = near_dedup.near_dedup(table).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near) == grouped(docs, 5, 75)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_frequencies_count_every_document(spark):
    """Made-up texts: each has a shingle of its own and one that it shares with all before it."""
    np = similar_sets.np
    texts = [(i, " ".join(["a b c d", *(f"{i}x{j}" for j in range(4))])) for i in range(60)]
    for n in (1, 7, 60):
        table = spark.createDataFrame(texts[:n], "doc_id bigint, text string").repartition(3)
        found = 2.0 ** jaccard_join.shingle_frequencies(table).astype(float) - 1
        assert abs(found.sum() - 5 * n) < 0.01 * 5 * n
        (common,) = jaccard_join.text_shingles(jaccard_join.pa.array(["a b c d"]), 4)
        assert round(found[jaccard_join.cells(common)][0]) == n
        (shingles,) = jaccard_join.text_shingles(jaccard_join.pa.array([texts[0][1]]), 4)
        ordered = jaccard_join.rare_first(shingles, np.log2(found + 1))
        assert n == 1 or ordered[-1] == common[0]


def test_few_pairs_leave_other_classes_in_place(spark):
    classes = spark.range(50).withColumnRenamed("id", "rep")
    met = similar_sets.in_pairs(classes, spark.createDataFrame([(1, 2), (2, 9), (1, 70)], "a bigint, b bigint"))
    assert sorted(r.rep for r in met.collect()) == [1, 2, 9]
    assert "SortMergeJoin" not in met._jdf.queryExecution().toString()


def test_crowded_bucket_without_the_original(spark, monkeypatch):
    """Made-up texts: each is the same text with one word exchanged, so hardly any two are linked."""
    draw = random.Random(3)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for i in range(150):
        at = draw.randrange(90)
        texts.append((i, " ".join([*base[:at], f"new{i}", *base[at + 1 :]])))
    met, small_pairs = [], similar_sets._small_pairs
    monkeypatch.setattr(similar_sets, "_small_pairs", lambda placed: met.append(small_pairs(placed)) or met[-1])
    members = spark.createDataFrame([(1, i, 1, 87) for i, _ in texts], "bucket bigint, rep bigint, need int, n bigint")
    links = similar_sets.link_members(spark.createDataFrame(texts, "doc_id bigint, text string"), members, width=4, percent=85)
    found = {i: i for i, _ in texts} | {r.node: r.component for r in connected_components(links).collect()}
    assert sorted(found.items()) == [(i, component) for i, _, component in grouped(texts, 4, 85)]
    assert sum(pairs.count() for pairs in met) < 10 * len(texts)


def test_overlapping_buckets_make_one_group(spark):
    """Member 9 meets most others; the busiest member of the third bucket meets it elsewhere."""
    buckets = {1: [1, 2, 9], 2: [3, 8, 9], 3: [4, 8]}
    crowded = spark.createDataFrame([(b, rep) for b, reps in buckets.items() for rep in reps], "bucket bigint, rep bigint")
    met = spark.createDataFrame([(1, 3), (2, 3), (3, 3), (4, 2), (8, 5), (9, 6)], "rep bigint, met bigint")
    found = similar_sets._grouped(crowded, met).collect()
    assert sorted((r.a, r.b) for r in found) == [(a, 9) for a in (1, 2, 3, 4, 8, 9)]


@pytest.mark.parametrize("percent", [75, 85])
def test_linked_sets_share_a_difference_or_a_leader(percent):
    """Random sets: a linked pair is linked to the leader, or meets in what differs from it."""
    draw = random.Random(percent)
    np = similar_sets.np
    linked = lambda a, b: similar_sets.is_linked(len(np.intersect1d(a, b)), len(a), len(b), percent)
    checked = 0
    for _ in range(4000):
        leader = np.array(sorted(draw.sample(range(40), draw.randint(1, 30))), np.uint64)
        core = set(leader.tolist()) ^ set(draw.sample(range(40), draw.randint(0, 9)))
        sides = [np.array(sorted(core ^ set(draw.sample(range(40), draw.randint(0, 3)))), np.uint64) for _ in "ab"]
        if not (len(sides[0]) and len(sides[1]) and linked(*sides)) or all(linked(side, leader) for side in sides):
            continue
        checked += 1
        own, other = (similar_sets.differences(side, leader, percent) for side in sides)
        assert any(set(a.tolist()) & set(b.tolist()) for a, b in zip(own, other))
    assert checked > 100


def test_few_pairs_need_no_leaders(spark, monkeypatch):
    """Made-up texts: 40 copies of one share a bucket, which holds few pairs beside the many small buckets."""
    monkeypatch.setattr(similar_sets, "compare_with_cores", None)
    texts = [(i, "a b c d e f" if i < 40 else f"{i // 2} b c d e f") for i in range(400)]
    rows = [(i // 2 if i >= 40 else -1, i, 1, 3) for i, _ in texts]
    members = spark.createDataFrame(rows, "bucket bigint, rep bigint, need int, n bigint")
    links = similar_sets.link_members(spark.createDataFrame(texts, "doc_id bigint, text string"), members, width=4, percent=85)
    assert links.count() == 40 * 39 // 2 + 180


def test_python_gets_small_batches(spark):
    """Made-up texts: 20 MB in one partition."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    texts = spark.range(5000, numPartitions=1).select(F.repeat(F.lit("word "), 800).alias("text"))
    found = [r.n for r in map_batches(texts, sizes, "n bigint").collect()]
    assert sum(found) > 20_000_000 and max(found) < 1.1 * BATCH_BYTES
