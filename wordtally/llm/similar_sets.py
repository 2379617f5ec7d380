"""Links between similar shingle sets that share buckets, without comparing all pairs of a crowded one.

Two sets are linked if their Jaccard similarity reaches a threshold. Callers put
sets into buckets so that linked ones share at least one. Pairs within a small
bucket are compared as they are. In a crowded one, every member is compared
with the core of its group only: the shingles that most of some members have. That is
about the original of a group of near copies, be it a document itself or not.

That loses no link that connects anything new. What a member adds to the core or
lacks of it are its differences. The fewer they are, the closer it is to all that
share none of them, so the member with the fewest leads the group. Let ``x`` and
``y`` be linked. If they have no difference in common, both are linked to the
leader as well. Otherwise the shared difference is a new bucket for them, unless
both are linked to the leader. What most members share is in the core, and edits are
mostly unlike each other, so the buckets soon run out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.shingles import text_shingles
from wordtally.llm.stages import saved
from wordtally.llm.tasks import map_batches
from wordtally.operators.joins import bounded, sized

#: Members of the largest bucket whose pairs are all compared.
SMALL_BUCKET = 32
#: Rounds with leaders, at most. They end as soon as the buckets hold no more pairs than small ones
#: would, and all that is left is compared. Each round leaves about half of a crowded bucket
#: together at most, so even huge ones run out before.
ROUNDS = 12
#: Rows with texts that a task should have at least, so that late rounds take few tasks.
TASK_ROWS = 500
#: Members that a group's core is taken from. Any core gives the same groups.
CORE_MEMBERS = 31

LINK_SCHEMA = "a bigint, b bigint"
CORE_SCHEMA = "b bigint, core array<bigint>"
COMPARED_SCHEMA = (
    "a bigint, b bigint, n bigint, common bigint, core_size bigint, added array<bigint>, missing array<bigint>"
)


def least_common(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any that it is linked to."""
    return -(-percent * n // 100)


def is_linked(common: int, n: int, m: int, percent: int) -> bool:
    return 100 * common >= percent * (n + m - common)


def differences(own: np.ndarray, core: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``own`` adds and lacks, as far as a set linked to it must share one of these.

    Sets that must share ``c`` of their elements meet among all but the last
    ``c - 1`` of each, in any common order.
    """
    added = np.setdiff1d(own, core, assume_unique=True)
    missing = np.setdiff1d(core, own, assume_unique=True)
    shared = least_common(len(own), percent) - (len(own) - len(added))
    if shared > 0:
        return added[: len(added) - shared + 1], missing[:0]
    return added, missing[: len(own) * (100 - percent) // percent + 1]


def _compare(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare full sets; each hub's own row comes before those of its partners."""
    hub = np.zeros(0, np.uint64)
    for batch in batches:
        rows = []
        for b, a, own in zip(batch["b"].to_pylist(), batch["a"].to_pylist(), text_shingles(batch["text"], width)):
            if a is None:
                hub = own
            elif is_linked(len(np.intersect1d(hub, own, assume_unique=True)), len(own), len(hub), percent):
                rows.append((a, b))
        yield _record_batch(rows, dict.fromkeys("ab", pa.int64()))


def _record_batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
    return pa.RecordBatch.from_arrays(arrays, names=list(kinds))


def _dealt(pairs: DataFrame, n_pairs: int) -> tuple[DataFrame, DataFrame]:
    """``a, b, copy`` for the pairs ``a, b``, and ``b, copy`` for all copies of each ``b``.

    If one ``b`` has very many partners, they are dealt over several copies of it.
    """
    fair = max(1, n_pairs // (4 * _n_parts(pairs, n_pairs)))
    hubs = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / fair).cast("int").alias("copies"))
    dealt = pairs.join(bounded(hubs, n_pairs), "b").select("a", "b", F.pmod(F.xxhash64("a"), "copies").cast("int").alias("copy"))
    return dealt, hubs.select("b", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))


def _n_parts(df: DataFrame, n_rows: int) -> int:
    return min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + n_rows // TASK_ROWS)


def _hubs_first(cells: DataFrame, n_pairs: int) -> DataFrame:
    """Each copy of ``b`` in one partition, followed by the partners dealt to it."""
    return cells.repartition(_n_parts(cells, n_pairs), "b", "copy").sortWithinPartitions("b", "copy", F.col("a").isNotNull())


def compare_sets(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full sets are linked. Partners of one document stream past its set."""
    n_pairs = pairs.count()
    dealt, copies = _dealt(pairs, n_pairs)
    wanted = dealt.unionByName(copies.withColumn("a", F.lit(None).cast("bigint"))).withColumn("doc_id", F.coalesce("a", "b"))
    texts = docs.select("doc_id", "text").join(bounded(wanted, 2 * n_pairs), "doc_id").select("a", "b", "copy", "text")
    return map_batches(_hubs_first(texts, n_pairs), partial(_compare, width=width, percent=percent), LINK_SCHEMA)


def _core(members: pa.Table, width: int) -> pa.Table:
    """The shingles that more than half of a few members have."""
    sets = [own for chunk in members["text"].chunks for own in text_shingles(chunk, width)]
    shingles, held = np.unique(np.concatenate(sets), return_counts=True)
    core = shingles[2 * held > len(sets)].view(np.int64)
    return pa.table({"b": members["b"][:1], "core": pa.array([core], pa.list_(pa.int64()))})


def _compare_with_core(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """What each member has in common with its group's core, whose row comes first, and its differences."""
    core = np.zeros(0, np.uint64)
    kinds = dict.fromkeys(("a", "b", "n", "common", "core_size"), pa.int64())
    kinds |= dict.fromkeys(("added", "missing"), pa.list_(pa.int64()))
    for batch in batches:
        rows = []
        for i, own in enumerate(text_shingles(batch["text"], width)):
            a, b = batch["a"][i].as_py(), batch["b"][i].as_py()
            if a is None:
                core = batch["core"][i].values.to_numpy().view(np.uint64)
                continue
            common = len(np.intersect1d(core, own, assume_unique=True))
            parts = (part.view(np.int64) for part in differences(own, core, percent))
            rows.append((a, b, len(own), common, len(core), *parts))
        yield _record_batch(rows, kinds)


def compare_with_cores(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare every member ``a`` of the groups ``b`` with its group's core: ``a, b, n, linked, leader`` and its differences.

    Of two members' differences, those that they don't share bound their similarity from
    below. So the one with the fewest is linked to every other that is near enough to the core.
    """
    texts = docs.select(F.col("doc_id").alias("a"), "text")
    order = Window.partitionBy("b").orderBy(F.xxhash64("a"), "a")
    few = members.withColumn("at", F.row_number().over(order)).where(F.col("at") <= CORE_MEMBERS).select("a", "b")
    n_members = members.count()
    cores = texts.join(bounded(few, n_members), "a").select("b", "text").groupBy("b").applyInArrow(
        lambda group: _core(group, width), CORE_SCHEMA
    )
    dealt, copies = _dealt(members, n_members)
    heads = copies.join(cores, "b").select(F.lit(None).cast("bigint").alias("a"), "b", "copy", F.lit("").alias("text"), "core")
    rows = texts.join(bounded(dealt, n_members), "a").select("a", "b", "copy", "text", F.lit(None).cast("array<bigint>").alias("core"))
    compare = partial(_compare_with_core, width=width, percent=percent)
    compared = saved(map_batches(_hubs_first(rows.union(heads), n_members), compare, COMPARED_SCHEMA), "compared")
    cost = 100 * (F.col("core_size") - F.col("common")) + percent * (F.col("n") - F.col("common"))
    leaders = compared.groupBy("b").agg(F.min(F.struct(cost.alias("cost"), "a")).alias("least"))
    return compared.join(bounded(leaders, n_members), "b").select(
        "a", "b", "n", "common", "added", "missing", F.col("least.a").alias("leader"),
        (cost + F.col("least.cost") <= (100 - percent) * F.col("core_size")).alias("linked"),
    )


def in_pairs(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``classes`` whose ``rep`` is in the pairs ``a, b``.

    Late rounds have few pairs. Their ids are then sent to the classes, so that all
    other classes stay where they are.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct()
    return classes.join(bounded(ids, 2 * pairs.count()), "rep", "left_semi")


def _is_crowded(placed: DataFrame) -> bool:
    """Whether the buckets hold more pairs than if all were small, or one alone holds very many."""
    partners, rows, largest = placed.agg(F.sum(F.col("size") - 1), F.count(F.lit(1)), F.max("size")).first()
    return rows > 0 and (partners > rows * (SMALL_BUCKET - 1) or largest > 8 * SMALL_BUCKET)


def _placed(members: DataFrame) -> DataFrame:
    """``members`` that may be linked to another in their bucket, with its ``size``.

    ``reach`` bounds how many shingles (``n``) a set has that a member is newly linked to there.
    """
    bounds = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("n").alias("least"), F.max(F.when(F.col("open"), F.col("reach"))).alias("most")
    )
    near = "reach >= least and (open or n <= most)"
    return members.join(bounds.where("size > 1 and most is not null"), "bucket").where(near).drop("least", "most")


def _small_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that share enough of their buckets, at least one of them open."""
    sides = [
        members.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in ("rep", "open", "need", "n", "reach")])
        for side in "ab"
    ]
    met = sides[0].join(sides[1], "bucket").where(
        "rep_a < rep_b and (open_a or open_b) and n_a <= reach_b and n_b <= reach_a"
    )
    return met.groupBy(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).agg(
        F.count(F.lit(1)).alias("shared"), F.min(F.least("need_a", "need_b")).alias("need")
    ).where("shared >= need").select("a", "b")


def _new_buckets(compared: DataFrame, percent: int) -> DataFrame:
    """Members that share a difference from the same core, as :func:`link_members` takes them.

    Two sets that add nothing in common only share what the core has too,
    which bounds their sizes. So most have no partner among those that lack the same.
    """
    lacking = F.floor((100 + percent) * F.col("common") / percent) - F.col("n")
    keyed = [
        compared.withColumn("shingle", F.explode(column)).select(
            F.xxhash64("b", F.lit(i), "shingle").alias("bucket"), F.col("a").alias("rep"), F.lit(1).alias("need"),
            "n", (~F.col("linked")).alias("open"), reach.alias("reach"),
        )
        for i, (column, reach) in enumerate([("added", _reach(percent)), ("missing", lacking)])
    ]
    return keyed[0].union(keyed[1])


def _reach(percent: int) -> Column:
    """The most shingles that a set linked to one of ``n`` can have."""
    return F.floor(100 * F.col("n") / percent)


def _grouped(crowded: DataFrame, met: DataFrame) -> DataFrame:
    """``a, b``: every member ``a`` of a crowded bucket with the bucket's group ``b``.

    A group is named by the busiest member that its buckets' busiest members meet, so
    the many buckets of near copies make up few groups.
    """
    busiest = saved(
        crowded.join(sized(met), "rep").groupBy("bucket").agg(F.max(F.struct("met", "rep")).alias("busiest")), "busiest"
    )
    placed = crowded.select("bucket", "rep").join(sized(busiest), "bucket")
    further = placed.groupBy("rep").agg(F.max("busiest")["rep"].alias("b"))
    groups = busiest.select("bucket", F.col("busiest.rep").alias("rep")).join(further, "rep").select("bucket", "b")
    return crowded.join(bounded(groups, busiest.count()), "bucket").select(F.col("rep").alias("a"), "b").distinct()


def link_members(
    docs: DataFrame,
    members: DataFrame,
    *,
    width: int,
    percent: int,
    may_link: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Links ``a, b`` that connect all members of ``members`` as all their links would.

    ``members`` has ``bucket, rep, need, n``: the documents in each bucket, how
    many buckets a document shares with those that it is linked to, if none of these is
    crowded, and the size of its set. ``docs`` has the texts by ``doc_id``. ``may_link`` may drop pairs
    of small buckets that can't be linked before their sets are compared.
    """
    links = docs.sparkSession.createDataFrame([], LINK_SCHEMA)
    members = members.select("bucket", "rep", "need", "n", F.lit(True).alias("open"), _reach(percent).alias("reach"))
    met = None
    for i in range(ROUNDS + 1):
        placed = saved(_placed(members), "members")
        going_on = i < ROUNDS and _is_crowded(placed)
        small = placed.where(F.col("size") <= SMALL_BUCKET) if going_on else placed
        pairs = saved(may_link(saved(_small_pairs(small), "pairs")), "pairs")
        links = links.union(saved(compare_sets(docs, pairs, width, percent), "links"))
        if not going_on:
            return links
        crowded = placed.where(F.col("size") > SMALL_BUCKET)
        if met is None:
            met = saved(crowded.groupBy("rep").agg(F.sum("size").alias("met")), "met")
        grouped = saved(_grouped(crowded, met), "grouped")
        compared = compare_with_cores(docs, grouped, width, percent)
        links = links.union(compared.where("linked and a != leader").select("a", F.col("leader").alias("b")))
        members = _new_buckets(compared, percent)
    return links
