"""A Merkle manifest of a dataset, with proofs for single rows.

Every row is a leaf, the hash of its columns. The leaves of each group (a
source) form a tree with 16 children to a node, and the roots of all groups,
ordered by group, form another such tree, whose root stands for the dataset.

The manifest keeps only every second level of a tree. A stored node thus stands
for an aligned block of up to 256 nodes of the stored level below it, and the
level in between is worked out again from that block when a proof needs it.
Proofs go from the top down: a block's nodes get the siblings within the block,
followed by those that the block's own node has further up.

Leaves get their places from a distributed sort, and blocks are the largest unit
that meets in one task, so a group may hold any share of all rows. Everything runs
as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.stages import saved
from wordtally.operators.aggregate import with_position
from wordtally.operators.joins import sized
from wordtally.session import scratch_path

#: Children of a node.
FANOUT = 16
#: Nodes of one stored level below a node of the next: two levels' worth.
BLOCK = FANOUT**2

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: ``left`` and ``right`` hold the joined hashes of the siblings on either side.
STEPS_TYPE = "array<struct<left:string,right:string>>"


def row_hash(columns: Sequence[str]) -> Column:
    """The SHA-256 (hex) of a row: of each column its length in bytes, a colon and its value, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def _joined_hash(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, n, block, nodes, parents``: aligned blocks of one stored level, with the level above made again."""
    members = F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "n", "pos")])
    grouped = nodes.groupBy("tree", "n", F.expr(f"pos div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(members)).alias("nodes")
    )
    runs = F.sequence(F.lit(0), F.expr(f"(size(nodes) - 1) div {FANOUT}").cast("int"))
    return grouped.withColumn(
        "parents", F.transform(runs, lambda i: _joined_hash(F.slice(F.col("nodes")["hash"], i * FANOUT + 1, FANOUT)))
    )


def _level_above(nodes: DataFrame) -> DataFrame:
    """The next stored level: ``tree, n, pos, hash``."""
    top = F.when(F.col("n") <= FANOUT, F.col("parents")[0]).otherwise(_joined_hash(F.col("parents")))
    return _blocks(nodes).select(
        "tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("pos"), top.alias("hash")
    )


def _write_tree(nodes: DataFrame, path: str) -> DataFrame:
    """Write the stored levels above ``nodes``; returns ``tree, hash``, the root of each tree."""
    spark = nodes.sparkSession
    level, roots = 0, nodes.where("n = 1").select("tree", "hash")
    while not nodes.where("n > 1").isEmpty():
        level += 2
        _level_above(nodes.where("n > 1")).write.parquet(f"{path}/level={level}")
        nodes = spark.read.parquet(f"{path}/level={level}")
        roots = roots.union(nodes.where("n = 1").select("tree", "hash"))
    return roots


def write_manifest(
    rows: DataFrame,
    path: str,
    *,
    group_col: str = "source",
    id_col: str = "doc_id",
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> None:
    """Write the manifest of ``rows`` to the new folder ``path``.

    Leaves ascend by ``id_col`` within their group, then by hash, so neither the
    order nor the partitioning of the rows matters. Null groups and ids come first.
    Rows that repeat are leaves of their own. An empty table has a manifest without a root.
    """
    leaves = saved(
        rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), row_hash(columns).alias("hash")),
        "leaves",
    )
    placed = saved(with_position(leaves.withColumn("key", F.struct("group", "id", "hash")), "key").drop("key"), "placed")
    groups = placed.groupBy("group").agg(F.min("pos").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = saved(with_position(groups, "group", "tree").withColumnRenamed("group", "of"), "groups")
    nodes = placed.join(sized(trees), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "n", (F.col("pos") - F.col("first")).alias("pos"), "hash", "id"
    )
    spark = rows.sparkSession
    nodes.write.parquet(f"{path}/rows/level=0")
    roots = _write_tree(spark.read.parquet(f"{path}/rows/level=0"), f"{path}/rows")
    top = roots.select(
        F.lit(1).cast("bigint").alias("tree"), F.lit(trees.count()).cast("bigint").alias("n"),
        (F.col("tree") - 1).alias("pos"), "hash",
    )
    top.write.parquet(f"{path}/groups/level=0")
    root = _write_tree(spark.read.parquet(f"{path}/groups/level=0"), f"{path}/groups")
    root.select("hash").write.parquet(f"{path}/root")


def manifest_root(spark: SparkSession, path: str) -> str | None:
    """The hash that stands for the whole dataset; none if it has no rows."""
    row = spark.read.schema("hash string").parquet(f"{path}/root").first()
    return row["hash"] if row else None


def _siblings(hashes: Column, place: Column) -> Column:
    """One step of a proof: what comes before and after ``place`` in its run."""
    return F.struct(
        F.array_join(F.slice(hashes, 1, place), "").alias("left"),
        F.array_join(F.slice(hashes, place + 2, FANOUT), "").alias("right"),
    )


def _with_steps(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` of a tree's stored level with their ``steps``, given those of the stored level ``above``.

    The level between the two only exists within its block's row.
    """
    above = above.select("tree", F.col("pos").alias("block"), "subroot", "steps")
    runs = _blocks(nodes).join(above, ["tree", "block"]).select(
        "tree", "n", "nodes", "subroot", "parents", "steps", F.posexplode("parents").alias("run", "parent")
    )
    further = F.when(F.col("n") > FANOUT, F.array(_siblings(F.col("parents"), F.col("run"))))
    members = runs.select(
        "tree", "n", "subroot",
        F.concat(F.coalesce(further, F.array().cast(STEPS_TYPE)), "steps").alias("steps"),
        F.slice("nodes", F.col("run") * FANOUT + 1, FANOUT).alias("members"),
    ).select("tree", "n", "subroot", "steps", F.col("members")["hash"].alias("run"), F.posexplode("members").alias("at", "node"))
    steps = F.concat(F.array(_siblings(F.col("run"), F.col("at"))), "steps").alias("steps")
    return members.select("tree", "n", "node.*", "subroot", steps)


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The last of ``levels``, which come from the highest down, with ``subroot`` and ``steps``.

    ``roots`` has both for each tree: its root, and the steps from there on.
    """
    found = None
    for nodes in levels:
        alone = nodes.where("n = 1").join(sized(roots), "tree")
        if found is None:
            found = alone
        else:
            found = _with_steps(nodes.where("n > 1"), saved(found, "steps")).unionByName(alone)
    return found


def _levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The stored levels of the trees at ``path``, from the highest down; the lowest one may be empty."""
    found = {0} | {r["level"] for r in spark.read.parquet(path).select("level").distinct().collect()}
    return [spark.read.parquet(f"{path}/level={level}") for level in sorted(found, reverse=True)]


def _received(leaves: DataFrame, copy: DataFrame) -> DataFrame:
    """``leaves`` with ``received``: the hash of the row with the same id in ``copy``, null if there is none.

    Where rows repeat an id, one that equals the leaf is taken if the copy has it.
    """
    same = copy.select(F.col("id").alias("same_id"), F.col("hash").alias("same_hash")).distinct()
    other = copy.groupBy(F.col("id").alias("other_id")).agg(F.min("hash").alias("other_hash"))
    is_same = F.col("id").eqNullSafe(F.col("same_id")) & (F.col("hash") == F.col("same_hash"))
    return leaves.join(same, is_same, "left").join(other, F.col("id").eqNullSafe(F.col("other_id")), "left").select(
        *leaves.columns, F.coalesce("same_hash", "other_hash").alias("received")
    )


def proofs(spark: SparkSession, path: str, copy: DataFrame | None = None) -> DataFrame:
    """``id, hash, subroot, steps`` for every leaf of the manifest at ``path``.

    ``subroot`` is the root of the leaf's group. ``steps`` lead from the leaf
    to the dataset's root: hashing the left siblings, the hash so far and the
    right siblings gives the next node. With ``copy`` (``id, hash``) comes
    ``received``, as :func:`_received` finds it.
    """
    nothing = F.array().cast(STEPS_TYPE).alias("steps")
    whole = spark.range(1, 2).select(F.col("id").alias("tree"), F.lit(None).cast("string").alias("subroot"), nothing)
    groups = _descend(_levels(spark, f"{path}/groups"), whole)
    roots = saved(groups.select((F.col("pos") + 1).alias("tree"), F.col("hash").alias("subroot"), "steps"), "subroots")
    *upper, leaves = _levels(spark, f"{path}/rows")
    if copy is not None:
        leaves = _received(leaves, copy)
    return _descend([*upper, leaves], roots).drop("tree", "n", "pos")


def siblings(steps: Column) -> Column:
    """All hashes of a proof joined, from the leaf's run up to the root's."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verify_copy(
    rows: DataFrame,
    copy: DataFrame,
    *,
    group_col: str = "source",
    id_col: str = "doc_id",
    columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Check each row of ``copy`` against the manifest of ``rows``, one result per row of ``rows``.

    Returns ``id_col, leaf, subroot, root, proof_sha256, folded_root, verified``. A row is
    verified if its hash in the copy leads to the root of ``rows``. One that the copy
    lacks has no ``folded_root`` and isn't. Rows that only the copy has aren't
    listed; the roots of both manifests differ then. Empty tables give no rows.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "manifest")
    write_manifest(rows, path, group_col=group_col, id_col=id_col, columns=columns)
    received = saved(copy.select(F.col(id_col).alias("id"), row_hash(columns).alias("hash")), "received")
    root = F.lit(manifest_root(spark, path))
    checked = proofs(spark, path, received).select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", root.alias("root"),
        F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"),
        F.when(F.col("received").isNotNull(), fold(F.col("received"), F.col("steps"))).alias("folded_root"),
    )
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
