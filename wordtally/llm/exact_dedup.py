"""Exact deduplication through a minimal perfect hash of known text digests.

Every text is reduced to its SHA-256 digest. The digests known to repeat form
the history: they are split into shards, and each shard gets a minimal perfect
hash whose slots hold the full digest, the document that stays (the winner)
and the group's size. A document is looked up by its digest, and counts as a
repeat only if all 32 bytes in the slot agree, since a perfect hash also sends
unknown keys to some slot. Digests outside the history group among themselves.

Lookups stream through each task with one shard in memory at a time. A shard
that a much-copied text would overload is replicated, and its lookups are
dealt over the replicas, so no group of copies has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tasks import map_batches, share_package
from wordtally.session import read_table, scratch_path

#: The most digests one shard's hash may hold; a shard is one row of the index.
SHARD_DIGESTS = 65_536
#: Shards per shuffle partition, so that partitions come out even.
SHARDS_PER_PARTITION = 8
#: Stored in a slot whose group has no row with an id.
NO_ID = -(2**63)

INDEX_SCHEMA = "shard bigint, seeds binary, digests binary, winners binary, sizes binary"
ANSWER_SCHEMA = "doc_id bigint, digest binary, keep_id bigint, group_size bigint"


def digest_words(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Binary SHA-256 digests as an array of four 64-bit words each."""
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, 4)


def slot_of(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The slot of each digest: its bucket's seed either moves it or names the slot."""
    n = np.uint64(seeds[0])
    seed = seeds[1:][(words[:, 0] % np.uint64(len(seeds) - 1)).astype(np.int64)]
    return np.where(seed < 0, -seed - 1, moved_slot(words, seed.astype(np.uint64), n))


def moved_slot(words: np.ndarray, seed: np.ndarray, n: np.uint64) -> np.ndarray:
    """Where ``seed`` sends each digest; high bits are used, as low ones move in step."""
    return (((words[:, 1] + seed * (words[:, 2] | np.uint64(1))) >> np.uint64(20)) % n).astype(np.int64)


def perfect_hash(words: np.ndarray) -> np.ndarray:
    """Seeds of a minimal perfect hash over distinct digests: ``n`` keys, ``n`` slots.

    Keys fall into about n/2 buckets. From the largest bucket down, the first
    seed is taken that sends all its keys to free slots; a bucket of one key
    names a free slot outright, as a negative seed. The first entry is ``n``.
    """
    n = len(words)
    n_buckets = n // 2 + 1
    bucket = (words[:, 0] % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=n_buckets)
    first = np.cumsum(sizes) - sizes
    seeds = np.zeros(n_buckets + 1, dtype=np.int64)
    seeds[0] = n
    taken = np.zeros(n, dtype=bool)
    shared = [b for b in np.argsort(-sizes, kind="stable") if sizes[b] > 1]
    for b in shared:
        keys = words[order[first[b] : first[b] + sizes[b]]]
        start = 0
        while True:
            tries = np.arange(start, start + 64, dtype=np.uint64)[:, None]
            slots = moved_slot(keys, tries, np.uint64(n))
            ranked = np.sort(slots, axis=1)
            fits = ~taken[slots].any(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1)
            if fits.any():
                hit = int(np.argmax(fits))
                seeds[b + 1] = start + hit
                taken[slots[hit]] = True
                break
            start += 64
    alone = np.flatnonzero(sizes == 1)
    seeds[alone + 1] = -np.flatnonzero(~taken)[: len(alone)] - 1
    return seeds


def _index_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
    words = digest_words(group["digest"])
    seeds = perfect_hash(words)
    by_slot = np.argsort(slot_of(words, seeds))
    winners = pc.fill_null(group["keep_id"], NO_ID).to_numpy()
    sizes = group["group_size"].to_numpy()
    return pa.table({
        "shard": [key[0].as_py()],
        "seeds": [seeds.tobytes()],
        "digests": [words[by_slot].tobytes()],
        "winners": [winners[by_slot].tobytes()],
        "sizes": [sizes[by_slot].astype(np.int64).tobytes()],
    })


def _lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer lookups; rows come ordered by cell, its index row (if any) first."""
    cell_held, seeds, digests, winners, sizes = None, None, None, None, None
    for batch in batches:
        shard, copy = (batch[c].to_numpy(zero_copy_only=False) for c in ("shard", "copy"))
        is_index = batch["seeds"].is_valid().to_numpy(zero_copy_only=False)
        new = np.ones(len(shard), dtype=bool)
        new[1:] = (shard[1:] != shard[:-1]) | (copy[1:] != copy[:-1]) | (is_index[1:] != is_index[:-1])
        starts = np.flatnonzero(new)
        for begin, end in zip(starts, [*starts[1:], len(shard)]):
            cell = (shard[begin], copy[begin])
            if is_index[begin]:
                cell_held = cell
                seeds, winners, sizes = (
                    np.frombuffer(batch[c][begin].as_py(), dtype=np.int64) for c in ("seeds", "winners", "sizes")
                )
                digests = np.frombuffer(batch["digests"][begin].as_py(), dtype="<u8").reshape(-1, 4)
                continue
            rows = batch.slice(begin, end - begin)
            keep, size = np.zeros(end - begin, np.int64), np.zeros(end - begin, np.int64)
            known = np.zeros(end - begin, dtype=bool)
            if cell == cell_held:
                words = digest_words(rows["digest"])
                slots = slot_of(words, seeds)
                known = (digests[slots] == words).all(axis=1)
                keep, size = winners[slots], sizes[slots]
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"],
                    rows["digest"],
                    pa.array(keep, mask=~known),
                    pa.array(size, mask=~known),
                ],
                names=["doc_id", "digest", "keep_id", "group_size"],
            )


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, digest``: the SHA-256 of each whole text, null taken as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size``: the largest id and the number of rows per digest."""
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )


def lookup_history(digests: DataFrame, history: DataFrame) -> DataFrame:
    """Resolve ``digests`` (``doc_id, digest``) against ``history`` (as :func:`digest_groups`).

    Returns ``doc_id, digest, keep_id, group_size``; the last two are null for
    a digest that the history doesn't hold.
    """
    spark = digests.sparkSession
    share_package(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows, n_known = digests.count(), history.count()
    n_shards = max(n_parts * SHARDS_PER_PARTITION, n_known // (SHARD_DIGESTS // 2) + 1)
    shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")
    # A shard with over twice the mean number of lookups gets replicas. There
    # can be at most half as many of these as shards, so the table is small.
    fair = max(1, 2 * n_rows // n_shards)
    crowded = (
        digests.groupBy(shard)
        .agg(F.ceil(F.count(F.lit(1)) / fair).cast("int").alias("copies"))
        .where("copies > 1")
    )
    index = (
        history.select(shard, "digest", "keep_id", "group_size")
        .groupBy("shard")
        .applyInArrow(_index_shard, INDEX_SCHEMA)
        .join(F.broadcast(crowded), "shard", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1)))
        .drop("copies")
    )
    lookups = digests.select("doc_id", "digest", shard).join(F.broadcast(crowded), "shard", "left")
    lookups = lookups.select(
        "doc_id", "digest", "shard",
        F.pmod(F.xxhash64("doc_id"), F.coalesce("copies", F.lit(1))).cast("int").alias("copy"),
    )
    cells = (
        index.unionByName(lookups, allowMissingColumns=True)
        .repartition(n_parts, "shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("seeds").isNull())
    )
    return map_batches(cells, _lookup, ANSWER_SCHEMA)


def exact_dedup(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", history: DataFrame | None = None
) -> DataFrame:
    """Which document stays for each text: ``doc_id, digest, keep_id, group_size, kept``.

    Without ``history``, the digests that repeat within ``docs`` are the
    history, and the largest id of each text stays. With one (the groups of
    earlier deliveries, as :func:`digest_groups` gives them), documents whose
    text it holds are repeats of its winner, and the others are deduplicated
    among themselves.

    Null texts count as empty. Rows that repeat an id are kept or dropped
    together. Rows without an id lose to any row with one; if a text has only
    such rows, its ``keep_id`` is null and they are all kept. An empty table
    gives no rows.
    """
    path = scratch_path(docs.sparkSession, "digests")
    text_digests(docs, id_col, text_col).write.parquet(path)
    return _resolve(docs.sparkSession.read.parquet(path), history)


def _resolve(digests: DataFrame, history: DataFrame | None) -> DataFrame:
    if history is not None:
        found = lookup_history(digests, history)
        known = found.where(F.col("group_size").isNotNull())
        fresh = _resolve(found.where(F.col("group_size").isNull()).select("doc_id", "digest"), None)
        known = known.withColumn("kept", F.lit(False))
        return known.unionByName(fresh)
    found = lookup_history(digests, digest_groups(digests).where("group_size > 1"))
    single = F.col("group_size").isNull()
    keep = F.when(single, F.col("doc_id")).when(F.col("keep_id") != NO_ID, F.col("keep_id"))
    return found.select(
        "doc_id",
        "digest",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
    )


def dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with the id of the row that stays for its text."""
    found = exact_dedup(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
