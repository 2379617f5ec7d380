"""Group documents by the overlap of their shingle sets, through adaptive prefixes.

All sets are put in one order, with frequent shingles last. Two linked sets share at
least ``k`` shingles among the first ones of each, for any ``k``, if ``k - 1`` more
shingles are taken than for one. Such a longer prefix meets more documents,
but few of them share ``k`` shingles with it.

1. The shingles of all documents are counted by a part of their hash, in a table of
   fixed size. This only decides the order, and any order gives the same links.
2. Every document lists its longest prefix, and each shingle's holders are counted.
3. From these counts, a document takes the length of prefix that costs least:
   what it meets there, and the share of it that would have to be verified.
4. Documents that share as many prefix shingles as the shorter prefix of the two
   demands are compared on their full sets. Shingles with very many holders go
   through their group's core, as :mod:`wordtally.llm.similar_sets` describes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.near_dedup import set_digest
from wordtally.llm.shingles import text_shingles
from wordtally.llm.similar_sets import SMALL_BUCKET, in_pairs, least_common, link_members
from wordtally.llm.stages import saved
from wordtally.llm.tasks import map_batches
from wordtally.session import read_table

SHINGLE_WORDS = 4
#: Links need an intersection of at least this many hundredths of the union.
THRESHOLD_PERCENT = 85
#: The most shared prefix shingles that a document may demand.
MOST_MATCHES = 4
#: Cost of verifying a pair against that of meeting it in a prefix.
VERIFY_COST = 20

#: Shingles are counted by so many leading bits of their hashes, and the counts are
#: summed up in blocks of so many.
CELL_BITS = 22
BLOCK = 4096

COUNTS_SCHEMA = "block int, counts binary"
PREFIX_SCHEMA = "doc_id bigint, n_shingles bigint, set_id binary, prefix array<bigint>, single int"


def prefix_sizes(n: int) -> tuple[int, int]:
    """How many of ``n`` shingles are in the prefixes for one match and for the most matches."""
    shared = least_common(n, THRESHOLD_PERCENT)
    return n - shared + 1, n - shared + min(shared, MOST_MATCHES)


def cells(shingles: np.ndarray) -> np.ndarray:
    """Where each shingle is counted."""
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.intp)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2**CELL_BITS, np.uint32)
    for batch in batches:
        for shingles in text_shingles(batch["text"], SHINGLE_WORDS):
            np.add.at(counts, cells(shingles), 1)
    blocks = [block.tobytes() for block in counts.reshape(-1, BLOCK)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array(blocks)], names=["block", "counts"])


def _sum_blocks(block: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK, np.uint64)
    for counts in block["counts"]:
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    # Logarithms keep the order of all but nearly equal counts in two bytes.
    shares = np.log2(total + 1.0).astype(np.float16).tobytes()
    return pa.table({"block": block["block"][:1], "counts": pa.array([shares])})


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How frequent the shingles of each cell are in all documents, on a logarithmic scale.

    Cells hold several shingles each, but a frequent one stands out from the others' sum.
    The table is as large for any number of documents.
    """
    counts = map_batches(docs.select("text"), _count_cells, COUNTS_SCHEMA)
    found = counts.groupBy("block").applyInArrow(_sum_blocks, COUNTS_SCHEMA).toArrow().sort_by("block")
    return np.frombuffer(b"".join(found["counts"].to_pylist()), np.float16) if len(found) else np.zeros(2**CELL_BITS, np.float16)


def rare_first(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """A sorted set by the frequency of its shingles."""
    return shingles[np.argsort(frequencies[cells(shingles)], kind="stable")]


def _prefixes(batches: Iterator[pa.RecordBatch], frequencies: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_ids, prefixes, singles = [], [], [], []
        for shingles in text_shingles(batch["text"], SHINGLE_WORDS):
            single, longest = prefix_sizes(len(shingles))
            sizes.append(len(shingles))
            set_ids.append(set_digest(shingles) if len(shingles) else None)
            prefixes.append(rare_first(shingles, frequencies)[:longest].view(np.int64))
            singles.append(single)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()),
             pa.array(prefixes, pa.list_(pa.int64())), pa.array(singles, pa.int32())],
            names=["doc_id", "n_shingles", "set_id", "prefix", "single"],
        )


def chosen_prefixes(classes: DataFrame) -> DataFrame:
    """``bucket, rep, need, n``: the shared shingles in each document's prefix, and how many it demands.

    A shingle that comes ``i`` places after the prefix for one match is in
    those for ``i + 1`` matches and more.
    """
    listed = classes.select("rep", "single", F.posexplode("prefix").alias("at", "bucket")).select(
        "rep", "bucket", F.greatest(F.lit(1), F.col("at") - F.col("single") + 2).alias("level")
    )
    held = listed.groupBy("bucket").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = saved(listed.join(held, "bucket"), "prefixes")
    # A crowded shingle's holders meet their group's core only.
    met = F.least("holders", F.lit(SMALL_BUCKET))
    costs = [
        F.struct((F.sum(F.when(F.col("level") <= k, met).otherwise(0)) * (1 + VERIFY_COST / k)), F.lit(k).alias("need"))
        for k in range(1, MOST_MATCHES + 1)
    ]
    # Small sets have no prefix for more matches than they share with others.
    best = shared.groupBy("rep").agg(F.array(*costs).alias("costs")).join(
        classes.select("rep", F.col("n_shingles").alias("n"), F.least(F.size("prefix") - F.col("single") + 1, F.lit(MOST_MATCHES)).alias("most")), "rep"
    ).select("rep", "n", F.array_min(F.slice("costs", F.lit(1), F.col("most")))["need"].alias("need"))
    return shared.join(best, "rep").where("level <= need").select("bucket", "rep", "need", "n")


def promising_pairs(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that share enough of their prefixes to be linked.

    All else that two sets share comes after the prefix of the one whose prefix ends first.
    """
    met = in_pairs(classes, pairs)
    for side in "ab":
        pairs = pairs.join(met.select(
            F.col("rep").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("prefix").alias(f"prefix_{side}")
        ), side)
    later = F.greatest(*[F.col(f"n_{side}") - F.size(f"prefix_{side}") for side in "ab"])
    most = F.size(F.array_intersect("prefix_a", "prefix_b")) + later
    enough = (100 + THRESHOLD_PERCENT) * most >= THRESHOLD_PERCENT * (F.col("n_a") + F.col("n_b"))
    return pairs.where(enough).select("a", "b")


def similar_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that each document reaches by links.

    Texts without words (null and empty ones too) have an empty set and are linked
    with nothing. With fewer than four words, the whole sequence is the one
    shingle. Rows that repeat an id are one node and share its component; a row
    without an id is linked with nothing. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    prefixes = partial(_prefixes, frequencies=shingle_frequencies(docs))
    listed = saved(map_batches(docs, prefixes, PREFIX_SCHEMA), "prefixes")
    usable = listed.where("set_id is not null and doc_id is not null")
    smallest = usable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    classes = saved(
        usable.join(smallest, ["set_id", "doc_id"]).dropDuplicates(["set_id"]).withColumnRenamed("doc_id", "rep"), "classes"
    )
    links = link_members(
        docs, chosen_prefixes(classes), width=SHINGLE_WORDS, percent=THRESHOLD_PERCENT,
        may_link=lambda pairs: promising_pairs(classes, pairs),
    )
    components = connected_components(links)
    labels = classes.select("set_id", "rep").join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component")
    )
    return listed.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its group of documents that overlap by 85% or more."""
    return similar_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
