"""Rank documents for queries by the words they share, in whole numbers.

1. Every document is reduced to its length and its counts of the queries' terms.
2. The counts of all documents give each term's weight.
3. Documents are taken in blocks. For each query, a bitmap of its terms gives
   every document of the block a mask of those that it holds, and documents with
   the same mask form a group. A group's score is at most the sum of what its terms give
   in this block at best. Groups are scored from the highest such bound down,
   until the next one lies below the worst document that is still ranked.
4. Each task keeps the best documents of each query, and these are ranked together.

Queries are taken in passes of bounded size, since each task holds those of a pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.contamination import words
from wordtally.llm.stages import saved
from wordtally.llm.tasks import map_batches
from wordtally.operators.joins import sized
from wordtally.session import read_table

#: Documents to return for each query.
BEST = 50
#: Terms of all queries in one pass, about; a single query isn't split.
PASS_TERMS = 100_000
#: Numbers in the table of terms by documents that a task holds at a time.
CELLS = 16_000_000

#: ASCII letters in lower case, digits and bytes of other characters stay; the rest is space.
_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())

COUNTS_SCHEMA = "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"
FOUND_SCHEMA = "query bigint, doc_id bigint, score bigint"


def _count_terms(batches: Iterator[pa.RecordBatch], terms: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The length of each text in terms, and how often it holds each of ``terms``."""
    for batch in batches:
        lengths, found, counts = [], [], []
        for text in batch["text"].cast(pa.binary()).to_pylist():
            held = Counter((text or b"").translate(_TERM_BYTES).split())
            known = held.keys() & terms.keys()
            lengths.append(held.total())
            found.append([terms[term] for term in known])
            counts.append([held[term] for term in known])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
             pa.array(counts, pa.list_(pa.int64()))],
            names=["doc_id", "n", "terms", "counts"],
        )


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their ids; of equal ones, those with the smallest ids."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return ids[order], scores[order]


def search_block(
    ids: np.ndarray, gains: np.ndarray, weights: np.ndarray, held: tuple[np.ndarray, np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents among those ``held`` and those of one block.

    ``gains`` has a row for each term of the query and a column for each
    document; a term adds its weight times its gain.
    """
    bits = np.packbits(gains > 0, axis=0)
    width = -(-len(bits) // 8) * 8
    masks = np.zeros((len(ids), width), np.uint8)
    masks[:, : len(bits)] = bits.T
    distinct, group = np.unique(masks.view(np.uint64 if width == 8 else f"V{width}")[:, 0], return_inverse=True)
    matched = np.unpackbits(distinct.view(np.uint8).reshape(-1, width), axis=1, count=len(gains))
    bounds = (matched @ (weights * gains.max(axis=1)))[group]
    order = np.argsort(-bounds, kind="stable")
    begin, step = 0, k
    while begin < len(order):
        least = held[1][-1] if len(held[1]) == k else 1
        step = min(step, np.searchsorted(-bounds[order[begin:]], -least, side="right"))
        if not step:
            break
        chosen = order[begin : begin + step]
        scores = weights @ gains[:, chosen]
        held = best_first(np.concatenate([held[0], ids[chosen]]), np.concatenate([held[1], scores]), k)
        begin, step = begin + step, 2 * step
    return held


def _search(
    batches: Iterator[pa.RecordBatch],
    queries: dict[int, np.ndarray],
    weights: np.ndarray,
    n_docs: int,
    n_terms: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query."""
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    best = dict.fromkeys(queries, nothing)
    for whole in batches:
        rows = max(1, CELLS // len(weights))
        for batch in (whole.slice(i, rows) for i in range(0, len(whole), rows)):
            ids, n = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
            column = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
            counts = batch["counts"].flatten().to_numpy()
            length = 100 - 50 + 50 * n * n_docs // n_terms
            gains = np.zeros((len(weights), len(ids)), np.int64)
            gains[batch["terms"].flatten().to_numpy(), column] = (
                1_000_000_000 * counts // (1000 * counts + 20 * length[column])
            )
            for query, terms in queries.items():
                best[query] = search_block(ids, gains[terms], weights[terms], best[query], k)
    for query, (ids, scores) in best.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"]
        )


def _search_pass(docs: DataFrame, queries: dict[int, list[str]], k: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of every task for these queries."""
    terms = {term: i for i, term in enumerate(sorted({t for held in queries.values() for t in held}))}
    encoded = {term.encode(): i for term, i in terms.items()}
    counted = saved(map_batches(docs, partial(_count_terms, terms=encoded), COUNTS_SCHEMA), "counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the pass, however large the corpus is.
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(terms), np.int64)
    for term, df in holders:
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    numbered = {query: np.array([terms[t] for t in held]) for query, held in queries.items()}
    search = partial(_search, queries=numbered, weights=weights, n_docs=n_docs, n_terms=max(1, n_terms), k=k)
    return saved(map_batches(counted.where("doc_id is not null"), search, FOUND_SCHEMA), "found")


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` best rows for each value of ``keys``, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    *,
    k: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_col: str = "text",
) -> DataFrame:
    """``query_id_col, rank, doc_id, score``: the ``k`` highest-scoring documents for each query.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
    lower-cased. Only scores above 0 count; equal ones rank by ascending id. Null
    texts have no terms. Queries without terms find nothing, and rows that repeat a query's id
    add their terms to it. Documents without an id count for the weights but aren't ranked;
    rows that repeat an id rank each for itself. Empty tables give no rows.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.explode(words(F.col(query_col))).alias("term")).distinct()
    asked = saved(asked.groupBy("id").agg(F.collect_list("term").alias("terms")), "queries")
    n_passes = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS)
    asked = saved(
        asked.select("id", "terms", F.monotonically_increasing_id().alias("query")).withColumn(
            "pass", F.pmod(F.xxhash64("query"), F.lit(max(1, n_passes)))
        ),
        "passes",
    )
    found = docs.sparkSession.createDataFrame([], FOUND_SCHEMA)
    for i in range(n_passes):
        part = {r["query"]: r["terms"] for r in asked.where(F.col("pass") == i).collect()}
        if part:
            found = found.union(_search_pass(docs, part, k))
    # Ranked in groups of tasks first, so no task gets all that was found for a query.
    groups = math.isqrt(found.count() // (k * max(1, asked.count()))) + 1
    some = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups))), k, "query", "part")
    return _ranked(some.drop("part", "rank"), k, "query").join(sized(asked.select("query", "id")), "query").select(
        F.col("id").alias(query_id_col), "rank", "doc_id", "score"
    )


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best rows of ``documents`` for the text of each item of ``benchmark``."""
    return search(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
