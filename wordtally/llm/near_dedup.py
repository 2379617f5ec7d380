"""Near-duplicate documents through SetSketch registers.

A document is the set of its five-word shingles. Every register of its sketch
holds the smallest of one hash over that set, on an exponential scale and cut
off at both ends. Registers of a union are the larger ones of its parts, and
two documents agree in a register about as often as their sets overlap.

1. Documents with equal sets form a class, represented by its smallest id.
2. Registers are taken in bands; classes that agree in a whole band share a bucket.
3. A pair's overlap is estimated from both sketches by maximum likelihood, and
   if it may reach the threshold, it is confirmed on the full sets. In crowded
   buckets, members are compared with their group's core, as
   :mod:`wordtally.llm.similar_sets` describes.
4. Confirmed links give connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.shingles import text_shingles
from wordtally.llm.similar_sets import in_pairs, link_members
from wordtally.llm.stages import saved
from wordtally.llm.tasks import map_batches
from wordtally.operators.joins import bounded
from wordtally.session import read_table

SHINGLE_WORDS = 5
#: Links need an intersection of at least this many hundredths of the union.
THRESHOLD_PERCENT = 75

#: A pair at the threshold misses all 40 bands of 5 registers with probability 2e-5.
BANDS = 40
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
#: Registers are whole logarithms to this base, from 0 to the largest.
BASE = 1.001
LARGEST = 2**16 - 1
RATE = 20.0
#: How far an estimate may fall short of the threshold: five standard deviations.
SLACK = 0.16

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**32, (2, REGISTERS, 1), dtype=np.uint32) | np.uint32(1)

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_id binary, registers binary"


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for begin in range(0, len(short), 1024):
        x = short[begin : begin + 1024] * _SEEDS[0]
        x ^= x >> np.uint32(15)
        x *= _SEEDS[1]
        x ^= x >> np.uint32(16)
        np.minimum(smallest, x.min(axis=1), out=smallest)
    exponential = -np.log1p(-(smallest + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def estimate_overlap(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood estimates of the Jaccard similarity of pairs of sets.

    ``a`` and ``b`` hold one sketch per row. The likelihood of the numbers of
    registers that are larger in one, larger in the other, and equal has a
    single peak between no overlap and one set inside the other, which is
    found by bisecting on its slope.
    """
    share = size_a / (size_a + size_b)
    more_a, more_b = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - more_a - more_b
    q, scale = (BASE - 1) / BASE, np.log(BASE)
    low = np.zeros(len(share))
    high = np.minimum(share / (1 - share), (1 - share) / share)
    for _ in range(25):
        j = (low + high) / 2
        only_a, only_b = share - (1 - share) * j, 1 - share - share * j
        p_a, p_b = -np.log1p(-q * only_a) / scale, -np.log1p(-q * only_b) / scale
        slope_a, slope_b = -(1 - share) * q / scale / (1 - q * only_a), -share * q / scale / (1 - q * only_b)
        tiny = 1e-12
        slope = (
            more_a * slope_a / np.maximum(p_a, tiny)
            + more_b * slope_b / np.maximum(p_b, tiny)
            - equal * (slope_a + slope_b) / np.maximum(1 - p_a - p_b, tiny)
        )
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def set_digest(shingles: np.ndarray) -> bytes:
    """The name of a shingle set: equal sets, and in effect only they, share it."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_ids, registers = [], [], []
        for shingles in text_shingles(batch["text"], SHINGLE_WORDS):
            sizes.append(len(shingles))
            set_ids.append(set_digest(shingles) if len(shingles) else None)
            registers.append(sketch(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()), pa.array(registers, pa.binary())],
            names=["doc_id", "n_shingles", "set_id", "registers"],
        )


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose estimated similarity may reach the threshold."""
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            for c in ("registers_a", "registers_b")
        )
        size_a, size_b = batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
        if len(a):
            close = estimate_overlap(a, b, size_a, size_b) >= THRESHOLD_PERCENT / 100 - SLACK
            yield batch.select(["a", "b"]).filter(pa.array(close))


def close_pairs(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose sketches may belong to linked sets."""
    met = in_pairs(classes, pairs)
    n_sketches = 2 * pairs.count()
    for side in "ab":
        sketches = met.select(
            F.col("rep").alias(side), F.col("n").alias(f"size_{side}"), F.col("registers").alias(f"registers_{side}")
        )
        pairs = pairs.join(bounded(sketches, n_sketches, 2 * REGISTERS + 64), side)
    return map_batches(pairs, _may_link, "a bigint, b bigint")


def shared_bands(classes: DataFrame) -> DataFrame:
    """``bucket, rep, need, n``: each document once for every band of its sketch."""
    size = 2 * BAND_REGISTERS
    bands = F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", 1 + i * size, size)) for i in range(BANDS)
    ])
    return classes.select(F.explode(bands).alias("bucket"), "rep", F.lit(1).alias("need"), "n")


def near_dedup(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the smallest id that each document reaches by links.

    Texts without words (null and empty ones too) have an empty set, are linked
    with nothing and stay. With fewer than five words, the whole sequence is
    the one shingle. Rows that repeat an id are one node and share its
    component; a row without an id is linked with nothing and stays. An empty
    table gives no rows.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(map_batches(docs, _sketch_texts, SKETCH_SCHEMA), "sketches")
    usable = sketches.where("set_id is not null and doc_id is not null")
    # Equal sets have equal sizes and registers, so any row's will do.
    classes = saved(
        usable.groupBy("set_id").agg(
            F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")
        ),
        "classes",
    )
    links = link_members(
        docs, shared_bands(classes), width=SHINGLE_WORDS, percent=THRESHOLD_PERCENT,
        may_link=lambda pairs: close_pairs(classes, pairs),
    )
    components = connected_components(links)
    labels = classes.select("set_id", "rep").join(components.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component")
    )
    found = sketches.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def dedup_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its group of near copies."""
    return near_dedup(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
