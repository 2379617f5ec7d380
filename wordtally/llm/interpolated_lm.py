"""Score texts with a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of three estimates: how often it
followed its predecessor, how often it occurred at all, and a constant for
words never seen. The mixture depends on how frequent the predecessor is, as
only frequent contexts give reliable bigrams. Its weights are learned by
expectation-maximisation on a fold of the training documents whose counts are
deleted from the estimates.

Every pair of neighbouring words in the training texts is counted, however
rare, in a distributed table that grows with the corpus. Each pair's score is
worked out once there and joined to the places where the pair occurs. The most
frequent pairs, a bounded number, are also sent to the tasks, which settle them
where their text is read; all others go through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.language_id import fold
from wordtally.llm.shingles import mix, text_steps, word_hashes
from wordtally.llm.stages import saved
from wordtally.llm.tasks import map_batches
from wordtally.session import read_table

#: Pairs with at least this share of all tokens have their scores sent to all tasks.
FREQUENT_SHARE = 1 / 2**20
EM_ROUNDS = 60

#: The token that ends every text, and so comes before the first word of the next.
END = np.uint64(0x5EED0FE2D)

PAIR_SCHEMA = "before bigint, word bigint, n bigint, n_deleted bigint"
TOKEN_SCHEMA = "doc_id bigint, pair bigint, n_tokens bigint, n_known bigint, base double, score double"


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, predecessor of each token, tokens, row of each)``, an end token after each text."""
    for first, data, text_ends in text_steps(texts):
        words, upto = word_hashes(data, text_ends)
        sizes = np.diff(upto, prepend=0) + 1
        tokens = np.insert(words, upto, END)
        # Each text follows an end token; the last one stands before the first.
        yield first, np.roll(tokens, 1), tokens, np.repeat(np.arange(len(sizes)), sizes)


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for both hashes, so that rows in a shuffle carry 8 bytes instead of 16."""
    return (before << np.uint64(1) | before >> np.uint64(63)) ^ words


def _pair_key() -> Column:
    """:func:`_pair_keys` of the columns ``before`` and ``word``."""
    turned = F.shiftleft("before", 1).bitwiseOR(F.shiftrightunsigned("before", 63))
    return turned.bitwiseXOR(F.col("word"))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        training, deleted = (batch[c].to_numpy(zero_copy_only=False) for c in ("training", "deleted"))
        for first, before, words, rows in _tokens(batch["text"]):
            _, own, at = np.unique(_pair_keys(before, words), return_index=True, return_inverse=True)
            counts = [
                np.bincount(at, weights=flags[first + rows], minlength=len(own)).astype(np.int64)
                for flags in (training, deleted)
            ]
            columns = [before[own].view(np.int64), words[own].view(np.int64), *counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["before", "word", "n", "n_deleted"])


def learn_weights(
    bucket: np.ndarray, mass: np.ndarray, p_pair: np.ndarray, p_word: np.ndarray, n_distinct: int
) -> np.ndarray:
    """Mixture weights (pair, word, constant) for each size of context, in powers of two.

    The arrays describe tokens of the deleted fold: the size of their context,
    how many there are, and their estimates from the other folds. Sizes
    without such tokens take the weights of the next smaller one.
    """
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    for b in range(65):
        own = bucket == b
        if not mass[own].sum():
            weights[b] = weights[max(0, b - 1)]
            continue
        parts = np.stack([p_pair[own], p_word[own], np.full(own.sum(), 1 / (n_distinct + 1))])
        share = np.full(3, 1 / 3)
        for _ in range(EM_ROUNDS):
            joint = parts * share[:, None]
            share = (joint / joint.sum(axis=0) * mass[own]).sum(axis=1) / mass[own].sum()
        share[1:] = np.maximum(share[1:], 1e-9)
        weights[b] = share / share.sum()
    return weights


def _size(count: Column) -> Column:
    """The power of two that a count lies under."""
    return F.ceil(F.log2(count + 1)).cast("int")


def score_pairs(pairs: DataFrame) -> tuple[DataFrame, int]:
    """``pair, n, known, base, score`` for every counted pair, and the number of training tokens."""
    words = saved(pairs.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_deleted").alias("n_deleted")), "words")
    stats = words.agg(F.sum("n"), F.sum("n_deleted"), F.count_if(F.col("n") > 0)).first()
    n_tokens, n_deleted, n_distinct = (int(x or 0) for x in stats)
    # Every token but the last of all has a follower, so a context is as frequent as its word.
    counted = saved(
        pairs.join(words.toDF("before", "before_n", "before_deleted"), "before").join(
            words.toDF("word", "word_n", "word_deleted"), "word"
        ).withColumn("pair", _pair_key()).drop("before", "word"),
        "pairs",
    )
    context = F.col("before_n") - F.col("before_deleted")
    p_pair = F.when(context > 0, (F.col("n") - F.col("n_deleted")) / context).otherwise(0.0)
    p_word = (F.col("word_n") - F.col("word_deleted")) / F.lit(float(max(1, n_tokens - n_deleted)))
    # Tokens with about the same estimates are added up, so few rows are left whatever the input.
    held = counted.where("n_deleted > 0").select(
        _size(context).alias("bucket"), F.col("n_deleted").alias("mass"), p_pair.alias("p_pair"), p_word.alias("p_word")
    ).groupBy("bucket", F.round(2 * F.log2("p_pair")), F.round(2 * F.log2("p_word"))).agg(
        F.sum("mass").cast("double").alias("mass"),
        *[(F.sum(F.col(p) * F.col("mass")) / F.sum("mass")).alias(p) for p in ("p_pair", "p_word")],
    ).select("bucket", "mass", "p_pair", "p_word").toArrow()
    weights = learn_weights(*[held[c].to_numpy() for c in held.column_names], n_distinct)
    of_pair, of_word, constant = (
        F.element_at(F.array(*[F.lit(float(w)) for w in column]), _size(F.col("before_n")) + 1) for column in weights.T
    )
    p = (
        F.when(F.col("before_n") > 0, of_pair * F.col("n") / F.col("before_n")).otherwise(0.0)
        + of_word * F.col("word_n") / max(1, n_tokens)
        + constant / (n_distinct + 1)
    )
    base = F.log10((F.col("word_n") + 1) / F.lit(float(n_tokens + n_distinct + 1)))
    return counted.select(
        "pair", "n", (F.col("word_n") > 0).cast("bigint").alias("known"), base.alias("base"),
        F.log10(p).alias("score"),
    ), n_tokens


def _score_tokens(frequent: pa.Table):
    """Sums over each text's frequent pairs, and a row for every other token."""
    keys = frequent["pair"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys, values = keys[order], [frequent[c].to_numpy()[order] for c in ("known", "base", "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, before, words, rows in _tokens(batch["text"]):
                own = _pair_keys(before, words)
                at = np.searchsorted(keys, own)
                settled = np.zeros(len(own), bool)
                inside = at < len(keys)
                settled[inside] = keys[at[inside]] == own[inside]
                n_rows = rows[-1] + 1
                ids = batch["doc_id"].slice(first, n_rows)
                known, base, total = (
                    np.bincount(rows[settled], weights=v[at[settled]], minlength=n_rows) for v in values
                )
                sizes = np.bincount(rows, minlength=n_rows)
                # Sums match no pair; keys made from the ids spread them over the tasks.
                spread = mix(ids.fill_null(0).to_numpy().view(np.uint64)).view(np.int64)
                yield _token_rows(ids, pair=spread, n_tokens=sizes, n_known=known.astype(np.int64), base=base, score=total)
                yield _token_rows(ids.take(pa.array(rows[~settled])), pair=own[~settled].view(np.int64))

    return score


def _token_rows(ids: pa.Array, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of :data:`TOKEN_SCHEMA`, null where no column is given."""
    kinds = dict.fromkeys(("pair", "n_tokens", "n_known"), pa.int64()) | dict.fromkeys(("base", "score"), pa.float64())
    arrays = [pa.array(columns[c], kind) if c in columns else pa.nulls(len(ids), kind) for c, kind in kinds.items()]
    return pa.RecordBatch.from_arrays([ids, *arrays], names=["doc_id", *kinds])


def score_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    One fold in seven is held out: nothing is learned from it. ``base_score``
    is that of an add-one word model over the same counts. Words are runs of
    characters other than white space, with A-Z lower-cased; every text ends
    with one more token, so a null or empty text is that token alone. Rows that
    repeat an id are added up, and so are rows without one. An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    flagged = texts.select(
        "text", (~held_out).alias("training"), F.coalesce(fold("doc_id", 7) == 3, F.lit(False)).alias("deleted")
    )
    pairs = map_batches(flagged, _count_pairs, PAIR_SCHEMA).groupBy("before", "word").agg(
        F.sum("n").alias("n"), F.sum("n_deleted").alias("n_deleted")
    )
    scores, train_tokens = score_pairs(saved(pairs, "pair-counts"))
    frequent = scores.where(F.col("n") >= max(1, train_tokens * FREQUENT_SHARE)).drop("n").toArrow()
    tokens = map_batches(texts, _score_tokens(frequent), TOKEN_SCHEMA)
    looked_up = scores.select("pair", *[F.col(c).alias(f"pair_{c}") for c in ("known", "base", "score")])
    is_sum = F.col("n_tokens").isNotNull()
    sums = tokens.join(looked_up, "pair", "left").groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        *[
            F.sum(F.when(is_sum, F.col(own)).otherwise(F.col(f"pair_{c}"))).alias(own)
            for own, c in (("n_known", "known"), ("base", "base"), ("score", "score"))
        ],
    )
    return sums.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score",
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its scores under both models."""
    return score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
