"""Language identification by compression.

Each language gets a dictionary: plain text of that language, taken from
labelled documents. A text is compressed with every language's dictionary, and
the language whose dictionary makes it smallest is chosen, since it shares the
most words and word parts. When the runner-up comes almost as close, the text
isn't accepted as being in any learned language.

Dictionaries are made from a bounded number of labelled documents and sent to
the tasks; texts are judged where they are read, without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tasks import map_batches
from wordtally.session import read_table

UNKNOWN = "und"

#: Documents per language that dictionaries are made from. Of a long one, evenly
#: spread pieces are taken, so that no single document fills a dictionary.
SAMPLE_DOCS = 200
SAMPLE_PIECES = 10
SAMPLE_PIECE_CHARS = 600
#: Characters compressed at a time. In a longer piece the text's own earlier
#: words would replace the dictionary.
PIECE_CHARS = 4_000
LEVEL = 3
#: A text is accepted if the runner-up's size is larger by this share at least. In
#: a short text that is a single byte, so only draws are rejected there.
MIN_MARGIN = 0.002

NOT_LETTERS = re.compile(r"[\W\d_]+")

PREDICTION_SCHEMA = "doc_id bigint, lang_pred string, score double, margin double, accepted boolean"


def plain_words(text: str | None) -> str:
    """Lower-case letters with single spaces for everything else; empty if there are none."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    # Number forms such as fractions and Roman numerals pass the pattern.
    return words if any(map(str.isalpha, words)) else ""


def spread_pieces(text: Column) -> Column:
    """A bounded part of a text, taken from its whole length; all of a short one."""
    last = SAMPLE_PIECES - 1
    pieces = F.transform(
        F.sequence(F.lit(0), F.lit(last)),
        lambda i: F.substring(
            text, (F.lit(1) + F.floor(i * (F.length(text) - SAMPLE_PIECE_CHARS) / last)).cast("int"), F.lit(SAMPLE_PIECE_CHARS)
        ),
    )
    return F.when(F.length(text) <= SAMPLE_PIECES * SAMPLE_PIECE_CHARS, text).otherwise(F.array_join(pieces, " "))


def learn_dictionaries(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = SAMPLE_DOCS,
) -> dict[str, bytes]:
    """One raw-content dictionary per language from about ``sample_docs`` documents each.

    Documents are drawn by a hash of their id, at a rate that follows from the
    number of documents in the language. Rows without language or text are
    left out. Languages come in order of their number of documents.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    drawn = (
        rows.where(draw < rate[F.col("lang")])
        .orderBy(F.xxhash64("id"), "id")
        .limit(2 * sample_docs * len(sizes))
        .select("lang", spread_pieces(F.col("text")).alias("text"))
        .collect()
    )
    parts: dict[str, dict[str, None]] = {lang: {} for lang in sizes}
    for row in drawn:
        parts[row["lang"]][plain_words(row["text"])] = None  # a copied text counts once
    ranked = sorted(parts, key=lambda lang: (-sizes[lang], lang))
    return {lang: " ".join(parts[lang]).encode() for lang in ranked if any(parts[lang])}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, content in dictionaries.items():
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(
            dict_data=raw, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False
        )
    return made


def classify(words: str, by_lang: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """Language, score and margin of a text in :func:`plain_words` form.

    The margin is the runner-up's extra size as a share of its size. The score
    weighs the languages by the bytes they save, halving for every two bytes
    behind the best, so it is near 1 for a clear choice and 0.5 for a draw
    between two. Ties go to the language with the most labelled documents.
    """
    if not words or not by_lang:
        return UNKNOWN, 0.0, 0.0
    pieces = [words[i : i + PIECE_CHARS].encode() for i in range(0, len(words), PIECE_CHARS)]
    sizes = {lang: sum(len(c.compress(p)) for p in pieces) for lang, c in by_lang.items()}
    best = min(sizes, key=sizes.__getitem__)
    others = [n for lang, n in sizes.items() if lang != best]
    score = 1 / (1 + math.fsum(2 ** (-(n - sizes[best]) / 2) for n in others))
    return best, score, 1 - sizes[best] / min(others) if others else 1.0


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """``doc_id, lang_pred, score, margin, accepted`` for every row, from its whole text.

    ``lang_pred`` is the closest learned language even when the choice isn't
    accepted, which is when the margin is below ``min_margin``; it is ``und``
    for null text, for text without letters, and when no language was learned. One row per input row; an empty table gives none.
    """
    contents = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang = compressors(contents.value)
        for batch in batches:
            langs, scores, margins, accepted = [], [], [], []
            for text in batch["text"]:
                lang, score, margin = classify(plain_words(text.as_py()), by_lang)
                langs.append(lang)
                scores.append(score)
                margins.append(margin)
                accepted.append(lang != UNKNOWN and margin >= min_margin)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(margins, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "margin", "accepted"],
            )

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, predict, PREDICTION_SCHEMA)


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold number for each id: the CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``.

    One fold in four is held out: the dictionaries come from the other three,
    and ``held_out`` marks the rows that measure accuracy.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    dictionaries = learn_dictionaries(docs.where(~held_out))
    found = identify_languages(docs, dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted")
