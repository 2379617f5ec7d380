"""Find benchmark passages in a training corpus with a positional inverted index.

Words are runs of ASCII letters and digits and of non-ASCII characters, with
A-Z lower-cased. A window is ten consecutive words of a benchmark item (or the
whole item, if it is shorter), and a document is contaminated if a window
occurs in it.

1. The corpus frequency of every benchmark word is counted.
2. Each window is anchored at its two rarest words. The index stores where the
   anchor words occur in the corpus: ``term, doc_id, pos``.
3. Shifting each posting by the anchor's place in its item gives the place
   where the item would have to begin. Where the lists of enough anchors agree
   on it, the item is aligned with the document there.
4. Aligned words are compared one window at a time for the exact matches.
5. Where anchors agree or lie near their places to each other, but no window is
   exact, one whose words are all close to their places is a proximity match, as
   after adding a word.

Postings are keyed by document, so a word or passage that is frequent all over
the corpus spreads over all tasks. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.operators.joins import sized
from wordtally.session import read_table, scratch_path

WINDOW_WORDS = 10
#: Anchors per window: its rarest words.
ANCHORS = 2

#: Words that an edited passage may have moved by.
SLACK = 3

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none if it is null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)


def benchmark_items(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item, item_words, item_ids, span``: one row per distinct word sequence.

    ``span`` is the window length. Items without words are left out. Items
    without an id can be found in documents but aren't named.
    """
    rows = benchmark.select(words(F.col(text_col)).alias("item_words"), F.col(id_col).cast("string").alias("id"))
    return (
        rows.where(F.size("item_words") > 0)
        .groupBy("item_words")
        .agg(F.collect_set("id").alias("item_ids"))
        .select(
            F.sha2(F.array_join("item_words", " "), 256).alias("item"),
            "item_words",
            "item_ids",
            F.least(F.size("item_words"), F.lit(WINDOW_WORDS)).alias("span"),
        )
    )


def corpus_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, doc_id, pos``: every occurrence in ``docs`` of the words in ``terms``."""
    found = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return found.join(sized(terms), "term").select("term", "doc_id", "pos")


def term_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``term, n``: how often each benchmark word occurs in the whole corpus."""
    terms = items.select(F.explode("item_words").alias("term")).distinct()
    occurrences = docs.select(F.explode(words(F.col("text"))).alias("term"))
    return occurrences.join(sized(terms), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def anchors(items: DataFrame, counts: DataFrame) -> DataFrame:
    """``term, item, place``: the places of each window's rarest words within its item.

    A window with a word that the corpus lacks can't occur and has no anchors.
    """
    begins = F.explode(F.sequence(F.lit(0), F.size("item_words") - F.col("span"))).alias("begin")
    placed = items.select("item", "span", "item_words", begins).select(
        "item", "span", "begin",
        F.posexplode(F.slice("item_words", F.col("begin") + 1, F.col("span"))).alias("at", "term"),
    )
    window = Window.partitionBy("item", "begin")
    ranked = placed.join(counts, "term").select(
        "item", "term", "span", (F.col("begin") + F.col("at")).alias("place"),
        F.count(F.lit(1)).over(window).alias("known"),
        F.row_number().over(window.orderBy("n", "at")).alias("rank"),
    )
    return ranked.where((F.col("known") == F.col("span")) & (F.col("rank") <= ANCHORS)).select(
        "term", "item", "place"
    ).distinct()


def shifted_postings(postings: DataFrame, places: DataFrame) -> DataFrame:
    """``doc_id, item, place, begin``: postings as the word position where the item begins."""
    return postings.join(sized(places), "term").select(
        "doc_id", "item", "place", (F.col("pos") - F.col("place")).alias("begin")
    )


def alignments(postings: DataFrame, places: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item, begin``: where the lists of enough anchors agree."""
    agreed = shifted_postings(postings, places).groupBy("doc_id", "item", "begin").agg(
        F.count(F.lit(1)).alias("agreeing")
    )
    return agreed.join(sized(items.select("item", "span")), "item").where(
        F.col("agreeing") >= F.least(F.col("span"), F.lit(ANCHORS))
    ).select("doc_id", "item", "begin")


def proximity_matches(postings: DataFrame, places: DataFrame, slack: int = SLACK) -> DataFrame:
    """``doc_id, item, begin, gap``: anchors near, but not at, their places to each other.

    Two neighbouring anchors of one item match if the places where they put
    its beginning differ by 1 to ``slack`` words, as after a small edit.
    """
    near = Window.partitionBy("doc_id", "item").orderBy("begin", "place")
    shifted = shifted_postings(postings, places).withColumns({
        "gap": F.col("begin") - F.lag("begin").over(near),
        "other": F.lag("place").over(near),
    })
    return shifted.where(F.col("gap").between(1, slack) & (F.col("place") != F.col("other"))).select(
        "doc_id", "item", F.col("begin").cast("int").alias("begin"), F.col("gap").cast("int").alias("gap")
    )


def _matches(text_words: Column, item: Column) -> Column:
    """Word positions of ``text_words`` where a window of the aligned ``item`` begins."""
    begin, span = item["begin"], item["span"]
    first = F.greatest(begin, F.lit(0))
    last = F.least(begin + F.size(item["item_words"]), F.size(text_words)) - span
    starts = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    return F.filter(
        starts,
        lambda s: F.slice(text_words, s + 1, span) == F.slice(item["item_words"], s - begin + 1, span),
    )


def _is_near(text_words: Column, item: Column, slack: int = SLACK) -> Column:
    """Whether all words of a window of ``item`` are in the text, each at most ``slack`` words from its place."""

    def found(word: Column, place: Column) -> Column:
        first = item["begin"] + place - slack
        size = F.greatest(F.least(first, F.lit(0)) + 2 * slack + 1, F.lit(0))
        return F.array_contains(F.slice(text_words, F.greatest(first, F.lit(0)) + 1, size), word)

    marks = F.array_join(F.transform(item["item_words"], lambda w, i: F.when(found(w, i), "1").otherwise("0")), "")
    return marks.contains(F.repeat(F.lit("1"), item["span"]))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    proximity: bool = True,
) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, item_ids, contaminated, n_near, near_ids`` for every document.

    ``n_hit`` counts the words inside any occurrence of a window, ``item_ids``
    lists (sorted, as strings) the items with a window in the document.
    ``near_ids`` lists those that have only a proximity match there, which
    doesn't make a document ``contaminated``; without ``proximity`` they aren't looked for.

    Null or wordless texts have no words and no hits; an empty benchmark
    matches nothing. Rows that repeat an id are each judged by their own text.
    A row without an id gets its word count but can't be looked up in the
    index, so it has no hits.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    items_path, places_path, index_path = (scratch_path(spark, n) for n in ("items", "anchors", "postings"))
    benchmark_items(benchmark).write.parquet(items_path)
    items = spark.read.parquet(items_path)
    anchors(items, term_counts(docs, items)).write.parquet(places_path)
    places = spark.read.parquet(places_path)
    corpus_postings(docs, places.select("term").distinct()).write.parquet(index_path)
    postings = spark.read.parquet(index_path)
    aligned = alignments(postings, places, items)
    if proximity:
        aligned = aligned.union(proximity_matches(postings, places).select("doc_id", "item", "begin"))
    aligned = aligned.distinct().join(sized(items), "item")
    per_doc = aligned.groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "span", "item_words", "item_ids")).alias("aligned")
    )
    # The key's own name keeps the join clear of the documents' columns.
    per_doc = per_doc.withColumnRenamed("doc_id", "aligned_id")
    joined = docs.join(sized(per_doc), docs["doc_id"] == per_doc["aligned_id"], "left")
    split = joined.select("doc_id", words(F.col("text")).alias("words"), "aligned")
    no_items = F.array().cast("array<string>")
    near_items = F.flatten(F.transform(
        F.filter("aligned", lambda a: _is_near(F.col("words"), a)), lambda a: a["item_ids"]
    ))
    nothing = F.array().cast("array<struct<starts:array<int>,span:int,item_ids:array<string>>>")
    checked = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.when(
            F.col("aligned").isNotNull(),
            F.filter(
                F.transform(
                    "aligned",
                    lambda a: F.struct(
                        _matches(F.col("words"), a).alias("starts"),
                        a["span"].alias("span"),
                        a["item_ids"].alias("item_ids"),
                    ),
                ),
                lambda m: F.size(m["starts"]) > 0,
            ),
        ).otherwise(nothing).alias("matches"),
        (F.coalesce(near_items, no_items) if proximity else no_items).alias("near"),
    )
    hit = F.flatten(F.transform(
        "matches", lambda m: F.flatten(F.transform(m["starts"], lambda s: F.sequence(s, s + m["span"] - 1)))
    ))
    found = checked.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size(F.array_distinct(hit)).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("matches", lambda m: m["item_ids"])))).alias("item_ids"),
        "near",
    )
    near_ids = F.array_sort(F.array_except("near", "item_ids"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"), "item_ids",
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size(near_ids).cast("bigint").alias("n_near"), near_ids.alias("near_ids"),
    )


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` with its words inside passages of ``benchmark``, and the items it nearly holds."""
    found = find_contamination(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated", "n_near", "near_ids",
    )
