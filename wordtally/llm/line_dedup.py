"""Find lines that repeat across documents up to a small edit distance.

Equal lines are first reduced to one. If two lines are at most ``k`` edits
apart and one is cut into ``k + 1`` segments, the other holds at least one of
them unchanged, close to the same place. So every line is indexed by its
segments, and looks up its own substrings of the right length at the few places
where a segment could have moved to, for each length the other line could have.
Lines that meet are compared by how often they hold some characters, which an
edit hardly changes, and then by edit distance within a band of ``k``. Many
lines may share a segment, so pairs of them are only written down if they pass.
Lines that are linked, directly or through others, form a class, and every line
of every document is given its class. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.stages import saved
from wordtally.operators.joins import sized
from wordtally.session import read_table

MAX_EDITS = 2
#: Characters that are counted to tell lines apart before they are compared.
COUNTED = " aeinort"


def segment_bounds(length: Column, segment: Column, parts: int) -> tuple[Column, Column]:
    """Begin (from 0) and size of one of ``parts`` segments as even as possible, longer ones last."""
    short = F.floor(length / parts).cast("int")
    n_long = length - short * parts
    begin = short * segment + F.greatest(n_long - (parts - segment), F.lit(0))
    return begin, short + (parts - segment <= n_long).cast("int")


def substring_places(max_edits: int) -> list[tuple[int, int, int]]:
    """``(shorter, segment, moved)``: where a line may hold a segment of one that is ``shorter`` by so much.

    Edits left of segment ``i`` number at most ``i`` if no earlier segment is
    unchanged, and those right of it at most ``max_edits - i``, which bounds
    how far it can have moved.
    """
    return [
        (shorter, i, moved)
        for shorter in range(max_edits + 1)
        for i in range(max_edits + 1)
        for moved in range(max(-i, shorter - (max_edits - i)), min(i, shorter + (max_edits - i)) + 1)
    ]


def keyed(lines: DataFrame, places: list[tuple[int, int, int]], max_edits: int) -> DataFrame:
    """``lines`` once for each place that fits, with its ``shorter`` and the ``key`` of the substring there.

    Rows are made before keys, so that one short expression serves all places.
    """
    at_places = F.array(*[F.struct(*[F.lit(x).alias(c) for x, c in zip(place, ("shorter", "segment", "moved"))]) for place in places])
    other = F.col("size") - F.col("shorter")
    begin, size = segment_bounds(other, F.col("segment"), max_edits + 1)
    at = begin + F.col("moved")
    return (
        lines.select("*", F.inline(at_places))
        .where((other >= 0) & (at >= 0) & (at + size <= F.col("size")))
        .withColumn("key", F.xxhash64(other, "segment", F.substring("line", at + 1, size)))
    )


def character_counts(line: Column) -> Column:
    """How often a line holds each counted character, modulo 256, in one byte each."""
    size = F.octet_length(line)
    packed = F.lit(0).cast("bigint")
    for i, character in enumerate(COUNTED):
        count = (size - F.octet_length(F.replace(line, F.lit(character), F.lit("")))).cast("bigint")
        packed = packed.bitwiseOR(F.shiftleft(count.bitwiseAND(F.lit(255)), 8 * i))
    return packed


def counts_apart(a: Column, b: Column) -> Column:
    """Sum of the differences between two lines' character counts.

    An edit adds at most 2. Counts that went past 255 can only seem closer.
    """
    total = F.lit(0).cast("bigint")
    for i in range(len(COUNTED)):
        of_a, of_b = (F.shiftright(x, 8 * i).bitwiseAND(F.lit(255)) for x in (a, b))
        apart = F.abs(of_a - of_b)
        total += F.least(apart, 256 - apart)
    return total


def odd_characters(line: Column) -> Column:
    """One bit for each of 64 characters: whether a line holds it an odd number of times.

    An edit turns at most 2 bits.
    """
    size = F.octet_length(line)
    packed = F.lit(0).cast("bigint")
    for i, character in enumerate(ascii_letters + " .,:;!?'-\"()"):
        count = (size - F.octet_length(F.replace(line, F.lit(character), F.lit("")))).cast("bigint")
        packed = packed.bitwiseOR(F.shiftleft(count.bitwiseAND(F.lit(1)), i))
    # Never null, or a join on it would first look for nulls in all lines.
    return F.coalesce(packed, F.lit(0).cast("bigint"))


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line_no, line``: all non-empty lines, numbered from 0 with the empty ones."""
    lines = docs.select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\r?\n")).alias("line_no", "line")
    )
    return lines.where(F.col("line") != "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``line_id, line, n_copies, first``: all different lines, and where each comes first."""
    return (
        lines.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("doc_id", "line_no")).alias("first"))
        .select(F.xxhash64("line").alias("line_id"), "line", "n_copies", "first")
    )


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``a, b, distance``: all pairs of different lines at most ``max_edits`` edits apart.

    ``lines`` has one row per different ``line`` with its ``line_id``; in a
    pair, ``a`` is the longer line, or has the smaller id if they are as long.
    """
    line = F.col("line")
    counted = lines.select("line_id", "line", F.length(line).alias("size"), character_counts(line).alias("counts"))
    index = keyed(counted, [(0, i, 0) for i in range(max_edits + 1)], max_edits).select("line_id", "counts", "key")
    probes = keyed(counted, substring_places(max_edits), max_edits).select(
        "key", F.col("line_id").alias("a"), F.col("counts").alias("counts_a"), (F.col("shorter") > 0).alias("longer")
    )
    same_place = (probes["key"] == index["key"]) & (F.col("longer") | (F.col("a") < F.col("line_id")))
    close = same_place & (counts_apart(F.col("counts_a"), F.col("counts")) <= 2 * max_edits)
    # Many lines may share a segment while few of their pairs are similar. So lines that
    # meet another are kept, not their pairs, which are made where texts are compared.
    met_a = probes.join(index, close, "left_semi").select("key", F.col("a").alias("line_id"), "longer")
    met_b = index.join(probes, close, "left_semi").select("key", "line_id")
    met = saved(met_a.unionByName(met_b, allowMissingColumns=True), "line-meetings")
    # Few lines meet another, and only their texts are moved.
    texts = lines.select("line_id", "line").join(sized(met.select("line_id").distinct()), "line_id", "left_semi")
    # These are few bytes but many comparisons, so they are spread over all tasks.
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side_a, side_b = (
        met.where(side).join(texts, "line_id").repartition(n_tasks, "key").withColumn("odd", odd_characters(line))
        for side in ("longer is not null", "longer is null")
    )
    side_a, side_b = side_a.alias("a"), side_b.alias("b")
    distance = F.levenshtein("a.line", "b.line", max_edits)
    similar = (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.longer") | (F.col("a.line_id") < F.col("b.line_id")))
        & (F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd"))) <= 2 * max_edits)
        & (distance >= 0)
    )
    return side_a.join(side_b, similar).select(
        F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b"), distance.alias("distance")
    ).distinct()


def line_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_edits: int = MAX_EDITS
) -> DataFrame:
    """``doc_id, line_no, line_id, class_id, n_copies, n_links, kept`` for every line of every document.

    Equal lines share their ``line_id``. Lines at most ``max_edits`` edits
    apart share their ``class_id``, the smallest ``line_id`` among them, and so
    do those linked through other lines. One line of each class is ``kept``: the
    first in the document with the smallest id. ``n_copies`` counts the line's
    occurrences, and ``n_links`` the different lines at most ``max_edits`` away.

    Empty lines and null texts have no rows, but count in ``line_no``. Rows that
    repeat a document count again; lines with the same id and number are kept
    together, as nothing tells them apart. Rows without an id come first.
    """
    occurrences = document_lines(docs, id_col, text_col)
    lines = saved(distinct_lines(occurrences), "lines")
    links = saved(similar_lines(lines, max_edits), "line-links")
    counts = links.select(F.explode(F.array("a", "b")).alias("line_id")).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_links")
    )
    linked = saved(
        lines.select("line_id", "first", "n_copies")
        .join(counts, "line_id")
        .join(connected_components(links).toDF("line_id", "class_id"), "line_id"),
        "linked-lines",
    )
    firsts = linked.groupBy("class_id").agg(F.min("first").alias("first"))
    classes = linked.drop("first").join(firsts, "class_id").select("line_id", "class_id", "n_copies", "n_links", "first")
    alone = lines.join(linked, "line_id", "left_anti").select(
        "line_id", F.col("line_id").alias("class_id"), "n_copies", F.lit(0).cast("bigint").alias("n_links"), "first"
    )
    return occurrences.select("doc_id", "line_no", F.xxhash64("line").alias("line_id")).join(
        classes.unionByName(alone), "line_id"
    ).select(
        "doc_id", "line_no", "line_id", "class_id", "n_copies", "n_links",
        F.struct("doc_id", "line_no").eqNullSafe(F.col("first")).alias("kept"),
    )


def find_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every line in ``documents``."""
    return line_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
