"""Corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordtally.llm import bpe, contamination, exact_dedup, interpolated_lm, language_id, line_dedup, near_dedup
from wordtally.llm import quotes, stages, token_counts, url_rules
from wordtally.llm.components import connected_components
from wordtally.llm.stages import without_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile("[^\x20\x09-\x0d]+")
BENCHMARK_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id bigint, text string, lang string, keep_id string"


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def documents(odd):
    return pq.read_table(f"{odd}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def strange(spark):
    """Made-up rows: null ids and texts, repeated rows, ties, a clashing column name."""
    rows = [(None, "a b"), (1, None), (2, ""), (3, "a b"), (3, "a b"), (4, " \n"), (5, "x" * 100_000), (6, "a b")]
    return spark.createDataFrame([(i, text, None, "clash") for i, text in rows], DOCS)


OPERATORS = {
    "exact dedup": exact_dedup.exact_dedup,
    "round trip": bpe.round_trip,
    "token counts": token_counts.count_section_tokens,
    "languages": lambda docs: language_id.identify_languages(docs, language_id.learn_dictionaries(docs)),
    "near dedup": near_dedup.near_dedup,
    "scores": interpolated_lm.score_texts,
    "lines": line_dedup.line_repeats,
    "contamination": lambda docs: contamination.find_contamination(
        docs, docs.select(F.col("doc_id").alias("item_id"), "text")
    ),
    "urls": lambda docs: url_rules.filter_urls(docs, id_col="doc_id", url_col="text"),
    "quotes": lambda docs: quotes.link_quotes(docs.withColumn("turn", F.lit(0)), conversation_col="doc_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_odd_rows(strange, name):
    assert OPERATORS[name](strange.limit(0)).count() == 0
    n = len(OPERATORS[name](strange).collect())
    assert n == {"lines": 6, "scores": 7, "quotes": 7}.get(name, 8)


def test_exact_dedup(spark, odd, documents, strange):
    groups = defaultdict(list)
    for row in documents:
        groups[row["text"] or ""].append(row["doc_id"])
    expected = sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    assert sorted(map(tuple, exact_dedup.dedup_documents(spark, odd).collect())) == expected

    found = sorted((r.doc_id or 0, r.keep_id, r.kept) for r in exact_dedup.exact_dedup(strange).collect())
    assert found == [
        (0, 6, False), (1, 2, False), (2, 2, True), (3, 6, False), (3, 6, False), (4, 4, True), (5, 5, True), (6, 6, True)
    ]


def test_exact_dedup_against_history(spark):
    earlier = spark.createDataFrame([(9, "old"), (8, "old"), (7, "other")], "doc_id long, text string")
    history = exact_dedup.digest_groups(exact_dedup.text_digests(earlier))
    new = spark.createDataFrame([(1, "old"), (2, "new"), (3, "new"), (4, "only")], "doc_id long, text string")
    found = exact_dedup.exact_dedup(new, history=history).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [(1, 9, False), (2, 3, False), (3, 3, True), (4, 4, True)]


def test_bpe_agrees_with_the_tokenizers_library(spark, odd, documents):
    own = bpe.ByteBpe(bpe.read_tokenizer())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    parts = [*"ab THE 12½²Ⅷ\n\t\r\x1c\x85\xa0　'é,.!-́中अ😀", "  ", "\n\n", "<|endoftext|>", "'ll", " the"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]
    texts += ["a" * 3000, "therthe" * 300, "".join(draw.choices("abcdefth", k=3000)), ""]
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids.tolist()) == library.decode(ids.tolist(), skip_special_tokens=False) == text
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    back = {r.doc_id: r.text for r in bpe.decode_documents(bpe.encode_documents(docs)).collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in documents}


def test_line_token_counts_add_up(spark, odd, documents):
    lines = {r["doc_id"]: len((r["text"] or "").removesuffix("\n").split("\n")) for r in documents}
    for row in token_counts.count_line_tokens(spark, odd).collect():
        assert sum(row.section_tokens) == row.n_tokens and len(row.section_tokens) == lines[row.doc_id]
    sizes, ends = token_counts.np.array([2, 3, 1]), token_counts.np.array([3, 6])
    assert token_counts.attribute(sizes, ends).tolist() == [2, 1]
    assert token_counts.attribute(sizes, ends, "last").tolist() == [1, 2]


def test_language_accuracy_on_held_out_documents(spark, odd, documents):
    langs = {r["doc_id"]: r["lang"] for r in documents if r["text"]}
    found = spark_rows = language_id.identify_document_languages(spark, odd).collect()
    assert len(spark_rows) == len(documents)
    held_out = [r for r in found if r.held_out and langs.get(r.doc_id)]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert all(r.lang_pred == "und" and not r.accepted for r in found if r.doc_id not in langs)


def test_texts_without_letters_or_with_draws_have_no_language(spark):
    by_lang = {"en": b"the house is in the garden and the weather is fine", "de": b"das haus steht im garten und das wetter ist gut"}
    texts = {1: "½ ² Ⅷ 12!", 2: "the house is in the garden", 3: "DAS HAUS STEHT IM GARTEN", 4: "zq", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in language_id.identify_languages(docs, by_lang).collect()}
    assert found == {1: ("und", False), 2: ("en", True), 3: ("de", True), 4: ("en", False), 5: ("und", False)}
    # A dictionary also learns what only the end of a long text holds.
    long = spark.createDataFrame([(1, "a " * 5000 + "zebra " * 200, "en")], "doc_id long, text string, lang string")
    assert b"zebra" in language_id.learn_dictionaries(long)["en"]


def test_benchmark_passages(spark, odd, documents):
    windows = defaultdict(set)
    for item in pq.read_table(f"{odd}/benchmark.parquet").to_pylist():
        words = BENCHMARK_WORD.findall((item["text"] or "").translate(LOWER))
        span = min(10, len(words))
        for i in range(len(words) - span + 1 if words else 0):
            windows[tuple(words[i : i + span])].add(item["item_id"])
    expected = []
    for row in documents:
        words = BENCHMARK_WORD.findall((row["text"] or "").translate(LOWER))
        hit, items = set(), set()
        for span in {len(w) for w in windows}:
            for i in range(len(words) - span + 1):
                if own := windows.get(tuple(words[i : i + span])):
                    hit.update(range(i, i + span))
                    items |= own
        listed = ",".join(sorted(str(i) for i in items if i is not None))
        expected.append((
            row["doc_id"], len(words), len(hit), len(items - {None}),
            hashlib.sha256(listed.encode()).hexdigest(), bool(hit),
        ))
    found = contamination.find_benchmark_passages(spark, odd).collect()
    assert sorted(tuple(r)[:6] for r in found) == sorted(expected)


def test_proximity_finds_a_phrase_with_an_extra_word(spark):
    items = contamination.benchmark_items(spark.createDataFrame([(1, "one two three four")], "item_id long, text string"))
    docs = spark.createDataFrame([(1, "one two very three four"), (2, "four one"), (3, "one two three four")],
                                 "doc_id long, text string")
    places = contamination.anchors(items, contamination.term_counts(docs, items))
    postings = contamination.corpus_postings(docs, places.select("term").distinct())
    exact = {r.doc_id for r in contamination.alignments(postings, places, items).collect()}
    near = {r.doc_id for r in contamination.proximity_matches(postings, places).collect()}
    assert 3 in exact and 1 in near and near <= {1, 2}


def test_items_with_an_extra_word_are_reported(spark):
    # A made-up item of 15 words; one more in its middle leaves no ten in a row.
    item = [f"w{i}" for i in range(15)]
    texts = {1: [*item[:7], "very", *item[7:]], 2: item, 3: item[::-1]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.contaminated, r.item_ids, r.near_ids) for r in contamination.find_contamination(docs, benchmark).collect()}
    assert found == {1: (False, [], ["7"]), 2: (True, ["7"], []), 3: (False, [], [])}


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_dedup(spark, odd, documents):
    sets = {r["doc_id"]: shingles(r["text"]) for r in documents}
    smallest = {i: i for i in sets}
    holders = defaultdict(list)
    for i in sorted(sets):
        common = Counter(j for s in sets[i] for j in holders[s])
        for j, n in common.items():
            if 100 * n >= 75 * (len(sets[i]) + len(sets[j]) - n):
                low, high = sorted((smallest[i], smallest[j]))
                smallest = {k: low if v == high else v for k, v in smallest.items()}
        for s in sets[i]:
            holders[s].append(i)
    expected = sorted((i, len(s), smallest[i], smallest[i] == i) for i, s in sets.items())
    assert sorted(map(tuple, near_dedup.dedup_near_copies(spark, odd).collect())) == expected


def test_overlap_estimates():
    np = near_dedup.np
    pool = np.random.default_rng(1).integers(0, 2**64, 3000, dtype=np.uint64)
    for common, one, other in ((500, 500, 500), (800, 100, 100), (0, 400, 300), (300, 0, 300)):
        a, b = pool[: common + one], np.concatenate([pool[:common], pool[common + one : common + one + other]])
        sketches = near_dedup.sketch(a)[None], near_dedup.sketch(b)[None]
        found = near_dedup.estimate_overlap(*sketches, np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(found - common / (common + one + other)) < 0.15


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 45)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(21)} | {40: 40, 45: 40, 50: 40}


def test_scores(spark, odd, documents):
    counts, tokens = Counter(), {}
    for row in documents:
        tokens[row["doc_id"]] = [*WORD.findall((row["text"] or "").translate(LOWER)), None]
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2:
            counts.update(tokens[row["doc_id"]])
    whole = counts.total() + len(counts) + 1
    model = base = 0
    for row in interpolated_lm.score_documents(spark, odd).collect():
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(own), counts.total())
        assert row.n_known == sum(t in counts for t in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / whole) for t in own))
        if row.held_out:
            model, base = model + row.score, base + row.base_score
    assert model > base


def test_scores_know_pairs_of_rare_words(spark):
    # Made-up texts: each word is rare and has one fixed follower, or the followers of all words are exchanged.
    draw = random.Random(5)
    starts = [draw.randrange(2000) for _ in range(3000)]
    in_order = [" ".join(f"w{(s + i) % 2000}" for i in range(20)) for s in starts]
    exchanged = [" ".join(draw.sample(text.split(), 20)) for text in in_order[:300]]
    held_out = [i for i in range(10_000) if zlib.crc32(str(i).encode()) % 7 == 2]
    others = [i for i in range(10_000) if zlib.crc32(str(i).encode()) % 7 != 2]
    rows = [*zip(others, in_order), *zip(held_out, in_order[:300]), *zip(held_out[300:], exchanged)]
    found = interpolated_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    per_token = {r.doc_id: r.score / r.n_tokens for r in found if r.held_out}
    assert min(per_token[i] for i in held_out[:300]) > max(per_token[i] for i in held_out[300:600]) + 1


def test_listed_urls(spark):
    urls = {
        "http://A.com/x": ("a.com", "/x", "com/", "allow"),
        "https://sub.EXAMPLE.com/en/1?q#f": ("sub.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/fr": ("x.net", "/fr", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages).collect()}
    assert [found[i][:3] for i in range(len(urls))] == [x[:3] for x in urls.values()]
    assert all(found[i][3] == x[3] for i, x in enumerate(urls.values()) if x[2])


def test_rules_need_evidence_beyond_the_list(spark):
    # Made-up URLs: most covered ones are blocked for their language, whatever the site, except that ads always are.
    urls = [f"http://s{i}.net/{'es' if i % 2 else 'fr'}/{i}" for i in range(60)]
    urls += [f"http://s{i}.com/news/{i}" for i in range(40)] + [f"http://s{i}.net/es/ads/{i}" for i in range(40)]
    urls += [f"http://small.net/es/{i}" for i in range(5)]
    open_ones = {"http://clean.net/en/1": "allow", "http://fine.org/es/2": "allow", "http://other.org/ads/3": "block"}
    open_ones["http://small.net/en/4"] = "allow"
    pages = spark.createDataFrame(list(enumerate([*urls, *open_ones])), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_rules.filter_urls(pages).collect()}
    assert [found[len(urls) + i] for i in range(4)] == list(open_ones.values())


def test_quoted_messages_are_linked(spark):
    # Made-up messages: the second answers the first, the third the second, the last nothing.
    texts = ["Hello there", "> hello, there\nHi", ">> Hello there\n> Hi\n\nBye", "> unknown\nWhat?", None]
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "conv_id long, turn long, text string")
    found = {r.turn: (r.parent, r.path, r.body) for r in quotes.link_quotes(rows).collect()}
    assert found == {
        0: (None, [0], "Hello there"), 1: (0, [0, 1], "Hi"), 2: (1, [0, 1, 2], "Bye"),
        3: (None, [3], "What?"), 4: (None, [4], ""),
    }


def test_branches_sort_below_what_they_answer(spark):
    # Made-up messages: each quotes only the one it answers; the third answers the first, the fourth the second.
    said = ["red", "green", "blue", "white", "black", "brown"]
    answered = [None, 0, 0, 1, 3, 2]
    texts = [word if a is None else f"> {said[a]}\n{word}" for word, a in zip(said, answered)]
    rows = [(1, i, "ab"[i % 2], t, 0) for i, t in enumerate(texts)] + [(None, 0, "a", "> red", 0), (1, None, "b", "> red", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int")
    found = quotes.link_quotes(table, role_col="role").collect()
    ordered = sorted((r.path, r.role, r.parent) for r in found if r.conv_id and r.turn is not None)
    assert ordered == [
        ([0], "a", None), ([0, 1], "b", 0), ([0, 1, 3], "b", 1), ([0, 1, 3, 4], "a", 3), ([0, 2], "a", 0), ([0, 2, 5], "b", 2),
    ]
    assert len(found) == len(rows)


def test_partial_and_mixed_quotes_are_linked(spark):
    # Made-up messages: parts of one quoted, one quoted below a line of its own, and two quoted at once.
    texts = [
        "First point here.\n\nSecond point, which is longer.", "> Second point, which is longer.\nAgreed, I think so",
        "> Ann wrote:\n> Agreed, I think so\nFine", "> First point here.\n\nYes.\n\n> Agreed, I think so\n\nNo.",
    ]
    rows = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "conv_id long, turn long, text string")
    assert {r.turn: r.parent for r in quotes.link_quotes(rows).collect()} == {0: None, 1: 0, 2: 1, 3: 1}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_lines_with_many_equal_characters(spark):
    lines = ["a" * 255, "a" * 257, "a" * 258, "e" * 257, "a" * 254 + "ee"]
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {(frozenset((r.a, r.b)), r.distance) for r in line_dedup.similar_lines(table).collect()}
    assert found == {(frozenset(pair), d) for *pair, d in ((0, 1, 2), (1, 2, 1), (0, 4, 2))}


@pytest.mark.parametrize("most", [1, 2])
def test_similar_lines(spark, most):
    draw = random.Random(4)
    lines = sorted({"".join(draw.choices("abé", k=draw.randint(1, 8))) for _ in range(200)})
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    found = {(frozenset((r.a, r.b)), r.distance) for r in line_dedup.similar_lines(table, most).collect()}
    assert found == {
        (frozenset((i, j)), d) for i in range(len(lines)) for j in range(i) if (d := edits(lines[i], lines[j])) <= most
    }


def test_only_similar_lines_are_moved(spark):
    """Made-up lines: two are alike, and the texts of all others stay where they are."""
    texts = [(i, chr(200 + i) * 12) for i in range(50)] + [(50, "one line of text"), (51, "one line of texts")]
    lines = spark.createDataFrame(texts, "line_id bigint, line string")
    found = line_dedup.similar_lines(lines)
    assert [tuple(r) for r in found.collect()] == [(51, 50, 1)]
    assert "LeftSemi" in found._jdf.queryExecution().toString()


def test_lines_with_a_common_segment_are_not_paired(spark, monkeypatch):
    """Made-up lines: all share a long segment and their characters, and only two are alike."""
    draw = random.Random(8)
    texts = ["".join(draw.sample("abcdefghijklmnop", 16)) + " the same long segment in all" for _ in range(200)]
    texts.append(texts[0][:-1] + "!")
    written = []

    def saved(df, name):
        written.append(stages.saved(df, name))
        return written[-1]

    monkeypatch.setattr(line_dedup, "saved", saved)
    found = line_dedup.similar_lines(spark.createDataFrame(list(enumerate(texts)), "line_id long, line string"))
    assert [tuple(r) for r in found.collect()] == [(0, 200, 1)]
    assert sum(df.count() for df in written) < 15 * len(texts)


def test_every_repeat_of_a_line_is_named(spark):
    # Made-up documents with a repeated line, near copies of it and a line that occurs once.
    texts = {1: "alone here\n\na common passage", 2: "a common passage", 3: "a comon passage", 4: "a comon pasage!"}
    found = line_dedup.line_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    classes = defaultdict(set)
    for row in found:
        classes[row.class_id].add((row.doc_id, row.line_no, row.n_copies, row.kept))
    assert sorted(map(sorted, classes.values())) == [
        [(1, 0, 1, True)], [(1, 2, 2, True), (2, 0, 2, False), (3, 0, 1, False), (4, 0, 1, False)],
    ]


def test_dropping_documents_keeps_rows_without_id(spark, strange):
    left = without_documents(strange, spark.createDataFrame([(3,), (None,)], "doc_id long"))
    assert left.columns == strange.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 2, 4, 5, 6]
