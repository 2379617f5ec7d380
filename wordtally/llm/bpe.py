"""Byte-level BPE: encode texts to token ids and decode ids back to text.

The vocabulary comes from a tokenizer JSON file (byte-level BPE without a
normaliser), and ids agree with those of the ``tokenizers`` library. A word is
held as an array of its parts with the ranks of adjacent pairs beside it: the
lowest rank is looked for again and again, its boundary is deleted, and only
the two neighbouring ranks are refreshed. Words of like length do so side by
side, as rows of one array. Words too long for rescanning take their merges
from a heap instead.

Documents are encoded where they are read; nothing is shuffled. Each task
remembers the ids of the words it has met, up to a fixed size.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.tasks import map_batches
from wordtally.session import read_table

#: Splits text into words (contractions, letters, digits, other, white space),
#: with one leading space kept in the word. Published with the vocabulary.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Characters with the Unicode property White_Space, as a character class body.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space and the run after it. No word crosses from a run into the white
#: space that follows, so each such unit can be encoded on its own.
UNITS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")

#: Longest word, in bytes, that is merged by rescanning its ranks.
SHORT_WORD = 256
#: Characters of units that a task remembers before it starts afresh.
CACHE_CHARS = 2_500_000
#: Characters of text encoded at a time.
STEP_CHARS = 1_000_000

#: Stands for the rank of a pair that never merges.
NO_MERGE = 2**31 - 1

ENCODED_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take, in order,
    the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class ByteBpe:
    """An encoder and decoder for the vocabulary in ``spec`` (a tokenizer's JSON text)."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.token_bytes = {i: bytes(map(byte_of.__getitem__, token)) for token, i in vocab.items()}
        self.byte_ids = np.array([vocab[c] for c in characters], dtype=np.int32)
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in merges]
        # Pairs as one number each, sorted, beside their ranks; merged ids by rank.
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._pairs = keys[self._ranks]
        self._merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.id_text = {i: str(i) for i in self.token_bytes}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        self._units: dict[str, bytes] = {}
        self._held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, NO_MERGE where there is none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._ranks[at], NO_MERGE)

    def _merge_short_words(self, words: list[bytes], width: int) -> list[bytes]:
        """Merge words of at most ``width`` bytes side by side, one row of parts each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        columns = np.arange(width)
        parts = np.full((len(words), width), -1, dtype=np.int32)
        parts[columns < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full((len(words), width), NO_MERGE, dtype=np.int32)
        ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        open_rows, done = np.arange(len(words)), parts
        while True:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            going = lowest != NO_MERGE
            if not going.all():
                done[open_rows[~going]] = parts[~going]
                open_rows, parts, ranks, at, lowest = (x[going] for x in (open_rows, parts, ranks, at, lowest))
            if not len(open_rows):
                break
            row = np.arange(len(at))
            # Delete the boundary after ``at``: what lies right of it moves up.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts, last = np.take_along_axis(parts, source, 1), parts[:, -1]
            parts[:, -1] = np.where(at == width - 1, last, -1)
            parts[row, at] = self._merged[lowest]
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), width - 1), 1)
            following = np.where(at + 1 < width, parts[row, np.minimum(at + 1, width - 1)], -1)
            ranks[row, at] = self._rank(parts[row, at], following)
            inner = np.flatnonzero(at)
            left = at[inner] - 1
            ranks[inner, left] = self._rank(parts[inner, left], parts[inner, left + 1])
        ends = np.cumsum((done >= 0).sum(axis=1)) * 4
        ids = done[done >= 0].tobytes()
        return [ids[begin:end] for begin, end in zip([0, *ends.tolist()], ends.tolist())]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as packed 32-bit integers."""
        found: list[bytes] = [b""] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) > SHORT_WORD:
                found[i] = self._merge_long_word(word)
            else:
                by_width.setdefault(-(-len(word) // 4) * 4, []).append(i)
        for width, at in by_width.items():
            for i, ids in zip(at, self._merge_short_words([words[i] for i in at], width)):
                found[i] = ids
        return found

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_long_word(self, word: bytes) -> bytes:
        """Merge one long word in time n log n: the pending merges wait in a heap."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = self._rank_of_pair
        heap: list[tuple[int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n:
                pair = parts[left] << 32 | parts[right]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], left, pair))

        for i in range(n - 1):
            offer(i, i + 1)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = after[left]
            if parts[left] < 0 or right >= n or parts[left] << 32 | parts[right] != pair:
                continue  # one side has been merged since
            parts[left], parts[right] = int(self._merged[rank]), -1
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return np.array([p for p in parts if p >= 0], dtype=np.int32).tobytes()

    def _learn(self, units: set[str]) -> None:
        """Encode units not met before and remember them."""
        own = {unit: [unit] if unit.removeprefix(" ").isalpha() else WORDS.findall(unit) for unit in units}
        words = set(chain.from_iterable(own.values()))
        ids = dict(zip(words, self.merge_words([w.encode() for w in words])))
        for unit, parts in own.items():
            self._units[unit] = ids[parts[0]] if len(parts) == 1 else b"".join(map(ids.__getitem__, parts))
        self._held += sum(map(len, units))

    def _split(self, text: str) -> list[str]:
        if self._special is None or not self._special.search(text):
            return UNITS.findall(text)
        pieces = self._special.split(text)
        return [u for p in pieces for u in ([p] if p in self.special else UNITS.findall(p))]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text; a special token's string becomes its id."""
        if self._held > CACHE_CHARS or not self._units:
            self._units = {s: np.int32(i).tobytes() for s, i in self.special.items()}
            self._held = 0
        split = [self._split(text) for text in texts]
        self._learn(set(chain.from_iterable(split)).difference(self._units))
        known = self._units.__getitem__
        return [np.frombuffer(b"".join(map(known, units)), np.int32) for units in split]

    def forget(self) -> None:
        """Free the remembered units: the Python process may outlive its task by far."""
        self._units, self._held = {}, 0

    def encode(self, text: str) -> list[int]:
        return self.encode_batch([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that aren't valid UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a byte-level BPE tokenizer.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names. It is read on the driver and
    sent to the tasks; a vocabulary has a fixed size.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


_LOADED: dict[str, ByteBpe] = {}


def load_bpe(spec: str) -> ByteBpe:
    """The encoder for ``spec``, built once per Python process."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(spec)
    return _LOADED[key]


def steps(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of a batch in order, a few million characters at a time; null is empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= STEP_CHARS:
            yield group
            group, size = [], 0
    yield group


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, token_ids array<int>, decoded_sha256`` for every row; null text has no tokens.

    The ids are decoded again where they are made: a faulty encoding shows as a
    digest that isn't the text's.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in batches:
            done = 0
            for texts in steps(batch["text"]):
                ids = bpe.encode_batch(texts)
                digests = [hashlib.sha256(bpe.decode(found.tolist()).encode()).hexdigest() for found in ids]
                own = batch["doc_id"].slice(done, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array(ids, pa.list_(pa.int32())), pa.array(digests, pa.string())],
                    names=["doc_id", "token_ids", "decoded_sha256"],
                )
                done += len(texts)
        bpe.forget()

    return map_batches(_texts(docs, id_col, text_col), encode, "doc_id bigint, token_ids array<int>, decoded_sha256 string")


def decode_documents(
    encoded: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id", ids_col: str = "token_ids"
) -> DataFrame:
    """``doc_id, text`` from rows of token ids; null ids give empty text."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in batches:
            texts = [bpe.decode(ids.as_py() or []) for ids in batch["token_ids"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"]
            )

    rows = encoded.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(ids_col).alias("token_ids"))
    return map_batches(rows, decode, "doc_id bigint, text string")


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, decode its ids again, and return digests of both.

    ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8). One row per input row,
    whatever its id; null text counts as empty; an empty table gives no rows.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in batches:
            sizes, of_ids, of_texts = [], [], []
            for found in chain.from_iterable(map(bpe.encode_batch, steps(batch["text"]))):
                ids = found.tolist()
                sizes.append(len(ids))
                joined = ",".join(map(bpe.id_text.__getitem__, ids))
                of_ids.append(hashlib.sha256(joined.encode()).hexdigest())
                of_texts.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()),
                 pa.array(of_texts, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        bpe.forget()

    return map_batches(_texts(docs, id_col, text_col), digest, ENCODED_SCHEMA)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))


def encode_and_decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every row of ``documents``."""
    return round_trip(read_table(spark, tables_dir, "documents"))
