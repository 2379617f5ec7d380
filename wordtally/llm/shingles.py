"""Hashes of the words and word shingles of many texts at once, as arrays.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z. Both hold for whole UTF-8 texts, as all other characters
have no bytes in these ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time, so that arrays stay small: they take some
#: 50 times as much in every task. A longer text is handled alone.
STEP_BYTES = 200_000

_U64 = np.uint64
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _byte_values() -> np.ndarray:
    """A fixed random number for each byte, the same for both cases of a letter."""
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=_U64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    factors = np.full(n, base, dtype=_U64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=_U64)


_POWERS = {base: powers(base, STEP_BYTES + 1) for base in (_STEP, _STEP_BACK)}


def _powers(base: int, n: int) -> np.ndarray:
    return _POWERS[base][:n] if n <= len(_POWERS[base]) else powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def text_steps(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts as ``(first row, bytes, end of each text in them)``; null is empty."""
    texts = texts.cast(pa.binary())
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    begin, held = 0, 0
    for i, size in enumerate([*sizes, STEP_BYTES + 1]):
        if i > begin and held + size > STEP_BYTES:
            data = np.frombuffer(b"".join(t or b"" for t in texts[begin:i].to_pylist()), np.uint8)
            yield begin, data, np.cumsum(sizes[begin:i])
            begin, held = i, 0
        held += size


def word_hashes(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the number of words up to each text's end."""
    word = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[text_ends] = True
    cut[0] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | cut[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | cut[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    summed = np.zeros(len(data) + 1, dtype=_U64)
    np.cumsum(_VALUES[data] * _powers(_STEP, len(data)), dtype=_U64, out=summed[1:])
    hashes = mix((summed[last] - summed[first]) * _powers(_STEP_BACK, len(data))[first])
    return hashes, np.searchsorted(first, text_ends)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; of all words if there are fewer."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = len(words) - width + 1
    total = np.zeros(runs, dtype=_U64)
    for i, factor in enumerate(powers(0xD1342543DE82EF95, width)):
        total += words[i : i + runs] * factor
    return np.unique(mix(total + _U64(width)))


def text_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text in turn, as :func:`shingle_hashes`."""
    for _, data, text_ends in text_steps(texts):
        words, upto = word_hashes(data, text_ends)
        for begin, end in zip([0, *upto[:-1]], upto):
            yield shingle_hashes(words[begin:end], width)
