"""Hashes of the words of many texts at once.

Words are runs of ASCII letters and digits and of all non-ASCII characters;
letters from A to Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes.
SLICE = 1 << 20

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
STIR = np.uint64(0xBF58476D1CE4E5B9)
BASE = 0xD6E8FEB86659FD93
INVERSE = pow(BASE, -1, 1 << 64)
# A random number for each byte of a word, equal for a letter's two cases (A to
# Z only); 0 for the ASCII characters that separate words.
BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTES[65:91] = BYTES[97:123]
BYTES[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * STIR
    return x ^ (x >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of texts: their first and last number, hashes of all words, and the text number of each."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else []
    data = np.frombuffer(data or b"", dtype=np.uint8)
    powers, inverses = _powers(BASE, SLICE), _powers(INVERSE, SLICE)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        borders = offsets[first : last + 1] - offsets[first]
        values = BYTES[data[offsets[first] : offsets[last]]]
        if len(values) > len(powers):
            powers, inverses = _powers(BASE, len(values)), _powers(INVERSE, len(values))
        inside = np.concatenate([[False], values != 0, [False]])
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # Where one text follows another without a separator, a word ends and one begins.
        begins[borders] |= inside[borders + 1]
        ends[borders] |= inside[borders]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * powers[: len(values)])])
        words = mixed((sums[ends] - sums[begins]) * inverses[begins]) if len(begins) else np.empty(0, dtype=np.uint64)
        yield first, last, words, np.searchsorted(borders, begins, "right") - 1
        first = last


def runs(words: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words at ``starts``."""
    count = len(words) - length + 1
    hashed = np.zeros(count, dtype=np.uint64)[starts]
    for i in range(length):
        hashed = hashed * GOLDEN + words[i : i + count][starts]
    return mixed(hashed)
