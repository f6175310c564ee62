"""Word shingles of whole batches of texts as 64-bit hashes, computed in numpy.

Words are runs of bytes other than white space (blank, tab, line feed, vertical tab,
form feed, carriage return), with A-Z in lower case. A shingle is five words in a row;
a text with fewer words is one shingle, and one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text that are hashed together; a longer text is hashed for itself.
BYTES_AT_ONCE = 1 << 20

_rng = np.random.default_rng(20240601)
_LETTER = _rng.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_PLACE = _rng.integers(1, 1 << 63, WORDS + 1, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data``, and the number of words before each text bound."""
    space = _SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] = ~space[inner]
    letters = np.flatnonzero(~space)
    begins = np.flatnonzero(starts)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    first = np.searchsorted(letters, begins)
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP))
    return mixed(np.add.reduceat(_LETTER[data[letters]] * power[place], first)), np.searchsorted(begins, bounds)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BYTES_AT_ONCE, "right")) - 1)
        words, ends = _word_hashes(data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at])
        full = max(0, len(words) - WORDS + 1)
        total = np.zeros(full, np.uint64)
        for k in range(WORDS):
            total += words[k : k + full] * _PLACE[k]
        total = mixed(total)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
            if b - a >= WORDS:
                found = np.sort(total[a : b - WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mixed((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + np.uint64(b - a) * _PLACE[WORDS])
            else:
                yield np.zeros(0, np.uint64)
        at = end
