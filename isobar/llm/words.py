"""Vectorised word and shingle hashing over Arrow text columns.

Words are hashed from the UTF-8 bytes of a whole batch at once. The hash is a
64-bit polynomial of the bytes, taken from running sums, followed by a mixer, so
it is the same on every machine and run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_WORDS = 5
#: Bytes hashed at a time; working memory is about 40 times this.
SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
#: Space and the control characters from tab to carriage return.
WHITE_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = (_BYTES < 128) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57))
#: Bytes with A-Z in lower case and all others as they are.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    out = []
    for base in (BASE, inverse):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string array without nulls, and where each text starts and ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a word never runs over a text's end."""
    inside = ~separators[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(raw))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_spans(raw: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, A-Z read as lower case; spans are in order.

    Spans that differ in their ends alone, such as words and their beginnings, are
    hashed together: the widest ``ends`` first, one column of results for each.
    """
    out = np.empty((len(starts), len(ends)), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends[0], first + SLICE_BYTES, side="right")))
        part = raw[first : ends[0][j - 1]]
        size = SLICE_BYTES
        while size < len(part):
            size *= 2
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        a = starts[i:j] - first
        for k, end in enumerate(ends):
            b = end[i:j] - first
            out[i:j, k] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out if len(ends) > 1 else out[:, 0]


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and where each text's words start and end."""
    raw, bounds = text_bytes(texts)
    starts, ends = word_spans(raw, bounds, separators)
    return hash_spans(raw, starts, ends), np.searchsorted(starts, bounds)


def ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter sequence counts as one run."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = out * BASE + words[k : k + len(out)]
    return mix(out)


def shingle_set(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct word n-grams of one text."""
    return np.unique(ngrams(words, size))
