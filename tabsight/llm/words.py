"""Words and word shingles of whole columns of texts, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on a column at once, so a text
costs no Python object per word.
"""

from __future__ import annotations

import numpy as np
import xxhash

from tabsight._shipping import ship_by_value

BLANK = np.zeros(256, bool)
BLANK[[0x20, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Permute 64-bit values so that every input bit sways every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and per text the index of its first word (len + 1 values)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(BLANK[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    begins[joined] = ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), np.uint64, padded, strides=(1,))
    sizes = ends - starts
    out = mix(eights[starts] & FIRST_BYTES[np.minimum(sizes, 8)] ^ sizes.astype(np.uint64) * BASE)
    rest = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD))
    done = 8
    while len(rest):
        out[rest] = mix(out[rest] * BASE ^ eights[starts[rest] + done] & FIRST_BYTES[np.minimum(sizes[rest] - done, 8)])
        done += 8
        rest = rest[sizes[rest] > done]
    for i in np.flatnonzero(sizes > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per text the index of its first word (len + 1 values)."""
    starts, ends, firsts = word_bounds(data, offsets)
    return hash_words(LOWER[data] if lower else data, starts, ends), firsts


def rolling(units: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring units, by doubling."""
    total, size, done, step = None, 1, 0, units
    power = int(BASE)
    while True:
        if width & size:
            if total is None:
                total = step
            else:
                n = len(units) - done - size + 1
                total = total[:max(n, 0)] * np.uint64(power) + step[done:done + max(n, 0)]
            done += size
        if done == width:
            return total
        step = step[:max(len(step) - size, 0)] * np.uint64(power) + step[size:]
        size, power = size * 2, power * power % 2**64


def shingle_sets(words: np.ndarray, firsts: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Per text its distinct shingles, sorted.

    A text of fewer than ``width`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    runs = mix(rolling(words, width) + np.uint64(width)) if len(words) >= width else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        elif b > a:
            out.append(mix(rolling(words[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


ship_by_value(__name__)
