"""Words of whole texts as NumPy arrays, for tasks that work on Arrow batches.

A word is a run of bytes other than space and the control characters tab to carriage
return; letters A-Z are lower-cased, everything else stays as it is. Null texts have no
words. All work is vectorised over the batch, so a text of any length costs time in
proportion to its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# White space, control characters and ASCII punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Hash parameters: one random 64-bit value per byte, and an odd base with its inverse.
_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        known = np.full(max(n, 2 * len(known)), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    out = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return out ^ (out >> np.uint64(29))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string array and the n + 1 offsets of its texts; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the n + 1 offsets of each text's words.

    ``between`` marks the byte values that stand between words."""
    if not len(raw):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(len(offsets), np.int64)
    inside = ~between[raw]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def hash_sums(raw: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any stretch of bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(_BYTE[_LOWER[raw]] * _powers_of(_BASE, len(raw)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each lower-cased stretch of bytes, independent of where it stands."""
    with np.errstate(over="ignore"):
        return mix((sums[stops] - sums[starts]) * _powers_of(_INVERSE, len(sums))[starts])


def word_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """``span_hashes`` of words, given the text's bytes."""
    return span_hashes(hash_sums(raw), starts, stops)


def pieces(texts: pa.Array, most_bytes: int = 1 << 18) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts, each of at most ``most_bytes`` or a single text,
    so that the arrays made for a run stay small however long the batch is."""
    _, offsets = utf8(texts)
    at = 0
    while at < len(texts):
        stop = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
        stop = min(max(stop, at + 1), len(texts))
        yield texts.slice(at, stop - at)
        at = stop


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text."""
    return np.concatenate([np.zeros(0, np.int64)]
                          + [np.diff(word_spans(*utf8(part))[2]) for part in pieces(texts)])


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order. A text with fewer words has
    its whole sequence as its one shingle; a text without words has none."""
    for part in pieces(texts):
        raw, offsets = utf8(part)
        starts, stops, first = word_spans(raw, offsets)
        hashed = word_hashes(raw, starts, stops)
        rolled = np.zeros(len(hashed), np.uint64)
        with np.errstate(over="ignore"):
            for k in range(min(words, len(hashed))):
                rolled[:len(hashed) - k] += hashed[k:] * np.uint64(pow(_BASE, k + 1, 2**64))
        rolled = mix(rolled)
        for begin, end in zip(first[:-1], first[1:]):
            if end - begin >= words:
                own = rolled[begin:end - words + 1]
                own.sort()
                new = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=new[1:])
                yield own[new]
            elif end > begin:
                sequence = int(end - begin)
                for value in hashed[begin:end].tolist():
                    sequence = (sequence * _INVERSE + value) % 2**64
                yield mix(np.array([sequence], np.uint64))
            else:
                yield rolled[:0]
