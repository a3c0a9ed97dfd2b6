"""Word and shingle hashes of whole Arrow batches of texts, with numpy instead of a loop per text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes depend on the word's bytes only, never
on where it stands, so equal words get equal hashes on every executor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes with small letters for capitals and spaces for everything in ASCII that is no letter or digit.
_FOLD = np.array([ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + [*range(128, 256)], dtype=np.uint8)
_SEGMENT = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20100).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_FORWARD, _BACKWARD = _powers(_BASE, _SEGMENT), _powers(_BASE_INVERSE, _SEGMENT)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def fold(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes without capitals and punctuation, as far as they are ASCII."""
    return _FOLD[data]


def word_hashes(texts: pa.Array, folded: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the position of each text's first word (one more at the end).

    ``folded`` leaves capitals and punctuation out of account.
    """
    data, offsets = utf8_buffers(texts)
    data = fold(data) if folded else data
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first, last = ~space, ~space
    first[1:] &= space[:-1] | edge[1:-1]
    last[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, lo = np.empty(len(starts), dtype=np.uint64), 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + _SEGMENT, side="right")))
        begin, n = starts[lo], int(ends[hi - 1] - starts[lo])
        forward, backward = (_FORWARD, _BACKWARD) if n <= _SEGMENT else (_powers(_BASE, n), _powers(_BASE_INVERSE, n))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data[begin : begin + n]] * forward[:n], out=sums[1:])
        s = starts[lo:hi] - begin
        hashes[lo:hi] = (sums[ends[lo:hi] - begin] - sums[s]) * backward[s]
        lo = hi
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of k words, with the number of the text each lies in.

    A text of fewer than k words, but at least one, has one shingle of all its words.
    """
    counts = np.diff(bounds)
    text_of = np.repeat(np.arange(len(counts)), np.maximum(counts - k + 1, counts > 0))
    within = np.arange(len(text_of)) - np.repeat(
        np.cumsum(np.maximum(counts - k + 1, counts > 0)) - np.maximum(counts - k + 1, counts > 0),
        np.maximum(counts - k + 1, counts > 0),
    )
    at = bounds[:-1][text_of] + within
    end = bounds[1:][text_of]
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(k):
        word = padded[at + i]
        total = total * np.uint64(0xD6E8FEB86659FD93) + np.where(at + i < end, word, np.uint64(0))
    return mix(total), text_of


def slices_by_bytes(batch: pa.RecordBatch, column: str, most: int = 1 << 22):
    """Cut a batch into row ranges of about ``most`` bytes of text each, so that long texts never meet in one array."""
    if batch.num_rows == 0:
        return
    _, offsets = utf8_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows, start + (1 << 16))
        yield batch.slice(start, stop - start)
        start = stop
