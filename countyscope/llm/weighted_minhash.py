"""Weighted minhash signatures of multisets (BagMinHash).

Each element owns a Poisson process over time and weight. The weight axis is
cut into levels [0, 1), [1, 2), [2, 4), [4, 8), ...; an element that occurs w
times sees only the points below w. Every point falls on one of the signature's
slots, and a slot keeps its earliest point. Two multisets agree in a slot with
a probability equal to their weighted Jaccard similarity (sum of the smaller
counts over sum of the larger ones), so the share of equal slots estimates it
without bias. Points are drawn level by level and in order of time, and only up
to the time by which all slots are taken, which keeps the work near
``slots * log(slots)`` points a text, however long the text is.
"""

from __future__ import annotations

import numpy as np

from countyscope.llm.words import mix

SLOTS = 128
_SLOT_BITS = 7


def bag_counts(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, element) pairs with their counts. Elements keep 44 bits of their hash; at most 2^20 texts."""
    keys = np.sort((text_of.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def signatures(texts: np.ndarray, elements: np.ndarray, counts: np.ndarray, n_texts: int) -> np.ndarray:
    """One row of SLOTS hashes (uint64) per text; texts without elements get equal rows that mean nothing."""
    # A process for each element and each weight level that its count reaches.
    parts, level = [(texts, elements << np.uint64(8), np.ones(len(texts)), np.zeros(len(texts)), counts)], 1
    while len(at := np.flatnonzero(counts > 2 ** (level - 1))):
        floor = np.full(len(at), 2.0 ** (level - 1))
        parts.append((texts[at], (elements[at] << np.uint64(8)) | np.uint64(level), floor, floor, counts[at]))
        level += 1
    owner, key, width, low, high = map(np.concatenate, zip(*parts))
    key = key * np.uint64(0x9E3779B97F4A7C15)
    time, step = np.zeros(len(owner)), np.zeros(len(owner), dtype=np.uint64)
    slot, seen = np.zeros(len(owner), dtype=np.int64), np.zeros(len(owner), dtype=bool)

    def draw(at: np.ndarray) -> None:
        step[at] += np.uint64(1)
        bits = mix(key[at] + step[at] * np.uint64(0xD1342543DE82EF95))
        share = ((bits >> np.uint64(20)) & np.uint64((1 << 37) - 1)).astype(np.float64)
        time[at] -= np.log((share + 1) / float(1 << 37)) / width[at]
        slot[at] = owner[at] * SLOTS + (bits >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        height = (bits & np.uint64((1 << 20) - 1)).astype(np.float64) / float(1 << 20)
        seen[at] = low[at] + height * width[at] < high[at]

    total = np.bincount(texts, weights=counts, minlength=n_texts)
    horizon = SLOTS * (np.log(SLOTS) + 4) / np.maximum(total, 1)
    best = np.full(n_texts * SLOTS, np.inf)
    draw(np.arange(len(owner)))
    at = np.flatnonzero(time <= horizon[owner])
    while len(owner):
        while len(at):
            hit = at[seen[at]]
            np.minimum.at(best, slot[hit], time[hit])
            draw(at)
            at = at[time[at] <= horizon[owner[at]]]
        free = np.isinf(best.reshape(n_texts, SLOTS)).any(axis=1) & (total > 0)
        if not free.any():
            break
        horizon[free] *= 1.5
        at = np.flatnonzero(free[owner] & (time <= horizon[owner]))
    return mix(best.view(np.uint64)).reshape(n_texts, SLOTS)
