"""Suffix arrays and common prefixes of byte and number strings in numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def packed_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    for width, bits in ((1, 8), (2, 16), (4, 32)):
        padded = np.append(padded[:-width] << np.uint64(bits) | padded[width:], np.zeros(width, dtype=np.uint64))
    return padded[: len(text)]


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes of a byte string, and the place of each in it."""
    return refined_order(packed_words(text), 8)


def refined_order(words: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of all suffixes, and the place of each in it, by Larsson-Sadakane refinement.

    Suffixes are first grouped by ``words``, a number for the first ``known`` symbols of
    each. Each round splits the groups that are left by the group of the suffix
    ``known`` symbols on, which doubles what is known; groups of one take no further
    part.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.append(starts, n))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.repeat(starts, sizes)
    open_places = np.flatnonzero(np.repeat(sizes, sizes) > 1)
    while len(open_places):
        members = order[open_places]
        group, onward = rank[members], members + known
        # A suffix that ends here is smaller than any that goes on; the shorter the smaller.
        following = np.where(onward < n, rank[np.minimum(onward, n - 1)] + known, known - 1 - (onward - n))
        key = group * np.int64(n + known + 1) + following
        sorting = np.argsort(key, kind="stable")
        members, key, group = members[sorting], key[sorting], group[sorting]
        order[open_places] = members
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(key)))
        rank[members] = np.repeat(open_places[starts], sizes)
        open_places = open_places[np.repeat(sizes, sizes) > 1]
        known *= 2
    return order, rank


def equal_bytes(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many bytes agree from each left and right place on, compared eight at a time."""
    n, length = len(text), np.zeros(len(left), dtype=np.int64)
    words = packed_words(text)
    active = np.arange(len(left))
    while len(active):
        a, b = left[active] + length[active], right[active] + length[active]
        inside = np.maximum(a, b) < n
        active, a, b = active[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = np.full(len(active), 8)
        for k in range(8):
            same[(differ >> np.uint64(56 - 8 * k) != 0) & (same == 8)] = k
        length[active] += same
        active = active[same == 8]
    return np.minimum(length, n - np.maximum(left, right))


def equal_numbers(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many numbers agree from each left and right place on; the last number of the text must be unique.

    The fewer pairs are left, the longer the stretches that are compared at once.
    """
    longest = 1 << 14
    padded, length = np.append(text, np.zeros(longest, dtype=text.dtype)), np.zeros(len(left), dtype=np.int64)
    active = np.arange(len(left))
    while len(active):
        steps = np.arange(min(longest, max(4, (1 << 17) // len(active))))
        a, b = left[active] + length[active], right[active] + length[active]
        differ = padded[a[:, None] + steps] != padded[b[:, None] + steps]
        first = differ.argmax(axis=1)
        ended = differ[np.arange(len(active)), first]
        length[active] += np.where(ended, first, len(steps))
        active = active[~ended]
    return length


def common_prefixes(
    text: np.ndarray, order: np.ndarray, rank: np.ndarray, equal: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] = equal_bytes
) -> np.ndarray:
    """Length of the prefix that each suffix in the order shares with the one before it.

    By Kasai's argument, dropping the first symbol of two neighbours that are preceded
    by the same symbol shortens their common prefix by one. So only positions whose
    preceding symbols differ are compared; the others follow.
    """
    before = np.where(rank > 0, order[rank - 1], -1)
    at = np.arange(len(text))
    fresh = (before <= 0) | (at == 0)
    fresh |= text[at - 1] != text[np.maximum(before - 1, 0)]
    left = np.flatnonzero(fresh)
    paired = before[left] >= 0
    length = np.zeros(len(left), dtype=np.int64)
    length[paired] = equal(text, left[paired], before[left][paired])
    latest = np.cumsum(fresh) - 1
    by_position = length[latest] - (at - left[latest])
    return by_position[order]
