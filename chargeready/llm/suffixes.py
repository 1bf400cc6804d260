"""Suffix arrays of byte texts by induced sorting, and the common prefixes of neighbours in them.

All steps work on whole numpy arrays: an induction goes through the 256 buckets of first bytes, not through single suffixes.
"""

from __future__ import annotations

import numpy as np

from chargeready.llm.texts import groups
from chargeready.session import ship_by_value


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later. The last one is not."""
    step = np.append(np.diff(text.astype(np.int16)), np.int16(-1))
    # In a run of equal bytes, all suffixes are like the run's last.
    last = np.flatnonzero(step)
    return step[last[np.searchsorted(last, np.arange(len(text)))]] > 0


def induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted suffixes at ``leftmost`` smaller places.

    Suffixes larger than their next one follow in a pass over the buckets from the left, the others in a pass from the right.
    """
    count = np.bincount(text, minlength=256)
    begin = np.concatenate([[0], np.cumsum(count)])
    out = np.empty(len(text), np.int64)
    large = np.bincount(text[~small], minlength=256)

    head = begin[:-1].copy()

    def put(at: np.ndarray) -> None:
        byte = text[at]
        order = np.argsort(byte, kind="stable")
        own = np.bincount(byte, minlength=256)
        out[np.repeat(head - np.cumsum(own) + own, own) + np.arange(len(at))] = at[order]
        head[:] += own

    by_byte = np.split(leftmost, np.searchsorted(text[leftmost], np.arange(1, 256)))
    put(np.array([len(text) - 1]))
    for b in np.flatnonzero(count).tolist():
        done = begin[b]
        while done < head[b]:
            before, done = out[done : head[b]] - 1, head[b]
            before = before[before >= 0]
            put(before[~small[before]])
        before = by_byte[b] - 1
        put(before[before >= 0])

    # The same from the right: the largest suffixes come first.
    tail = begin[1:].copy()

    def put_back(at: np.ndarray) -> None:
        byte = text[at]
        order = np.argsort(byte, kind="stable")
        own = np.bincount(byte, minlength=256)
        within = np.arange(len(at)) - np.repeat(np.cumsum(own) - own, own)
        out[np.repeat(tail, own) - 1 - within] = at[order]
        tail[:] -= own

    for b in np.flatnonzero(count)[::-1].tolist():
        done = begin[b + 1]
        while done > tail[b]:
            before, done = out[tail[b] : done][::-1] - 1, tail[b]
            before = before[before >= 0]
            put_back(before[small[before]])
        before = out[begin[b] : begin[b] + large[b]][::-1] - 1
        before = before[before >= 0]
        put_back(before[small[before]])
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of a byte array, in the order of at least their first ``depth`` bytes.

    A leftmost smaller suffix follows a larger one. The substrings between such places are sorted by an induction
    and named by rank; then the names are sorted in turn, by pairs of neighbours, until they differ or reach ``depth``.
    """
    if len(text) < 2:
        return np.arange(len(text))
    small = smaller_than_next(text)
    places = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(places):
        return induce(text, small, places)
    order = induce(text, small, places[np.argsort(text[places], kind="stable")])
    number = np.full(len(text), -1)
    number[places] = np.arange(len(places))
    order = number[order]
    order = order[order >= 0]
    length = np.diff(np.append(places, len(text) - 1)) + 1
    new = ~_equal(text, places[order[1:]], places[order[:-1]], length[order[1:]], length[order[:-1]])
    rank = np.empty(len(places), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(new)])
    covered = 1
    # A substring advances by two bytes at least.
    while rank.max() < len(rank) - 1 and covered * 2 < depth + 2:
        after = np.concatenate([rank[covered:] + 1, np.zeros(min(covered, len(rank)), np.int64)])[: len(rank)]
        order, begin = groups(rank * (len(rank) + 1) + after)
        rank[order] = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(order))))
        covered *= 2
    return induce(text, small, places[np.argsort(rank, kind="stable")])


def _equal(text: np.ndarray, a: np.ndarray, b: np.ndarray, length_a: np.ndarray, length_b: np.ndarray) -> np.ndarray:
    """Whether the substrings at ``a`` and ``b`` are the same."""
    same = length_a == length_b
    left = np.flatnonzero(same)
    for k in range(int(length_a[left].max(initial=0))):
        left = left[length_a[left] > k]
        differ = text[a[left] + k] != text[b[left] + k]
        same[left[differ]] = False
        left = left[~differ]
    return same


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place of ``text``, in text order, how many bytes its suffix shares with the one before it in ``order``; beyond ``depth`` any number from ``depth`` on.

    Where both suffixes follow an equal byte, the length is one less than that of the place before. Only the others are compared, and one
    place in ``depth``, since comparisons end after twice that length.
    """
    most = 2 * depth
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at % depth > 0) & (before > 0)
    follows[follows] = (text[at[follows] - 1] == text[before[follows] - 1]) & (before[at[follows] - 1] == before[follows] - 1)
    # Eight bytes at a time; the padding ends a match at the end of the text.
    padded = np.concatenate([text, np.zeros(most + 16, np.uint8)])
    words = np.ndarray((n + most + 8,), "<u8", padded, 0, (1,))
    start = np.flatnonzero(~follows)
    shared = np.zeros(n, np.int64)
    left = start[before[start] >= 0]
    for k in range(0, most + 8, 8):
        apart = words[left + k] ^ words[before[left] + k]
        bits = np.frexp((apart & -apart).astype(np.float64))[1] - 1
        shared[left] += np.where(apart == 0, 8, bits // 8)
        left = left[apart == 0]
    own = start[np.cumsum(~follows) - 1]
    return np.maximum(shared[own] - (at - own), 0)


ship_by_value(__name__)
