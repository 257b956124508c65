"""Suffix arrays by induced sorting, and their permuted common prefixes.

The scans of induced sorting run bucket by bucket: all suffixes of a bucket
place their left neighbours at once, in order, so the work is linear and each
step is one numpy call on many suffixes.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the order ``seeds`` of the leftmost-smaller ones."""
    size = np.bincount(text)
    kinds = len(size)
    first = size.cumsum() - size
    out = np.empty(len(text), "i4")
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    cuts = np.searchsorted(text[seeds], np.arange(kinds + 1))
    head, tail = first.copy(), first + size

    def place(scan: np.ndarray, smaller: bool) -> None:
        left = scan[scan > 0] - 1
        left = left[small[left] == smaller]
        if not len(left):
            return
        letters = text[left]
        left = left[np.argsort(letters, kind="stable")]
        count = np.bincount(letters, minlength=kinds)
        rank = np.arange(len(left)) - np.repeat(count.cumsum() - count, count)
        if smaller:
            out[np.repeat(tail, count) - 1 - rank] = left
            tail[:] -= count
        else:
            out[np.repeat(head, count) + rank] = left
            head[:] += count

    for c in range(kinds):
        at = first[c]
        while at < head[c]:
            at, done = head[c], at
            place(out[done:at], False)
        place(seeds[cuts[c]:cuts[c + 1]], False)
    out[0] = len(text) - 1
    for c in range(kinds - 1, 0, -1):
        at = first[c] + size[c]
        while at > tail[c]:
            at, done = tail[c], at
            place(out[at:done][::-1], True)
        place(out[first[c]:head[c]][::-1], True)
    return out


def _ranks(text: np.ndarray, marks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rank of the substring from each mark to the next, equal ones sharing a rank; ``order`` sorts them."""
    reach = np.zeros(len(text), "i4")
    reach[marks] = np.append(np.diff(marks), 0)
    same = reach[order[:-1]] == reach[order[1:]]
    live, step = same.nonzero()[0], 0
    while len(live):
        equal = text[order[live] + step] == text[order[live + 1] + step]
        same[live[~equal]] = False
        live = live[equal & (reach[order[live]] > step)]
        step += 1
    rank = np.zeros(len(text), "i8")
    rank[order] = np.append(0, (~same).cumsum())
    return rank[marks]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of ``text`` in order.

    ``text`` has small non-negative integers and ends with its only 0. Suffixes
    are classed by whether they are smaller than the next one. The leftmost
    smaller ones are sorted by their substrings up to the next such suffix; where
    those repeat, by pairs of substrings, pairs of pairs and so on. All other
    suffixes follow from these in two scans.
    """
    n = len(text)
    change = np.where(text[:-1] != text[1:], np.arange(n - 1), n)
    change = np.minimum.accumulate(change[::-1])[::-1]
    small = np.append((text[:-1] < text[1:])[change], True)
    marks = (small[1:] & ~small[:-1]).nonzero()[0] + 1
    if not len(marks):
        return np.array([0], "i4")
    marked = np.zeros(n, bool)
    marked[marks] = True
    order = _induce(text, small, marks)
    rank = _ranks(text, marks, order[marked[order]])
    step = 1
    while rank.max() + 1 < len(rank):
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    return _induce(text, small, marks[np.argsort(rank)])


def common_prefixes(octets: np.ndarray, room: np.ndarray, starts: np.ndarray, order: np.ndarray, least: int, most: int) -> np.ndarray:
    """For each position, the bytes its suffix shares with the one before it in ``order``.

    ``octets`` are records that begin at ``starts``; ``room`` has the bytes left
    in the record. Shared lengths are exact from ``least`` to ``most``, the longest
    record. Only positions whose left neighbours differ are compared; for the
    others the length is one less than their left neighbour's.
    """
    n = len(order)
    before = np.empty(n, "i4")
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    fresh = np.append(True, octets[:-1] != octets[before[1:] - 1]) | (before == 0)
    fresh[starts] = True
    todo = (fresh & (room >= least)).nonzero()[0]
    words = np.ndarray(n, "<u8", np.append(octets, np.zeros(most + 16, "u1")).tobytes(), 0, (1,))
    padded = np.append(words, np.zeros(most + 8, "u8"))
    shared = np.zeros(n, "i4")
    for at in range(0, most, 8):
        odd = padded[todo + at] ^ padded[before[todo] + at]
        shared[todo] += np.where(odd == 0, 8, np.bitwise_count((odd & -odd) - np.uint64(1)) >> 3).astype("i4")
        todo = todo[odd == 0]
    last = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    shared = shared[last] - (np.arange(n) - last)
    return np.minimum(shared, np.minimum(room, room[before]))
