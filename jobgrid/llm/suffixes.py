"""Suffix arrays by induced sorting, with one numpy step per character bucket instead of per suffix."""

from __future__ import annotations

import numpy as np


def smaller_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the end of the text is the smallest."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    at = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0  # equal characters share their run's type


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes induced from `seeds`, leftmost-smaller suffixes in their order."""
    n = len(text)
    order = np.full(n, -1, np.int64)
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts

    def put(found: np.ndarray, heads: np.ndarray, way: int) -> None:
        """Append suffixes to their buckets, from the front (way 1) or the back (way -1)."""
        if not len(found):
            return
        chars = text[found]
        by_char = np.argsort(chars, kind="stable")
        sizes = np.bincount(chars, minlength=256)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order[heads[chars[by_char]] + way * rank] = found[by_char]
        heads += way * sizes

    backs = ends - 1
    put(seeds[::-1], backs, -1)
    heads = starts.copy()
    put(np.array([n - 1]), heads, 1)  # the last suffix is the larger type and the first of its bucket
    present = np.flatnonzero(counts)
    for c in present:  # larger suffixes, smallest first
        at = starts[c]
        while at < heads[c]:  # those of this bucket may add more to it
            wave, at = order[at:heads[c]], heads[c]
            before = wave[wave > 0] - 1
            put(before[~smaller[before]], heads, 1)
        wave = order[backs[c] + 1:ends[c]]
        before = wave[wave > 0] - 1
        put(before[~smaller[before]], heads, 1)
    backs = ends - 1
    for c in present[::-1]:  # smaller suffixes, largest first
        at = ends[c] - 1
        while at > backs[c]:
            wave, at = order[backs[c] + 1:at + 1][::-1], backs[c]
            before = wave[wave > 0] - 1
            put(before[smaller[before]], backs, -1)
        wave = order[starts[c]:heads[c]][::-1]
        before = wave[wave > 0] - 1
        put(before[smaller[before]], backs, -1)
    return order


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one number; zeros follow the end."""
    words = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    return words[:len(text)]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, sorted by at least their first `depth` bytes.

    Leftmost-smaller substrings are sorted by a first induction and named. While names repeat,
    pairs of names are named again, which doubles the substrings they stand for, until they differ
    or cover `depth` bytes. A second induction sorts all suffixes from them.
    """
    if not len(text):
        return np.empty(0, np.int64)
    smaller = smaller_types(text)
    first = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(first):
        return _induce(text, smaller, first)
    is_first = np.zeros(len(text), bool)
    is_first[first] = True
    order = _induce(text, smaller, first)
    order = order[is_first[order]]
    size = np.zeros(len(text), np.int64)
    size[first] = np.append(np.diff(first), len(text) - first[-1]) + 1  # up to the next one, included
    words = eight_bytes(text)
    a, b = order[:-1], order[1:]
    differ = size[a] != size[b]
    left, at = np.flatnonzero(~differ), 0
    while len(left):  # compare neighbours of equal size, eight bytes at a time
        rest = size[a[left]] - at
        shift = np.uint64(8) * np.maximum(0, 8 - rest).astype(np.uint64)
        inside = np.minimum(a[left] + at, len(text) - 1), np.minimum(b[left] + at, len(text) - 1)
        other = (words[inside[0]] >> shift) != (words[inside[1]] >> shift)
        differ[left[other]] = True
        left = left[~other & (rest > 8)]
        at += 8
    names = np.zeros(len(text), np.int64)
    names[order] = np.concatenate([[1], 1 + np.cumsum(differ)])
    names, count, covered = names[first], 1 + int(differ.sum()), 1
    while count < len(first) and covered <= depth:  # each substring is at least one byte longer
        following = np.append(names[covered:], np.zeros(min(covered, len(names)), np.int64))[:len(names)]
        pairs, names = np.unique(names * (count + 1) + following, return_inverse=True)
        names, count, covered = names + 1, len(pairs), 2 * covered
    return _induce(text, smaller, first[np.argsort(names, kind="stable")])


def equal_to_previous(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """For each place in `order`: whether the suffix shares `size` bytes with the one before it.

    Common prefixes are taken in text order (permuted), where neighbours lie close in memory.
    """
    previous = np.full(len(text), -1, np.int64)
    previous[order[1:]] = order[:-1]
    words = eight_bytes(text)
    left = np.flatnonzero((previous >= 0) & (np.maximum(np.arange(len(text)), previous) + size <= len(text)))
    for at in [*range(0, size - 8, 8), max(0, size - 8)]:
        same = words[left + at] == words[previous[left] + at]
        if size < 8:
            shift = np.uint64(8 * (8 - size))
            same = (words[left] >> shift) == (words[previous[left]] >> shift)
        left = left[same]
    equal = np.zeros(len(text), bool)
    equal[left] = True
    return equal[order]
