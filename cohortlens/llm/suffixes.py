"""Suffix sorting by hash comparison.

Polynomial hashes of all prefixes give the hash of any substring at once, so a
binary search finds how far two suffixes agree and one comparison of suffixes
takes a logarithmic number of steps.  A mergesort over such comparisons runs on
all groups of suffixes side by side in numpy.
"""

from __future__ import annotations

import numpy as np

from cohortlens.llm.textbatch import BYTE_VALUES, powers


class SuffixComparer:
    """Compares suffixes of ``data``, given by their number in ``starts``, on ``limit`` bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, limit: int):
        self.data, self.starts, self.limit = data, starts, limit
        self.power = powers(len(data) + 1)
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.power[:-1])])
        self.whole = self.substring_hash(starts, limit)

    def substring_hash(self, start: np.ndarray, length: int) -> np.ndarray:
        """Hashes of equally long substrings, comparable wherever they begin."""
        return (self.prefix[start + length] - self.prefix[start]) * self.power[len(self.data) - start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes agree, by binary search over hashed extensions."""
        agreed = np.where(self.whole[a] == self.whole[b], self.limit, 0)
        differ = np.flatnonzero(agreed == 0)
        x, y = self.starts[a[differ]], self.starts[b[differ]]
        found = np.zeros(len(differ), np.int64)
        for step in (1 << i for i in reversed(range(self.limit.bit_length()))):
            # No more than the limit is compared, and the data ends no earlier.
            reach = np.minimum(found + step, self.limit) - step
            same = (self.substring_hash(x + reach, step) == self.substring_hash(y + reach, step)) & (reach == found)
            found += step * same
        agreed[differ] = found
        return agreed

    def less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``; equal ones do where ``or_equal`` says so."""
        out = or_equal.copy()
        differ = np.flatnonzero(self.whole[a] != self.whole[b])
        if len(differ):
            x, y = a[differ], b[differ]
            at = self.common(x, y)
            out[differ] = self.data[self.starts[x] + at] < self.data[self.starts[y] + at]
        return out


def sort_groups(compare: SuffixComparer, order: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Sort the suffixes of each group.

    ``order`` lists suffixes by group and ``groups`` their sorted group numbers.
    """
    first = np.searchsorted(groups, groups, side="left")
    size = np.searchsorted(groups, groups, side="right") - first
    width = 1
    while True:
        active = np.flatnonzero(size > width)
        if not len(active):
            return order
        begin, length = first[active], size[active]
        run = (active - begin) // width
        other = begin + (run ^ 1) * width
        low = np.minimum(other, begin + length)
        high = np.minimum(other + width, begin + length)
        start, right = low.copy(), run % 2 == 1
        own = order[active]
        # Rank of every suffix among those of the run that its own is merged with;
        # equal suffixes of the left run come first.
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before = compare.less(order[middle], own[open_], right[open_])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        target = begin + (run // 2) * 2 * width + (active - begin - run * width) + (low - start)
        merged = order.copy()
        merged[target] = order[active]
        order, width = merged, width * 2


def equal_classes(data: np.ndarray, starts: np.ndarray, limit: int) -> np.ndarray:
    """Number the substrings ``data[s:s + limit]`` so that equal ones share a number.

    Suffixes with a different first half are told apart by its hash; the others
    are sorted, and neighbours that agree are compared byte by byte.  Should two
    hashes have collided, the substrings are sorted by their bytes instead.
    """
    compare = SuffixComparer(data, starts, limit)
    half = compare.substring_hash(starts, limit // 2)
    by_half = np.argsort(half, kind="stable")
    group = np.concatenate([[0], np.cumsum(half[by_half][1:] != half[by_half][:-1])])
    order = sort_groups(compare, by_half, group)
    here, next_ = starts[order[:-1]], starts[order[1:]]
    near = np.flatnonzero(group[1:] == group[:-1])
    agreed = near[compare.whole[order[near]] == compare.whole[order[near + 1]]]
    windows = np.lib.stride_tricks.sliding_window_view(data, limit)
    same = np.zeros(len(starts) - 1, bool)
    for part in np.array_split(agreed, len(agreed) // 100_000 + 1):
        same[part] = (windows[here[part]] == windows[next_[part]]).all(axis=1)
    if not same[agreed].all():
        raw = np.ascontiguousarray(windows[starts]).view(f"V{limit}").reshape(-1)
        return np.unique(raw, return_inverse=True)[1]
    classes = np.empty(len(starts), np.int64)
    classes[order] = np.concatenate([[0], np.cumsum(~same)])
    return classes
