"""Sorted terms as a minimal acyclic transducer that gives each its ordinal.

Terms that share beginnings share states, and so do terms that share endings.
Every edge carries the number of terms that sort before all terms behind it, so
the sum along a term's path is its place in the sorted list.

States are merged by a hash of what can follow them, and the result is proven:
the states must accept exactly as many strings as there are terms, and a walk of
all terms must give 0, 1, 2, ...  If two different states were merged, both can't
hold, and the transducer is built again with another hash.
"""

from __future__ import annotations

import numpy as np

from cohortlens.llm.textbatch import mix

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shared_prefixes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of leading bytes that every term shares with the one before it."""
    lengths = np.diff(offsets)
    shared = np.zeros(len(lengths), np.int64)
    open_ = np.arange(1, len(lengths))
    depth = 0
    while len(open_):
        open_ = open_[np.minimum(lengths[open_], lengths[open_ - 1]) > depth]
        open_ = open_[data[offsets[open_] + depth] == data[offsets[open_ - 1] + depth]]
        depth += 1
        shared[open_] = depth
    return shared


class Transducer:
    """Maps byte strings to their ordinals among sorted, distinct terms.

    Terms come as one byte array with ``len + 1`` offsets.  Without any terms,
    every string is unknown.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.size = len(offsets) - 1
        salt = 1
        while not self._built(data, offsets, np.uint64(salt)):
            salt += 2

    def _built(self, data: np.ndarray, offsets: np.ndarray, salt: np.uint64) -> bool:
        lengths, shared = np.diff(offsets), _shared_prefixes(data, offsets)
        # The prefix tree level by level: whether a term ends at each node, the
        # byte that leads there, and the place of its parent in the level above.
        levels = [(lengths[:1] == 0, np.zeros(1, np.uint8), np.zeros(1, np.int64))]
        terms, node, depth = np.arange(self.size), np.zeros(self.size, np.int64), 0
        while np.any(longer := lengths[terms] > depth):
            terms, above = terms[longer], node[longer]
            new = shared[terms] <= depth
            new[0] = True
            node = np.cumsum(new) - 1
            first = terms[new]
            depth += 1
            levels.append((lengths[first] == depth, data[offsets[first] + depth - 1], above[new]))
        if not self.size:
            levels[0] = (np.zeros(1, bool), *levels[0][1:])
        # From the leaves up: how many terms lie behind each node, and their hash.
        nodes, edges = [], []
        child_key = child_count = None
        for depth in range(len(levels) - 1, -1, -1):
            final = levels[depth][0]
            count, key = final.astype(np.int64), np.where(final, salt, np.uint64(0))
            if child_key is not None:
                _, byte, parent = levels[depth + 1]
                begins = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
                before = np.cumsum(child_count) - child_count
                before -= np.repeat(before[begins], np.diff(np.append(begins, len(parent))))
                behind = mix(child_key + _BYTE_STEP * (byte.astype(np.uint64) + salt))
                key[parent[begins]] += np.add.reduceat(behind, begins)
                key = mix(key)
                # A term that ends at the parent sorts before those that go on.
                edges.append((key[parent], byte, child_key, before + final[parent]))
                count[parent[begins]] += np.add.reduceat(child_count, begins)
            else:
                key = mix(key)
            nodes.append((key, final, count))
            child_key, child_count = key, count
        keys, finals, counts = (np.concatenate(x) for x in zip(*nodes))
        states, place = np.unique(keys, return_index=True)
        self.final, self.root = finals[place], int(np.searchsorted(states, child_key[0]))
        self.labels, self.targets, self.outputs = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        if edges:
            source, byte, target, output = (np.concatenate(x) for x in zip(*edges))
            # An edge's label is its state and byte, so one sorted array finds any edge.
            self.labels, kept = np.unique(np.searchsorted(states, source) * 256 + byte, return_index=True)
            self.targets, self.outputs = np.searchsorted(states, target[kept]), output[kept]
        behind = counts[place]
        passed = self.final.astype(np.int64)
        np.add.at(passed, self.labels // 256, behind[self.targets])
        return behind[self.root] == self.size and np.array_equal(passed, behind) \
            and np.array_equal(self.ordinals(data, offsets), np.arange(self.size))

    def ordinals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The ordinal of every string; -1 for strings that are no term."""
        lengths = np.diff(offsets)
        out = np.full(len(lengths), -1, np.int64)
        if not len(self.labels):
            return np.where((lengths == 0) & self.final[self.root], 0, out)
        open_, depth = np.arange(len(lengths)), 0
        state, total = np.full(len(open_), self.root), np.zeros(len(open_), np.int64)
        while len(open_):
            ended = lengths[open_] == depth
            done = ended & self.final[state]
            out[open_[done]] = total[done]
            open_, state, total = open_[~ended], state[~ended], total[~ended]
            label = state * 256 + data[offsets[open_] + depth]
            edge = np.minimum(np.searchsorted(self.labels, label), len(self.labels) - 1)
            known = self.labels[edge] == label
            open_, edge = open_[known], edge[known]
            state, total = self.targets[edge], total[known] + self.outputs[edge]
            depth += 1
        return out
