"""Jaccard self-join of a few hundred sets through one prefix tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CELLS = 1 << 24  # members looked up at once, to bound the temporary arrays


class PrefixTree:
    """Sets as paths of one tree, their members in one global order.

    Members found in many of the sets come first, so similar sets share long
    paths and an overlap counted along a shared path counts for all of them.
    Paths without branches are one node. Nodes are stored level by level, so a
    search takes many sets through all open nodes of a level at once.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        members, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(members), dtype=np.int64)
        place[np.lexsort((members, -counts))] = np.arange(len(members))
        self.width = int((counts > 1).sum())  # a member of one set adds to no overlap
        own = np.repeat(np.arange(len(sets)), self.sizes)
        ordered = place[inverse]
        own, ordered = own[ordered < self.width], ordered[ordered < self.width]
        limits = np.searchsorted(own, np.arange(len(sets) + 1))
        self.paths = [np.sort(ordered[a:b]) for a, b in zip(limits[:-1], limits[1:])]
        self._build()

    def _build(self) -> None:
        same: dict[bytes, list[int]] = {}
        for i, path in enumerate(self.paths):
            if len(path):
                same.setdefault(path.astype(">u4").tobytes(), []).append(i)
        self.groups = [same[key] for key in sorted(same)]  # sets that share a whole path
        paths = [self.paths[group[0]] for group in self.groups]
        smallest = [min(self.sizes[i] for i in group) for group in self.groups]
        shared = [0] + [_common(a, b) for a, b in zip(paths[:-1], paths[1:])]
        self.levels: list[_Level] = []
        spans = [(0, len(paths), 0)] if paths else []  # paths a..b-1 share their first `depth` members
        while spans:
            nodes, below, fanout = [], [], []
            for a, b, depth in spans:
                before, first = len(nodes), a + (len(paths[a]) == depth and depth > 0)
                while first < b:  # one node for each different next member
                    last = first + 1
                    while last < b and shared[last] > depth:
                        last += 1
                    stop = min(shared[first + 1 : last], default=len(paths[first]))
                    ends = first if len(paths[first]) == stop else -1
                    inner = last - first > (ends >= 0)
                    longest = max(len(p) for p in paths[first:last])
                    nodes.append((paths[first][depth:stop], stop, min(smallest[first:last]), longest, ends, inner))
                    if inner:
                        below.append((first, last, stop))
                    first = last
                fanout.append((before, len(nodes)))
            if self.levels:
                self.levels[-1].children[self.levels[-1].inner] = fanout
            self.levels.append(_Level(nodes))
            spans = below

    def similar(self, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per set with a path, the sets whose Jaccard similarity with it is at least percent / 100."""
        lengths = np.array([len(path) for path in self.paths])
        asking = np.flatnonzero((lengths > 0) & (100 * lengths >= percent * self.sizes))
        at_once = max(1, CELLS // max(1, int(lengths.sum())))
        for first in range(0, len(asking), at_once):
            yield from self._search(asking[first : first + at_once], percent)

    def _search(self, asking: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        flags = np.zeros((len(asking), self.width), dtype=bool)
        for row, one in enumerate(asking):
            flags[row, self.paths[one]] = True
        sizes = self.sizes[asking][:, None]
        linked = np.zeros((len(asking), len(self.sizes)), dtype=bool)
        nodes = np.arange(len(self.levels[0].depth))
        overlap = np.zeros((len(asking), len(nodes)), dtype=np.int64)
        open_ = np.ones(overlap.shape, dtype=bool)
        for level in self.levels:
            overlap = overlap + level.overlap(nodes, flags)
            for column in np.flatnonzero(level.ends[nodes] >= 0):
                ending = self.groups[level.ends[nodes[column]]]
                enough = (100 + percent) * overlap[:, column, None] >= percent * (sizes + self.sizes[ending])
                linked[:, ending] |= enough & open_[:, column, None]
            passed = np.array([np.searchsorted(self.paths[one], level.last[nodes], side="right") for one in asking])
            ahead = np.array([len(self.paths[one]) for one in asking])[:, None] - passed
            most = overlap + np.minimum(ahead, level.longest[nodes] - level.depth[nodes])
            open_ &= level.inner[nodes] & ((100 + percent) * most >= percent * (sizes + level.smallest[nodes]))
            stay = open_.any(axis=0)
            if not stay.any():
                break
            nodes, overlap, open_ = nodes[stay], overlap[:, stay], open_[:, stay]
            fanout = level.children[nodes, 1] - level.children[nodes, 0]
            overlap, open_ = np.repeat(overlap, fanout, axis=1), np.repeat(open_, fanout, axis=1)
            nodes = _ranges(level.children[nodes, 0], fanout)
        for one, found in zip(asking.tolist(), linked):
            yield one, np.flatnonzero(found)


class _Level:
    """The tree's nodes at one number of branchings from the root."""

    def __init__(self, nodes: list[tuple]) -> None:
        self.members = np.concatenate([n[0] for n in nodes])
        self.lengths = np.array([len(n[0]) for n in nodes])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.last = self.members[self.starts + self.lengths - 1]
        self.depth, self.smallest, self.longest, self.ends = (np.array([n[k] for n in nodes]) for k in (1, 2, 3, 4))
        self.inner = np.array([n[5] for n in nodes])
        self.children = np.zeros((len(nodes), 2), dtype=np.int64)

    def overlap(self, nodes: np.ndarray, flags: np.ndarray) -> np.ndarray:
        """Per row of flags, how many of each node's own members are flagged."""
        lengths = self.lengths[nodes]
        own = flags[:, self.members[_ranges(self.starts[nodes], lengths)]]
        return np.add.reduceat(own, np.cumsum(lengths) - lengths, axis=1, dtype=np.int64)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... for each start and length, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Per set, the number of the first set that similarity links lead to. Sets are not empty."""
    labels = np.arange(len(sets))
    if len(sets) > 1:
        for one, found in PrefixTree(sets).similar(percent):
            if not labels.any():
                break  # all are in one group
            joined = np.unique(labels[np.append(found, one)])
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]
    return labels
