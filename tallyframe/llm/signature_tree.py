"""Signature tree over shingle sets: finds which sets of a block are linked, directly or in steps.

A leaf holds a few sets.  Every node keeps the OR of its sets' token bitmaps,
the range of their sizes and how many tokens bitmap collisions can hide.  A
dual traversal walks pairs of nodes from the root and drops a pair when its
size ranges are too far apart, when the largest overlap its bitmaps allow is
below what the threshold needs, or when both nodes already lie in one
component.  Sets that remain side by side are compared exactly.

In a large group of near copies all sets share most tokens, which bitmaps tell
apart slowly.  There the tokens that most sets hold serve as a landmark: sets
whose distances from it differ too much cannot be linked, and the set nearest
to it is held against all others first, which links most of the group at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WORDS = 64  # 4096-bit bitmaps
FANOUT = 16
CHUNK = 1 << 14  # node pairs weighed at once
LARGE = 64  # sets from which a landmark pays
FREQUENT = 1024  # tokens with a bit of their own, at most


def bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(WORDS * 64, np.uint8)
    bits[(tokens & np.uint64(WORDS * 64 - 1)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def linked(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, percent: int) -> bool:
    """Whether two sorted token arrays of sets with these sizes reach the similarity in percent."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    common = int(np.count_nonzero(b[at] == a))
    return 100 * common >= percent * (size_a + size_b - common)


class Components:
    """Union-find over positions; the smallest position stands for its component."""

    def __init__(self, labels: np.ndarray):
        self.parent = labels.astype(np.int64)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return int(i)

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)

    def labels(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if np.array_equal(up, self.parent):
                return up
            self.parent = up


class Landmark(NamedTuple):
    """Where sets lie around the tokens that most of them hold."""

    distance: np.ndarray  # tokens in which each set differs from the landmark
    near: np.ndarray  # sets linked with the one nearest to the landmark, that one included
    bits: np.ndarray  # bitmap of the frequent tokens, free of collisions
    others: np.ndarray  # how many tokens of each set are not frequent


def landmark(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> Landmark:
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, token, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    most = 2 * holders > n
    distance = sizes + np.count_nonzero(most) - 2 * np.bincount(owner[most[token]], minlength=n)
    center = int(np.argmin(distance))
    held = np.zeros(len(holders), bool)
    held[token[owner == center]] = True
    common = np.bincount(owner[held[token]], minlength=n)
    near = (common > 0) & (100 * common >= percent * (sizes + sizes[center] - common))
    frequent = np.flatnonzero(16 * holders > n)
    frequent = frequent[np.argsort(-holders[frequent], kind="stable")[:FREQUENT]]
    column = np.full(len(holders), -1)
    column[frequent] = np.arange(len(frequent))
    column = column[token]
    own = column >= 0
    bits = np.zeros((n, -(-max(1, len(frequent)) // 64) * 64), bool)
    bits[owner[own], column[own]] = True
    return Landmark(distance, np.flatnonzero(near), np.packbits(bits, axis=1).view(np.uint64), np.bincount(owner[~own], minlength=n))


def _levels(maps, sizes, hidden, distance):
    """Per level, leaves first: OR-ed bitmaps, smallest and largest size, hidden tokens, smallest and largest distance."""
    level = (maps, sizes, sizes, hidden, distance, distance)
    out = [level]
    while len(level[0]) > 1:
        cut = np.arange(0, len(level[0]), FANOUT)
        level = (
            np.bitwise_or.reduceat(level[0], cut, axis=0),
            np.minimum.reduceat(level[1], cut),
            np.maximum.reduceat(level[2], cut),
            np.maximum.reduceat(level[3], cut),
            np.minimum.reduceat(level[4], cut),
            np.maximum.reduceat(level[5], cut),
        )
        out.append(level)
    return out


def _common_labels(labels: np.ndarray) -> list[np.ndarray]:
    """Per level, leaves first: the component that all sets of a node belong to, or -1."""
    out = [labels]
    while len(out[-1]) > 1:
        cut = np.arange(0, len(out[-1]), FANOUT)
        low, high = np.minimum.reduceat(out[-1], cut), np.maximum.reduceat(out[-1], cut)
        out.append(np.where(low == high, low, -1))
    return out


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int, labels: np.ndarray | None = None) -> np.ndarray:
    """For each set the position of the first set of its component.

    ``sets`` are sorted arrays of the tokens that may be shared; ``sizes``
    count all tokens of each set.  ``labels`` gives components known before.
    """
    n = len(sets)
    found = Components(np.arange(n) if labels is None else labels)
    if n < 2:
        return found.labels()
    sizes = np.asarray(sizes, np.int64)
    around = landmark(sets, sizes, percent) if n >= LARGE else None
    distance = around.distance if around else np.zeros(n, np.int64)
    if around:
        for i in around.near[1:].tolist():
            found.join(int(around.near[0]), i)
    maps = np.stack([bitmap(s) for s in sets])
    hidden = np.array([len(s) for s in sets]) - np.bitwise_count(maps).sum(axis=1)
    labels = found.labels()
    alone = np.bincount(labels, minlength=n)[labels] == 1
    order = np.lexsort((sizes, [int(s[0] >> np.uint64(1)) if len(s) else 0 for s in sets], distance, np.where(alone, n, labels)))
    tree = _levels(maps[order], sizes[order], hidden[order], distance[order])
    if around:
        bits_of_frequent, others = around.bits[order], around.others[order]
    common = _common_labels(labels[order])
    stack = [(len(tree) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        depth, a, b = stack.pop()
        bits, small, large, lost, close, far = tree[depth]
        if len(a) > CHUNK:  # what waits is weighed once only, when its turn comes
            stack.append((depth, a[CHUNK:], b[CHUNK:]))
            a, b = a[:CHUNK], b[:CHUNK]
        label = common[depth]
        keep = (label[a] < 0) | (label[a] != label[b])
        a, b = a[keep], b[keep]
        keep = (100 * large[a] >= percent * small[b]) & (100 * large[b] >= percent * small[a])
        # Linked sets differ in few tokens, so their distances from any third set are alike.
        keep &= (100 + percent) * np.maximum(close[a] - far[b], close[b] - far[a]) <= (100 - percent) * (large[a] + large[b])
        a, b = a[keep], b[keep]
        if around and not depth:
            overlap = np.bitwise_count(bits_of_frequent[a] & bits_of_frequent[b]).sum(axis=1, dtype=np.int64) + np.minimum(others[a], others[b])
            keep = (100 + percent) * overlap >= percent * (small[a] + small[b])
            a, b = a[keep], b[keep]
        overlap = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(lost[a], lost[b])
        keep = (100 + percent) * overlap >= percent * (small[a] + small[b])
        a, b = a[keep], b[keep]
        if depth:
            under = len(tree[depth - 1][0])
            step = np.arange(FANOUT)
            left = (a[:, None, None] * FANOUT + step[None, :, None]) + np.zeros((1, 1, FANOUT), np.int64)
            right = (b[:, None, None] * FANOUT + step[None, None, :]) + np.zeros((1, FANOUT, 1), np.int64)
            left, right = left.ravel(), right.ravel()
            keep = (left < under) & (right < under) & (left <= right if depth > 1 else left < right)
            if keep.any():
                stack.append((depth - 1, left[keep], right[keep]))
            continue
        joined = False
        for i, j in zip(order[a].tolist(), order[b].tolist()):
            if found.find(i) != found.find(j) and linked(sets[i], sets[j], sizes[i], sizes[j], percent):
                found.join(i, j)
                joined = True
        if joined:  # larger components let more pairs of nodes be dropped
            common = _common_labels(found.labels()[order])
    return found.labels()
