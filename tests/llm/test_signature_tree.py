"""Linked sets in a tree against a comparison of every pair, and how few pairs it compares."""

import numpy as np
import pytest

from tallyframe.llm import signature_tree
from tallyframe.llm.signature_tree import link_sets


def made_up_sets(rng, groups, copies, edits):
    out = []
    for _ in range(groups):
        base = rng.integers(0, 1 << 48, int(rng.integers(3, 200)), dtype=np.uint64)
        for _ in range(int(rng.integers(1, copies))):
            base = base.copy()  # each copy edits the last one, so the ends of a chain need not be linked
            base[rng.integers(0, len(base), edits)] = rng.integers(0, 1 << 48, edits, dtype=np.uint64)
            out.append(np.unique(base))
    return [out[i] for i in rng.permutation(len(out))]


def every_pair(sets, percent):
    root = list(range(len(sets)))
    for j in range(len(sets)):
        for i in range(j):
            common = len(np.intersect1d(sets[i], sets[j]))
            if root[i] != root[j] and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("seed", range(4))
def test_components_equal_every_pair(monkeypatch, seed):
    sets = made_up_sets(np.random.default_rng(seed), 25, 12, 4)
    compared = []
    monkeypatch.setattr(signature_tree, "linked", lambda *a, exact=signature_tree.linked: compared.append(1) or exact(*a))
    assert link_sets(sets, np.array([len(s) for s in sets]), 75).tolist() == every_pair(sets, 75)
    assert len(compared) < len(sets) ** 2 / 20


def test_few_sets():
    assert link_sets([np.array([1, 2], np.uint64)], np.array([2]), 75).tolist() == [0]
    assert link_sets([np.array([1, 2], np.uint64)] * 2, np.array([2, 2]), 75).tolist() == [0, 0]


def test_a_large_group_of_near_copies_takes_few_comparisons(monkeypatch):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 48, 300, dtype=np.uint64)
    sets = []
    for edits in rng.choice([1, 5, 20, 40, 60, 90], 400):  # made-up copies of one text, from hardly to heavily edited
        copy = base.copy()
        copy[rng.choice(300, edits, replace=False)] = rng.integers(0, 1 << 48, edits, dtype=np.uint64)
        sets.append(np.unique(copy))
    compared = []
    monkeypatch.setattr(signature_tree, "linked", lambda *a, exact=signature_tree.linked: compared.append(1) or exact(*a))
    assert link_sets(sets, np.array([len(s) for s in sets]), 75).tolist() == every_pair(sets, 75)
    assert len(compared) < len(sets) / 4
