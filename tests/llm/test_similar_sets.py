from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from freightlens.llm import similar_sets
from freightlens.llm.similar_sets import common_counts


def bits(sets: list[np.ndarray], n: int) -> np.ndarray:
    rows = np.zeros((len(sets), n), np.float32)
    for row, elements in zip(rows, sets, strict=True):
        row[elements.astype(int)] = 1
    return rows


@pytest.mark.parametrize("pairs", [1, 50, 1_000_000])
def test_common_counts_equal_a_matrix_product(monkeypatch, pairs):
    """Elements of every frequency, on both sides or one, with sets that are empty."""
    monkeypatch.setattr(similar_sets, "PAIRS", pairs)
    draw = np.random.default_rng(3)
    odds = draw.random(400) ** 6
    ours, theirs = ([np.flatnonzero(draw.random(400) < odds * (k % 7 > 0)).astype(np.uint64) for k in range(n)] for n in (90, 140))
    assert (common_counts(ours, theirs) == bits(ours, 400) @ bits(theirs, 400).T).all()
    assert (common_counts(ours[1:2], theirs) == bits(ours[1:2], 400) @ bits(theirs, 400).T).all()
    assert not common_counts(ours[:1], theirs).any()


def test_rare_elements_take_up_no_matrix():
    """Sets with one passage in common, each of which shares a few more elements with the next set only."""
    n, few = 500, 10
    passage = np.arange(n * few, n * few + 50)
    sets = [np.sort(np.append(np.arange(k * few, (k + 2) * few) % (n * few), passage)).astype(np.uint64) for k in range(n)]
    rows = bits(sets, n * few + 50)
    tracemalloc.start()
    counts = common_counts(sets, sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (counts == rows @ rows.T).all()
    assert peak < rows.nbytes
