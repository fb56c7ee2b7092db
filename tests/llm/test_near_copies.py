from __future__ import annotations

import random

import numpy as np
import pytest
from texts import groups_by_comparing_all, passage

from freightlens.llm import similar_sets
from freightlens.llm.near_copies import group_near_copies, near_copies
from freightlens.llm.similar_sets import common_counts, connecting, similar_pairs


def groups_of(df) -> list[tuple]:
    return sorted(tuple(r)[:3] for r in df.collect())


def edited(draw: random.Random, words: list[str], edits: int) -> list[str]:
    copy = words[:]
    for _ in range(edits):
        copy[draw.randrange(len(copy))] = f"edit{draw.randrange(50)}"
    return copy


@pytest.mark.parametrize("block", [1_000_000, 700])
def test_groups_equal_those_from_comparing_all_pairs(make_docs, odd_texts, monkeypatch, block):
    """Chains and large groups of copies on both sides of the limit, in one block or cut into many."""
    monkeypatch.setattr(similar_sets, "BLOCK", block)
    monkeypatch.setattr(similar_sets, "STREAM", 4 * block)
    draw, texts = random.Random(5), list(odd_texts)
    for seed in range(2, 22):
        words = passage(seed, draw.choice([6, 20, 60, 150, 400]))
        for _ in range(draw.choice([2, 5, 60])):
            copy = edited(draw, words, draw.randrange(1 + len(words) // 9))
            texts.append(" ".join(copy))
            if draw.random() < 0.2:
                words = copy
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    assert groups_of(group_near_copies(make_docs(rows))) == sorted(groups_by_comparing_all(rows, 2, 80))


def test_exactly_four_fifths_in_common_links(make_docs):
    """80 of 100 pairs of words are common: linked. One fewer is not."""
    words = passage(30, 81)
    for more, component in ((20, 0), (21, 1)):
        rows = [" ".join(words), " ".join(words + passage(31, more))]
        assert [c for _, _, c in groups_of(group_near_copies(make_docs(rows)))] == [0, component]


def test_common_elements_and_connections():
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 300, n).astype(np.uint64)) for n in (1, 5, 90, 90, 400, 400)]
    counts = common_counts(sets[:4], sets)
    assert counts.tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:4]]
    assert similar_pairs(sets, sets, 100, 16).tolist() == np.eye(6, dtype=bool).tolist()
    chain = np.array([[1, 1, 0, 0], [0, 1, 1, 0], [0, 0, 0, 0]], bool)
    assert [c.tolist() for c in connecting(chain)] == [[0, 0, 2], [0, 0, 0, -1]]


def test_corpus_groups(spark, corpus):
    rows = [tuple(r) for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()]
    got = near_copies(spark, corpus)
    if len({i for i, _ in rows}) == len(rows):
        assert groups_of(got) == sorted(groups_by_comparing_all(rows, 2, 80))
    else:
        assert got.count() == len(rows)
    assert got.filter("kept <> (doc_id <=> component_id)").count() == 0


def test_no_documents(make_docs):
    assert group_near_copies(make_docs([])).collect() == []
