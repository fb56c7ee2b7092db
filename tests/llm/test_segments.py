from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from freightlens.llm.segments import SegmentEncoder


def as_bytes(words: list[str]) -> list[bytes]:
    return [w.encode() for w in words]


@pytest.mark.parametrize("after_space", [False, True])
@pytest.mark.parametrize("memory", [0, 3, 1000])
def test_cuts_join_to_the_whole_text(odd_texts, memory, after_space):
    """Whatever is remembered or forgotten, no character is lost or moved."""
    encoder = SegmentEncoder(as_bytes, memory, after_space=after_space)
    wanted = [(" " if after_space and t else "").encode() + (t or "").encode() for t in odd_texts]
    for _ in range(2):
        for at in range(0, len(odd_texts), 5):
            assert encoder(pa.array(odd_texts, pa.string()).slice(at, 5)).to_pylist() == wanted[at : at + 5]
    assert encoder(pa.array([], pa.string())).to_pylist() == []


def test_words_met_again_are_not_encoded_again():
    seen = []
    encoder = SegmentEncoder(lambda words: seen.extend(words) or as_bytes(words), 4, after_space=True)
    for text in ["a b", "a c", "d e f", "a g", "b a"]:
        encoder(pa.array([text]))
    assert seen.count(" a") == 1
    assert seen.count(" b") == 2


def test_remembered_words_take_little_memory():
    encoder = SegmentEncoder(as_bytes, 1_000_000, after_space=True)
    tracemalloc.start()
    arrow = pa.total_allocated_bytes()
    for start in range(0, 200_000, 10_000):
        encoder(pa.array([" ".join(f"word{i}" for i in range(start, start + 10_000))]))
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert taken < 60 * 200_000
