"""Tokenising word by word, with a memory of words already seen.

Both kinds of tokenizer used here never join characters across a single space
between two words. So a text can be cut there and the cuts' ids joined, and a
word that many texts share is tokenised once.

Arrow cuts the texts, looks their words up and joins the ids. Python code runs
for new words only, and a remembered word takes some 40 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CUT = re.compile(r"(?<=\S) (?=\S)")
# Longer words (in bytes) are tokenised each time rather than kept.
LONGEST_KEPT = 64


class SegmentEncoder:
    """Turns texts into joined id bytes through ``encode``, which takes many words.

    A word that follows a cut is passed with its space in front; with
    ``after_space``, a text's first word is too. With more than ``memory`` words
    remembered, those not met again since the last such time are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], memory: int, after_space: bool = False):
        self.encode, self.after_space, self.memory = encode, after_space, memory
        self.known = pa.array([], pa.large_string())
        #: Ids by known word; null for what a space can't be cut off from, as it has more white space.
        self.known_ids = pa.array([], pa.large_binary())
        self.met_again = np.zeros(0, bool)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; null has none."""
        if not len(texts):
            return pa.array([], pa.large_binary())
        texts = texts.cast(pa.large_string()).fill_null("")
        split = pc.split_pattern(texts, " ")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        words = split.flatten().dictionary_encode()
        ids, places = self._word_ids(words.dictionary), words.indices.to_numpy().copy()
        # A text with a word that can't be cut off is encoded apart, in place of its first word.
        apart = np.logical_or.reduceat(ids.is_null().to_numpy(zero_copy_only=False)[places], bounds[:-1])
        changed = apart if self.after_space else np.ones(len(texts), bool)
        starts = self._starts(texts.filter(pa.array(changed)).to_pylist(), apart[changed].tolist())
        places[np.repeat(apart, np.diff(bounds))] = len(ids)
        places[bounds[:-1][changed]] = len(ids) + 1 + np.arange(len(starts))
        joined = pa.concat_arrays([ids, pa.array([b"", *starts], pa.large_binary())]).take(pa.array(places))
        ends = np.frombuffer(joined.buffers()[1], np.int64)[bounds]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), joined.buffers()[2]])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words, each as if after a space."""
        found = pc.index_in(words, value_set=self.known)
        new = words.filter(found.is_null())
        new_ids = pa.array(self._encode_words(new.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        places = found.fill_null(-1).to_numpy().copy()
        self.met_again[places[places >= 0]] = True
        places[places < 0] = len(self.known) + np.arange(len(new))
        ids = pa.concat_arrays([self.known_ids, new_ids]).take(pa.array(places))
        self._remember(new, new_ids)
        return ids

    def _encode_words(self, words: list[str]) -> list[bytes | None]:
        whole = [bool(w) and not w[0].isspace() and not w[-1].isspace() for w in words]
        ids = iter(self.encode([" " + w for w, cut in zip(words, whole, strict=True) if cut]))
        return [next(ids) if cut else None for cut in whole]

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        short = pc.less_equal(pc.binary_length(words), LONGEST_KEPT)
        self.known = pa.concat_arrays([self.known, words.filter(short)])
        self.known_ids = pa.concat_arrays([self.known_ids, ids.filter(short)])
        self.met_again = np.append(self.met_again, np.zeros(len(self.known) - len(self.met_again), bool))
        if len(self.known) > self.memory:
            kept = pa.array(self.met_again)
            self.known, self.known_ids = self.known.filter(kept), self.known_ids.filter(kept)
            self.met_again = np.zeros(len(self.known), bool)

    def _starts(self, texts: list[str], apart: list[bool]) -> list[bytes]:
        """Ids of each text that is encoded ``apart``, and of the others' first words."""
        firsts = iter(self.encode([t.split(" ", 1)[0] for t, a in zip(texts, apart, strict=True) if not a]))
        return [self._with_white_space(t) if a else next(firsts) for t, a in zip(texts, apart, strict=True)]

    def _with_white_space(self, text: str) -> bytes:
        first, *rest = _CUT.split(" " + text if self.after_space and text else text)
        return b"".join(self.encode([first, *(" " + w for w in rest)]))
