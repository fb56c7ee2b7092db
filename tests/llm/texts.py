"""Made-up texts, and plain forms of the word rules to compare the operators with."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict


def passage(seed: int, n_words: int) -> list[str]:
    """Words that differ from those of any other seed."""
    draw = random.Random(seed)
    return [f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{seed}x{draw.randrange(10**6)}" for _ in range(n_words)]


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def shingles(text: str | None, n: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def groups_by_comparing_all(rows: list[tuple[int, str | None]], n: int = 5, percent: int = 75) -> Counter:
    """Set size and smallest linked id of each row, from every pair with a common shingle."""
    sets, smallest = {}, {}
    for i, text in rows:
        s = shingles(text, n)
        sets[i], smallest[s] = s, min(i, smallest.get(s, i))
    holders, parent = defaultdict(list), {s: s for s in smallest}

    def root(s):
        while parent[s] is not s:
            s = parent[s]
        return s

    for s in smallest:
        for other, common in Counter(o for gram in s for o in holders[gram]).items():
            if 100 * common >= percent * (len(s) + len(other) - common):
                a, b = root(s), root(other)
                if a is not b:
                    low, high = sorted((a, b), key=smallest.get)
                    parent[high] = low
        for gram in s:
            holders[gram].append(s)
    return Counter((i, len(sets[i]), smallest[root(sets[i])] if sets[i] else i) for i, _ in rows)
