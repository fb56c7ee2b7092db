from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import pytest
from texts import lower_ascii

from freightlens.llm import source_divergence
from freightlens.llm.source_divergence import SOURCE_DIVERGENCE_SQL, diverging_sources, source_divergence as diverge

COLUMNS = "doc_id bigint, text string, lang string, source string, extra int"


def plainly(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    """The same result from whole count tables."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        others = {s: c for (other, s), c in counts.items() if other == lang}

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p, q = share(own), share(sum(others.values(), Counter()))
        pairs = [(s, sum(abs(p[t] - o[t]) for t in kept)) for s, c in others.items() if s != source for o in [share(c)]]
        terms = [(t, p[t] - q[t]) for t in kept if own[t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))[:most]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.fixture
def odd_rows(odd_texts):
    rows = [(i, t, ("en", "de", None, "")[i % 4], ("a", "b", None, "c", "é")[i % 5], 1) for i, t in enumerate(odd_texts * 5)]
    rows += [(1, f"tea Tea ÉÄ word{i % 3}x once{'abcdefgh'[i % 8]} é", "en", "abcdef"[i % 6], 2) for i in range(60)]
    return [*rows, (7, "lone words", "fr", "a", 1), (8, None, "it", "a", 1), (9, "", "it", "b", 1)]


@pytest.mark.parametrize("min_docs, top", [(1, 3), (4, 50), (30, 50), (500, 50)])
def test_equals_whole_counts(spark, odd_rows, min_docs, top):
    got = diverge(spark.createDataFrame(odd_rows, COLUMNS), min_docs, top).collect()
    assert sorted(map(tuple, got)) == plainly(odd_rows, min_docs, top)


def test_full_blocks_leave_as_runs(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 20)
    texts = [tuple(r[1:4]) for r in odd_rows]
    batch = spark.createDataFrame(texts, "text string, lang string, source string").fillna("").toArrow().to_batches()
    runs = list(source_divergence._runs(iter(batch * 3)))
    assert len(runs) > 2
    assert all(r["term"].to_pylist() == sorted(r["term"].to_pylist()) for r in runs if len(set(r["lang"].to_pylist())) == 1)


def test_no_documents(spark):
    assert diverge(spark.createDataFrame([], COLUMNS)).collect() == []


def test_corpus_against_sql(spark, corpus):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
    wanted = db.sql(SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, diverging_sources(spark, corpus).collect())) == sorted(wanted)
    assert len(wanted) > 100
