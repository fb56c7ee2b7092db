from __future__ import annotations

import hashlib
import re

import pytest

from freightlens.llm.infilling import infill_texts, infilled_documents, restore_texts

ODD = ["a<P>b", "x<M>", "<", "P>", "<S", ">", "é<S>", "ab<P", "<P<S", "🙂" * 9, "<Q>", "P><S"]


def plainly(doc_id: int | None, text: str | None):
    """The same rearrangement, one text at a time."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("shift", [0, 1000])
def test_rearranged_and_restored(make_docs, odd_texts, shift):
    rows = [(i + shift, t) for i, t in enumerate([*odd_texts, *ODD] * 4)] + [(None, "no id"), (3, "again"), (3, "again")]
    got = restore_texts(infill_texts(make_docs(rows))).collect()
    assert sorted((r["id"] or -1, *map(str, r[1:6])) for r in got) == sorted((i or -1, *map(str, plainly(i, t))) for i, t in rows)
    assert sorted((r["id"] or -1, r["restored"]) for r in got) == sorted((i or -1, t or "") for i, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_nothing_and_everything_plain(make_docs):
    assert infill_texts(make_docs([])).collect() == []
    assert {r["form"] for r in infill_texts(make_docs(["one text"] * 50), rearranged=0).collect()} == {"plain"}
    assert {r["form"] for r in infill_texts(make_docs(["one text"] * 50), rearranged=100, suffix_first=100).collect()} == {"spm"}


def test_corpus_digests(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()

    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    wanted = [(i or -1, *map(str, (*(p := plainly(i, t))[:4], digest(p[4]), digest(t)))) for i, t in rows]
    assert sorted((r["doc_id"] or -1, *map(str, r[1:])) for r in infilled_documents(spark, corpus).collect()) == sorted(wanted)
