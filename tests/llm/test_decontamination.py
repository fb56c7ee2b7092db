from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from texts import alphanumeric_words, passage

from freightlens.llm import decontamination
from freightlens.llm.decontamination import BenchmarkIndex, clean_batches, contaminated_documents, drop_contaminated, find_passages

ITEMS = "item_id string, text string"


def hits_by_comparing_windows(rows, items) -> dict:
    """Words, hit words and items of each document, by looking up every window of ten words."""
    windows = defaultdict(lambda: defaultdict(set))
    for name, text in items:
        words = alphanumeric_words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[size][tuple(words[i : i + size])].add(name)
    out = {}
    for doc, text in rows:
        words, hit, names = alphanumeric_words(text), set(), set()
        for size, known in windows.items():
            for i in range(len(words) - size + 1):
                if found := known.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        out[doc] = (len(words), len(hit), sorted(names))
    return out


def found(df) -> dict:
    return {r["id"]: (r["n_words"], sum(r["runs"][1::2]) - sum(r["runs"][::2]), r["items"]) for r in df.collect()}


@pytest.fixture
def planted(odd_texts):
    """Documents that share nine, ten and more words with items, whole short items, and joined ones."""
    items = [(f"i{n}", " ".join(passage(n, size))) for n, size in enumerate([1, 3, 9, 10, 11, 40, 300], 100)]
    items += [("twin", items[5][1]), ("i105", "another text of the same item that has more than ten words in all"), ("none", None), ("blank", " ,. ")]
    texts = list(odd_texts)
    for _, text in items[:7]:
        words = text.split()
        for size in (8, 9, 10, 15, len(words)):
            texts.append(" ".join(["before", *words[-size:], "after", *words[:size]]))
    texts.append(items[5][1].upper().replace(" ", " -- "))
    texts.append(" ".join(["la"] * 50))
    items.append(("chorus", " ".join(["la"] * 12)))
    return list(enumerate(texts)), items


def test_hits_equal_those_of_all_windows(spark, make_docs, planted):
    rows, items = planted
    assert found(find_passages(make_docs(rows), spark.createDataFrame(items, ITEMS))) == hits_by_comparing_windows(rows, items)


def test_a_benchmark_in_many_blocks_gives_the_same(spark, make_docs, planted, monkeypatch):
    rows, items = planted
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)
    assert found(find_passages(make_docs(rows), spark.createDataFrame(items, ITEMS))) == hits_by_comparing_windows(rows, items)


def test_corpus_hits(spark, corpus):
    rows = [tuple(r) for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").distinct().collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{corpus}/benchmark.parquet").select("item_id", "text").collect()]
    wanted = hits_by_comparing_windows(rows, [(str(i or ""), t) for i, t in items])
    got = {r["doc_id"]: r for r in contaminated_documents(spark, corpus).collect()}
    assert got.keys() == wanted.keys()
    for doc, (n_words, n_hit, names) in wanted.items():
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(got[doc])[1:] == (n_words, n_hit, len(names), digest, n_hit > 0)


def test_only_contaminated_documents_go(spark, make_docs, planted):
    rows, items = planted
    docs = make_docs(rows)
    kept = drop_contaminated(docs, spark.createDataFrame(items, ITEMS))
    clean = [i for i, (_, hit, _) in hits_by_comparing_windows(rows, items).items() if not hit]
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == clean


def test_empty_tables(spark, make_docs):
    nothing = spark.createDataFrame([], ITEMS)
    assert found(find_passages(make_docs(["some words"]), nothing)) == {0: (2, 0, [])}
    assert drop_contaminated(make_docs(["some words"]), nothing).count() == 1
    assert find_passages(make_docs([]), spark.createDataFrame([("a", "b")], ITEMS)).count() == 0


def test_clean_texts_are_handed_on_in_small_batches():
    """A copy of a whole batch of texts would take as much memory again."""
    item = " ".join(passage(5, 12))
    texts = [item if i % 700 == 0 else f"text {i}" for i in range(2000)]
    parts = list(clean_batches([pa.record_batch({"text": pa.array(texts)})], BenchmarkIndex([("item", item)]), "text"))
    assert max(p.num_rows for p in parts) <= 512
    assert pa.Table.from_batches(parts)["text"].to_pylist() == [t for t in texts if t != item]
