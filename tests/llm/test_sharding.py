from __future__ import annotations

import zlib
from collections import defaultdict

from freightlens.llm.sharding import SHARDS, sharded_documents, with_slots, write_shards


def check_slots(rows) -> None:
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_corpus_shards(spark, corpus):
    texts = sorted((r["doc_id"] or -1, r["text"] or "") for r in spark.read.parquet(f"{corpus}/documents.parquet").collect())
    rows = sharded_documents(spark, corpus).collect()
    wanted = [(i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts]
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in rows) == sorted(wanted)
    assert all(r["grown_shard"] in (r["shard"], SHARDS) and 0 <= r["shard"] < SHARDS for r in rows)
    assert any(r["grown_shard"] == SHARDS for r in rows)
    check_slots(rows)


def test_shards_of_many_buckets_are_whole_and_shuffled(make_docs, odd_texts, scratch_dir):
    docs = make_docs([*odd_texts, *(f"text {i}" for i in range(3000))]).selectExpr("*", "1 AS shard", "2 AS bucket")
    runs = []
    for n in range(2):
        rows = with_slots(write_shards(docs, f"{scratch_dir}/{n}", shards=3, bucket_bytes=5000)).collect()
        runs.append(sorted((r["shard"], r["slot"], r["record"]["doc_id"]) for r in rows))
        check_slots(rows)
    assert runs[0] == runs[1]
    assert sorted(i for *_, i in runs[0]) == list(range(docs.count()))
    first = [i for shard, _, i in runs[0] if shard == 0]
    assert first != sorted(first)


def test_repeated_rows_and_missing_ids_are_kept(make_docs, scratch_dir):
    docs = make_docs([(None, "a"), (None, None), (1, "b"), (1, "b")])
    rows = with_slots(write_shards(docs, f"{scratch_dir}/shards", shards=2)).collect()
    assert len(rows) == 4
    check_slots(rows)


def test_no_documents(make_docs, scratch_dir):
    assert with_slots(write_shards(make_docs([]), f"{scratch_dir}/shards")).count() == 0
