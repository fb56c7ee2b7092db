from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from freightlens.llm.token_records import VOCABULARY, crc32c, frame, tokenised_documents, unframe, write_tokens


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_checksum():
    assert [hex(c) for c in crc32c([b"123456789", b"", b"\0" * 32])] == ["0xe3069283", "0x0", "0x8a9136aa"]


def test_damage_is_noticed():
    records = [b"abcd", b"", b"12345678"]
    data = b"".join(frame(records))
    assert unframe(data, [0, 20, 36], [4, 0, 8]) == records
    with pytest.raises(ValueError, match="checksum"):
        unframe(data.replace(b"abcd", b"abce"), [0, 20, 36], [4, 0, 8])


def test_written_tokens_come_back_in_order(make_docs, odd_texts, vocabulary, ids_of, scratch_dir):
    rows = [(i * 7 % 101, t) for i, t in enumerate(odd_texts)]
    read = write_tokens(make_docs(rows), f"{scratch_dir}/records", vocabulary).collect()
    start = 0
    for row, (doc, text) in zip(sorted(read, key=lambda r: r["start"]), sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.frombuffer(row["tokens"], "<u2").tolist()
        assert (row["id"], row["start"]) == (doc, start)
        assert ids == ids_of(text)
        start += len(ids)


def test_corpus_tokens(spark, corpus, ids_of):
    rows = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    wanted = sorted((r["doc_id"] or -1, len(ids := ids_of(r["text"])), zlib.crc32(np.array(ids, "<u4").tobytes())) for r in rows)
    got = sorted(tokenised_documents(spark, corpus).collect(), key=lambda r: r["start"])
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["ids_crc32"]) for r in got) == wanted
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got)])[:-1].tolist()
    assert [r["doc_id"] or -1 for r in got] == [doc for doc, *_ in wanted]


def test_no_documents(make_docs, vocabulary, scratch_dir):
    assert write_tokens(make_docs([]), f"{scratch_dir}/records", vocabulary).collect() == []
