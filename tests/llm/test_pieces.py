from __future__ import annotations

import math
import os
import random

import pyarrow as pa
import pytest

from freightlens.llm.pieces import (
    BATCH,
    MODEL,
    UNKNOWN_PENALTY,
    PieceCodec,
    codec,
    decode_pieces,
    encode_batches,
    encode_texts,
    encoded_documents,
    piece_scores,
    read_model,
)


@pytest.fixture(scope="session")
def model() -> bytes:
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


def best_score(text: str, scores: dict[str, float], unknown: float) -> float:
    """Score of the best segmentation, by trying every piece at every place."""
    best = [0.0] + [-math.inf] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - 20), end):
            best[end] = max(best[end], best[start] + scores.get(text[start:end], -math.inf))
        if text[end - 1] not in scores:
            best[end] = max(best[end], best[end - 1] + unknown)
    return best[-1]


def test_segmentation_has_the_best_score(model):
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [i for i in range(vocabulary.get_piece_size()) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    values = piece_scores([vocabulary.get_score(i) for i in pieces])
    scores = {vocabulary.id_to_piece(i): s for i, s in zip(pieces, values, strict=True)}
    codec, draw, unknown = PieceCodec(model), random.Random(3), min(values) - UNKNOWN_PENALTY
    for _ in range(300):
        text = "▁" + "".join(draw.choice("theinstaro▁ng") for _ in range(draw.randrange(1, 25)))
        ids = codec.segment(text)
        assert "".join(vocabulary.id_to_piece(i) for i in ids) == text
        assert math.isclose(sum(scores[vocabulary.id_to_piece(i)] for i in ids), best_score(text, scores, unknown))


def test_texts_come_back_exactly(make_docs, odd_texts, model):
    docs = make_docs(odd_texts)
    decoded = decode_pieces(encode_texts(docs, model), model)
    assert decoded.columns == [*docs.columns, "piece_ids", "decoded"]
    for row in decoded.collect():
        assert row["decoded"] == (row["text"] or "")
        assert bool(row["piece_ids"]) == bool(row["text"])


def test_the_whole_text_and_its_words_give_the_same_ids(odd_texts, model):
    """Words are encoded apart and remembered; the ids are those of one pass over the text."""
    codec = PieceCodec(model)
    texts = [t for t in odd_texts if t and len(t) < 5000]
    for text, ids in zip(texts, codec.encode(pa.array(texts)).to_pylist(), strict=True):
        assert ids == codec._encode_all([" " + text])[0]


def test_corpus_comes_back(spark, corpus):
    rows = encoded_documents(spark, corpus).collect()
    assert len(rows) == spark.read.parquet(f"{corpus}/documents.parquet").count()
    assert all(r["restored"] and r["n_pieces"] == len(r["piece_ids"]) for r in rows)


def test_no_documents(make_docs, model):
    assert encode_texts(make_docs([]), model).count() == 0


def test_ids_are_handed_on_in_small_batches(model):
    """A worker never holds the ids of a whole large batch."""
    texts = [f"text number {i}" for i in range(3 * BATCH + 1)]
    parts = list(encode_batches([pa.record_batch({"text": texts})], model, "text", "ids"))
    assert [p.num_rows for p in parts] == [BATCH] * 3 + [1]
    rows = [row for p in parts for row in p.to_pylist()]
    assert [r["text"] for r in rows] == [codec(model).decode(r["ids"]) for r in rows] == texts
