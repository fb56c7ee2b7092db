from __future__ import annotations

import numpy as np
import pyarrow as pa

from freightlens.llm.quality_model import AdditiveModel, SIGNALS, good_batches, keep_good, score_documents, scored_documents, text_signals


def area_under_curve(score: np.ndarray, good: np.ndarray) -> float:
    """Chance that a good text scores above a bad one."""
    better = score[good][:, None] - score[~good][None, :]
    return float((better > 0).mean() + (better == 0).mean() / 2)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality IS NOT NULL").select("doc_id", "quality")
    rows = scored_documents(spark, folder).filter("held_out").join(labels, "doc_id").toPandas()
    good = rows["quality"].to_numpy() == 1
    assert len(rows) > 200
    assert area_under_curve(rows["score"].to_numpy(), good) > 0.9
    assert (rows["predicted"].to_numpy() == good).mean() > 0.85


def test_every_document_has_a_score(spark, corpus):
    rows = scored_documents(spark, corpus).collect()
    assert len(rows) == spark.read.parquet(f"{corpus}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)


def test_tables_learn_single_signals_and_a_pair():
    draw = np.random.default_rng(1)
    signals = draw.random((4000, len(SIGNALS)))
    good = ((signals[:, 0] > 0.7) | ((signals[:, 1] > 0.5) ^ (signals[:, 2] > 0.5))).astype(float)
    model = AdditiveModel.fit(signals, good)
    assert ((model.score(signals) > 0.5) == good).mean() > 0.95
    assert (1, 2) in model.pairs


def test_signals_and_scores_of_odd_texts(make_docs, odd_texts):
    signals = text_signals(pa.array(odd_texts, pa.string()))
    assert signals.shape == (len(odd_texts), len(SIGNALS))
    assert np.isfinite(signals).all()
    model = AdditiveModel.fit(signals[:0], np.zeros(0))
    assert {r["score"] for r in score_documents(make_docs(odd_texts), model).collect()} == {0.5}


def test_kept_rows_have_all_columns(make_docs):
    docs, model = make_docs(["a", None]), AdditiveModel.fit(np.zeros((0, len(SIGNALS))), np.zeros(0))
    assert keep_good(docs, model, 0.4).collect() == docs.collect()
    assert keep_good(docs, model, 0.6).columns == docs.columns
    assert score_documents(make_docs([]), model).count() == 0


def test_good_texts_are_handed_on_in_small_batches():
    """A copy of a whole batch of texts would take as much memory again."""
    batch = pa.record_batch({"text": pa.array([f"text {i}" for i in range(2000)])})
    untaught = AdditiveModel.fit(np.zeros((0, len(SIGNALS))), np.zeros(0))
    parts = list(good_batches([batch], untaught, 0.5, "text"))
    assert max(p.num_rows for p in parts) <= 512
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
