from __future__ import annotations

import math
import random
import re
from collections import Counter

from texts import passage

from freightlens.llm.quality_rules import document_quality, fit_rules, judge_documents, text_signals, votes


def counts_of(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_signals_equal_plain_counts(make_docs, odd_texts):
    texts = [*odd_texts, "a b c d e f a b c d e", "# <b> 5% \n\n x\nx\r\nx \nx", "la " * 9, "la " * 5]
    rows = {r["id"]: tuple(r)[1:6] for r in text_signals(make_docs(texts)).collect()}
    assert rows == {i: counts_of(t) for i, t in enumerate(texts)}


def test_corpus_counts_and_verdicts(spark, corpus):
    texts = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()
    rows = document_quality(spark, corpus).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=repr) == sorted(((r["doc_id"], *counts_of(r["text"])) for r in texts), key=repr)
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_verdicts_agree_with_labels(spark, data_root):
    """The rules never see the labels."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality IS NOT NULL").selectExpr("doc_id", "quality AS label")
    judged = document_quality(spark, folder).join(labels, "doc_id").groupBy("label", "kept").count().collect()
    share = {(r["label"], r["kept"]): r["count"] for r in judged}
    assert share[1, True] / (share[1, True] + share.get((1, False), 0)) > 0.97
    assert share.get((0, False), 0) / (share.get((0, True), 0) + share[0, False]) > 0.97


def test_one_odd_signal_does_not_reject_a_good_text(make_docs):
    good = [" ".join(passage(n, 60)) for n in range(60, 160)]
    judged = judge_documents(make_docs([*good, "BUY NOW!!! $$$ ### " * 20])).collect()
    quality = {r["id"]: r["quality"] for r in judged}
    assert all(quality[i] > 0.5 for i in range(100))
    assert quality[100] < 0.5


def plain_estimate(rows: list[list[int]], rounds: int) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation text by text: prior log odds, and each rule's weights of a bad and a good vote."""
    odds, weights = 3.0, [(-5.0, 0.0)] * len(rows[0])
    for _ in range(rounds):
        good = [1 / (1 + math.exp(-odds - sum(w[v == 2] for w, v in zip(weights, row, strict=True) if v != 1))) for row in rows]
        n_good, n_bad = sum(good), len(rows) - sum(good)

        def log_ratio(rule, vote, good=good, n_good=n_good, n_bad=n_bad):
            on_good = sum(g for g, row in zip(good, rows, strict=True) if row[rule] == vote)
            on_bad = sum(1 - g for g, row in zip(good, rows, strict=True) if row[rule] == vote)
            return math.log((on_good + 1) / (n_good + 3) / ((on_bad + 1) / (n_bad + 3)))

        odds = math.log((n_good + 1) / (n_bad + 1))
        weights = [(min(log_ratio(r, 0), 0), max(log_ratio(r, 2), 0)) for r in range(len(weights))]
    return odds, weights


def test_estimate_equals_a_plain_one(spark):
    """Made-up votes: one text in five is junk, which most rules notice."""
    draw = random.Random(5)
    rules = list(votes())
    rows = [[draw.choices([0, 1, 2], [5, 3, 2] if n % 5 == 0 else [1, 6, 13])[0] for _ in rules] for n in range(400)]
    odds, weights = fit_rules(spark.createDataFrame(rows, ", ".join(f"{r} int" for r in rules)), rounds=3)
    expected_odds, expected = plain_estimate(rows, 3)
    assert math.isclose(odds, expected_odds, rel_tol=1e-9)
    for rule, (bad, good) in zip(rules, expected, strict=True):
        assert math.isclose(weights[rule][0], bad, abs_tol=1e-9) and math.isclose(weights[rule][2], good, abs_tol=1e-9)


def test_single_bad_votes_count_by_their_rule(spark, data_root):
    """Some texts with exactly one bad vote are kept and others dropped."""
    judged = judge_documents(spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")).collect()
    rules = list(votes())
    kept = {r["quality"] >= 0.5 for r in judged if r["n_words"] >= 10 and sum(r[rule] == 0 for rule in rules) == 1}
    assert kept == {True, False}


def test_no_documents(make_docs):
    assert judge_documents(make_docs([])).count() == 0
    _, weights = fit_rules(text_signals(make_docs([])).withColumns(votes()))
    assert set(weights) == set(votes())
