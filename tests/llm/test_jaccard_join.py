from __future__ import annotations

import random
from collections import Counter

from texts import groups_by_comparing_all, passage, shingles

from freightlens.llm.jaccard_join import keep_one_of_each, link_similar, similar_documents


def found(df) -> Counter:
    return Counter(tuple(r)[:3] for r in df.collect())


def test_groups_equal_those_from_comparing_all_pairs(make_docs, odd_texts):
    """Near copies on both sides of the limit, in groups and in chains."""
    draw, texts = random.Random(5), list(odd_texts)
    for seed in range(2, 22):
        words = passage(seed, draw.choice([6, 20, 60, 150, 400]))
        for _ in range(draw.choice([2, 5, 30])):
            copy = words[:]
            for _ in range(draw.randrange(1 + len(words) // 20)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(50)}"
            texts.append(" ".join(copy))
            if draw.random() < 0.5:
                words = copy
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(link_similar(make_docs(rows))) == groups_by_comparing_all(rows)


def test_a_single_link_joins_two_large_groups(make_docs):
    """An article on two sites is similar across them only where few of a site's own lines stand."""
    draw, article, texts, rest = random.Random(7), passage(50, 760), [], []
    for site in (51, 52):
        words = passage(site, 200)
        lines = [words[i : i + 10] for i in range(0, 200, 10)]
        for kept in [10] + [draw.choice([18, 19]) for _ in range(80)]:
            texts.append(" ".join(article + [w for i in sorted(draw.sample(range(20), kept)) for w in lines[i]]))
        # Other pages make the site's lines more common than the article.
        rest += [" ".join(words + passage(100 * site + i, 200)) for i in range(120)]
    few, others = shingles(texts[0]), [shingles(t) for t in texts[81:]]
    assert [100 * len(few & s) >= 75 * len(few | s) for s in others] == [True] + [False] * 80
    rows = list(enumerate(texts + rest))
    groups = groups_by_comparing_all(rows)
    assert {component for i, _, component in groups if i < len(texts)} == {0}
    assert found(link_similar(make_docs(rows))) == groups


def test_exactly_three_quarters_in_common_links(make_docs):
    """60 of 80 shingles are common: linked. One fewer is not."""
    words = passage(30, 64)
    fits = words + passage(31, 20)
    longer = words + passage(32, 21)
    both = {r["id"]: r["component"] for r in link_similar(make_docs([" ".join(words), " ".join(fits)])).collect()}
    apart = {r["id"]: r["component"] for r in link_similar(make_docs([" ".join(words), " ".join(longer)])).collect()}
    assert both == {0: 0, 1: 0}
    assert apart == {0: 0, 1: 1}


def test_corpus_groups(spark, corpus):
    rows = [tuple(r) for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()]
    if len({i for i, _ in rows}) == len(rows):
        assert found(similar_documents(spark, corpus)) == groups_by_comparing_all(rows)
    else:
        assert similar_documents(spark, corpus).count() == len(rows)


def test_one_of_each_group_stays_with_all_columns(make_docs):
    text = " ".join(passage(40, 50))
    docs = make_docs([(3, text), (1, text + " more"), (2, "other words entirely"), (None, text), (4, None), (5, None)])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 4, 5]


def test_an_id_with_two_texts_loses_only_the_similar_one(make_docs):
    text = " ".join(passage(41, 50))
    kept = keep_one_of_each(make_docs([(1, text), (2, text + " more"), (2, "a text of its own")]))
    assert sorted((r["doc_id"], len(r["text"])) for r in kept.collect()) == [(1, len(text)), (2, 17)]


def test_no_documents(make_docs):
    assert link_similar(make_docs([])).collect() == []
