"""Texts for the corpus operators: odd rows and small made-up corpora."""

from __future__ import annotations

import pytest
from texts import passage

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Turns texts, or (id, text) pairs, into a documents table."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "test", len(t or "")) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, repeats, odd characters and a very long text."""
    long = " ".join(passage(1, 40_000))
    return [
        None,
        "",
        " \t\n ",
        "Word",
        "Word",
        "one two three four",
        "a\x0bb\x0cc\x1fd e f",
        "ÄÖÜ ß 你好 мир 🙂🙂 é ▁ ▁x",
        "x" * 70_000,
        long,
        long + " end",
        "repeat after me now please " * 50,
        "\n".join(["the same line again"] * 30),
        "<|endoftext|> it's  two  spaces \n\n and\ttabs ",
        "NUL \0 inside",
        "a <|endoftext|> b<|endoftext|>c <|endoftext|>",
    ]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def corpus(request, spark, data_root) -> str:
    """A folder of tables, the second with nulls, repeated rows and repeated keys."""
    return f"{data_root}/{request.param}"
