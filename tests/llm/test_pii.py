from __future__ import annotations

import hashlib
import re

import pytest
from texts import passage

from freightlens.llm.pii import find_personal_data, mask_personal_data, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# All made up for the test.
TEXTS = [
    "Write to ann.b@mail.example.org, or x@y or a@b.c@d.ef.",
    "Hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8, 001.002.003.004 and 1.2.3",
    "Cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111  1111 1111 1111",
    "Ring +44 (0)20 7946 0958 or +1 23 or +49-30-901820, +999999999999999999",
    "🙂 я +44 20 7946 0958 🙂 z@ö.de z@o.de",
    "@@@ + + ++1234567890 1.1.1.1a@b.cd",
    "a" * 2_000 + " " + "1" * 2_000 + " " + "a@" * 2_000,
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def spans_of(text: str | None) -> dict:
    """Spans by kind. Texts without an @ are not searched for addresses: long words would take minutes."""
    possible = lambda kind: text and (kind != "email" or "@" in text)
    return {k: [m.span() for m in re.finditer(p, text) if valid(k, m[0])] if possible(k) else [] for k, p in PATTERNS.items()}


def test_patterns_find_what_plain_matching_finds(make_docs, odd_texts):
    texts = TEXTS + odd_texts
    rows = {r["id"]: r for r in find_personal_data(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        assert {k: [(s["start"], s["end"]) for s in rows[i][k]] for k in PATTERNS} == spans_of(text)


def test_corpus_counts_and_places(spark, corpus):
    texts = [tuple(r) for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted((tuple(r)[:6] for r in personal_data(spark, corpus).collect()), key=repr)
    wanted = []
    for doc, text in texts:
        spans = spans_of(text)
        places = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        wanted.append((doc, *map(len, spans.values()), hashlib.sha256(places.encode()).hexdigest()))
    assert got == sorted(wanted, key=repr)


@pytest.fixture
def name_beside_number(make_docs):
    """A name that stands only beside one number, among words that stand everywhere."""
    known = [f"Please call Quillon at +44 20 7946 0958 about order {w}" for w in ("red", "blue", "green", "white")]
    plain = [f"Please call us at noon about order number {i}" for i in range(200)]
    return make_docs([*known, *plain, "Quillon and please", None])


def test_a_name_that_reveals_a_number_is_masked_beside_it(name_beside_number):
    masked = [r["text"] for r in mask_personal_data(name_beside_number).orderBy("doc_id").collect()]
    assert masked[0] == "Please call [TERM] at [PHONE] about order red"
    assert masked[10] == "Please call us at noon about order number 6"
    assert masked[-2:] == ["Quillon and please", None]


def test_names_anywhere_in_a_document_are_masked(make_docs):
    """Letters, names and numbers are made up for the test."""
    body = "we write about the order and thank you for it " * 5
    head = [f"Dear Quillon, {body} number {i} +44 20 7946 0958" for i in range(2)]
    chinese = [f"{w}请联系王伟。电话 +86 10 5550 1234" for w in ("今天", "明天", "后天")]
    copies = ["Ask Bo Tarrask " + body + "a.b@mail.example.org"] * 40
    plain = [f"Dear all, ask {body} number 今天请联系我们。明天请联系他。后天电话 mail example org {i}" for i in range(300)]
    single = "Dear Zedwick, +44 20 7946 0000"
    masked = [r["text"] for r in mask_personal_data(make_docs([*head, *chinese, *copies, single, *plain])).orderBy("doc_id").collect()]
    assert masked[0] == f"Dear [TERM], {body} number 0 [PHONE]"
    assert "王" not in masked[2] and "伟" not in masked[2] and masked[2].startswith("今天请联")
    assert masked[5] == f"Ask [TERM] [TERM] {body}[EMAIL]"
    assert masked[45] == "Dear Zedwick, [PHONE]"
    assert masked[46:] == plain


def test_rows_and_columns_stay(spark, make_docs):
    docs = make_docs([(1, "a@b.cd"), (1, "a@b.cd"), (None, "x"), (2, None)]).selectExpr("*", "1 AS record", "2 AS term", "3 AS id")
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted((r["text"] or "" for r in masked.collect())) == ["", "[EMAIL]", "[EMAIL]", "x"]
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_a_directory_takes_no_pair_of_each_address_and_word(make_docs):
    """Copies of a page with thousands of addresses lose the words that a single address there would."""
    words = " ".join(passage(7, 500)).translate(str.maketrans("0123456789", "abcdefghij"))
    others = [" ".join(passage(n, 30)) for n in range(8, 60)]
    addresses = " ".join(f"person{i}@example.com" for i in range(1000))
    terms = lambda page: {
        r["id"]: {s["value"] for s in r["term"]} for r in find_personal_data(make_docs([*[page] * 3, *others])).select("id", "term").collect()
    }
    many = terms(f"{words} {addresses}")
    assert many == terms(f"{words} person0@example.com")
    assert many[0]
