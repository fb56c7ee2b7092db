"""Personal data: find it, find the words that give it away, and mask both.

Addresses, numbers and the like are found by pattern. A term may reveal one of
them without matching any pattern, as the name beside a phone number does. How
strongly is estimated from the whole corpus: with ``p(e)`` the share of
documents that hold the entity ``e``, a term ``t`` discloses the part

    pmi(e, t) / -log p(e) = 1 - log p(e | t) / log p(e)

of what there is to know about it. Terms at or above ``DISCLOSURE`` are masked
in the documents that hold the entity. Terms are words, and pairs of neighbouring
characters in Chinese text, which has no spaces.

Any word that stands in one document only would seem to reveal all that is in
it. So ``p(e | t)`` is smoothed: the fewer documents hold both, the more others
the term is taken to stand in. One document alone is never enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.sizing import bounded_broadcast
from freightlens.session import job_dir

# The look-behinds keep long runs linear: a run that doesn't match from its
# start (or from the end of the last match) doesn't match from its middle.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
SPANS = "array<struct<start:int,end:int,value:string>>"

# Share of an entity's information that a term may disclose.
DISCLOSURE = 0.9
# Terms (16 bytes each) that are sent to all executors at once, at most.
BROADCAST_TERMS = 1_000_000


def find_spans(text: Column, pattern: str | Column, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Leftmost matches that don't overlap, with their places in code points.

    Those that aren't ``valid`` are dropped as they come, since a long text can
    have many thousands and each kept one copies the list.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(gaps, matches, lambda g, m: F.struct(F.char_length(g).alias("gap"), m.alias("match")))

    def step(acc, part):
        start = acc["at"] + part["gap"]
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"))
        kept = part["match"].isNotNull() & valid(part["match"])
        spans = F.when(kept, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    placed = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    return F.when(F.regexp_like(text, pattern), placed).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""

    def step(total, i):
        digit = F.ascii(F.substr(digits, -i, F.lit(1))) - 48
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), step) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    return find_spans(F.col("text"), PATTERNS[kind], lambda value: _valid(kind, value))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add the spans of each kind of pattern to ``docs``.

    Gives ``record`` (all input columns), ``id``, ``text`` (empty for null),
    ``text_hash`` and one array of spans for each kind.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(
        F.struct("*").alias("record"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    return rows.select("*", *[_valid_spans(k).alias(k) for k in PATTERNS])


def _marked(kind: str, mark: str) -> Column:
    """The spans of one kind as (start, end, mark, value) structs."""
    return F.transform(
        kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(mark).alias("mark"), s["value"].alias("value"))
    )


def _entities() -> Column:
    """The spans of all patterns of a row."""
    return F.concat(*[_marked(kind, kind) for kind in PATTERNS])


def _places(kinds: list[str]) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    spans = F.concat(*[_marked(kind, kind) for kind in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["mark"], s["start"], s["end"])), ",")


def _disclosure(n_all: float, n_both: Column) -> Column:
    """Part of an entity's information that a term gives away if ``n_both`` documents hold the two."""
    p_entity = F.least(F.col("n_entity") / n_all, F.lit(0.999999))
    p_given_term = n_both / (F.col("n_term") + n_all ** (1 - DISCLOSURE) / n_both)
    return 1 - F.log(p_given_term) / F.log(p_entity)


def _terms(text: Column) -> Column:
    """The different words of a text in lower case, and its pairs of Chinese characters."""
    pairs = F.when(F.regexp_like(text, F.lit(r"\p{IsHan}{2}")), F.regexp_extract_all(text, F.lit(r"(?=(\p{IsHan}{2}))"), F.lit(1)))
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.concat(words, F.coalesce(pairs, F.array().cast("array<string>"))))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def revealing_terms(docs: DataFrame, found: DataFrame, text_col: str = "text") -> DataFrame:
    """Terms that disclose too much about an entity of their document: ``id``, ``text_hash``, ``term``.

    All counts are of whole documents, copies included.
    """
    entities = F.array_distinct(F.transform(_entities(), lambda e: F.xxhash64(e["mark"], e["value"])))
    holders = _stored(
        found.filter(F.size(_entities()) > 0).select(
            F.monotonically_increasing_id().alias("row"), "id", "text_hash", "text", entities.alias("entities")
        ),
        "entity-documents",
    )
    n_all = float(max(docs.count(), 2))
    held = holders.select("row", F.explode("entities").alias("entity"))
    # No term discloses more than one that stands wherever the entity does.
    n_entity = held.groupBy("entity").agg(
        F.count("*").alias("n_entity"),
        F.xxhash64(F.bit_xor(F.xxhash64("row")), F.bit_xor(F.xxhash64("row", F.lit("row")))).alias("documents"),
    )
    n_entity = n_entity.withColumn("n_term", F.col("n_entity")).filter(_disclosure(n_all, F.col("n_entity")) >= DISCLOSURE)
    # The same terms disclose entities that stand in the same documents, as the
    # thousands in copies of a directory do, so one of them is weighed for all.
    held = held.join(bounded_broadcast(n_entity.drop("n_term")), "entity").select("row", F.col("documents").alias("entity"), "n_entity")
    held = _stored(held.distinct(), "shared-entities")

    most = held.agg(F.max("n_entity")).first()[0] or 0
    n_term = (
        docs.select(F.explode(_terms(F.coalesce(text_col, F.lit("")))).alias("term"))
        .groupBy(F.xxhash64("term").alias("term_hash"))
        .agg(F.count("*").alias("n_term"))
        .filter(F.col("n_term").between(2, most**DISCLOSURE * n_all ** (1 - DISCLOSURE) + 1))
    )
    terms = (
        holders.join(bounded_broadcast(held.select("row").distinct()), "row", "left_semi")
        .select("row", "id", "text_hash", F.explode(_terms(F.col("text"))).alias("term"))
        .filter(F.regexp_like("term", F.lit(r"^(?:[\p{L}&&[^\p{IsHan}]]+|\p{IsHan}{2})$")))
        .withColumn("term_hash", F.xxhash64("term"))
    )
    n_term = _stored(n_term.join(terms.select("term_hash").distinct(), "term_hash", "left_semi"), "term-counts")
    # How many documents hold both is counted only where it can be enough.
    both = _stored(
        terms.join(bounded_broadcast(n_term, BROADCAST_TERMS), "term_hash")
        .join(held, "row")
        .filter(_disclosure(n_all, F.least("n_term", "n_entity")) >= DISCLOSURE)
        .select("id", "text_hash", "entity", "term", "n_term", "n_entity"),
        "entity-terms",
    )
    revealing = (
        both.groupBy("entity", "term", "n_term", "n_entity")
        .agg(F.count("*").alias("n_both"))
        .filter(_disclosure(n_all, F.col("n_both")) >= DISCLOSURE)
        .select("entity", "term")
    )
    return both.join(bounded_broadcast(revealing), ["entity", "term"]).select("id", "text_hash", "term")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data, those of revealing terms as kind ``term``.

    Gives the columns of :func:`find_entities` and ``term``. One row comes back
    for each row of ``docs``, repeated rows and null ids included; a null text
    holds nothing.
    """
    found = find_entities(docs, id_col, text_col)
    leaks = revealing_terms(docs, found, text_col).groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    leaks = _stored(leaks, "leaking-documents").withColumnsRenamed({"id": "leak_id", "text_hash": "leak_hash"})
    same = F.col("id").eqNullSafe(F.col("leak_id")) & (F.col("text_hash") == F.col("leak_hash"))
    is_pair = lambda t: F.regexp_like(t, F.lit(r"^\p{IsHan}"))
    either = lambda terms: F.when(F.size(terms) > 0, F.array_join(terms, "|")).otherwise(r"(?!)")
    words, pairs = either(F.filter("terms", lambda t: ~is_pair(t))), either(F.filter("terms", is_pair))
    # Pairs that overlap are one span.
    pattern = F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?iu:"), words, F.lit(r")(?![\p{L}\p{N}])|(?:(?="), pairs, F.lit(r")\p{IsHan})++\p{IsHan}")
    )
    outside = lambda s: ~F.exists(_entities(), lambda e: (s["start"] < e["end"]) & (e["start"] < s["end"]))
    term = F.when(F.col("terms").isNull(), F.array().cast(SPANS)).otherwise(
        F.filter(find_spans(F.col("text"), pattern), outside)
    )
    return found.join(bounded_broadcast(leaks), same, "left").withColumn("term", term).drop("terms", "leak_id", "leak_hash")


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets, as ``[EMAIL]``.

    Where spans overlap, the first one's mark stands for both. All columns and
    rows stay; texts without personal data, null ones included, stay as they are.
    """
    found = find_personal_data(docs, id_col, text_col)
    marks = F.concat(*[_marked(kind, f"[{kind.upper()}]") for kind in KINDS])

    def step(acc, s):
        kept = F.substr("text", acc["at"] + 1, s["start"] - acc["at"])
        out = F.when(s["start"] >= acc["at"], F.concat(acc["out"], kept, s["mark"])).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda acc: F.concat(acc["out"], F.substr("text", acc["at"] + 1, F.char_length("text")))
    masked = F.aggregate(F.sort_array(marks), start, step, rest)
    masked = F.when(F.size(marks) == 0, F.col(f"record.{text_col}")).otherwise(masked)
    return found.select(*[masked.alias(c) if c == text_col else F.col("record")[c].alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, and where every span lies."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(_places(list(PATTERNS)), 256).alias("base_sha256"),
        _places(KINDS).alias("spans"),
    )
