"""How the sources of a language differ in the words they use.

The corpus is indexed in a single pass:

1. Each task counts terms by language and source in a block of memory. When the
   block is full, it leaves as a run, sorted by term, and a new one begins.
2. Runs are dealt by a hash of language and term. Spark merges the sorted runs of
   a shard, and neighbouring rows add up to the frequencies.
3. A term that neither of two sources has adds the same to their distance each
   time. So that share is worked out once, for all terms. The frequencies then
   stream by, and each term corrects the pairs that have a source that uses it.

No task holds more than one block, or one language's sources.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.sizing import bounded_broadcast
from freightlens.llm.words import Words, text_chunks
from freightlens.session import job_dir
from freightlens.sources.sinks import write_table

# Terms in fewer of a language's documents are left out.
MIN_DOCS = 30
# What each source is credited with for every term, and the unit of shares.
CREDIT, UNIT = 5, 1_000_000_000
TOP_TERMS = 50
# Rows (of some 50 bytes) that a task's block holds.
BLOCK_ROWS = 1_000_000
SHARDS = 64
# Numbers that a task keeps for pairs of sources before it hands them on.
HELD_SUMS = 8_000_000

NOT_LETTERS = np.zeros(256, bool)
NOT_LETTERS[:0x80] = True
NOT_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

# The same result, stated for DuckDB over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc, lang, source,
        translate(unnest(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL
), sizes AS (
    SELECT lang, count(*) AS v, sum(lang_count) AS lang_n FROM kept GROUP BY lang
), cells AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.lang_count,
        sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS source_n, s.v, s.lang_n
    FROM (SELECT DISTINCT lang, source FROM texts) AS g JOIN kept AS k USING (lang) JOIN sizes AS s USING (lang)
    LEFT JOIN counts AS c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n, 1 + (1000000000 * (n::HUGEINT + 5)) // (source_n + 5 * v)::HUGEINT AS p,
        1 + (1000000000 * (lang_count::HUGEINT + 5)) // (lang_n + 5 * v)::HUGEINT AS q
    FROM cells
), parts AS (
    SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM shares WHERE n > 0 AND p > q
    UNION ALL
    SELECT a.lang, a.source, 'pair', b.source, coalesce(d.value, 0)
    FROM (SELECT DISTINCT lang, source FROM texts) AS a
    JOIN (SELECT DISTINCT lang, source FROM texts) AS b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value
        FROM shares AS x JOIN shares AS y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
    ) AS d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM parts
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def _postings(langs: pa.Array, sources: pa.Array, data: np.ndarray, bounds: np.ndarray) -> pa.Table:
    """Occurrences and documents of each term by language and source, for a chunk of texts.

    The empty term stands for the texts themselves, so that each source has a row.
    """
    words = Words(data, bounds, NOT_LETTERS)
    n_texts, edges = len(bounds) - 1, np.column_stack([words.starts, words.ends]).ravel()
    # Every second piece between edges is a word, the others are what lies between words.
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [None, pa.py_buffer(edges), pa.py_buffer(words.data)])
    terms = pieces.take(pa.array(np.arange(0, len(edges), 2))).dictionary_encode()
    known = len(terms.dictionary) + 1
    text = np.repeat(np.arange(n_texts), np.diff(words.of_text))
    in_text, times = np.unique(text * known + terms.indices.to_numpy(), return_counts=True)
    in_text = np.append(in_text, np.arange(1, n_texts + 1) * known - 1)
    times = np.append(times, np.zeros(n_texts, np.int64))
    groups = pa.table({"lang": langs, "source": sources, "term": pa.array(np.arange(n_texts))})
    groups = groups.group_by(["lang", "source"], use_threads=False).aggregate([("term", "list")])
    members = groups["term_list"].combine_chunks()
    group_of = np.empty(n_texts, np.int64)
    group_of[members.flatten().to_numpy()] = np.repeat(np.arange(len(groups)), np.diff(members.offsets))
    cells, place = np.unique(group_of[in_text // known] * known + in_text % known, return_inverse=True)
    names = pa.concat_arrays([terms.dictionary.cast(pa.binary()), pa.array([b""])])
    return pa.table(
        {
            "lang": groups["lang"].take(pa.array(cells // known)),
            "source": groups["source"].take(pa.array(cells // known)),
            "term": names.take(pa.array(cells % known)),
            "times": pa.array(np.bincount(place, times, len(cells)).astype(np.int64)),
            "docs": pa.array(np.bincount(place, minlength=len(cells))),
        }
    )


def _merged(block: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(block).group_by(["lang", "source", "term"], use_threads=False).aggregate([("times", "sum"), ("docs", "sum")])
    return sums.rename_columns(["lang", "source", "term", "times", "docs"])


def _runs(batches):
    """Blocks of postings, each sorted by term when it is full."""

    def run(block: pa.Table):
        ordered = block.sort_by([("lang", "ascending"), ("term", "ascending")])
        return ordered.set_column(2, "term", ordered["term"].cast(pa.string())).to_batches(max_chunksize=50_000)

    block, rows = [], 0
    for batch in batches:
        for first, data, bounds in text_chunks(batch["text"]):
            texts = batch.slice(first, len(bounds) - 1)
            block.append(_postings(texts["lang"], texts["source"], data, bounds))
            rows += len(block[-1])
            if rows > BLOCK_ROWS:
                block = [_merged(block)]
                rows = len(block[0])
                if 2 * rows > BLOCK_ROWS:
                    yield from run(block[0])
                    block, rows = [], 0
    if block:
        yield from run(_merged(block))


def term_frequencies(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences (``times``) of each language's terms by source.

    ``lang_times`` has them over all sources, and ``first`` is true on one row of
    each term. Terms in fewer than ``min_docs`` documents of the language are left
    out. An empty term with no occurrences stands for each source.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = texts.mapInArrow(_runs, "lang string, source string, term string, times bigint, docs bigint")
    term = Window.partitionBy("lang", "term")
    return (
        runs.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
        .select(
            "lang",
            "term",
            "source",
            "times",
            F.sum("docs").over(term).alias("docs"),
            F.sum("times").over(term).alias("lang_times"),
            (F.row_number().over(term.orderBy("source")) == 1).alias("first"),
        )
        .filter((F.col("docs") >= min_docs) | (F.col("term") == ""))
        .drop("docs")
    )


def share(times: Column, all_times: Column) -> Column:
    """A term's share of a source, in billionths and never 0; exact for counts of any size."""
    credited = F.lit(UNIT) * (times.cast("decimal(20,0)") + F.lit(CREDIT))
    parts = F.nullif(all_times + F.lit(CREDIT) * F.col("terms"), F.lit(0)).cast("decimal(22,0)")
    return F.lit(1) + F.call_function("div", credited, parts)


def _pair_sums(batches):
    """Partial distances of pairs of sources, from a stream of terms behind their language's sources."""
    names = ["lang", "source", "item", "value"]

    def told(ours: np.ndarray, theirs: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(ours), pa.string()), sources.take(pa.array(ours)), sources.take(pa.array(theirs)), pa.array(values)]
        return pa.RecordBatch.from_arrays(columns, names)

    def corrections() -> pa.RecordBatch:
        values = np.array([*sums.values()], np.int64).reshape(len(sums), len(sources))
        rows, theirs = np.nonzero(values)
        ours, values = np.fromiter(sums, np.int64, len(sums))[rows], values[rows, theirs]
        return told(np.append(ours, theirs), np.append(theirs, ours), np.append(values, values))

    lang, sources, absent, sums = "", pa.array([], pa.string()), np.zeros(0, np.int64), {}
    for batch in batches:
        ends = batch["postings"].offsets.to_numpy()
        postings = batch["postings"].values
        places, shares, named = (postings.field(i) for i in range(3))
        places, shares = places.to_numpy(), shares.to_numpy()
        for i, (term, terms) in enumerate(zip(batch["term"].to_pylist(), batch["terms"].to_pylist(), strict=True)):
            own = slice(ends[i], ends[i + 1])
            used, now = places[own], shares[own]
            if not term:
                yield corrections()
                lang, sources, absent, sums = batch["lang"][i].as_py(), named[own], now, {}
                for source in range(len(absent) if terms is not None else 0):
                    others = np.delete(np.arange(len(absent)), source)
                    yield told(np.full(len(others), source), others, terms * np.abs(absent[source] - absent[others]))
                continue
            present = absent.copy()
            present[used] = now
            change = np.abs(now[:, None] - present) - np.abs(absent[used, None] - absent)
            # Pairs of two sources that both use the term would count twice.
            change[:, used] = np.triu(change[:, used], 1)
            for source, row in zip(used.tolist(), change, strict=True):
                sums[source] = sums[source] + row if source in sums else row
            if len(sums) * len(absent) > HELD_SUMS:
                yield corrections()
                sums = {}
    yield corrections()


def source_distances(frequencies: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed differences of shares between every two sources of a language."""
    shares = frequencies.filter("term <> ''").join(bounded_broadcast(sources), ["lang", "source"])
    posting = F.struct("place", share(F.col("times"), F.col("source_times")).alias("share"), F.lit(None).cast("string").alias("source"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(posting).alias("postings"))
    absent = F.coalesce(share(F.lit(0), F.col("source_times")), F.lit(0))
    by_lang = sources.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("place", absent.alias("share"), "source"))).alias("postings"))
    shard = F.pmod(F.xxhash64("term"), F.lit(SHARDS)).cast("int")
    heads = by_lang.select("lang", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))).alias("shard"), "terms", "postings")
    stream = heads.select("lang", "shard", F.lit("").alias("term"), F.when(F.col("shard") == 0, F.col("terms")).alias("terms"), "postings").union(
        by_term.select("lang", shard, "term", F.lit(None).cast("bigint"), "postings")
    )
    ordered = stream.repartition("lang", "shard").sortWithinPartitions("lang", "shard", "term")
    partial = ordered.mapInArrow(_pair_sums, "lang string, source string, item string, value bigint")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each language and source: how far the others are, and the terms it uses more than the language does.

    Null languages, sources and texts count as empty. ``part`` is pair, with
    another source as ``item``, or term; ``rank`` begins at 1 in each. A language
    whose terms are all rare has pairs with a distance of 0. Repeated rows count
    as often as they stand there.
    """
    frequencies = write_table(term_frequencies(docs, min_docs), job_dir(docs.sparkSession, "term-frequencies"))
    lang = Window.partitionBy("lang")
    sources = (
        frequencies.groupBy("lang", "source")
        .agg(F.sum("times").alias("source_times"), F.count_if(F.col("first") & (F.col("term") != "")).alias("terms"))
        .select(
            "lang",
            "source",
            "source_times",
            F.sum("terms").over(lang).alias("terms"),
            F.sum("source_times").over(lang).alias("all_times"),
            (F.row_number().over(lang.orderBy("source")) - 1).cast("bigint").alias("place"),
        )
    )
    sources = write_table(sources, job_dir(docs.sparkSession, "corpus-sources"))

    more = share(F.col("times"), F.col("source_times")) - share(F.col("lang_times"), F.col("all_times"))
    terms = frequencies.filter("term <> ''").join(bounded_broadcast(sources), ["lang", "source"])
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).filter("value > 0")
    pairs = source_distances(frequencies, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).filter(F.col("rank") <= top_terms))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of the documents differ most, and by which terms."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
