"""Find benchmark passages in training documents by winnowing.

Of every six consecutive five-word runs, the one with the smallest hash is kept
as a fingerprint. Whoever shares ten consecutive words with a benchmark item
has six such runs in common with it, and so at least one fingerprint. Shared
fingerprints are extended word by word to the whole shared passage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.words import NOT_ALPHANUMERIC, Words, gram_hashes, gram_starts, small_batches, text_chunks
from freightlens.session import job_dir

GRAM = 5
KEEP_ONE_OF = 6
# The shortest shared passage that is certain to be found, and the shortest reported.
PASSAGE = GRAM + KEEP_ONE_OF - 1
# Benchmark text held in memory at once; a larger benchmark is matched in blocks.
BLOCK_BYTES = 16 * 1024 * 1024


def fingerprints(words: np.ndarray, of_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints of texts with ``PASSAGE`` words or more."""
    grams = gram_hashes(words, GRAM)
    count = max(0, len(words) - PASSAGE + 1)
    least, place = grams[:count].copy(), np.arange(count)
    for k in range(1, KEEP_ONE_OF):
        later = grams[k : k + count]
        smaller = later <= least
        least[smaller] = later[smaller]
        place[smaller] = np.flatnonzero(smaller) + k
    kept = np.zeros(len(grams), bool)
    kept[place[gram_starts(of_text, PASSAGE, count)]] = True
    places = np.flatnonzero(kept)
    return places, grams[places]


class BenchmarkIndex:
    """Fingerprints of a block of benchmark items, and their words."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names, self.words = [], []
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        postings = []
        for name, text in items:
            for _, data, bounds in text_chunks(pa.array([text], pa.string())):
                words = Words(data, bounds, NOT_ALPHANUMERIC).hashes
                if 0 < len(words) < PASSAGE:
                    self.short[len(words)][int(gram_hashes(words, len(words))[0])].append(len(self.names))
                elif len(words):
                    places, hashes = fingerprints(words, np.array([0, len(words)]))
                    postings += [(int(h), len(self.names), int(p)) for h, p in zip(hashes, places, strict=True)]
                self.names.append(name)
                self.words.append(words)
        postings.sort()
        self.short = {n: dict(grams) for n, grams in self.short.items()}
        self.hashes = np.array([p[0] for p in postings], np.uint64)
        self.postings = [p[1:] for p in postings]

    def mark(self, words: np.ndarray, of_text: np.ndarray, hit: np.ndarray) -> dict[int, set[str]]:
        """Mark the words inside shared passages; give the items by text."""
        found: dict[int, set[str]] = defaultdict(set)
        text_of = lambda place: int(np.searchsorted(of_text, place, "right")) - 1
        for n, grams in self.short.items():
            hashes = gram_hashes(words, n)
            same = np.isin(hashes, np.fromiter(grams, np.uint64)) & gram_starts(of_text, n, len(hashes))
            for place in np.flatnonzero(same).tolist():
                hit[place : place + n] = True
                found[text_of(place)].update(self.names[i] for i in grams[int(hashes[place])])
        places, hashes = fingerprints(words, of_text)
        first, last = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        seen_to: dict[tuple[int, int], int] = {}
        for at in np.flatnonzero(last > first).tolist():
            place = int(places[at])
            text = text_of(place)
            for item, item_place in self.postings[first[at] : last[at]]:
                if place < seen_to.get((item, place - item_place), 0):
                    continue
                theirs = self.words[item]
                left = min(place - int(of_text[text]), item_place)
                right = min(int(of_text[text + 1]) - place, len(theirs) - item_place)
                differ = np.flatnonzero(words[place - left : place + right] != theirs[item_place - left : item_place + right])
                cut = int(np.searchsorted(differ, left))
                start = place - left + (int(differ[cut - 1]) + 1 if cut else 0)
                end = place - left + int(differ[cut]) if cut < len(differ) else place + right
                seen_to[item, place - item_place] = end
                if end - start >= PASSAGE:
                    hit[start:end] = True
                    found[text].add(self.names[item])
        return found


def benchmark_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> Iterator[BenchmarkIndex]:
    """Index the benchmark in blocks that fit in memory, by a hash of the item.

    Only one block is read at a time. A benchmark without text is one empty block.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).filter("text <> ''")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        yield BenchmarkIndex([(r["item"] or "", r["text"]) for r in rows])


def _stored(df: DataFrame) -> DataFrame:
    """Write what the blocks so far have given, so that their indexes can go."""
    path = job_dir(df.sparkSession, "benchmark-blocks")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _matched(batch: pa.RecordBatch, index: BenchmarkIndex) -> pa.RecordBatch:
    """Add what ``index`` finds to the columns ``runs`` and ``items`` of a batch."""
    n_words, runs, items = [], [], []
    old_runs, old_items = batch["runs"].to_pylist(), batch["items"].to_pylist()
    for first, data, bounds in text_chunks(batch["text"]):
        words = Words(data, bounds, NOT_ALPHANUMERIC)
        hit = np.zeros(len(words.starts) + 1, bool)
        found = index.mark(words.hashes, words.of_text, hit)
        for i, (a, b) in enumerate(zip(words.of_text[:-1], words.of_text[1:], strict=True)):
            n_words.append(int(b - a))
            if i in found or old_runs[first + i]:
                own = np.zeros(b - a + 2, np.int8)
                own[1:-1] = hit[a:b]
                for s, e in zip(old_runs[first + i][::2], old_runs[first + i][1::2], strict=True):
                    own[s + 1 : e + 1] = 1
                runs.append(np.flatnonzero(np.diff(own)).tolist())
            else:
                runs.append([])
            items.append(sorted({*old_items[first + i], *found.get(i, ())}))
    return pa.RecordBatch.from_arrays(
        [batch["id"], batch["text"], pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))],
        ["id", "text", "n_words", "runs", "items"],
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark passages in each document.

    Gives ``id``, ``text``, ``n_words``, ``runs`` (starts and ends of the word
    runs that lie in shared passages, in turn) and ``items`` (names of the items
    found, sorted as text). A passage is ten words; an item with fewer counts as
    one passage. Null and empty texts, on either side, match nothing.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text string, n_words bigint, runs array<bigint>, items array<string>"
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<bigint>").alias("runs"),
        F.array().cast("array<string>").alias("items"),
    )
    for block, index in enumerate(benchmark_blocks(benchmark)):
        found = _stored(found) if block else found

        def match(batches, index=index):
            for batch in batches:
                yield _matched(batch, index)

        found = found.mapInArrow(match, schema)
    return found


def clean_batches(batches: Iterable[pa.RecordBatch], index: BenchmarkIndex, text_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` without a passage of the indexed items, a few at a time."""
    for batch in small_batches(batches):
        keep = np.ones(batch.num_rows, bool)
        for first, data, bounds in text_chunks(batch[text_col]):
            words = Words(data, bounds, NOT_ALPHANUMERIC)
            found = index.mark(words.hashes, words.of_text, np.zeros(len(words.starts) + 1, bool))
            keep[[first + i for i in found]] = False
        yield batch.filter(pa.array(keep))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    for block, index in enumerate(benchmark_blocks(benchmark)):
        docs = _stored(docs) if block else docs
        docs = docs.mapInArrow(lambda batches, index=index: clean_batches(batches, index, text_col), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from how many items."""
    found = find_passages(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    ).drop("text")
    odd = lambda i: i % 2 == 1
    total = lambda odd_places: F.aggregate(
        F.filter("runs", lambda _, i: odd(i) if odd_places else ~odd(i)), F.lit(0).cast("bigint"), lambda a, b: a + b
    )
    n_hit = total(True) - total(False)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
