"""Quality classifier: a generalised additive model with pairwise interactions.

Each signal of a text is cut into bins, and the model is one lookup table per
signal plus one per chosen pair of signals. The tables are learned by boosting
in turn: every round fits a shallow tree to what is still unexplained along one
signal, then the next. A text's score is the sum of the looked-up values, so
each signal's part in it can be read off its table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.words import WHITE_SPACE, Words, small_batches, text_chunks

# Labelled texts that the tables are learned from, at most.
TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7

BINS = 32
PAIR_BINS = 8
PAIRS = 8
ROUNDS = 150
LEAVES = 4
RATE = 0.1
SMALLEST_LEAF = 8.0

SIGNALS = [
    "words", "word_length", "long_words", "capitals", "digits", "marks", "symbols", "punctuation",
    "line_length", "repeated_neighbours", "repeated_pairs", "distinct_words", "repeated_lines",
]


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CAPITALS, _DIGITS = _class(bytes(range(65, 91))), _class(bytes(range(48, 58)))
_MARKS, _SYMBOLS, _PUNCTUATION = _class(b"!?"), _class(b"#*$%&|<>=_~^{}[]\\@"), _class(b".,;:")
_LINE_END = _class(b"\n")


def _distinct_share(hashes: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Share of different values among those of each text; 1 for none."""
    counts = np.diff(of_text)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return np.where(counts > 0, np.bincount(owner[new], minlength=len(counts)) / np.maximum(counts, 1), 1.0)


def text_signals(texts: pa.Array) -> np.ndarray:
    """The ``SIGNALS`` of each text, over the whole of it; null counts as empty."""
    rows = []
    for _, data, bounds in text_chunks(texts):
        words, lines = Words(data, bounds, WHITE_SPACE), Words(data, bounds, _LINE_END)
        n_words = np.diff(words.of_text)
        share = lambda part, whole: part / np.maximum(whole, 1)

        def count(table, of=bounds, data=data):
            return np.diff(np.concatenate([[0], np.cumsum(table[data])])[of])

        def total(values, of=words.of_text):
            return np.diff(np.concatenate([[0], np.cumsum(values)])[of])

        length, hashes = words.ends - words.starts, words.hashes
        chars = total(length)
        same = lambda step: np.concatenate([np.zeros(min(step, len(hashes)), bool), hashes[step:] == hashes[:-step]])
        rows.append(
            np.column_stack(
                [
                    np.log1p(n_words),
                    share(chars, n_words),
                    share(total(length > 20), n_words),
                    share(count(_CAPITALS), chars),
                    share(count(_DIGITS), chars),
                    share(count(_MARKS), n_words),
                    share(count(_SYMBOLS), n_words),
                    share(count(_PUNCTUATION), n_words),
                    np.log1p(share(n_words, np.diff(lines.of_text))),
                    share(total(same(1)), n_words),
                    share(total(same(2)), n_words),
                    _distinct_share(hashes, words.of_text),
                    1 - _distinct_share(lines.hashes, lines.of_text),
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, len(SIGNALS)))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Best tree of at most ``LEAVES`` leaves over ordered bins: a value for each."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain_of = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(LEAVES - 1):
        best = (1e-6, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            at = np.arange(a + 1, b)
            at = at[(w[at] - w[a] >= SMALLEST_LEAF / 4) & (w[b] - w[at] >= SMALLEST_LEAF / 4)]
            if len(at):
                gains = gain_of(a, at) + gain_of(at, b) - gain_of(a, b)
                best = max(best, (float(gains.max()), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = np.zeros(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        values[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One cut along the first signal, then one on each side along the second."""
    best = (-1.0, np.zeros_like(gradient))
    for cut in range(1, len(gradient)):
        values, gain = np.zeros_like(gradient), 0.0
        for side in (slice(0, cut), slice(cut, None)):
            g, w = gradient[side].sum(0), weight[side].sum(0)
            gs, ws = np.cumsum(g), np.cumsum(w)
            gains = gs**2 / (ws + 1.0) + (gs[-1] - gs) ** 2 / (ws[-1] - ws + 1.0)
            at = int(gains.argmax()) + 1
            gain += float(gains.max())
            values[side, :at], values[side, at:] = g[:at].sum() / (w[:at].sum() + 1.0), g[at:].sum() / (w[at:].sum() + 1.0)
        best = max(best, (gain, values), key=lambda x: x[0])
    return best[1]


@dataclass
class AdditiveModel:
    """Log odds of a good text as a sum of table entries."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    @staticmethod
    def _coarse(bins: np.ndarray) -> np.ndarray:
        return bins * PAIR_BINS // BINS

    @property
    def learned(self) -> bool:
        """Whether there were labelled texts to learn from."""
        return any(len(e) for e in self.edges)

    def bins(self, signals: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, signals[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, signals: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        bins = self.bins(signals)
        odds = self.base + sum(table[b] for table, b in zip(self.tables, bins, strict=True))
        for (i, j), table in self.pairs.items():
            odds = odds + table[self._coarse(bins[i]), self._coarse(bins[j])]
        return 1 / (1 + np.exp(-odds))

    @classmethod
    def fit(cls, signals: np.ndarray, good: np.ndarray) -> AdditiveModel:
        """Learn the tables. With no labelled texts, every text scores 0.5."""
        n = signals.shape[1]
        rate = (good.sum() + 1) / (len(good) + 2)
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        edges = [np.unique(np.quantile(signals[:, i], quantiles)) if len(good) else np.zeros(0) for i in range(n)]
        model = cls(float(np.log(rate / (1 - rate))), edges, [np.zeros(BINS) for _ in range(n)], {})
        if not len(good):
            return model
        bins = model.bins(signals)
        odds = np.full(len(good), model.base)

        def unexplained() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-odds))
            return good - p, p * (1 - p)

        for _ in range(ROUNDS):
            for i in range(n):
                g, w = unexplained()
                step = RATE * _shallow_tree(np.bincount(bins[i], g, BINS), np.bincount(bins[i], w, BINS))
                model.tables[i] += step
                odds += step[bins[i]]

        coarse = cls._coarse(bins)
        cells = {p: coarse[p[0]] * PAIR_BINS + coarse[p[1]] for p in combinations(range(n), 2)}
        grid = lambda cell, x: np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
        g, w = unexplained()
        gain = {p: float((grid(c, g) ** 2 / (grid(c, w) + 1.0)).sum()) for p, c in cells.items()}
        for p in sorted(gain, key=gain.get, reverse=True)[:PAIRS]:
            model.pairs[p] = np.zeros((PAIR_BINS, PAIR_BINS))
        for _ in range(ROUNDS // 3):
            for p, table in model.pairs.items():
                g, w = unexplained()
                step = RATE * _pair_tree(grid(cells[p], g), grid(cells[p], w))
                table += step
                odds += step.ravel()[cells[p]]
        return model


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """Fit the model to at most ``TRAINING_ROWS`` texts labelled 1 (good) or 0.

    Rows without a label are left out. Only the signals go to the driver.
    """

    def signals(batches):
        for batch in batches:
            values = pa.array(text_signals(batch["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([values, batch["label"]], ["signals", "label"])

    rows = (
        labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
        .filter(F.col("label").isin(0.0, 1.0))
        .mapInArrow(signals, "signals array<double>, label double")
        .limit(TRAINING_ROWS)
        .toArrow()
    )
    values = np.array(rows["signals"].to_pylist(), float).reshape(-1, len(SIGNALS))
    return AdditiveModel.fit(values, rows["label"].to_numpy())


def score_documents(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score``, the probability of a good text, for each row of ``docs``."""

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.score(text_signals(batch["text"])))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, f"id {kind}, score double")


def good_batches(batches: Iterable[pa.RecordBatch], model: AdditiveModel, least: float, text_col: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` whose texts score ``least`` or more, a few at a time."""
    for batch in small_batches(batches):
        yield batch.filter(pa.array(model.score(text_signals(batch[text_col])) >= least))


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = KEEP_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score ``least`` or more, with all columns.

    A model that had nothing to learn from rejects nothing.
    """
    if not model.learned:
        return docs
    return docs.mapInArrow(lambda batches: good_batches(batches, model, least, text_col), docs.schema)


def held_out(record_id: Column) -> Column:
    """A quarter of the records, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(record_id.cast("string")) % 4 == 2, F.lit(False))


def corpus_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model learned from a corpus's labels, less those held out for testing.

    Of more than ``TRAINING_ROWS`` labels, those with the smallest hashes of
    their ids are taken, however the data is partitioned.
    """
    known = (
        labels.filter(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_ROWS)
    )
    return train(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, and whether its label was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = corpus_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, model).select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
