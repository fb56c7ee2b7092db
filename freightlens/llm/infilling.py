"""Fill-in-the-middle training texts, made and undone by moving bytes.

A text is cut in two places, and its parts are put in another order behind
markers, so that a model learns to write a middle from what stands around it.
Many texts are handled at once. Every part of every text moves by some number of
bytes. These shifts are noted where parts begin, as differences, and their
running sum is each byte's own shift. One numpy scatter then writes all bytes to
their new places. Undoing it finds the markers, works out the same shifts and
gathers the bytes back.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm.words import text_chunks

PREFIX, SUFFIX, MIDDLE = MARKERS = (b"<P>", b"<S>", b"<M>")
MARKER_SIZE = 3
# Of 100 texts so many are rearranged, and of 100 of those so many have their suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

FORMS = ("plain", "psm", "spm")
# The order in which forms write a text's parts: prefix 0, middle 1, suffix 2.
_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
_MARKER_OF_PART = np.frombuffer(PREFIX + MIDDLE + SUFFIX, np.uint8).reshape(3, MARKER_SIZE)

INFILLED = "id bigint, n_chars bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def byte_shifts(starts: np.ndarray, sizes: np.ndarray, targets: np.ndarray, n_bytes: int) -> np.ndarray:
    """How far each byte moves if the parts at ``starts`` go to ``targets``.

    Parts follow each other without gaps; empty ones move nothing.
    """
    real = np.flatnonzero(sizes)
    shifts = targets[real] - starts[real]
    steps = np.zeros(n_bytes, np.int64)
    steps[starts[real]] = np.diff(shifts, prepend=0)
    return np.cumsum(steps)


def find_markers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers stand, and in which text; bytes of neighbouring texts don't make one."""
    places = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], _MARKER_OF_PART[:, 1]))
    texts = np.searchsorted(bounds, places, "right") - 1
    whole = places + MARKER_SIZE <= bounds[texts + 1]
    return places[whole], texts[whole]


def _layout(sizes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's parts start in the output, and where outputs start (with the end of the last).

    ``sizes`` has a row per text with its prefix, middle and suffix.
    """
    gaps = np.where(forms > 0, MARKER_SIZE, 0)[:, None]
    rows = np.arange(len(sizes))[:, None]
    order = _ORDERS[forms]
    ends = np.cumsum(sizes[rows, order] + gaps, axis=1)
    begins = np.concatenate([[0], np.cumsum(ends[:, -1])])
    places = np.empty_like(sizes)
    places[rows, order] = begins[:-1, None] + ends - sizes[rows, order]
    return places, begins


def rearrange(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of all outputs; ``cuts`` has each text's two cuts as places in ``data``."""
    edges = np.column_stack([bounds[:-1], cuts, bounds[1:]])
    sizes = np.diff(edges, axis=1)
    places, begins = _layout(sizes, forms)
    output = np.empty(begins[-1], np.uint8)
    output[np.arange(len(data)) + byte_shifts(edges[:, :3].ravel(), sizes.ravel(), places.ravel(), len(data))] = data
    marked = np.flatnonzero(forms)
    for part in range(3):
        output[places[marked, part, None] - MARKER_SIZE + np.arange(MARKER_SIZE)] = _MARKER_OF_PART[part]
    return output, begins


def put_back(output: np.ndarray, bounds: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of the texts that ``rearrange`` made these outputs from."""
    marked = np.flatnonzero(forms)
    places, texts = find_markers(output, bounds)
    places = places[forms[texts] > 0].reshape(-1, 3) + MARKER_SIZE
    starts = np.repeat(bounds[:-1, None], 3, axis=1)
    sizes = np.zeros_like(starts)
    sizes[:, 0] = np.diff(bounds)
    order = _ORDERS[forms[marked]]
    starts[marked[:, None], order] = places
    sizes[marked[:, None], order] = np.column_stack([places[:, 1:] - MARKER_SIZE, bounds[marked + 1]]) - places
    begins = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    targets = begins[:-1, None] + np.cumsum(sizes, axis=1) - sizes
    back = byte_shifts(targets.ravel(), sizes.ravel(), starts.ravel(), begins[-1])
    return output[np.arange(begins[-1]) + back], begins


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    text = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return text.cast(pa.string())


def infill_texts(
    docs: DataFrame,
    seed: int = 1,
    rearranged: int = REARRANGED,
    suffix_first: int = SUFFIX_FIRST,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange the texts of ``docs`` for filling in the middle.

    Gives ``id``, ``n_chars``, ``form`` (plain, psm or spm), the characters in
    ``prefix_chars`` and ``middle_chars`` (null if plain) and the ``output``. Cuts
    and form depend on the id and ``seed`` only, so rows with equal ids, or with
    none, are treated alike. Empty texts, null ones, which count as empty, and
    texts that hold a marker already stay plain.
    """

    def infill(batches):
        for batch in batches:
            for first, data, bounds in text_chunks(batch["text"]):
                ids = batch["id"].slice(first, len(bounds) - 1)
                chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
                first_char = np.searchsorted(chars, bounds)
                n_chars = np.diff(first_char)
                drawn = np.array([draws(i, seed) for i in ids.to_pylist()], np.int64).reshape(-1, 4)
                cuts = np.sort(drawn[:, :2] % (n_chars[:, None] + 1), axis=1)
                forms = np.where(drawn[:, 3] % 100 < suffix_first, 2, 1)
                forms[(drawn[:, 2] % 100 >= rearranged) | (n_chars == 0)] = 0
                forms[find_markers(data, bounds)[1]] = 0
                output, begins = rearrange(data, bounds, chars[first_char[:-1, None] + cuts], forms)
                plain = forms == 0
                columns = [
                    ids,
                    pa.array(n_chars, pa.int64()),
                    pa.array(FORMS).take(pa.array(forms)),
                    pa.array(cuts[:, 0], pa.int64(), mask=plain),
                    pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
                    _strings(output, begins),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_chars", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(infill, INFILLED)


def restore_texts(infilled: DataFrame) -> DataFrame:
    """Add ``restored``, the text that each ``output`` was made from, by its ``form`` alone."""

    def restore(batches):
        for batch in batches:
            forms = np.array([FORMS.index(f) for f in batch["form"].to_pylist()], np.int64)
            for first, data, bounds in text_chunks(batch["output"]):
                rows = batch.slice(first, len(bounds) - 1)
                texts = _strings(*put_back(data, bounds, forms[first : first + len(bounds) - 1]))
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], [*rows.schema.names, "restored"])

    return infilled.mapInArrow(restore, f"{INFILLED}, restored string")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of its output and of the text restored from it."""
    restored = restore_texts(infill_texts(spark.read.parquet(f"{folder}/documents.parquet")))
    return restored.select(
        F.col("id").alias("doc_id"),
        F.col("n_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
