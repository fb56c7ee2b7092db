"""Sets of word runs, and links between the similar ones within groups of sets.

A set is the sorted 64-bit hashes of a text's runs of words. ``link_groups``
takes groups of sets that may be similar and finds what connects them. It first
measures each group's centre against all members, which connects most copies of
a text. Where a group still falls apart, the members outside its largest part are
measured against all members. So every pair that links don't connect is measured,
and no pair ever becomes a row: a task holds a block of sets, lets the group's
members stream by, and gives one link for each set that it connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.sizing import bounded_broadcast
from freightlens.llm.components import components
from freightlens.llm.words import WHITE_SPACE, Words, gram_hashes, mix, text_chunks
from freightlens.session import job_dir
from freightlens.sources.sinks import write_table

# Hashes in a block of sets that a task holds, and in all sets that stream by it.
BLOCK, STREAM = 1_000_000, 32_000_000
# Columns of the bit matrices that are multiplied at once.
COLUMNS = 4096
# An element is rare if its holders make up less than one in so many of all pairs.
RARE = 256
# Pairs of holders that are counted at once.
PAIRS = 1_000_000


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's runs of ``n`` words, case of A-Z ignored.

    A text with fewer words has all of them as its only run; one without words
    has none.
    """
    for _, data, bounds in text_chunks(texts):
        words = Words(data, bounds, WHITE_SPACE)
        hashes = words.hashes
        grams = gram_hashes(hashes, n)
        for a, b in zip(words.of_text[:-1].tolist(), words.of_text[1:].tolist(), strict=True):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            else:
                yield gram_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, as Spark's bigint."""
    return int(mix(shingles + np.uint64(0x51_7C_C1_B7)).sum(dtype=np.uint64).astype(np.int64))


def stored_sets(texts: DataFrame, n: int) -> DataFrame:
    """``set`` and ``shingles`` of each text, written to the shared folder."""

    def sets(batches):
        for batch in batches:
            found = {set_key(s): s.tobytes() for s in shingle_sets(batch["text"], n)}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["set", "shingles"])

    return write_table(texts.select("text").mapInArrow(sets, "set bigint, shingles binary"), job_dir(texts.sparkSession, "shingle-sets"))


def common_counts(ours: list[np.ndarray], theirs: list[np.ndarray]) -> np.ndarray:
    """How many elements each of our sets shares with each of theirs.

    An element that few sets have is counted pair by pair of its holders; those
    that many have are bits of matrices, whose product counts all pairs at once.
    """
    counts = np.zeros((len(ours), len(theirs)), np.int64)
    both = np.intersect1d(np.concatenate(ours), np.concatenate(theirs))
    sides = []
    for sets in (ours, theirs):
        values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        columns = np.searchsorted(both, values)
        shared = columns < len(both)
        shared[shared] = both[columns[shared]] == values[shared]
        order = np.argsort(columns[shared], kind="stable")
        sides.append((columns[shared][order], rows[shared][order]))
    holders = [np.bincount(columns, minlength=len(both)) for columns, _ in sides]
    rare = holders[0] * holders[1] * RARE < counts.size
    _count_holders(counts, *([side[rare[columns]] for side in (columns, rows)] for columns, rows in sides))

    places = np.cumsum(~rare) - 1
    sides = [(places[columns[~rare[columns]]], rows[~rare[columns]], len(sets)) for (columns, rows), sets in zip(sides, (ours, theirs), strict=True)]
    frequent = len(both) - np.count_nonzero(rare)
    for first in range(0, frequent, COLUMNS):
        bits = []
        for columns, rows, size in sides:
            part = slice(*np.searchsorted(columns, [first, first + COLUMNS]))
            bits.append(np.zeros((size, min(COLUMNS, frequent - first)), np.float32))
            bits[-1][rows[part], columns[part] - first] = 1
        counts += (bits[0] @ bits[1].T).astype(np.int64)
    return counts


def _count_holders(counts: np.ndarray, ours: list[np.ndarray], theirs: list[np.ndarray]) -> None:
    """Add one to ``counts`` for each element that two sets share.

    Both sides are elements, in ascending order, and the sets that have them.
    """
    (our_elements, our_rows), (their_elements, their_rows) = ours, theirs
    starts, ends = (np.searchsorted(their_elements, our_elements, side) for side in ("left", "right"))
    before = np.append(0, np.cumsum(ends - starts))
    first = 0
    while first < len(our_rows):
        last = max(first + 1, int(np.searchsorted(before, before[first] + PAIRS, "right")) - 1)
        many = (ends - starts)[first:last]
        partners = np.arange(before[first], before[last]) + np.repeat(starts[first:last] - before[first:last], many)
        np.add.at(counts, (np.repeat(our_rows[first:last], many), their_rows[partners]), 1)
        first = last


def similar_pairs(ours: list[np.ndarray], theirs: list[np.ndarray], percent: int, sketch: int) -> np.ndarray:
    """Which of our sets are similar to which of theirs, as a matrix.

    With ``sketch``, the sets' so many smallest hashes estimate the similarity
    first, and only pairs that may reach ``percent`` are measured in full.
    """
    our_sizes, their_sizes = (np.array([len(s) for s in sets]) for sets in (ours, theirs))
    similar = 100 * np.minimum.outer(our_sizes, their_sizes) >= percent * np.maximum.outer(our_sizes, their_sizes)
    if sketch:
        heads = common_counts([s[:sketch] for s in ours], [s[:sketch] for s in theirs])
        similar &= heads >= least_shared(np.minimum.outer(our_sizes, their_sizes), percent, sketch)
    rows, columns = np.flatnonzero(similar.any(1)), np.flatnonzero(similar.any(0))
    if len(rows):
        common = common_counts([ours[i] for i in rows], [theirs[i] for i in columns])
        union = np.add.outer(our_sizes[rows], their_sizes[columns]) - common
        similar[np.ix_(rows, columns)] &= 100 * common >= percent * union
    return similar


def least_shared(sizes: np.ndarray, percent: int, sketch: int) -> np.ndarray:
    """How many of their smallest hashes a set of this size and a similar one share.

    Of the smallest hashes of both sets' union, ``percent`` are in both on average.
    Six standard deviations less happen to one similar pair in a billion. A set
    that its sketch holds whole needs no such margin.
    """
    share = percent / 100
    usual = int(sketch * share - 6 * (sketch * share * (1 - share)) ** 0.5)
    whole = np.ceil(np.asarray(sizes) * (2 - 1 / share) - 1e-9).astype(np.int64)
    return np.where(np.asarray(sizes) < sketch, whole, usual)


def connecting(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of our sets, and each of theirs, one of ours that it is connected with (or -1).

    Sets that the matrix connects, by however many steps, get the same one.
    """
    ours, none = np.arange(len(similar)), len(similar)
    while True:
        theirs = np.where(similar, ours[:, None], none).min(0)
        lower = np.minimum(ours, np.where(similar, theirs, none).min(1))
        if (lower == ours).all():
            return ours, np.where(theirs < none, theirs, -1)
        ours = lower


def _cells(batches):
    """Each cell's group, the sets that it holds with their keys, and a block of those that stream by with theirs."""
    cell, group, held, held_keys = None, None, [], []
    for batch in batches:
        theirs, keys, size = [], [], 0
        rows = zip(*(batch[c].to_pylist() for c in ("cell", "group", "streams", "set", "shingles")), strict=True)
        for now, now_group, streams, key, shingles in rows:
            if theirs and (now != cell or size > BLOCK):
                yield group, held, held_keys, theirs, keys
                theirs, keys, size = [], [], 0
            if now != cell:
                cell, group, held, held_keys = now, now_group, [], []
            shingles = np.frombuffer(shingles, np.uint64)
            if streams and not held:  # no set fell into this block
                continue
            if streams:
                theirs.append(shingles)
                keys.append(key)
                size += len(shingles)
            else:
                held.append(shingles)
                held_keys.append(key)
        if theirs:
            yield group, held, held_keys, theirs, keys


def _links(batches, percent: int, sketch: int):
    """Links of the sets that cells hold with each other and with those that stream by."""
    for _, held, held_keys, theirs, keys in _cells(batches):
        root, of_theirs = connecting(similar_pairs(held, theirs, percent, sketch))
        names = np.array(held_keys)
        found = np.flatnonzero(of_theirs >= 0)
        ends = np.append(np.array(keys)[found], names), np.append(names[of_theirs[found]], names[root])
        real = ends[0] != ends[1]
        yield pa.RecordBatch.from_arrays([pa.array(e[real], pa.int64()) for e in ends], ["u", "v"])


def _rings(batches, percent: int):
    """How far the sets that stream by are from the pivot that the cell holds."""
    for group, pivot, _, theirs, keys in _cells(batches):
        common = common_counts(pivot, theirs)[0]
        union = len(pivot[0]) + np.array([len(s) for s in theirs]) - common
        rings = 100 * (union - common) // ((100 - percent) * union)
        columns = [np.full(len(keys), group), np.array(keys), rings, 100 * common >= percent * union]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "set", "ring", "near"])


def _in_cells(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Each group's ``held`` sets and the members that stream by them, cell by cell.

    Large groups are cut both ways: into blocks of held sets, and into parts of
    the members, so that no cell has more than its share.
    """
    held_size = F.coalesce(F.sum(F.when(F.col("held"), F.col("size"))), F.lit(0))
    plan = groups.groupBy("group").agg(
        F.ceil(held_size / BLOCK).cast("int").alias("blocks"), F.ceil(F.sum("size") / STREAM).cast("int").alias("parts")
    )
    placed = groups.join(bounded_broadcast(plan.filter("blocks > 0")), "group")
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    part = F.pmod(F.xxhash64("set", F.lit(1)), F.col("parts")).cast("int")

    def copies(rows: DataFrame, number: str) -> DataFrame:
        return rows.withColumn("to", F.explode(F.sequence(F.lit(0), F.col(number) - 1)))

    streams = copies(placed, "blocks").select("group", F.xxhash64("group", "to", part).alias("cell"), F.lit(True).alias("streams"), "set")
    held = copies(placed.filter("held"), "parts").select("group", F.xxhash64("group", block, "to").alias("cell"), F.lit(False).alias("streams"), "set")
    rows = streams.union(held).join(sets, "set").repartition("cell").sortWithinPartitions("cell", "streams")
    return rows.select("cell", "group", "streams", "set", "shingles")


def pivot_rings(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``group``, ``set``, ``ring`` and ``near``: how far members are from their group's centre.

    A ring is as wide as the distance at which sets stop being similar, so similar
    sets are in the same ring or in neighbouring ones. ``near`` sets are similar to
    the centre itself.
    """
    rows = _in_cells(groups.withColumn("held", F.col("is_centre")), sets)
    return rows.mapInArrow(lambda b: _rings(b, percent), "group bigint, set bigint, ring bigint, near boolean")


def link_groups(groups: DataFrame, sets: DataFrame, percent: int, sketch: int = 0) -> DataFrame:
    """``node`` and ``root`` of all sets that are similar to others within a group.

    ``groups`` has ``group``, ``set``, ``size`` and ``is_centre``, true for one
    member of each group; ``sets`` has ``set`` and ``shingles``. Sets are similar
    if ``percent`` of their union is in both.
    """
    rows = _in_cells(groups.withColumn("held", F.col("is_centre")), sets)
    near = components(rows.mapInArrow(lambda b: _links(b, percent, sketch), "u bigint, v bigint"))
    # A group's centre has met everyone.
    return join_open_groups(groups.filter("NOT is_centre"), near, sets, percent, sketch)


def join_open_groups(groups: DataFrame, near: DataFrame, sets: DataFrame, percent: int, sketch: int = 0) -> DataFrame:
    """``node`` and ``root`` of ``near``, with the links that groups still lack.

    In groups that ``near`` doesn't connect, the members outside the largest part
    are measured against all others.
    """
    parts = groups.join(bounded_broadcast(near.withColumnRenamed("node", "set")), "set", "left")
    parts = write_table(parts.withColumn("root", F.coalesce("root", "set")), job_dir(groups.sparkSession, "set-groups"))
    sizes = parts.groupBy("group", "root").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("members", "root")).alias("largest"), F.count("*").alias("roots"))
    apart = largest.filter("roots > 1").select("group", F.col("largest.root").alias("largest"))
    rows = _in_cells(parts.join(bounded_broadcast(apart), "group").withColumn("held", F.col("root") != F.col("largest")), sets)
    return components(near.toDF("u", "v").union(rows.mapInArrow(lambda b: _links(b, percent, sketch), "u bigint, v bigint")))
