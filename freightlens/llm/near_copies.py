"""Near copies found by bottom-k sketches of word pairs.

One hash function orders all shingles, and a text's sketch is its smallest
hashes. Texts that are mostly the same keep mostly the same hashes, so:

1. Texts with equal shingles are one set from here on.
2. An inverted list has the sets that retain the same two hashes next to each
   other. (A word pair alone is common in a large corpus, two of them in a row are
   not.) Similar sets share so many of these that they meet in the lists of their
   rarest ones, so a set stands in those lists only.
3. Each list has a centre, the set that shares most with others, such as the text
   that they were copied from. Lists with the same centre are one.
4. Within lists, the sketch of the union of two sets estimates their similarity.
   What may be similar is measured on full sets, and links join up to groups.

A link is lost only if two similar sets share far fewer retained hashes than
their similarity implies, which happens to less than one pair in a billion.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.sizing import bounded_broadcast
from freightlens.llm.similar_sets import link_groups, set_key, shingle_sets, stored_sets
from freightlens.llm.words import mix, small_batches
from freightlens.session import job_dir
from freightlens.sources.sinks import write_table

SHINGLE = 2
# Texts are linked when 100 * common shingles >= SIMILAR * all their shingles.
SIMILAR = 80
SKETCH = 64

SKETCHES = "size bigint, set bigint, neighbours array<bigint>, places int"


def least_neighbours(size: int, percent: int, sketch: int) -> int:
    """How many neighbours a sketch shares with that of a similar set, at least.

    Each hash that only one of the sets has parts two neighbours at most. Where
    sketches don't hold whole sets, this is six standard deviations below the mean.
    """
    share = percent / 100
    if size <= share * sketch:
        return max(1, math.ceil((2 * share - 1) * size - 1 - 1e-9))
    both = share * share
    spread = (sketch - 1) * both * (1 - both) + 2 * (sketch - 2) * (share - both) * both
    return max(1, int((sketch - 1) * both - 6 * spread**0.5))


def sketches(docs: DataFrame, percent: int, shingle: int, sketch: int) -> DataFrame:
    """Each text's number of shingles and the name of its set, beside the other columns of ``docs``.

    Where the task hasn't had the set yet, there are also the neighbours in its
    sketch, and in how many of the rarest ones' lists it must stand.
    """

    def sketched(batches):
        seen: set[int] = set()
        for batch in small_batches(batches):
            sizes, keys, pairs, places = [], [], [], []
            for shingles in shingle_sets(batch["text"], shingle):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                head = shingles[:sketch]
                new = len(head) > 1 and keys[-1] not in seen
                pairs.append(mix(head[:-1] * np.uint64(3) + head[1:]).view(np.int64) if new else None)
                places.append(len(head) - least_neighbours(len(shingles), percent, sketch) if new else None)
                seen.add(keys[-1])
            columns = [*batch.select(others).columns, pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
            columns += [pa.array(pairs, pa.list_(pa.int64())), pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*others, "size", "set", "neighbours", "places"])

    others = [c for c in docs.columns if c != "text"]
    kinds = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.mapInArrow(sketched, ", ".join([*kinds, SKETCHES]))


def inverted_lists(sets: DataFrame) -> DataFrame:
    """``group``, ``set``, ``size`` and ``is_centre``: the lists in which similar sets meet."""
    retained = sets.select("set", F.explode("neighbours").alias("pair"))
    holders = retained.groupBy("pair").agg(F.count("*").alias("holders")).filter("holders > 1")
    # Neighbours that no other set has are the rarest and take up places too.
    free = F.col("places") - F.size("neighbours")
    shared = (
        retained.join(holders, "pair")
        .groupBy("set")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "pair"))).alias("shared"))
        .join(sets.select("set", "size", free.alias("free")), "set")
        .filter(F.size("shared") + F.col("free") > 0)
        .select(
            "set",
            "size",
            F.aggregate("shared", F.lit(0), lambda total, s: total + F.length(F.bin(s["holders"]))).alias("shares"),
            F.explode(F.slice("shared", F.lit(1), F.size("shared") + F.col("free"))).alias("kept"),
        )
        .select("set", "size", "shares", F.col("kept.pair").alias("pair"))
    )
    lists = write_table(shared, job_dir(sets.sparkSession, "inverted-lists"))
    centres = lists.groupBy("pair").agg(F.max(F.struct("shares", "set")).alias("centre"), F.count("*").alias("members"))
    centres = centres.filter("members > 1").select("pair", F.col("centre.set").alias("group"))
    return lists.join(centres, "pair").select("group", "set", "size").distinct().withColumn("is_centre", F.col("group") == F.col("set"))


def group_near_copies(
    docs: DataFrame, percent: int = SIMILAR, shingle: int = SHINGLE, sketch: int = SKETCH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group ``docs`` by near copies of their texts.

    Gives ``id``, ``n_shingles`` and ``component``, the smallest id that links
    lead to, its own included. Ids must be whole numbers. Null and blank texts
    have no shingles and no links. Rows without an id are linked to equal texts
    only. Repeated rows come back as often as they are given. ``percent`` must be
    75 at least.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketched = write_table(sketches(texts, percent, shingle, sketch), job_dir(spark, "sketches"))
    points = sketched.select("id", "size", "set").filter("size > 0").groupBy("set").agg(F.min("id").alias("point"))

    sets = sketched.filter("places IS NOT NULL").select("set", "size", "neighbours", "places").dropDuplicates(["set"])
    groups = write_table(inverted_lists(sets), job_dir(spark, "near-copy-groups"))
    wanted = points.join(groups.select("set").distinct(), "set", "left_semi").select(F.col("point").alias("id"))
    full = stored_sets(texts.join(bounded_broadcast(wanted), "id", "left_semi"), shingle)
    roots = link_groups(groups, full, percent, sketch).withColumnRenamed("node", "set")

    named = points.join(bounded_broadcast(roots), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = named.groupBy("root").agg(F.min("point").alias("component"))
    component = named.join(smallest, "root").select("set", "component")
    return sketched.join(component, "set", "left").select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    grouped = group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return grouped.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )
