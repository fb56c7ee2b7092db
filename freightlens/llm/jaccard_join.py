"""Similarity join of texts by the Jaccard distance of their word runs.

Jaccard distance is a metric, and that is what keeps the join from comparing
every text with every other:

1. Texts with equal sets of shingles become one point.
2. Each pivot has a region of its own. A set belongs to the regions of the pivots
   that it shares rare neighbours with: two of its smallest hashes that follow
   each other. Similar sets share so many of these that they meet in a region. Its
   pivot is the member that shares most with others.
3. Every member's distance to its pivot is measured, and those near enough are
   linked. By the triangle inequality, two other members can only be similar if
   their distances to the pivot differ by no more than the linking distance. So
   the region falls into rings of that width, and each ring is joined in a window
   of its own, with copies of the members of the next ring inwards.
4. Where links don't connect a window yet, its members are joined exactly, block
   by block: all that are outside its largest part meet all members.

All pairs within regions are decided on full sets. That two similar sets don't
meet in any region happens to less than one pair in a billion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.sizing import bounded_broadcast
from freightlens.llm.components import components
from freightlens.llm.near_copies import SKETCH, inverted_lists, sketches
from freightlens.llm.similar_sets import join_open_groups, pivot_rings, stored_sets
from freightlens.session import job_dir
from freightlens.sources.sinks import write_table

SHINGLE = 5
# Texts are linked when 100 * common shingles >= SIMILAR * all their shingles.
SIMILAR = 75


def join_regions(regions: DataFrame, shingles: DataFrame, percent: int = SIMILAR) -> DataFrame:
    """``node`` and ``root`` of all sets that are similar to others in their region.

    ``regions`` has ``group``, ``set``, ``size`` and ``is_centre``, true for the pivot.
    """
    rings = write_table(pivot_rings(regions, shingles, percent), job_dir(regions.sparkSession, "jaccard-rings")).filter("group <> set")
    near = components(rings.filter("near").select("set", "group"))
    windows = rings.withColumn("window", F.explode(F.array("ring", F.col("ring") + 1))).select(F.xxhash64("group", "window").alias("group"), "set")
    return join_open_groups(windows.join(regions.select("set", "size").distinct(), "set"), near, shingles, percent)


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group ``docs`` by similarity of their texts.

    Gives ``id``, ``n_shingles``, ``component``, the smallest id that links lead
    to, its own included, and ``text_hash``, the text's ``xxhash64``. Ids must be
    whole numbers. Null and blank texts have no shingles and no links. Rows
    without an id are linked to equal texts only. Repeated rows come back as often
    as they are given.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    points = write_table(sketches(texts.withColumn("text_hash", F.xxhash64("text")), SIMILAR, SHINGLE, SKETCH), job_dir(spark, "jaccard-points"))
    smallest = points.filter("size > 0").groupBy("set").agg(F.min("id").alias("point"))

    sets = points.filter("places IS NOT NULL").select("set", "size", "neighbours", "places").dropDuplicates(["set"])
    regions = write_table(inverted_lists(sets), job_dir(spark, "jaccard-regions"))
    wanted = smallest.join(regions.select("set").distinct(), "set", "left_semi").select(F.col("point").alias("id"))
    shingles = stored_sets(texts.join(bounded_broadcast(wanted), "id", "left_semi"), SHINGLE)
    roots = join_regions(regions, shingles).withColumnRenamed("node", "set")

    named = smallest.join(bounded_broadcast(roots), "set", "left").withColumn("root", F.coalesce("root", "set"))
    component = named.join(named.groupBy("root").agg(F.min("point").alias("component")), "root").select("set", "component")
    return points.join(component, "set", "left").select(
        "id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component"), "text_hash"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    grouped = link_similar(spark.read.parquet(f"{folder}/documents.parquet"))
    return grouped.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of similar texts.

    Rows go by id and text together, so where an id stands for several texts,
    each is judged by its own group. Rows without an id, and rows that repeat the
    kept id, stay.
    """
    grouped = link_similar(docs, id_col, text_col).filter("id <> component")
    dropped = grouped.select(F.col("id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    same = (docs[id_col] == F.col("dropped_id")) & (F.xxhash64(docs[text_col]) == F.col("dropped_hash"))
    return docs.join(bounded_broadcast(dropped), same, "left_anti").select(docs.columns)
