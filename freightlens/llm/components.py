"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.session import job_dir


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to the smallest of them all."""
    both = edges.union(edges.select("v", "u"))
    low = _lowest(both).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_lowest(edges), "u")
    moved = joined.filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(_lowest(edges).withColumnRenamed("low", "v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for nodes with edges.

    ``edges`` has two bigint columns. Each pass halves the distance to the roots
    at least, so chains of any length take few passes; each pass's edges are
    written to the shared folder. Loops, and edges with a null end, are ignored.
    """
    spark = edges.sparkSession
    u, v = (F.col(c) for c in edges.columns)
    edges = edges.filter(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    before = None
    while True:
        path = job_dir(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.schema("u bigint, v bigint").parquet(path)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        edges = _small_star(_large_star(edges))
