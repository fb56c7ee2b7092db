"""Fixity audit of web archives with hash trees.

Pages are kept as WARC records, one after the other in archives. An archive's
records are hashed, the hashes of each range of offsets are hashed in order,
and so on in groups up to a single root. Replicas with equal roots are equal.
Otherwise the audit descends from the root through the branches that differ,
and compares single records only in the ranges it ends at.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import job_dir

ARCHIVE_BYTES = 64 * 1024 * 1024
RANGE_BYTES = 512 * 1024
# Branches of a node, and room for ranges in an archive's part of the tree.
FAN_OUT = 16
RANGES = FAN_OUT**2


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Lay pages out as WARC records: ``archive``, ``offset``, ``page_id``, ``content``.

    A page's archive follows from its hash, its place from its id. Null urls and
    bodies are written as empty; repeated pages are all kept.
    """
    body = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.coalesce(url_col, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    content = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    records = pages.select(F.col(id_col).alias("page_id"), content.alias("content"))
    total = pages.agg(F.sum(F.octet_length(html_col))).first()[0] or 0
    archives = max(1, math.ceil(total / ARCHIVE_BYTES))
    order = F.xxhash64("content")
    return records.select(
        F.pmod(F.xxhash64("page_id", "content"), F.lit(archives)).alias("archive"),
        "page_id",
        "content",
        order.alias("tie"),
    ).select(
        "archive",
        F.expr(
            "coalesce(sum(octet_length(content)) OVER (PARTITION BY archive ORDER BY page_id, tie "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
        ).alias("offset"),
        "page_id",
        "content",
    )


class HashTree:
    """A replica's hashes, kept as tables: its records, then one level after the other.

    Level 0 has a node per range of offsets. The last level has the root alone,
    or nothing for a replica without records.
    """

    def __init__(self, records: DataFrame, path: str, levels: int):
        self.spark, self.path, self.levels = records.sparkSession, path, levels
        hashed = records.select("archive", "offset", F.sha2("content", 256).alias("hash"))
        hashed.write.parquet(f"{path}/records")
        below = self.records().select("node", F.struct("archive", "offset").alias("place"), "hash")
        for level in range(levels):
            if level:
                below = self.level(level - 1).select(
                    F.expr(f"node div {FAN_OUT}").alias("node"), F.col("node").alias("place"), "hash"
                )
            hashes = F.transform(F.sort_array(F.collect_list(F.struct("place", "hash"))), lambda child: child["hash"])
            nodes = below.groupBy("node").agg(F.sha2(F.array_join(hashes, ""), 256).alias("hash"))
            nodes.write.parquet(f"{path}/level={level}")

    def records(self) -> DataFrame:
        records = self.spark.read.schema("archive bigint, offset bigint, hash string").parquet(f"{self.path}/records")
        return records.withColumn("node", F.expr(f"archive * {RANGES} + offset div {RANGE_BYTES}"))

    def level(self, level: int) -> DataFrame:
        return self.spark.read.schema("node bigint, hash string").parquet(f"{self.path}/level={level}")


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of one side only, or with another hash: the keys, ``ours`` and ``theirs``."""
    ours, theirs = ours.withColumnRenamed("hash", "ours"), theirs.withColumnRenamed("hash", "theirs")
    return ours.join(theirs, keys, "full").filter(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``.

    Both have ``archive``, ``offset`` and ``content``. The result has one row
    per ``archive`` and ``offset`` with ``damage``: ``missing`` or ``added`` in
    the replica, or ``changed``. Equal replicas, two empty ones among them, give
    no rows.
    """
    spark = original.sparkSession
    last = max((r.agg(F.max("archive")).first()[0] or 0) for r in (original, replica))
    levels = 1 + math.ceil(math.log((last + 1) * RANGES, FAN_OUT) + 1e-9)
    ours = HashTree(original, job_dir(spark, "fixity"), levels)
    theirs = HashTree(replica, job_dir(spark, "fixity"), levels)
    suspects = _differing(ours.level(levels - 1), theirs.level(levels - 1), ["node"]).select("node")
    for level in range(levels - 2, -1, -1):
        parents = suspects.withColumnRenamed("node", "parent")
        below = [
            t.level(level).withColumn("parent", F.expr(f"node div {FAN_OUT}")).join(parents, "parent", "left_semi").drop("parent")
            for t in (ours, theirs)
        ]
        path = job_dir(spark, "fixity-suspects")
        _differing(*below, ["node"]).select("node").write.parquet(path)
        suspects = spark.read.schema("node bigint").parquet(path)
    records = [t.records().join(suspects, "node", "left_semi").drop("node") for t in (ours, theirs)]
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return _differing(*records, ["archive", "offset"]).select("archive", "offset", damage.alias("damage"))


def stored_records(pages: DataFrame) -> DataFrame:
    """The records of ``pages``, written to the shared folder and read back."""
    spark: SparkSession = pages.sparkSession
    records, path = warc_records(pages), job_dir(spark, "warc-records")
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)
