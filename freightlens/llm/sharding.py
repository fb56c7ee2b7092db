"""Random sharding of a corpus by a two-pass external shuffle.

Pass one scatters the records into buckets small enough for one task's memory,
by seeded hashes. Pass two puts each bucket through a Fisher-Yates shuffle and
writes it. A shard is the concatenation of its buckets.

A record's shard follows from its id and the number of shards alone (the shard
with the highest hash of id and shard number wins), so a corpus that grows by
one shard moves records only into the new one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import job_dir

SHARDS = 24
SEED = 20_260
# Text bytes a bucket aims at. A bucket lives in one task while it is shuffled.
BUCKET_BYTES = 16 * 1024 * 1024
# What a record takes besides its text: its id.
ID_BYTES = 8


def _winner(record_id: Column, shards: int, seed: int) -> Column:
    """The highest (hash, shard) pair among ``shards`` shards."""
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(record_id, s, F.lit(seed)).alias("draw"), s.alias("shard")),
    )
    return F.array_max(draws)


def shard_of(record_id: Column, shards: int = SHARDS, seed: int = SEED) -> Column:
    """Shard of a record; with one shard more, it stays or moves to the new one."""
    return _winner(record_id, shards, seed)["shard"]


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = SHARDS,
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shuffle ``docs`` into shards below ``path`` and return the written records.

    The result has ``record`` (all input columns, so no name can clash),
    ``size`` (UTF-8 bytes of the text plus the id), ``shard`` and ``slot``, the
    record's place in its shard, gapless from 0. A null text counts as no
    bytes. Records without an id share one shard. Equal records are all kept.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.struct("*").alias("record"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ID_BYTES).cast("long").alias("size"),
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, math.ceil(total / (bucket_bytes * shards)))
    record_id = F.col(f"record.{id_col}")
    scattered = (
        rows.withColumn("shard", shard_of(record_id, shards, seed))
        .withColumn("draw", F.xxhash64(record_id, F.col(f"record.{text_col}"), F.lit(seed)))
        .withColumn("bucket", F.col("shard") * per_shard + F.pmod("draw", F.lit(per_shard)).cast("int"))
        # By number, not by its hash, so that no two buckets share a task.
        .repartitionById(per_shard * shards, "bucket")
        # A retried task must find its bucket in the same order to shuffle it alike.
        .sortWithinPartitions("bucket", "draw")
    )
    shuffled = scattered.groupBy("shard", "bucket").agg(
        F.shuffle(F.collect_list(F.struct("record", "size")), F.lit(seed)).alias("records")
    )
    shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "entry")).select(
        "shard", "bucket", "place", "entry.size", "entry.record"
    ).write.partitionBy("shard").parquet(path)

    schema = "bucket int, place int, size long, record " + rows.schema["record"].dataType.simpleString()
    written = spark.read.schema(schema + ", shard int").parquet(path)
    return written


def with_slots(written: DataFrame) -> DataFrame:
    """Turn each record's place in its bucket into its slot in the shard."""
    buckets = written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    before = "sum(rows) OVER (PARTITION BY shard ORDER BY bucket) - rows"
    starts = buckets.select("bucket", F.expr(before).alias("start"))
    return written.join(starts, "bucket").withColumn("slot", F.col("start") + F.col("place")).drop("start", "place", "bucket")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of the corpus lands, read back from the shards."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = write_shards(docs, job_dir(spark, "shards")).select(
        F.col("record.doc_id").alias("doc_id"),
        "size",
        F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"),
        "shard",
        "bucket",
        "place",
    )
    return with_slots(written).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
