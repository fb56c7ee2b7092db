"""The audit rules applied to bill lines as they arrive (Structured Streaming).

Bill files land in a folder and are read as a file stream with the declared
schema (never inferred). The card and other lookups are static DataFrames
joined to each micro-batch. Every job writes through a checkpointed,
exactly-once sink:

* stateless jobs append to a Parquet file sink;
* stateful jobs keep their aggregation state in Spark's state store and hand
  each micro-batch's changed rows to a table that keeps the latest row per key
  (``streaming.tables``), where a repeated batch replaces its first attempt.

No watermark is set: bills can arrive months after billing, and every row
must count. State is therefore kept per key for the life of the query; its
size is bounded by the number of carriers, carrier-days, invoices or
waybills, not by the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions import rules
from freightlens.functions.rules import LINE_MONEY
from freightlens.functions.sizing import bounded_broadcast
from freightlens.operators import line_items, quality, rating
from freightlens.sources import schemas
from freightlens.sources.tables import scan_shipments
from freightlens.streaming.tables import BatchTables, first_of, latest_by


@dataclass(frozen=True)
class StreamSource:
    """A folder that bill files land in, optionally narrowed by a file glob."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None


def table_source(spark: SparkSession, folder: str, table: str = "freight_bills") -> StreamSource:
    """Stream the files of ``<folder>/<table>.parquet``.

    A table stored as a directory is streamed directly; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return StreamSource(path)
    return StreamSource(folder.rstrip("/"), glob=f"{table}.parquet")


def read_bill_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    reader = spark.readStream.schema(schemas.FREIGHT_BILLS)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return scan_shipments(reader.parquet(source.path))


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_to_table(df: DataFrame, table: str, checkpoint: str, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append a stream to a Parquet table through the exactly-once file sink."""
    writer = df.writeStream.format("parquet").option("path", table).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _run(writer, checkpoint)


def keyed_table(spark: SparkSession, df: DataFrame, root: str, keys: Sequence[str]) -> BatchTables:
    """The table that an aggregation's updated rows make up, one row per key."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return BatchTables(spark, root, {"rows": (schema, latest_by(*keys))})


def upsert_by_batch(df: DataFrame, table: BatchTables, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` current with an aggregation's updated rows."""
    return _run(df.writeStream.outputMode("update").foreachBatch(lambda batch, i: table.write(i, {"rows": batch})), checkpoint)


# --------------------------------------------------------------- jobs


def pre_audit(bills: DataFrame, card: DataFrame) -> DataFrame:
    """Exclusive findings and the payout block of each arriving line."""
    rated = line_items.with_exclusive_amounts(rating.resolve_rates(bills, card))
    gated = line_items.with_payout_gate(rated)
    return gated.select(
        "line_id",
        "awb_number",
        "carrier",
        *[F.col(c).cast(LINE_MONEY).alias(c) for c in rules.EXCLUSIVE_COLUMNS],
        "blocked",
        F.col("disputed_amount").cast(LINE_MONEY).alias("disputed_amount"),
        "reasons",
    )


def intake(bills: DataFrame) -> DataFrame:
    """Validated lines with a ``status`` of clean or quarantine."""
    checked = quality.with_intake_validation(bills)
    return checked.withColumn(
        "status", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def findings(bills: DataFrame, card: DataFrame) -> DataFrame:
    return line_items.findings_ledger(rating.resolve_rates(bills, card))


def carrier_totals(bills: DataFrame, card: DataFrame) -> DataFrame:
    """Running exclusive overbilling per carrier (state: one row per carrier)."""
    items = line_items.with_exclusive_amounts(rating.resolve_rates(bills, card))
    return items.groupBy("carrier").agg(
        *[rules.exact_sum(F.col(c)).alias(c) for c in (*rules.EXCLUSIVE_COLUMNS, "total_overbilling")]
    )


def daily_totals(bills: DataFrame, card: DataFrame) -> DataFrame:
    """Exclusive overbilling per carrier and UTC billing day, in event-time
    one-day windows (state: one row per carrier and day)."""
    items = line_items.with_exclusive_amounts(rating.resolve_rates(bills, card))
    return (
        items.groupBy("carrier", F.window("billed_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            rules.exact_sum(F.col("total_overbilling")).alias("total_overbilling"),
        )
        .select("carrier", rules.utc_date(F.col("w.start")).alias("day"), "lines", "total_overbilling")
    )


def invoice_holds(bills: DataFrame) -> DataFrame:
    """Blocked lines and disputed amount per invoice (state: one row per invoice)."""
    gated = line_items.with_payout_gate(bills).where(F.col("invoice_id").isNotNull())
    return gated.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blocked"), 1)).alias("blocked_lines"),
        rules.exact_sum(F.col("disputed_amount")).alias("disputed_amount"),
    )


LINE = "awb_number string, line_id bigint, ingested_at timestamp"


def alert_tables(spark: SparkSession, root: str) -> BatchTables:
    """Each waybill's ``firsts`` line, and the ``repeats`` that came after it."""
    return BatchTables(spark, root, {"firsts": (LINE, latest_by("awb_number")), "repeats": (LINE, first_of("line_id"))})


def find_duplicate_awbs(bills: DataFrame, tables: BatchTables, checkpoint: str) -> StreamingQuery:
    """Keep first lines and repeats of all waybills current, batch by batch.

    A batch only looks at its own waybills. Their lines and the first ones known
    so far compete for first place, and the others are repeats. So a line that
    came first for a while becomes a repeat as soon as an earlier one arrives.

    Both tables are made from the same rows. These are kept on disk while a batch
    is written, so the batch and the known first lines are read once.
    """
    lines = bills.where(~quality.blank(F.col("awb_number"))).select("awb_number", "line_id", "ingested_at")

    def update(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.dropDuplicates(["line_id"]).persist(StorageLevel.DISK_ONLY)
        known = tables.current("firsts", before=batch_id).join(arrived.select("awb_number"), "awb_number", "left_semi").persist(StorageLevel.DISK_ONLY)
        rivals = arrived.union(known)
        first = F.min(F.struct("ingested_at", "line_id")).alias("first")
        several = (F.min("line_id") != F.max("line_id")).alias("several")
        waybills = rivals.groupBy("awb_number").agg(first, several).persist(StorageLevel.DISK_ONLY)
        try:
            shared = bounded_broadcast(waybills.where("several").select("awb_number", "first"))
            repeats = rivals.join(shared, "awb_number").where(F.col("line_id") != F.col("first.line_id")).drop("first")
            tables.write(batch_id, {"firsts": waybills.select("awb_number", "first.line_id", "first.ingested_at"), "repeats": repeats})
        finally:
            for kept in (waybills, known, arrived):
                kept.unpersist()

    return _run(lines.writeStream.foreachBatch(update), checkpoint)


def duplicate_awb_alerts(tables: BatchTables) -> DataFrame:
    """Every line of a waybill except its first, with the first's id."""
    repeats = tables.current("repeats")
    shared = bounded_broadcast(repeats.select("awb_number").distinct())
    firsts = tables.current("firsts").join(shared, "awb_number", "left_semi")
    return repeats.join(firsts.select("awb_number", F.col("line_id").alias("first_line_id")), "awb_number").select(
        "awb_number", "line_id", "first_line_id", "ingested_at"
    )
