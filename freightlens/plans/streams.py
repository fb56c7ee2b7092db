"""Streaming jobs: read the bill files of a folder as a stream, process all
available input, stop, and return the table they maintain.

Each job keeps its checkpoint and output below the session's shared folder.
Pass ``work`` (a folder from an earlier run) to resume from its checkpoint:
already processed files are skipped, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.session import job_dir
from freightlens.sources.tables import AuditTables
from freightlens.streaming import bills as sb


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return work or job_dir(spark, name)


def _source(spark: SparkSession, folder: str, source: sb.StreamSource | None) -> sb.StreamSource:
    return source or sb.table_source(spark, folder)


def stream_pre_audit(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    """Findings and payout blocks of arriving lines, appended to a table."""
    w = _work(spark, "stream_pre_audit", work)
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    out = sb.pre_audit(stream, AuditTables(spark, folder).rate_cards())
    sb.append_to_table(out, f"{w}/table", f"{w}/checkpoint").awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{w}/table")


def stream_bill_intake(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    """Validated lines appended to a clean and a quarantine table.

    The sink is partitioned by status: ``status=clean`` is the clean table,
    ``status=quarantine`` the quarantine table with reasons.
    """
    w = _work(spark, "stream_bill_intake", work)
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    out = sb.intake(stream)
    sb.append_to_table(out, f"{w}/table", f"{w}/checkpoint", ["status"]).awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{w}/table").select("line_id", "valid", "reasons")


def stream_findings_ledger(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    w = _work(spark, "stream_findings_ledger", work)
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    out = sb.findings(stream, AuditTables(spark, folder).rate_cards())
    sb.append_to_table(out, f"{w}/table", f"{w}/checkpoint").awaitTermination()
    return spark.read.schema(out.schema).parquet(f"{w}/table")


def stream_carrier_overbilling_totals(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    w = _work(spark, "stream_carrier_totals", work)
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    out = sb.carrier_totals(stream, AuditTables(spark, folder).rate_cards())
    table = sb.keyed_table(spark, out, f"{w}/table", ["carrier"])
    sb.upsert_by_batch(out, table, f"{w}/checkpoint").awaitTermination()
    return table.current("rows")


def stream_daily_overbilling(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    w = _work(spark, "stream_daily_overbilling", work)
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    out = sb.daily_totals(stream, AuditTables(spark, folder).rate_cards())
    table = sb.keyed_table(spark, out, f"{w}/table", ["carrier", "day"])
    sb.upsert_by_batch(out, table, f"{w}/checkpoint").awaitTermination()
    return table.current("rows")


def stream_invoice_holds(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    w = _work(spark, "stream_invoice_holds", work)
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    out = sb.invoice_holds(stream)
    table = sb.keyed_table(spark, out, f"{w}/table", ["invoice_id"])
    sb.upsert_by_batch(out, table, f"{w}/checkpoint").awaitTermination()
    return table.current("rows").withColumn("hold", F.col("blocked_lines") > 0)


def stream_duplicate_awb_alerts(
    spark: SparkSession, folder: str, source: sb.StreamSource | None = None, work: str | None = None
) -> DataFrame:
    """Alerts for lines whose waybill was billed before."""
    w = _work(spark, "stream_duplicate_awb_alerts", work)
    tables = sb.alert_tables(spark, f"{w}/table")
    stream = sb.read_bill_stream(spark, _source(spark, folder, source))
    sb.find_duplicate_awbs(stream, tables, f"{w}/checkpoint").awaitTermination()
    return sb.duplicate_awb_alerts(tables)
