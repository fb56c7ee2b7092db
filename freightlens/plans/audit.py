"""Jobs over the bill and card tables of a folder: pricing, line items, reports.

Each job takes a session and the folder holding the audit tables and returns
a DataFrame. Jobs that must leave a table behind write it below the session's
shared folder (``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import line_items, rating, reports
from freightlens.session import job_dir
from freightlens.sources.sinks import write_table
from freightlens.sources.tables import AuditTables


def priced_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Every bill line priced against the rate-card table (all columns kept)."""
    tables = AuditTables(spark, folder)
    return rating.resolve_rates(tables.bills(), tables.rate_cards())


def rated_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return rating.rated_shipments(priced_bills(spark, folder))


def exclusive_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.exclusive_line_items(priced_bills(spark, folder))


def signed_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.signed_line_items(priced_bills(spark, folder))


def over_under_split(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.over_under_split(priced_bills(spark, folder))


def findings_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.findings_ledger(priced_bills(spark, folder))


def unexplained_residual(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.unexplained_residual(priced_bills(spark, folder))


def payout_gate(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.payout_gate(AuditTables(spark, folder).bills())


def carrier_overbilling_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report, written as a table and returned from it."""
    report = reports.carrier_overbilling_report(priced_bills(spark, folder))
    return write_table(report, job_dir(spark, "carrier_overbilling_report"))


def signed_carrier_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.signed_carrier_audit(priced_bills(spark, folder))


def reconciliation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconciliation_metrics(priced_bills(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconciliation_summary(priced_bills(spark, folder))


def discrepancy_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.discrepancy_counts(priced_bills(spark, folder))


def debit_notes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.debit_notes(priced_bills(spark, folder))


def policy_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return reports.policy_bridge(priced_bills(spark, folder))


def monthly_carrier_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_carrier_overbilling(priced_bills(spark, folder))


def carrier_signed_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_signed_monthly(priced_bills(spark, folder))


def invoice_debit_notes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_debit_notes(priced_bills(spark, folder))


def card_fallback_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.card_fallback_rates(priced_bills(spark, folder))


def carrier_monthly_net(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_monthly_net(priced_bills(spark, folder))


def carrier_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each carrier's overbilling grows from month to month."""
    return reports.carrier_monthly_trend(priced_bills(spark, folder))
