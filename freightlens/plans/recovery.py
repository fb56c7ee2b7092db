"""Jobs that turn findings into money and decisions: claims, payments, prices."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import cards, insights, ledger, payments, rating, reports, tariffs
from freightlens.operators.claims import ClaimBook
from freightlens.plans.audit import priced_bills
from freightlens.plans.checks import feed_records
from freightlens.session import job_dir, shared_dir
from freightlens.sources.sinks import write_table
from freightlens.sources.tables import AuditTables


def card_in_force_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report with each line priced by the card that was valid when it was billed."""
    card = cards.dated_card(feed_records(spark, folder))
    return reports.carrier_overbilling_report(rating.resolve_rates_in_force(AuditTables(spark, folder).bills(), card))


def debit_note_run(spark: SparkSession, folder: str) -> DataFrame:
    """The debit notes of every month in a folder's bills.

    The claims lie in a fixed place below the shared folder, one for each source
    folder, so the next run knows what was claimed before.
    """
    source = hashlib.sha256(folder.encode()).hexdigest()[:16]
    book = ClaimBook(spark, f"{shared_dir(spark)}/debit_notes/{source}")
    book.run(priced_bills(spark, folder))
    return book.notes()


def violation_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    return insights.violation_control_chart(priced_bills(spark, folder))


def systemic_error_segments(spark: SparkSession, folder: str) -> DataFrame:
    return insights.systemic_error_segments(priced_bills(spark, folder))


def payment_proposal(spark: SparkSession, folder: str) -> DataFrame:
    lines = payments.settled_lines(priced_bills(spark, folder))
    return payments.payment_proposal(lines, AuditTables(spark, folder).invoices())


def overcharge_set_off(spark: SparkSession, folder: str) -> DataFrame:
    """The payment plan after setting off what paid invoices overcharged.

    Writes the plan, and what no payment covers per carrier, as tables.
    """
    t = AuditTables(spark, folder)
    lines = write_table(payments.settled_lines(priced_bills(spark, folder)), job_dir(spark, "settled_lines"))
    current = ledger.current_lines(t.bills(), ())
    claims = write_table(payments.paid_claims(lines, t.invoices(), current), job_dir(spark, "overcharge_claims"))
    proposal = payments.payment_proposal(lines, t.invoices())
    plan = write_table(payments.set_off(proposal, claims), job_dir(spark, "payment_plan"))
    write_table(payments.unrecovered(plan, claims), job_dir(spark, "unrecovered_claims"))
    return plan


def carrier_switch_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return tariffs.carrier_switch_costs(t.bills(), t.card())


def billed_price_list(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return tariffs.billed_price_list(t.bills(), t.card())


def card_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    return tariffs.card_change_impact(AuditTables(spark, folder).bills(), feed_records(spark, folder))
