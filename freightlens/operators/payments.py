"""What to pay on open invoices, and how to recover what was paid too much.

Re-delivered copies of a line count once here: money is paid out by these
figures. Lines are reduced to one small row each and then to one per invoice
before they meet the invoice table, so an invoice with very many lines is mostly
added up before any shuffle by invoice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY
from freightlens.operators import line_items
from freightlens.operators.claims import line_net

PAID = "PAID"


def line_bill() -> Column:
    """A line's freight and fees; missing parts count as 0."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in ("billed_rate", "cod_charge", "rto_charge", "misc_charges")]
    return sum(parts[1:], parts[0])


def settled_lines(rated: DataFrame) -> DataFrame:
    """One row per line on an invoice: its bill, its net overcharge and whether it is blocked.

    Where a card key is repeated, the smallest net counts.
    """
    gated = line_items.with_payout_gate(line_net(rated.where("invoice_id IS NOT NULL")))
    figures = F.min(F.struct("net", line_bill().alias("bill"), "blocked", "awb_number")).alias("_v")
    return gated.groupBy("line_id", "invoice_id").agg(figures).select("line_id", "invoice_id", "_v.*")


def payment_proposal(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """What to pay on each invoice that isn't paid yet, and by when.

    ``lines`` comes from ``settled_lines``. Bills of blocked lines are withheld.
    From the others, what they were overcharged is deducted, undercharges set
    against it, and never less than nothing.
    """
    sums = lines.groupBy("invoice_id").agg(
        F.sum("bill").alias("billed_total"),
        F.sum(F.when(F.col("blocked"), F.col("bill"))).alias("withheld"),
        F.greatest(F.sum(F.when(~F.col("blocked"), F.col("net"))), F.lit(0)).alias("deducted"),
    )
    money = ("billed_total", "withheld", "deducted")
    return (
        invoices.where(~F.col("status").eqNullSafe(PAID))
        .join(sums, "invoice_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)).cast(TOTAL_MONEY) for c in money})
        .select(
            "invoice_id",
            "carrier",
            "status",
            F.date_add(rules.utc_date(F.col("received_at")), F.col("payment_terms_days")).alias("due_date"),
            *money,
            (F.col("billed_total") - F.col("withheld") - F.col("deducted")).cast(TOTAL_MONEY).alias("pay_now"),
        )
    )


def paid_claims(lines: DataFrame, invoices: DataFrame, current: DataFrame) -> DataFrame:
    """What each carrier owes back from invoices already paid, if anything.

    ``current`` has the ``line_id`` that counts for each waybill. A line that was
    billed again on another one is claimed whole, any other at its net.
    """
    paid = invoices.where(F.col("status") == PAID).select("invoice_id", F.col("carrier").alias("payee"))
    per_line = lines.join(current.select("awb_number", F.col("line_id").alias("current_line")), "awb_number", "left")
    replaced = F.coalesce(F.col("current_line") != F.col("line_id"), F.lit(False))
    per_invoice = per_line.groupBy("invoice_id").agg(F.sum(F.when(replaced, F.col("bill")).otherwise(F.col("net"))).alias("claim"))
    claims = per_invoice.join(paid, "invoice_id").groupBy(F.col("payee").alias("carrier"))
    return claims.agg(F.greatest(F.sum("claim"), F.lit(0)).cast(TOTAL_MONEY).alias("claim"))


def set_off(proposal: DataFrame, claims: DataFrame) -> DataFrame:
    """Take each carrier's claim out of its next payments, those due first before others.

    What the payments before a row could take is a running sum, so no state goes
    from row to row.
    """
    order = Window.partitionBy("carrier").orderBy("due_date", "invoice_id")
    room = F.greatest(F.col("pay_now"), F.lit(0))
    until_now = F.sum(room).over(order)
    claim = F.coalesce("claim", F.lit(0))
    left = F.greatest(claim - F.col("until_now"), F.lit(0))
    left_before = F.greatest(claim - (F.col("until_now") - room), F.lit(0))
    return (
        proposal.withColumn("until_now", until_now)
        .join(claims, "carrier", "left")
        .select(
            "invoice_id",
            "carrier",
            "due_date",
            "pay_now",
            (left_before - left).cast(TOTAL_MONEY).alias("set_off"),
            (F.col("pay_now") - left_before + left).cast(TOTAL_MONEY).alias("to_pay"),
            left.cast(TOTAL_MONEY).alias("claim_left"),
        )
    )


def unrecovered(plan: DataFrame, claims: DataFrame) -> DataFrame:
    """What is left of each carrier's claim after all its open payments."""
    taken = plan.groupBy("carrier").agg(F.sum("set_off").alias("taken"))
    left = (F.col("claim") - F.coalesce("taken", F.lit(0))).cast(TOTAL_MONEY)
    return claims.join(taken, "carrier", "left").select("carrier", left.alias("claim_left")).where("claim_left > 0")
