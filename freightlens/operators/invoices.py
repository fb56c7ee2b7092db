"""Invoice-level audit: overbilling per invoice, payout holds, worst invoices.

Bill lines are aggregated per invoice *before* meeting the invoice table, so
the consolidated annual invoice that holds a tenth (or more) of all lines is
reduced map-side by the partial aggregate and never lands whole in one join
task. The invoice table itself grows with the data, so it is joined by key,
not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY
from freightlens.operators import line_items

TOP_INVOICES = 20


def _zero_if_null(col: str):
    return F.coalesce(F.col(col), F.lit(0))


def invoice_overbilling(marked: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per invoice id of the bills: lines, amount billed, overbilling, net.

    ``marked`` is priced with ``rating.resolve_rates_marked``: ``lines`` and
    ``billed_total`` count bill rows (the row marked ``first_of_line``),
    while ``overbilling`` and ``net`` sum every priced row, so a duplicated
    card key multiplies the findings exactly as in the carrier reports. One
    pass aggregates both to one row per invoice before the invoice table
    is joined.
    """
    split = line_items.with_split_parts(line_items.with_exclusive_amounts(marked))
    first = F.col("first_of_line")
    billed_parts = (
        _zero_if_null("billed_rate")
        + _zero_if_null("cod_charge")
        + _zero_if_null("rto_charge")
        + _zero_if_null("misc_charges")
    )
    per_invoice = (
        split.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count(F.when(first, 1)).alias("lines"),
            rules.exact_sum(F.when(first, billed_parts)).alias("billed_total"),
            rules.exact_sum(F.col("total_overbilling")).alias("overbilling"),
            rules.exact_sum(F.col("row_over") - F.col("row_under")).alias("net"),
        )
    )
    heads = invoices.select("invoice_id", "carrier", "status")
    return per_invoice.join(heads, "invoice_id", "left").select(
        "invoice_id", "carrier", "status", "lines", "billed_total", "overbilling", "net"
    )


def invoice_payout_holds(bills: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per received invoice: lines, blocked lines, disputed amount, hold, due date."""
    gated = (
        line_items.with_payout_gate(bills)
        .where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("blocked"), 1)).alias("blocked_lines"),
            rules.exact_sum(F.col("disputed_amount")).alias("disputed_amount"),
        )
    )
    out = invoices.join(gated, "invoice_id", "left")
    return out.select(
        "invoice_id",
        "carrier",
        "status",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("blocked_lines"), F.lit(0)).cast("bigint").alias("blocked_lines"),
        F.coalesce(F.col("disputed_amount"), F.lit(0)).cast(TOTAL_MONEY).alias("disputed_amount"),
        (F.coalesce(F.col("blocked_lines"), F.lit(0)) > 0).alias("hold"),
        F.date_add(rules.utc_date(F.col("received_at")), F.col("payment_terms_days")).alias("due_date"),
    )


def top_overbilled_invoices(per_invoice: DataFrame, n: int = TOP_INVOICES) -> DataFrame:
    """The ``n`` invoices with the most overbilling, ties by invoice id.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of n rows per partition, so it scales with the invoice count; the
    position is then numbered over those n rows only.
    """
    top = per_invoice.orderBy(F.desc_nulls_last("overbilling"), F.asc("invoice_id")).limit(n)
    w = Window.orderBy(F.desc_nulls_last("overbilling"), F.asc("invoice_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "invoice_id",
        "carrier",
        "lines",
        "overbilling",
    )
