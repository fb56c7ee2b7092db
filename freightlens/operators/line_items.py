"""Per-line breakdowns under the three attribution policies.

Each ``with_*`` function adds amount columns to a rated frame and keeps every
other column, so reports can aggregate by any key in the same stage. The
plain-named functions project the published per-line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import LINE_MONEY

LINE_KEYS = ("line_id", "awb_number", "carrier")


def with_exclusive_amounts(rated: DataFrame) -> DataFrame:
    """Add the six exclusive-policy amounts and ``total_overbilling``.

    Amounts are never NULL or negative; at most one freight amount is
    non-zero on a line.
    """
    amounts = {r.column: r.amount for r in rules.exclusive_rules()}
    out = rated.withColumns(amounts)
    total = sum((F.col(c) for c in rules.EXCLUSIVE_COLUMNS[1:]), F.col(rules.EXCLUSIVE_COLUMNS[0]))
    return out.withColumn("total_overbilling", total)


def _money_columns(names) -> list:
    return [F.col(c).cast(LINE_MONEY).alias(c) for c in names]


def exclusive_line_items(rated: DataFrame, keys=LINE_KEYS) -> DataFrame:
    return with_exclusive_amounts(rated).select(
        *keys, *_money_columns((*rules.EXCLUSIVE_COLUMNS, "total_overbilling"))
    )


def with_signed_amounts(rated: DataFrame) -> DataFrame:
    """Add the five signed-policy amounts and their row total.

    A NULL delta makes the row total NULL, so that line's fees still count in
    the fee columns but not in the signed total.
    """
    out = rated.withColumns(rules.signed_amounts())
    cols = [F.col(c) for c in rules.SIGNED_COLUMNS]
    total = sum(cols[1:], cols[0])
    return out.withColumn("total_overcharge", total)


def signed_line_items(rated: DataFrame, keys=LINE_KEYS) -> DataFrame:
    return with_signed_amounts(rated).select(
        *keys, *_money_columns((*rules.SIGNED_COLUMNS, "total_overcharge"))
    )


SPLIT_PARTS = ("weight_over", "zone_over", "weight_under", "zone_under")
FEE_COLUMNS = ("cod_overcharge", "rto_overcharge", "misc_overcharge")


def with_split_parts(rated: DataFrame) -> DataFrame:
    """Add the rounded deltas split into non-negative over and under parts.

    Besides the four parts and three fees this adds ``row_over`` (every
    overcharged part plus fees) and ``row_under`` (every underpaid part).
    """
    wd = rules.rounded_weight_diff()
    zd = rules.rounded_zone_diff()
    out = rated.withColumns(
        {
            "weight_over": rules.over_part(wd),
            "zone_over": rules.over_part(zd),
            "weight_under": rules.under_part(wd),
            "zone_under": rules.under_part(zd),
            "cod_overcharge": rules.prepaid_cod(),
            "rto_overcharge": rules.delivered_rto(),
            "misc_overcharge": rules.uncontracted_misc(),
        }
    )
    return out.withColumns(
        {
            "row_over": F.col("weight_over")
            + F.col("zone_over")
            + F.col("cod_overcharge")
            + F.col("rto_overcharge")
            + F.col("misc_overcharge"),
            "row_under": F.col("weight_under") + F.col("zone_under"),
        }
    )


def over_under_split(rated: DataFrame, keys=LINE_KEYS) -> DataFrame:
    return with_split_parts(rated).select(
        *keys, "weight_wrong", "zone_wrong", *_money_columns((*SPLIT_PARTS, *FEE_COLUMNS))
    )


def findings_ledger(rated: DataFrame, keys=LINE_KEYS) -> DataFrame:
    """One row per line and violated exclusive category, with its amount.

    The six categories become an array of (label, amount) structs that is
    inlined in the same scan, instead of a six-way union that would re-read
    and re-price the bills six times. Identical rows are kept.
    """
    items = with_exclusive_amounts(rated)
    pairs = F.array(
        *[
            F.struct(F.lit(r.label).alias("overbilling_type"), F.col(r.column).alias("amount"))
            for r in rules.exclusive_rules()
        ]
    )
    return (
        items.select(*keys, F.inline(pairs))
        .where(F.col("amount") > 0)
        .withColumn("amount", F.col("amount").cast(LINE_MONEY))
    )


def unexplained_residual(rated: DataFrame, keys=LINE_KEYS) -> DataFrame:
    """B − A − signed weight delta − signed zone delta, per line.

    Non-zero for a line billed above the card with correct labels and for the
    ``B − M`` part of a zone-only mismatch; NULL if an operand is NULL.
    """
    residual = rules.b() - rules.a() - rules.signed_weight() - rules.signed_zone()
    return rated.select(*keys, residual.cast(LINE_MONEY).alias("residual"))


# ------------------------------------------------------------- payout gate


def with_payout_gate(bills: DataFrame) -> DataFrame:
    """Add the two blocking fees, ``blocked``, ``disputed_amount`` and ``reasons``.

    Only a prepaid COD fee or a delivered RTO fee blocks payout. Needs no card
    lookup, so it runs straight on the bill lines.
    """
    out = bills.withColumns({"cod_fee": rules.prepaid_cod(), "rto_fee": rules.delivered_rto()})
    reasons = F.concat_ws(
        "; ",
        F.when(F.col("cod_fee") > 0, F.lit("prepaid COD fee")),
        F.when(F.col("rto_fee") > 0, F.lit("delivered RTO fee")),
    )
    return out.withColumns(
        {
            "blocked": (F.col("cod_fee") > 0) | (F.col("rto_fee") > 0),
            "disputed_amount": F.col("cod_fee") + F.col("rto_fee"),
            "reasons": F.when(reasons != "", reasons),
        }
    )


def payout_gate(bills: DataFrame) -> DataFrame:
    return with_payout_gate(bills).select(
        "line_id",
        "invoice_id",
        "awb_number",
        "carrier",
        "blocked",
        F.col("disputed_amount").cast(LINE_MONEY).alias("disputed_amount"),
        "reasons",
    )
