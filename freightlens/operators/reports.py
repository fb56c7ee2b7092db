"""Carrier reports, the category matrix and net reconciliation.

Every report is one pass over priced lines followed by a partial/final hash
aggregate. Group keys are few (carriers, months, invoices), and the partial
aggregate collapses each input partition before the shuffle, so a carrier
holding a third of all lines costs no more than any other. Aggregations take
``by=`` so the same code reports per carrier, per month or per invoice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY
from freightlens.operators import line_items


def _money_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return rules.exact_sum(c)


def rank_by(df: DataFrame, total: str, tie: str = "carrier", nulls_first: bool = False) -> DataFrame:
    """Add ``position`` 1.. by ``total`` descending, ties by ``tie`` ascending.

    Used only on aggregated results (one row per carrier or invoice).
    """
    order = F.desc_nulls_first(total) if nulls_first else F.desc_nulls_last(total)
    w = Window.orderBy(order, F.asc(tie))
    return df.withColumn("position", F.row_number().over(w).cast("int"))


# ------------------------------------------------------------ exclusive (A2)

EXCLUSIVE_REPORT_COLUMNS = (*rules.EXCLUSIVE_COLUMNS, "total_overbilling")


def exclusive_sums(items: DataFrame, by: Sequence[str] = ("carrier",), lines: bool = False) -> DataFrame:
    """Sum the exclusive amounts of line items by ``by``."""
    aggs = [_money_sum(c).alias(c) for c in EXCLUSIVE_REPORT_COLUMNS]
    if lines:
        aggs.insert(0, F.count(F.lit(1)).alias("lines"))
    return items.groupBy(*by).agg(*aggs)


def carrier_overbilling(rated: DataFrame, by: Sequence[str] = ("carrier",)) -> DataFrame:
    """Exclusive-policy overbilling per group in six categories and a total.

    Built from line items rather than findings, so a clean carrier keeps a
    row of zeros.
    """
    return exclusive_sums(line_items.with_exclusive_amounts(rated), by)


def carrier_overbilling_report(rated: DataFrame) -> DataFrame:
    """The flagship report: one ranked row per carrier as billed."""
    return rank_by(carrier_overbilling(rated), "total_overbilling").select(
        "carrier", *EXCLUSIVE_REPORT_COLUMNS, "position"
    )


def monthly_carrier_overbilling(rated: DataFrame) -> DataFrame:
    """Exclusive overbilling per carrier and UTC billing month."""
    items = line_items.with_exclusive_amounts(rated).withColumn(
        "month", rules.utc_month(F.col("billed_at"))
    )
    return exclusive_sums(items, ("carrier", "month"), lines=True)


def carrier_monthly_trend(rated: DataFrame) -> DataFrame:
    """The monthly report with the total of the calendar month before and the change.

    A carrier without lines in the month before has neither.
    """
    monthly = monthly_carrier_overbilling(rated).drop("lines")
    by_month = Window.partitionBy("carrier").orderBy("month")
    follows = F.add_months(F.lag("month").over(by_month), 1) == F.col("month")
    previous = F.when(follows, F.lag("total_overbilling").over(by_month))
    return monthly.withColumn("previous_total", previous).withColumn(
        "change", (F.col("total_overbilling") - F.col("previous_total")).cast(TOTAL_MONEY)
    )


# --------------------------------------------------------------- signed (A1)


def carrier_signed_audit(rated: DataFrame, by: Sequence[str] = ("carrier",)) -> DataFrame:
    """Signed overcharge per group; undercharges offset overcharges.

    Each column sums its non-NULL values; the total sums the non-NULL row
    totals, so a line with a NULL delta adds its fees to the fee columns only.
    """
    items = line_items.with_signed_amounts(rated)
    return items.groupBy(*by).agg(
        *[_money_sum(c).alias(c) for c in (*rules.SIGNED_COLUMNS, "total_overcharge")]
    )


def carrier_signed_monthly(rated: DataFrame) -> DataFrame:
    """Signed overcharge per carrier and UTC billing month."""
    monthly = rated.withColumn("month", rules.utc_month(F.col("billed_at")))
    return carrier_signed_audit(monthly, ("carrier", "month"))


def card_fallback_rates(rated: DataFrame) -> DataFrame:
    """Per carrier: priced rows and how often each price fell back to the bill.

    ``a_fallbacks`` counts rows whose true-zone price came from the bill's
    contracted rate, ``m_fallbacks`` rows whose billed-zone price came from
    the billed rate (which hides a weight error); the shares are of all
    priced rows of the carrier.
    """
    counts = rated.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~F.col("a_from_card"), 1)).alias("a_fallbacks"),
        F.count(F.when(~F.col("m_from_card"), 1)).alias("m_fallbacks"),
    )
    return counts.withColumns(
        {
            "a_fallback_share": F.col("a_fallbacks") / F.col("rows"),
            "m_fallback_share": F.col("m_fallbacks") / F.col("rows"),
        }
    )


def signed_carrier_audit(rated: DataFrame) -> DataFrame:
    report = carrier_signed_audit(rated)
    return rank_by(report, "total_overcharge", nulls_first=True).select(
        "carrier", *rules.SIGNED_COLUMNS, "total_overcharge", "position"
    )


# --------------------------------------------------------------- matrix (U2)


def findings_cells(findings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Findings summed by (category, carrier): the cells every view filters."""
    return findings.groupBy(*by, "overbilling_type", "carrier").agg(
        _money_sum("amount").alias("amount")
    )


def exclusive_cells(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells straight from exclusive line items, without exploding lines.

    Sums the six amount columns per carrier, then turns each carrier row into
    six (label, amount) cells and keeps those above 0. Amounts are never
    negative, so this equals summing the findings ledger by (label, carrier),
    at the cost of one narrow aggregate instead of a per-line explode.
    """
    return cells_from_sums(category_sums(items, by), by)


def category_sums(items: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Per carrier (and ``by``): the six exclusive category sums, plus ``extra``."""
    return items.groupBy(*by, "carrier").agg(
        *[_money_sum(c).alias(c) for c in rules.EXCLUSIVE_COLUMNS], *extra
    )


def cells_from_sums(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Turn per-carrier category sums into (label, carrier, amount) cells above 0."""
    pairs = F.array(
        *[
            F.struct(F.lit(r.label).alias("overbilling_type"), F.col(r.column).alias("amount"))
            for r in rules.exclusive_rules()
        ]
    )
    return (
        sums.select(*by, "carrier", F.inline(pairs))
        .where(F.col("amount") > 0)
        .select(*by, "overbilling_type", "carrier", F.col("amount").cast(TOTAL_MONEY).alias("amount"))
    )


def overbilling_matrix(findings: DataFrame, carriers: Sequence[str]) -> DataFrame:
    """Category × carrier matrix with zero-filled cells and a total column.

    One conditional sum per listed carrier plus a sum over *all* carriers, so
    a carrier outside the list still counts in ``Total Overbilling``. Written
    as conditional sums (not ``pivot``) so it also runs on a stream. A
    category with no findings has no row. Rows come in the fixed label order
    with ``position``.
    """
    lowered = [c.lower() for c in carriers]
    if len(set(lowered)) != len(lowered):
        raise ValueError("carrier names that differ only by case cannot become columns")
    aggs = [
        F.coalesce(
            _money_sum(F.when(F.col("carrier") == F.lit(c), F.col("amount"))),
            F.lit(0).cast(TOTAL_MONEY),
        ).alias(c)
        for c in carriers
    ]
    aggs.append(_money_sum("amount").alias("Total Overbilling"))
    matrix = findings.groupBy("overbilling_type").agg(*aggs)
    return matrix.withColumn(
        "position", rules.category_label_position(F.col("overbilling_type"))
    )


# ------------------------------------------------------- reconciliation (U3)

OVER_METRICS = (
    "weight_only_overcharge",
    "zone_only_overcharge",
    "weight_and_zone_both_overcharge",
    "cod_overcharge",
    "rto_overcharge",
    "misc_overcharge",
    "total_overcharge",
)
UNDER_METRICS = (
    "weight_slab_undercharge",
    "zone_undercharge",
    "weight_and_zone_both_undercharge",
    "total_undercharge",
)
COUNT_COLUMNS = (
    "weight_only_shipments",
    "zone_only_shipments",
    "both_overcharge_shipments",
    "both_underpaid_shipments",
)


def _split_conditions() -> dict[str, Column]:
    w, z = rules.weight_wrong(), rules.zone_wrong()
    wo, zo = F.col("weight_over"), F.col("zone_over")
    wu, zu = F.col("weight_under"), F.col("zone_under")
    return {
        "weight_only": w & ~z,
        "zone_only": z & ~w,
        "both_over": w & z & (wo > 0) & (zo > 0),
        "both_under": w & z & (wu > 0) & (zu > 0),
        "wo": wo,
        "zo": zo,
        "wu": wu,
        "zu": zu,
    }


def reconciliation_aggregates() -> list[Column]:
    """The twelve split-policy amounts and four counts as aggregate columns.

    Sums are not coalesced, so an empty input gives NULL amounts (and zero
    counts), as a SQL ``SUM`` would.
    """

    def _when_sum(cond: Column, value: Column) -> Column:
        return _money_sum(F.when(cond, value).otherwise(F.lit(0)))

    c = _split_conditions()
    wo, zo, wu, zu = c["wo"], c["zo"], c["wu"], c["zu"]
    row_over, row_under = F.col("row_over"), F.col("row_under")
    return [
        _when_sum(c["weight_only"], wo).alias("weight_only_overcharge"),
        _when_sum(c["zone_only"], zo).alias("zone_only_overcharge"),
        _when_sum(c["both_over"], wo + zo).alias("weight_and_zone_both_overcharge"),
        _money_sum("cod_overcharge").alias("cod_overcharge"),
        _money_sum("rto_overcharge").alias("rto_overcharge"),
        _money_sum("misc_overcharge").alias("misc_overcharge"),
        _money_sum(row_over).alias("total_overcharge"),
        _when_sum(c["weight_only"], wu).alias("weight_slab_undercharge"),
        _when_sum(c["zone_only"], zu).alias("zone_undercharge"),
        _when_sum(c["both_under"], wu + zu).alias("weight_and_zone_both_undercharge"),
        _money_sum(row_under).alias("total_undercharge"),
        _money_sum(row_over - row_under).alias("net_amount_owed"),
        F.count(F.when(c["weight_only"] & (wo > 0), 1)).alias("weight_only_shipments"),
        F.count(F.when(c["zone_only"] & (zo > 0), 1)).alias("zone_only_shipments"),
        F.count(F.when(c["both_over"], 1)).alias("both_overcharge_shipments"),
        F.count(F.when(c["both_under"], 1)).alias("both_underpaid_shipments"),
    ]


def reconciliation_summary(rated: DataFrame) -> DataFrame:
    """One row: six overcharge categories, gross, undercharges, net, counts."""
    split = line_items.with_split_parts(rated)
    return split.agg(*reconciliation_aggregates())


def discrepancy_counts(rated: DataFrame) -> DataFrame:
    return reconciliation_summary(rated).select(*COUNT_COLUMNS)


# Metric names of the reconciliation list. The net is published as
# ``Total_Overcharged_Amount``; gross is ``total_overcharge``.
METRIC_NAMES = (*OVER_METRICS, *UNDER_METRICS, "Total_Overcharged_Amount")


def reconciliation_metrics(rated: DataFrame) -> DataFrame:
    """The twelve amounts of the summary as ``(metric, value)`` rows."""
    summary = reconciliation_summary(rated).withColumnRenamed(
        "net_amount_owed", "Total_Overcharged_Amount"
    )
    return summary.unpivot([], list(METRIC_NAMES), "metric", "value")


# ----------------------------------------------------------- debit notes (D6)


def split_net_sums(split: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split-policy gross, undercharge and net by ``by``; never NULL."""
    return split.groupBy(*by).agg(
        _money_sum("row_over").alias("gross"),
        _money_sum("row_under").alias("undercharge"),
        _money_sum(F.col("row_over") - F.col("row_under")).alias("net"),
    )


def debit_notes(rated: DataFrame) -> DataFrame:
    """What to claw back from each carrier: gross, undercharge and net."""
    sums = split_net_sums(line_items.with_split_parts(rated), ["carrier"])
    return rank_by(sums, "net").select("carrier", "gross", "undercharge", "net", "position")


def invoice_debit_notes(rated: DataFrame) -> DataFrame:
    """Split-policy gross, undercharge and net per invoice and billed carrier."""
    split = line_items.with_split_parts(rated).where(F.col("invoice_id").isNotNull())
    return split_net_sums(split, ["invoice_id", "carrier"])


def carrier_monthly_net(rated: DataFrame) -> DataFrame:
    split = line_items.with_split_parts(rated).withColumn(
        "month", rules.utc_month(F.col("billed_at"))
    )
    return split_net_sums(split, ["carrier", "month"])


def policy_bridge(rated: DataFrame) -> DataFrame:
    """Per carrier, the three policies side by side, from one pass.

    ``exclusive_total + uncategorised − undercharge = split_net``.
    """
    lines = line_items.with_signed_amounts(
        line_items.with_split_parts(line_items.with_exclusive_amounts(rated))
    )
    sums = lines.groupBy("carrier").agg(
        _money_sum("total_overbilling").alias("exclusive_total"),
        _money_sum("row_over").alias("split_gross"),
        _money_sum("row_under").alias("undercharge"),
        _money_sum(F.col("row_over") - F.col("row_under")).alias("split_net"),
        _money_sum("total_overcharge").alias("signed_total"),
    )
    return sums.select(
        "carrier",
        "exclusive_total",
        "split_gross",
        (F.col("split_gross") - F.col("exclusive_total")).cast(TOTAL_MONEY).alias("uncategorised"),
        "undercharge",
        "split_net",
        "signed_total",
    )
