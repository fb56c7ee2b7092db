"""Input checks on bills and cards: gaps, spellings, copies, lateness, orphans.

Large inputs are always reduced by a partial aggregate before any shuffle or
join, so a key (carrier, invoice, waybill, or a group of repeated copies)
that holds a third of all rows is collapsed map-side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY
from freightlens.functions.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast

WHITESPACE_EDGES = r"^\s+|\s+$"


def strip_whitespace(col: Column) -> Column:
    """Remove white space (spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(col, WHITESPACE_EDGES, "")


def blank(col: Column) -> Column:
    """NULL, empty or only white space."""
    return col.isNull() | (strip_whitespace(col) == "")


# ------------------------------------------------------------- card coverage


def rate_card_coverage_gaps(bills: DataFrame, card: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Card keys that bill lines look up but the card lacks (or prices NULL).

    Every bill line makes an 'actual' (true zone) and a 'billed' (billed
    zone) lookup at its true slab; lookups with a NULL part are skipped. The
    priced card keys are broadcast for a map-side anti join, and only the
    gaps are counted.
    """
    lookups = F.array(
        F.struct(
            F.lit("actual").alias("lookup"),
            F.col("carrier").alias("carrier"),
            F.col("destination_zone").alias("zone"),
            F.col("actual_weight_slab").alias("weight_slab"),
        ),
        F.struct(
            F.lit("billed").alias("lookup"),
            F.col("carrier").alias("carrier"),
            F.col("billed_zone").alias("zone"),
            F.col("actual_weight_slab").alias("weight_slab"),
        ),
    )
    wanted = bills.select(F.inline(lookups)).where(
        F.col("carrier").isNotNull() & F.col("zone").isNotNull() & F.col("weight_slab").isNotNull()
    )
    priced = bounded_broadcast(
        card.where(F.col("rate").isNotNull())
        .select(
            F.col("carrier_name").alias("carrier"),
            "zone",
            "weight_slab",
        )
        .distinct(),
        broadcast_rows,
    )
    gaps = wanted.join(priced, ["carrier", "zone", "weight_slab"], "left_anti")
    return gaps.groupBy("lookup", "carrier", "zone", "weight_slab").agg(F.count(F.lit(1)).alias("lines"))


def carrier_name_variants(bills: DataFrame, card: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Billed carrier spellings that miss the card only by case or edge spaces.

    Where the card itself spells a carrier in several ways, the canonical one
    is the first of them in text order.
    """
    names = card.select("carrier_name").distinct()
    per_text = bills.groupBy("carrier").agg(F.count(F.lit(1)).alias("lines"))
    unmatched = per_text.join(
        bounded_broadcast(names.select(F.col("carrier_name").alias("carrier")), broadcast_rows),
        "carrier",
        "left_anti",
    )
    normal = names.groupBy(F.lower(strip_whitespace(F.col("carrier_name"))).alias("_norm")).agg(
        F.min("carrier_name").alias("canonical")
    )
    matched = unmatched.withColumn("_norm", F.lower(strip_whitespace(F.col("carrier")))).join(
        bounded_broadcast(normal, broadcast_rows), "_norm"
    )
    return matched.select("carrier", "canonical", "lines")


def rate_card_validation(card: DataFrame) -> DataFrame:
    """Per card row: duplicated lookup key, missing price, padded key text."""
    key = Window.partitionBy("carrier_name", "zone", "weight_slab")
    padded = F.lit(False)
    for c in ("carrier_name", "zone", "weight_slab"):
        padded = padded | (F.col(c) != strip_whitespace(F.col(c)))
    out = card.select(
        "rate_id",
        (F.count(F.lit(1)).over(key) > 1).alias("duplicate_key"),
        F.col("rate").isNull().alias("missing_rate"),
        F.coalesce(padded, F.lit(False)).alias("padded_text"),
    )
    return out.withColumn(
        "ok", ~(F.col("duplicate_key") | F.col("missing_rate") | F.col("padded_text"))
    )


# ------------------------------------------------------------- bill hygiene


def dedup_bill_lines(bills: DataFrame) -> DataFrame:
    """Drop whole-row copies left by re-delivered bill files.

    Exact row equality: distinct lines that share a waybill are all kept.
    The distinct is a hash aggregate, so a large group of copies is
    collapsed in each partition before the shuffle.
    """
    return bills.distinct()


def duplicate_awb_billing(bills: DataFrame) -> DataFrame:
    """Waybills billed on two or more distinct lines.

    Copies of a line share its ``line_id``, so one row per (waybill, line)
    is kept first (a partial aggregate collapses copies map-side). After that
    every row is a distinct line. A waybill's few carriers are collected as a
    set, since a distinct count would shuffle all lines once more.
    """
    lines = (
        bills.where(~blank(F.col("awb_number")))
        .select("awb_number", "line_id", "carrier", "billed_rate", "billed_at")
        .distinct()
    )
    per_awb = lines.groupBy("awb_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.size(F.collect_set("carrier")).cast("bigint").alias("carriers"),
        rules.exact_sum(F.col("billed_rate")).alias("billed_total"),
        F.min("billed_at").alias("first_billed_at"),
        F.max("billed_at").alias("last_billed_at"),
    )
    return per_awb.where(F.col("lines") >= 2)


LATE_AFTER_SECONDS = 7 * 24 * 3600


def late_bill_arrivals(bills: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per carrier and UTC billing month: lines, late lines, worst delay."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("billed_at")
    return (
        bills.withColumn("month", rules.utc_month(F.col("billed_at")))
        .groupBy("carrier", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_lines"),
            (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        )
    )


def orphan_invoice_lines(
    bills: DataFrame, invoices: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Bill lines with no invoice reference or an unknown invoice, by carrier.

    Bills are first reduced to one row per (carrier, invoice), so the
    join with the invoice keys never sees a hot invoice's lines.
    """
    per_invoice = bills.groupBy("carrier", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"),
        rules.exact_sum(F.col("billed_rate")).alias("billed"),
    )
    known = invoices.select("invoice_id", F.lit(True).alias("_known")).distinct()
    reason = F.when(F.col("invoice_id").isNull(), F.lit("no_invoice_id")).otherwise(F.lit("unknown_invoice"))
    return (
        per_invoice.join(bounded_broadcast(known, broadcast_rows), "invoice_id", "left")
        .where(F.col("_known").isNull())
        .groupBy("carrier", reason.alias("reason"))
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("billed"), F.lit(0)).cast(TOTAL_MONEY).alias("billed_total"),
        )
    )


# Intake checks: a line the audit cannot price or attribute fails one of these.
INTAKE_CHECKS = (
    ("awb_number", "missing awb_number"),
    ("billed_rate", "missing billed_rate"),
    ("actual_weight_slab", "missing actual_weight_slab"),
    ("billed_weight_slab", "missing billed_weight_slab"),
    ("destination_zone", "missing destination_zone"),
    ("billed_zone", "missing billed_zone"),
)


def with_intake_validation(bills: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reasons`` (NULL when valid) to every bill line.

    Only labels lines; invalid lines still feed every audit report.
    """
    failed = []
    for column, reason in INTAKE_CHECKS:
        cond = blank(F.col(column)) if column == "awb_number" else F.col(column).isNull()
        failed.append(F.when(cond, F.lit(reason)))
    reasons = F.concat_ws("; ", *failed)
    return bills.withColumns(
        {"valid": reasons == "", "reasons": F.when(reasons != "", reasons)}
    )
