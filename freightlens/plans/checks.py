"""Data-quality, weight, invoice, card-feed and estimate jobs over a folder."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.rules import TOTAL_MONEY
from freightlens.operators import cards, invoices, ledger, line_items, quality, rating, reports, weights
from freightlens.plans.audit import priced_bills
from freightlens.session import job_dir, shared_dir
from freightlens.sources import rate_card_json
from freightlens.sources.sinks import write_table
from freightlens.sources.tables import AuditTables

# ------------------------------------------------------------------ quality


def rate_card_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return quality.rate_card_coverage_gaps(t.bills(), t.rate_cards())


def carrier_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return quality.carrier_name_variants(t.bills(), t.rate_cards())


def rate_card_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rate_card_validation(AuditTables(spark, folder).rate_cards())


def dedup_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bill lines without re-delivered copies, written as a table."""
    lines = quality.dedup_bill_lines(AuditTables(spark, folder).bills())
    return write_table(lines, job_dir(spark, "dedup_bill_lines"))


def duplicate_awb_billing(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_awb_billing(AuditTables(spark, folder).bills())


def late_bill_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_bill_arrivals(AuditTables(spark, folder).bills())


def orphan_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return quality.orphan_invoice_lines(t.bills(), t.invoices())


def bill_intake_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Label every bill line, writing clean and quarantined lines apart.

    One pass writes the labelled lines partitioned by ``status``: the
    ``status=clean`` folder is the clean table, ``status=quarantine`` the
    quarantine table (with reasons). The result is read back from both.
    """
    checked = quality.with_intake_validation(AuditTables(spark, folder).bills()).withColumn(
        "status", F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    path = job_dir(spark, "bill_intake")
    checked.write.partitionBy("status").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("line_id", "valid", "reasons")


# ------------------------------------------------------------------ weights


def assign_weight_slab(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return weights.assign_weight_slab(t.bills(), t.weight_tiers())


def weight_verified_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report with true slabs taken from measured weights."""
    t = AuditTables(spark, folder)
    verified = weights.weight_verified_bills(t.bills(), t.weight_tiers())
    return reports.carrier_overbilling_report(rating.resolve_rates(verified, t.rate_cards()))


def slab_label_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return weights.slab_label_disagreement(assign_weight_slab(spark, folder))


# ----------------------------------------------------------------- invoices


def invoice_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    marked = rating.resolve_rates_marked(t.bills(), t.rate_cards())
    return invoices.invoice_overbilling(marked, t.invoices())


def invoice_payout_holds(spark: SparkSession, folder: str) -> DataFrame:
    t = AuditTables(spark, folder)
    return invoices.invoice_payout_holds(t.bills(), t.invoices())


def top_overbilled_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return invoices.top_overbilled_invoices(invoice_overbilling(spark, folder))


# ---------------------------------------------------------------- card feed


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return rate_card_json.parse_rate_card_feed(AuditTables(spark, folder).rate_card_feed())


def rate_card_json_load(spark: SparkSession, folder: str) -> DataFrame:
    """Flat card records from the feed; unreadable parts go to quarantine.

    One pass writes every element partitioned by ``status``: ``loaded``
    holds the flat card table, ``quarantined`` the documents and records that
    could not be read, each with its doc_id and a reason.
    """
    path = job_dir(spark, "rate_card_json_load")
    parsed = parsed_feed(spark, folder)
    parsed.write.partitionBy("status").parquet(path)
    return rate_card_json.load_rate_card_json(spark.read.schema(parsed.schema).parquet(path))


def feed_records(spark: SparkSession, folder: str) -> DataFrame:
    return rate_card_json.loaded_records(parsed_feed(spark, folder))


def current_rate_card_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The newest readable card version per carrier, written as a table."""
    card = cards.current_card(feed_records(spark, folder))
    return write_table(card, job_dir(spark, "current_rate_card"))


def rate_card_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    return cards.version_diff(feed_records(spark, folder))


def audit_with_uploaded_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report priced against the current uploaded card."""
    card = cards.current_card(feed_records(spark, folder))
    rated = rating.resolve_rates(AuditTables(spark, folder).bills(), card)
    return reports.carrier_overbilling_report(rated)


# ---------------------------------------------------------------- estimates

# Relative accuracy of the percentile sketch: 1 / accuracy of the rank.
QUANTILE_ACCURACY = 10_000
# Target relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_overbilling_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of per-line exclusive overbilling, per carrier.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    percentiles need no sort of the lines and no group in one task.
    """
    items = line_items.with_exclusive_amounts(priced_bills(spark, folder)).where(
        F.col("total_overbilling") > 0
    )
    q = F.percentile_approx("total_overbilling", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per = items.groupBy("carrier").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per.select(
        "carrier",
        "lines",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_distinct_awbs(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct waybills per carrier with a HyperLogLog++ sketch."""
    bills = AuditTables(spark, folder).bills().where(~quality.blank(F.col("awb_number")))
    return bills.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("awb_number", DISTINCT_RSD).alias("distinct_awbs"),
    )


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20260101


def sampled_carrier_overbilling(
    spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Estimate the carrier report from a Bernoulli sample of bill lines.

    Each line is kept with probability ``fraction`` (per-partition sampling,
    no shuffle); sums are scaled by ``1 / fraction``. Sampling happens before
    pricing, so the card lookups run on the sample only.
    """
    bills = AuditTables(spark, folder).bills().sample(fraction=fraction, seed=seed)
    rated = rating.resolve_rates(bills, AuditTables(spark, folder).rate_cards())
    sums = reports.exclusive_sums(line_items.with_exclusive_amounts(rated), lines=True)
    share = F.lit(Decimal(str(fraction)))
    estimates = [
        F.round(F.col(c) / share, 2).cast(TOTAL_MONEY).alias(f"est_{c}")
        for c in reports.EXCLUSIVE_REPORT_COLUMNS
    ]
    return sums.select(
        "carrier",
        F.col("lines").alias("sampled_lines"),
        F.round(F.col("lines") / share).cast("bigint").alias("est_lines"),
        *estimates,
        F.lit(fraction).alias("fraction"),
    )


# ------------------------------------------------------------------ ledger

def merge_bill_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The waybill ledger of a folder's bills, after merging all of them.

    The ledger lies in a fixed place below the shared folder, one for each
    source folder, so each run continues from the last.
    """
    source = hashlib.sha256(folder.encode()).hexdigest()[:16]
    book = ledger.BillLedger(spark, f"{shared_dir(spark)}/bill_ledger/{source}")
    book.merge(AuditTables(spark, folder).bills())
    return book.table()


def ledger_current_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report over the ledger's current line per waybill.

    A waybill billed again replaces its earlier lines, so a re-billed waybill
    counts once, at its latest figures; lines without a waybill are left out.
    """
    t = AuditTables(spark, folder)
    current = ledger.current_lines(t.bills(), rating.PRICING_INPUT_COLUMNS)
    return reports.carrier_overbilling_report(rating.resolve_rates(current, t.rate_cards()))
