"""Dashboard, matrix, upload and insight jobs over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions import money, rules
from freightlens.operators import insights, line_items, reports, uploads, views
from freightlens.plans.audit import priced_bills
from freightlens.session import job_dir
from freightlens.sources import sinks
from freightlens.sources.tables import AuditTables

# The dashboard's carrier list, in the order its controls and tie-breaks use.
DASHBOARD_CARRIERS = (
    "Aravel",
    "Brisklane",
    "Corvid Cargo",
    "Dunmore",
    "Everfleet",
    "Fynbolt Express",
)

# Headline selection: every carrier and category, labels matching "WEIGHT".
KPI_SELECTION = views.Selection(carriers=DASHBOARD_CARRIERS, categories=None, search="WEIGHT")

# Drill-down selection: three carriers, all labels but misc, matching "ZONE".
DRILLDOWN_SELECTION = views.Selection(
    carriers=("Brisklane", "Dunmore", "Fynbolt Express"),
    categories=tuple(l for l in rules.CATEGORY_LABELS if l != "Uncontracted Misc Charges"),
    search="ZONE",
)


def findings(spark: SparkSession, folder: str) -> DataFrame:
    return line_items.findings_ledger(priced_bills(spark, folder))


def findings_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Findings summed by (category, carrier as billed)."""
    return reports.exclusive_cells(line_items.with_exclusive_amounts(priced_bills(spark, folder)))


def overbilling_matrix(spark: SparkSession, folder: str, carriers=DASHBOARD_CARRIERS) -> DataFrame:
    """Category × carrier matrix of the bills, total over all carriers."""
    return reports.overbilling_matrix(findings_cells(spark, folder), list(carriers))


def selected_cells(spark: SparkSession, folder: str, sel: views.Selection = DRILLDOWN_SELECTION) -> DataFrame:
    return views.selected_cells(findings_cells(spark, folder), sel)


def selected_carrier_totals(
    spark: SparkSession, folder: str, sel: views.Selection = DRILLDOWN_SELECTION
) -> DataFrame:
    return views.carrier_totals(findings_cells(spark, folder), sel)


def selected_category_totals(
    spark: SparkSession, folder: str, sel: views.Selection = DRILLDOWN_SELECTION
) -> DataFrame:
    return views.category_totals(findings_cells(spark, folder), sel)


def top_carrier(spark: SparkSession, folder: str, sel: views.Selection = DRILLDOWN_SELECTION) -> DataFrame:
    return views.top_carrier(findings_cells(spark, folder), sel)


def dashboard_kpis(
    spark: SparkSession,
    folder: str,
    sel: views.Selection = KPI_SELECTION,
    carrier_list=DASHBOARD_CARRIERS,
) -> DataFrame:
    """Filtered gross, undercharge as the dashboard applies it, net, top carrier."""
    lines = line_items.with_split_parts(line_items.with_exclusive_amounts(priced_bills(spark, folder)))
    under_sum = rules.exact_sum(F.col("row_under")).alias("_under")
    sums = reports.category_sums(lines, extra=[under_sum])
    return views.kpis_from_category_sums(sums, sel, list(carrier_list))


def filtered_matrix(
    spark: SparkSession,
    folder: str,
    sel: views.Selection = DRILLDOWN_SELECTION,
    carriers=DASHBOARD_CARRIERS,
    total_column: bool = True,
    total_row: bool = True,
) -> DataFrame:
    """The dashboard table: chosen carriers, with or without its totals."""
    return views.matrix_with_totals(findings_cells(spark, folder), sel, list(carriers), total_column, total_row)


def formatted_carrier_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The carrier report's totals as rupee text with Indian digit grouping."""
    report = reports.carrier_overbilling_report(priced_bills(spark, folder))
    total = F.col("total_overbilling")
    return report.select(
        "carrier",
        "total_overbilling",
        money.rupees(total).alias("total_text"),
        money.labelled(F.col("carrier"), total).alias("label"),
    )


def matrix_csv_export(
    spark: SparkSession,
    folder: str,
    sel: views.Selection = DRILLDOWN_SELECTION,
    carriers=DASHBOARD_CARRIERS,
    total_column: bool = True,
) -> DataFrame:
    """The dashboard table of a selection exported as CSV and read back."""
    chosen = [c for c in carriers if sel.carriers is None or c in sel.carriers]
    matrix = views.matrix_with_totals(findings_cells(spark, folder), sel, list(carriers), total_column, total_row=False)
    return sinks.export_matrix_csv(matrix, job_dir(spark, "matrix_csv"), chosen, total_column)


def overbilling_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return insights.overbilling_rollup(findings(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_share(findings_cells(spark, folder))


def carrier_primary_driver(spark: SparkSession, folder: str) -> DataFrame:
    return insights.carrier_primary_driver(findings_cells(spark, folder))


def violation_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return insights.violation_incidence(priced_bills(spark, folder))


def misc_cap_savings(spark: SparkSession, folder: str, cap: str = "0.00") -> DataFrame:
    return insights.cap_misc_charges(AuditTables(spark, folder).bills(), cap)


def zone_lane_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    return insights.zone_lane_overbilling(priced_bills(spark, folder))


def weight_slab_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return insights.weight_slab_transitions(priced_bills(spark, folder))


def payment_mode_fee_audit(spark: SparkSession, folder: str) -> DataFrame:
    return insights.payment_mode_fee_audit(AuditTables(spark, folder).bills())


# ------------------------------------------------------------ uploaded matrices


def matrix_upload_cells(spark: SparkSession, folder: str) -> DataFrame:
    cells = uploads.load_wide_matrix(AuditTables(spark, folder).matrix_uploads())
    return cells.select("upload_id", "overbilling_type", "carrier", F.col("amount").cast("decimal(18,2)"))


def upload_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_kpis(matrix_upload_cells(spark, folder))


def upload_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_category_shares(matrix_upload_cells(spark, folder))


def upload_carrier_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_carrier_drivers(matrix_upload_cells(spark, folder))
