"""Totals beyond 64 bits, shares at the rounding border, and tables without rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.operators import insights, quality, reports, uploads, views
from freightlens.plans import checks, dashboard, streams
from freightlens.sources import schemas

CELLS = "overbilling_type string, carrier string, amount decimal(38,2)"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_may_exceed_a_64_bit_integer(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    charges = spark.range(1100).select(F.lit(Decimal("90000000000000.00")).cast("decimal(18,2)").alias("amount"))
    total = charges.agg(rules.exact_sum(F.col("amount"))).first()[0]
    spark.conf.set("spark.sql.ansi.enabled", before)
    assert total == Decimal("99000000000000000.00")


def test_shares_are_rounded_once(spark):
    rows = [("12349999.99", "100000000.00"), ("12350000.00", "100000000.00"), ("-1.00", "8.00"), ("1.00", "0.00"), ("1.00", "-0.01"), ("99999999999999.00", "0.01")]
    df = spark.createDataFrame([tuple(map(Decimal, r)) for r in rows], "part decimal(38,2), whole decimal(38,2)")
    shares = [r[0] for r in df.select(rules.share_percent(F.col("part"), F.col("whole"))).collect()]
    assert shares == [Decimal("12.3"), Decimal("12.4"), Decimal("-12.5"), None, None, None]


def test_one_extreme_upload_does_not_stop_the_others(spark):
    rows = [(1, "a", "x", Decimal(30)), (1, "b", "x", Decimal(70)), (2, "a", "x", Decimal(10**12)), (2, "b", "x", Decimal(1 - 10**12))]
    cells = spark.createDataFrame(rows, f"upload_id bigint, {CELLS}")
    shares = {(r["upload_id"], r["overbilling_type"]): r["share_pct"] for r in uploads.upload_category_shares(cells).collect()}
    assert shares == {(1, "a"): Decimal(30), (1, "b"): Decimal(70), (2, "a"): None, (2, "b"): None}


@pytest.mark.parametrize("column", [True, False])
@pytest.mark.parametrize("row", [True, False])
def test_matrix_keeps_categories_of_other_carriers(spark, column, row):
    cells = spark.createDataFrame([("Zone Discrepancy", "A", Decimal(5)), ("Prepaid COD Charges", "B", Decimal(7))], CELLS)
    matrix = views.matrix_with_totals(cells, views.Selection(carriers=("A",)), ["A", "B"], column, row)
    wanted = {"Zone Discrepancy": 5, "Prepaid COD Charges": 0} | ({"Total Overbilling": 5} if row else {})
    assert matrix.columns == ["overbilling_type", "A", *["Total"] * column, "position"]
    assert {r["overbilling_type"]: r["A"] for r in matrix.collect()} == wanted


def test_one_canonical_name_for_each_billed_text(spark):
    bills = spark.createDataFrame([("ARAVEL",), ("ARAVEL",), ("Aravel",)], "carrier string")
    card = spark.createDataFrame([("Aravel",), ("Aravel ",)], "carrier_name string")
    assert [tuple(r) for r in quality.carrier_name_variants(bills, card).collect()] == [("ARAVEL", "Aravel", 2)]


def test_trend_compares_with_the_calendar_month_before(spark, monkeypatch):
    rows = [("A", date(2026, 1, 1), 5), ("A", date(2026, 2, 1), 3), ("A", date(2026, 4, 1), 9), ("B", date(2026, 2, 1), 1)]
    monthly = spark.createDataFrame([(c, m, 1, Decimal(t)) for c, m, t in rows], "carrier string, month date, lines bigint, total_overbilling decimal(38,2)")
    monkeypatch.setattr(reports, "monthly_carrier_overbilling", lambda rated: rated)
    trend = {(r["carrier"], r["month"].month): (r["previous_total"], r["change"]) for r in reports.carrier_monthly_trend(monthly).collect()}
    assert trend == {("A", 1): (None, None), ("A", 2): (5, -2), ("A", 4): (None, None), ("B", 2): (None, None)}


@pytest.fixture
def empty_folder(spark, scratch_dir) -> str:
    for name, schema in schemas.TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


@pytest.mark.parametrize(
    "job",
    [checks.bill_intake_validation, checks.merge_bill_ledger, checks.rate_card_json_load, checks.current_rate_card_from_feed, checks.dedup_bill_lines, streams.stream_bill_intake, streams.stream_findings_ledger, dashboard.matrix_upload_cells],
    ids=lambda job: job.__name__,
)
def test_no_rows_give_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_no_findings_have_a_grand_total(spark):
    findings = spark.createDataFrame([], CELLS)
    assert [tuple(r) for r in insights.overbilling_rollup(findings).collect()] == [("all", None, None, 0, None)]
