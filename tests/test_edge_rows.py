"""Hand-made bill lines covering each attribution case, with expected amounts.

The carriers, waybills and prices below are made up for the test. Zones are
Z0/Z1 (Z9 is missing from the card), slabs S0/S1; "Unlisted" has no card.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.operators import line_items, rating, reports
from freightlens.sources import schemas
from freightlens.sources.tables import scan_shipments

D = Decimal

CARD = [
    ("Aero", "Z0", "S0", "40.00"),
    ("Aero", "Z0", "S1", "60.00"),
    ("Aero", "Z1", "S0", "55.00"),
    ("Aero", "Z1", "S1", "80.00"),
    ("Fleet Express", "Z0", "S0", "42.50"),
    ("Fleet Express", "Z1", "S0", "57.75"),
]

# awb, carrier, mode, delivered, true slab, billed slab, true zone, billed zone,
# contracted, billed, cod, rto, misc
LINES = [
    ("E01", "Aero", "Prepaid", True, "S0", "S0", "Z0", "Z0", "40.00", "40.00", "0.00", "0.00", "0.00"),
    ("E02", "Aero", "Prepaid", True, "S0", "S1", "Z0", "Z0", "40.00", "62.00", "0.00", "0.00", "0.00"),
    ("E03", "Aero", "Prepaid", True, "S0", "S0", "Z0", "Z1", "41.00", "55.00", "0.00", "0.00", "0.00"),
    ("E04", "Aero", "Prepaid", True, "S0", "S1", "Z0", "Z1", "40.00", "84.00", "0.00", "0.00", "0.00"),
    ("E05", "Aero", "Prepaid", True, "S1", "S0", "Z0", "Z0", "60.00", "40.00", "0.00", "0.00", "0.00"),
    ("E06", "Aero", "Prepaid", True, "S0", "S0", "Z1", "Z0", "55.00", "40.00", "0.00", "0.00", "0.00"),
    ("E07", "Aero", "Prepaid", True, "S1", "S0", "Z1", "Z0", "80.00", "40.00", "0.00", "0.00", "0.00"),
    ("E08", "Aero", "Prepaid", True, "S0", "S1", "Z1", "Z0", "55.00", "60.00", "0.00", "0.00", "0.00"),
    ("E09", "Aero", "Prepaid", True, "S0", "S0", "Z0", "Z0", "40.00", "49.00", "0.00", "0.00", "0.00"),
    ("E10", "Aero", "Prepaid", True, "S0", "S1", "Z9", "Z9", "70.00", "95.00", "0.00", "0.00", "0.00"),
    ("E11", "Aero", "Prepaid", True, "S0", "S1", "Z0", "Z9", "40.00", "96.00", "0.00", "0.00", "0.00"),
    ("E12", "Aero", "Prepaid", True, "S0", "S0", "Z9", "Z1", "46.00", "55.00", "0.00", "0.00", "0.00"),
    ("E13", "Aero", "Prepaid", True, "S0", None, "Z0", "Z1", "40.00", "55.00", "0.00", "0.00", "0.00"),
    ("E14", "Aero", "Prepaid", True, "S0", "S1", "Z0", "Z0", "40.00", None, "0.00", "0.00", "3.00"),
    ("E15", "Fleet Express", "Prepaid", True, "S0", "S0", "Z0", "Z0", "42.50", "42.50", "25.25", "30.50", "5.75"),
    ("E16", "Fleet Express", "COD", False, "S0", "S0", "Z0", "Z0", "42.50", "42.50", "25.25", "30.50", "-4.00"),
    ("E17", "Fleet Express", "prepaid", None, "S0", "S0", "Z0", "Z0", "42.50", "42.50", "25.25", "30.50", None),
    ("E18", "Fleet Express", "Prepaid", True, "S0", "S0", "Z0", "Z1", "42.50", "66.00", "0.00", "0.00", "0.00"),
    ("E19", "Unlisted", "Prepaid", True, "S0", "S0", "Z0", "Z1", "30.00", "38.00", "0.00", "0.00", "2.00"),
]

# awb: (A, M, exclusive total, split gross, split undercharge)
EXPECTED_LINES = {
    "E01": ("40", "40", "0", "0", "0"),
    "E02": ("40", "40", "22", "22", "0"),
    "E03": ("40", "55", "15", "15", "0"),
    "E04": ("40", "55", "44", "44", "0"),
    "E05": ("60", "60", "0", "0", "20"),
    "E06": ("55", "40", "0", "0", "15"),
    "E07": ("80", "60", "0", "0", "40"),
    "E08": ("55", "40", "0", "20", "15"),
    "E09": ("40", "40", "0", "0", "0"),
    "E10": ("70", "95", "0", "0", "0"),
    "E11": ("40", "96", "0", "56", "0"),
    "E12": ("46", "55", "9", "9", "0"),
    "E13": ("40", "55", "0", "15", "0"),
    "E14": ("40", "40", "3", "3", "0"),
    "E15": ("42.50", "42.50", "61.50", "61.50", "0"),
    "E16": ("42.50", "42.50", "0", "0", "0"),
    "E17": ("42.50", "42.50", "0", "0", "0"),
    "E18": ("42.50", "57.75", "15.25", "15.25", "0"),
    "E19": ("30", "38", "10", "10", "0"),
}

# awb: signed total (None where a NULL delta voids it)
EXPECTED_SIGNED = {
    "E01": "0", "E02": "22", "E03": "15", "E04": "44", "E05": "-20", "E06": "-15", "E07": "-40",
    "E08": "5", "E09": "0", "E10": "0", "E11": "56", "E12": "9", "E13": "15", "E14": None,
    "E15": "61.50", "E16": "0", "E17": "0", "E18": "15.25", "E19": "10",
}


def _bills(spark, rows=LINES, scale=2):
    data = []
    for i, r in enumerate(rows):
        money = [None if v is None else D(v) for v in r[8:]]
        data.append((i + 1, 1, r[0], r[1], r[2], r[3], None, r[4], r[5], r[6], r[7], *money, None, None, None, None))
    schema = schemas.FREIGHT_BILLS
    if scale != 2:
        from pyspark.sql import types as T

        schema = T.StructType(
            [
                T.StructField(f.name, T.DecimalType(18, scale) if f.name in schemas.BILL_MONEY_COLUMNS else f.dataType)
                for f in schemas.FREIGHT_BILLS.fields
            ]
        )
    return scan_shipments(spark.createDataFrame(data, schema), money_scale=scale)


def _card(spark, rows=CARD):
    return spark.createDataFrame(
        [(i + 1, c, z, s, None if r is None else D(r)) for i, (c, z, s, r) in enumerate(rows)],
        schemas.RATE_CARDS,
    )


@pytest.fixture()
def rated(spark):
    return rating.resolve_rates(_bills(spark), _card(spark))


def test_each_line(rated):
    split = line_items.with_split_parts(line_items.with_exclusive_amounts(rated))
    got = {
        r.awb_number: (r.a_rate, r.m_rate, r.total_overbilling, r.row_over, r.row_under)
        for r in split.collect()
    }
    assert set(got) == set(EXPECTED_LINES)
    for awb, exp in EXPECTED_LINES.items():
        assert got[awb] == tuple(D(v) for v in exp), awb


def test_signed_line_totals(rated):
    got = {r.awb_number: r.total_overcharge for r in line_items.signed_line_items(rated).collect()}
    for awb, exp in EXPECTED_SIGNED.items():
        assert got[awb] == (None if exp is None else D(exp)), awb


def _report_rows(df, cols):
    return {r.carrier: tuple(r[c] for c in cols) for r in df.collect()}


def test_signed_audit(rated):
    cols = ["weight_slab_overcharge", "zone_overcharge", "cod_overcharge", "rto_overcharge", "misc_overcharge", "total_overcharge"]
    got = _report_rows(reports.signed_carrier_audit(rated), cols)
    assert got["Aero"] == tuple(map(D, ("31.00", "60.00", "0.00", "0.00", "3.00", "91.00")))
    assert got["Fleet Express"] == tuple(map(D, ("0.00", "15.25", "25.25", "30.50", "5.75", "76.75")))
    assert got["Unlisted"] == tuple(map(D, ("0.00", "8.00", "0.00", "0.00", "2.00", "10.00")))


def test_exclusive_report(rated):
    cols = [*reports.EXCLUSIVE_REPORT_COLUMNS, "position"]
    got = _report_rows(reports.carrier_overbilling_report(rated), cols)
    assert got["Aero"] == (*map(D, ("22.00", "24.00", "44.00", "0.00", "0.00", "3.00", "93.00")), 1)
    assert got["Fleet Express"] == (*map(D, ("0.00", "15.25", "0.00", "25.25", "30.50", "5.75", "76.75")), 2)
    assert got["Unlisted"] == (*map(D, ("0.00", "8.00", "0.00", "0.00", "0.00", "2.00", "10.00")), 3)


def test_reconciliation(rated):
    metrics = {r.metric: r.value for r in reports.reconciliation_metrics(rated).collect()}
    expected = ("22.00", "47.25", "44.00", "25.25", "30.50", "10.75", "270.75", "20.00", "15.00", "40.00", "90.00", "180.75")
    assert [metrics[m] for m in reports.METRIC_NAMES] == [D(v) for v in expected]
    counts = reports.discrepancy_counts(rated).first()
    assert tuple(counts) == (1, 4, 1, 1)


def test_matrix_total_counts_unlisted_carrier(rated):
    matrix = reports.overbilling_matrix(line_items.findings_ledger(rated), ["Aero", "Fleet Express"])
    zone = matrix.where(F.col("overbilling_type") == "Zone Discrepancy").first()
    assert (zone["Aero"], zone["Fleet Express"], zone["Total Overbilling"]) == (D("24.00"), D("15.25"), D("47.25"))


def test_duplicate_card_key_multiplies_rows(spark):
    card = _card(spark, CARD + [("Fleet Express", "Z0", "S0", "42.50")])
    rated = rating.resolve_rates(_bills(spark, [LINES[14]]), card)
    items = line_items.exclusive_line_items(rated).collect()
    assert len(items) == 4
    assert sum(r.total_overbilling for r in items) == D("246.00")


def test_clean_carrier_keeps_zero_row_but_no_matrix_row(spark):
    rated = rating.resolve_rates(_bills(spark, [LINES[0]]), _card(spark))
    report = reports.carrier_overbilling_report(rated).collect()
    assert len(report) == 1 and report[0].total_overbilling == D("0.00")
    assert reports.overbilling_matrix(line_items.findings_ledger(rated), ["Aero"]).count() == 0


def test_no_shipments(spark):
    rated = rating.resolve_rates(_bills(spark, []), _card(spark))
    assert reports.carrier_overbilling_report(rated).count() == 0
    assert reports.signed_carrier_audit(rated).count() == 0
    metrics = reports.reconciliation_metrics(rated).collect()
    assert len(metrics) == 12 and all(r.value is None for r in metrics)
    assert tuple(reports.discrepancy_counts(rated).first()) == (0, 0, 0, 0)


def test_rounding_after_summing_versus_per_line(spark):
    row = list(LINES[1])
    row[9] = "40.005"
    rated = rating.resolve_rates(_bills(spark, [tuple(row), tuple(row)], scale=3), _card(spark))
    assert reports.carrier_overbilling_report(rated).first().total_overbilling == D("0.01")
    assert reports.signed_carrier_audit(rated).first().total_overcharge == D("0.01")
    summary = reports.reconciliation_summary(rated).first()
    assert summary.total_overcharge == D("0.02")


def test_marked_pricing_has_the_same_rows_and_one_mark_per_bill(spark):
    card = _card(spark, CARD + [("Fleet Express", "Z0", "S0", "50.00"), ("Aero", "Z1", "S0", None)])
    bills = _bills(spark, LINES + [LINES[14]])
    plain = rating.resolve_rates(bills, card)
    marked = rating.resolve_rates_marked(bills, card)
    cols = list(rating.RATED_COLUMNS)
    assert sorted(map(tuple, plain.select(cols).collect())) == sorted(map(tuple, marked.select(cols).collect()))
    assert marked.where("first_of_line").count() == len(LINES) + 1
