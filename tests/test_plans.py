"""Physical plans of the headline reports: one bill scan, a broadcast card,
pruned columns and no Python evaluation."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from freightlens.operators import quality
from freightlens.plans import audit, checks, dashboard


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


REPORTS = [
    audit.signed_carrier_audit,
    lambda spark, folder: audit.reports.carrier_overbilling_report(audit.priced_bills(spark, folder)),
    dashboard.overbilling_matrix,
    audit.reconciliation_metrics,
    checks.ledger_current_overbilling,
]


@pytest.mark.parametrize("job", REPORTS, ids=["signed", "exclusive", "matrix", "metrics", "ledger"])
def test_single_scan_broadcast_and_no_python(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    text = _formatted(df)
    assert len(re.findall(r"Location: InMemoryFileIndex[^\n]*freight_bills", text)) == 1, text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "EvalPython" not in text
    bill_schema = re.search(r"freight_bills[^\n]*\n(?:[^\n]*\n)*?ReadSchema: (struct<[^\n]*)", text).group(1)
    assert "remarks" not in bill_schema and "shipped_at" not in bill_schema


def test_duplicate_waybills_shuffle_lines_twice(spark):
    """Once to drop copies, once by waybill. The lines are made up; one comes twice, some lack values."""
    day = lambda d: dt.datetime(2026, 1, d)
    rows = [
        ("A", 1, "Aero", Decimal("10.50"), day(1)),
        ("A", 1, "Aero", Decimal("10.50"), day(1)),
        ("A", 2, "aero", None, day(3)),
        ("A", 3, "Aero", Decimal("2.00"), day(2)),
        ("B", 4, None, None, day(1)),
        ("B", 5, None, None, None),
        ("C", 6, "Aero", Decimal("1.00"), day(1)),
        ("C", 6, "Aero", Decimal("1.00"), day(1)),
        (None, 7, "Aero", Decimal("1.00"), day(1)),
        (None, 8, "Aero", Decimal("1.00"), day(1)),
        (" ", 9, "Aero", Decimal("1.00"), day(1)),
        (" ", 10, "Aero", Decimal("1.00"), day(1)),
    ]
    schema = "awb_number string, line_id bigint, carrier string, billed_rate decimal(18,2), billed_at timestamp"
    found = quality.duplicate_awb_billing(spark.createDataFrame(rows, schema))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, found.collect())) == [
        ("A", 3, 2, Decimal("12.50"), day(1), day(3)),
        ("B", 2, 0, None, day(1), day(1)),
    ]
