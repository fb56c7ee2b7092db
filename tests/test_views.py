"""Dashboard views: the one-pass KPI operator equals the cell-based one, and
empty selections still give their zero rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.operators import line_items, reports, views
from freightlens.plans import audit, dashboard

CARRIERS = dashboard.DASHBOARD_CARRIERS

SELECTIONS = [
    views.Selection(carriers=CARRIERS),
    views.Selection(carriers=CARRIERS, search="weight"),
    views.Selection(carriers=CARRIERS, search="+"),
    views.Selection(carriers=CARRIERS, search="zzz"),
    views.Selection(carriers=("Aravel", "Brisklane")),
    views.Selection(carriers=("Dunmore", "Aravel"), categories=("Zone Discrepancy",), undercharge="selected"),
    views.Selection(carriers=()),
    views.Selection(carriers=None, categories=()),
]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return line_items.with_split_parts(line_items.with_exclusive_amounts(audit.priced_bills(spark, sf001)))


@pytest.mark.parametrize("sel", SELECTIONS, ids=[str(i) for i in range(len(SELECTIONS))])
def test_one_pass_kpis_equal_cell_kpis(lines, sel):
    sums = reports.category_sums(lines, extra=[rules.exact_sum(F.col("row_under")).alias("_under")])
    fast = views.kpis_from_category_sums(sums, sel, list(CARRIERS)).first()
    cells = reports.exclusive_cells(lines)
    if sel.undercharge == "selected":
        under = lines.where(sel.carrier_filter()).agg(rules.exact_sum(F.col("row_under")).alias("total_undercharge"))
    else:
        under = lines.agg(rules.exact_sum(F.col("row_under")).alias("total_undercharge"))
    slow = views.filtered_kpis(cells, sel, list(CARRIERS), under).first()
    assert tuple(fast) == tuple(slow)


def test_empty_selection_gives_zero_rows(spark, lines):
    cells = reports.exclusive_cells(lines)
    none = views.Selection(carriers=())
    assert views.carrier_totals(cells, none).count() == 0
    top = views.top_carrier(cells, none).first()
    assert (top.carrier, top.amount) == ("N/A", Decimal("0.00"))
    table = views.matrix_with_totals(cells, none, list(CARRIERS)).collect()
    assert [r.overbilling_type for r in table][-1] == "Total Overbilling"
    assert {r.overbilling_type for r in table[:-1]} == {r.overbilling_type for r in cells.collect()}
    assert all(r.Total == Decimal("0.00") for r in table)
    kpis = views.filtered_kpis(cells, none, list(CARRIERS)).first()
    assert tuple(kpis) == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), "N/A", Decimal("0.00"))


def test_search_is_a_literal_substring(spark, lines):
    cells = reports.exclusive_cells(lines)
    plus = views.selected_cells(cells, views.Selection(search="+")).select("overbilling_type").distinct().collect()
    assert {r.overbilling_type for r in plus} <= {"Weight + Zone Both Overcharged"}
