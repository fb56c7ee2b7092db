"""Dashboard, upload and insight jobs agree with their SQL restatement."""

from __future__ import annotations

import pytest

from freightlens.plans import dashboard, dashboard_sql
from helpers import assert_same_rows

CASES = [
    (dashboard.selected_cells, dashboard_sql.SELECTED_CELLS_SQL),
    (dashboard.selected_carrier_totals, dashboard_sql.SELECTED_CARRIER_TOTALS_SQL),
    (dashboard.selected_category_totals, dashboard_sql.SELECTED_CATEGORY_TOTALS_SQL),
    (dashboard.top_carrier, dashboard_sql.TOP_CARRIER_SQL),
    (dashboard.dashboard_kpis, dashboard_sql.DASHBOARD_KPIS_SQL),
    (dashboard.category_share, dashboard_sql.CATEGORY_SHARE_SQL),
    (dashboard.carrier_primary_driver, dashboard_sql.CARRIER_PRIMARY_DRIVER_SQL),
    (dashboard.overbilling_rollup, dashboard_sql.OVERBILLING_ROLLUP_SQL),
    (dashboard.violation_incidence, dashboard_sql.VIOLATION_INCIDENCE_SQL),
    (dashboard.misc_cap_savings, dashboard_sql.MISC_CAP_SAVINGS_SQL),
    (dashboard.zone_lane_overbilling, dashboard_sql.ZONE_LANE_OVERBILLING_SQL),
    (dashboard.weight_slab_transitions, dashboard_sql.WEIGHT_SLAB_TRANSITIONS_SQL),
    (dashboard.payment_mode_fee_audit, dashboard_sql.PAYMENT_MODE_FEE_AUDIT_SQL),
    (dashboard.matrix_upload_cells, dashboard_sql.MATRIX_UPLOAD_CELLS_SQL),
    (dashboard.upload_kpis, dashboard_sql.UPLOAD_KPIS_SQL),
    (dashboard.upload_category_shares, dashboard_sql.UPLOAD_CATEGORY_SHARES_SQL),
    (dashboard.upload_carrier_drivers, dashboard_sql.UPLOAD_CARRIER_DRIVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


MORE = [
    (dashboard.overbilling_matrix, dashboard_sql.OVERBILLING_MATRIX_SQL),
    (dashboard.filtered_matrix, dashboard_sql.FILTERED_MATRIX_SQL),
    (dashboard.formatted_carrier_statement, dashboard_sql.FORMATTED_CARRIER_STATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matrix_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
