"""Quality, weight, invoice and card-feed jobs agree with their SQL restatement."""

from __future__ import annotations

import pytest

from freightlens.plans import checks, checks_sql
from helpers import assert_same_rows

CASES = [
    (checks.rate_card_coverage_gaps, checks_sql.RATE_CARD_COVERAGE_GAPS_SQL),
    (checks.carrier_name_variants, checks_sql.CARRIER_NAME_VARIANTS_SQL),
    (checks.rate_card_validation, checks_sql.RATE_CARD_VALIDATION_SQL),
    (checks.dedup_bill_lines, checks_sql.DEDUP_BILL_LINES_SQL),
    (checks.duplicate_awb_billing, checks_sql.DUPLICATE_AWB_BILLING_SQL),
    (checks.late_bill_arrivals, checks_sql.LATE_BILL_ARRIVALS_SQL),
    (checks.orphan_invoice_lines, checks_sql.ORPHAN_INVOICE_LINES_SQL),
    (checks.bill_intake_validation, checks_sql.BILL_INTAKE_VALIDATION_SQL),
    (checks.assign_weight_slab, checks_sql.ASSIGN_WEIGHT_SLAB_SQL),
    (checks.slab_label_disagreement, checks_sql.SLAB_LABEL_DISAGREEMENT_SQL),
    (checks.invoice_overbilling, checks_sql.INVOICE_OVERBILLING_SQL),
    (checks.top_overbilled_invoices, checks_sql.TOP_OVERBILLED_INVOICES_SQL),
    (checks.invoice_payout_holds, checks_sql.INVOICE_PAYOUT_HOLDS_SQL),
    (checks.rate_card_json_load, checks_sql.RATE_CARD_JSON_LOAD_SQL),
    (checks.current_rate_card_from_feed, checks_sql.CURRENT_RATE_CARD_FROM_FEED_SQL),
    (checks.rate_card_version_diff, checks_sql.RATE_CARD_VERSION_DIFF_SQL),
    (checks.audit_with_uploaded_cards, checks_sql.AUDIT_WITH_UPLOADED_CARDS_SQL),
    (checks.weight_verified_overbilling, checks_sql.WEIGHT_VERIFIED_OVERBILLING_SQL),
    (checks.ledger_current_overbilling, checks_sql.LEDGER_CURRENT_OVERBILLING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
