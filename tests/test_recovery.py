"""Claims, payments and price jobs: their SQL restatement, laws and hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.operators import cards, payments, rating
from freightlens.operators.claims import ClaimBook
from freightlens.operators.insights import systemic_error_segments, with_control_limit
from freightlens.plans import checks, dashboard, recovery, recovery_sql
from freightlens.plans.audit import priced_bills
from freightlens.sources.tables import AuditTables

CASES = [
    (recovery.card_in_force_audit, recovery_sql.CARD_IN_FORCE_AUDIT_SQL),
    (recovery.debit_note_run, recovery_sql.DEBIT_NOTE_RUN_SQL),
    (recovery.violation_control_chart, recovery_sql.VIOLATION_CONTROL_CHART_SQL),
    (recovery.systemic_error_segments, recovery_sql.SYSTEMIC_ERROR_SEGMENTS_SQL),
    (recovery.payment_proposal, recovery_sql.PAYMENT_PROPOSAL_SQL),
    (recovery.overcharge_set_off, recovery_sql.OVERCHARGE_SET_OFF_SQL),
    (recovery.carrier_switch_costs, recovery_sql.CARRIER_SWITCH_COSTS_SQL),
    (recovery.billed_price_list, recovery_sql.BILLED_PRICE_LIST_SQL),
    (recovery.card_change_impact, recovery_sql.CARD_CHANGE_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, folder), folder, sql)


def test_cards_uploaded_before_the_first_bill_price_like_the_current_ones(spark, odd):
    early = checks.feed_records(spark, odd).withColumn("received_at", F.col("received_at") - F.expr("INTERVAL 3000 DAYS"))
    rated = rating.resolve_rates_in_force(AuditTables(spark, odd).bills(), cards.dated_card(early))
    columns = ["line_id", "a_rate", "m_rate"]
    wanted = rating.resolve_rates(AuditTables(spark, odd).bills(), cards.current_card(early))
    assert sorted(map(str, rated.select(columns).collect())) == sorted(map(str, wanted.select(columns).collect()))


def test_a_price_is_valid_from_its_upload_until_a_higher_version(spark):
    """Version 2 arrives last, after version 3, and is never current; 1 comes in two uploads."""
    day = lambda d: dt.datetime(2026, 1, d)
    uploads = [("Aero", 1, day(3), "10"), ("Aero", 1, day(5), "11"), ("Aero", 3, day(9), "30"), ("Aero", 2, day(12), "20")]
    records = spark.createDataFrame(
        [(c, v, at, c, "A", "1kg", Decimal(r)) for c, v, at, r in uploads],
        "feed_carrier string, version int, received_at timestamp, carrier_name string, zone string, weight_slab string, rate decimal(18,2)",
    )
    dated = {(int(r["rate"]), r["valid_from"].day, r["valid_until"] and r["valid_until"].day) for r in cards.dated_card(records).collect()}
    assert dated == {(10, 3, 9), (11, 5, 9), (30, 9, None)}


def test_monthly_runs_add_up_and_repeat_without_claiming_twice(spark, odd, scratch_dir):
    rated = priced_bills(spark, odd).withColumn("arrived", rules.utc_month(F.col("ingested_at")))
    months = sorted(r[0] for r in rated.select("arrived").distinct().collect())
    at_once = ClaimBook(spark, f"{scratch_dir}/once")
    at_once.run(rated.drop("arrived"))
    monthly = ClaimBook(spark, f"{scratch_dir}/monthly")
    cut = months[len(months) // 2]
    parts = [rated.where(F.col("arrived") < cut), rated.where(F.col("arrived") == cut), rated.where(F.col("arrived") > cut)]
    for part in (0, 1, 1, 2, 1):
        monthly.run(parts[part].drop("arrived"))
    notes = sorted(spark_rows(monthly.notes())[1])
    assert notes == sorted(spark_rows(at_once.notes())[1])
    final = {carrier: (month, to_date) for carrier, month, _, to_date in notes}
    sums = {c: sum(n[2] for n in notes if n[0] == c) for c in final}
    assert sums == {c: to_date for c, (_, to_date) in final.items()}


def test_a_waybill_billed_again_moves_its_claim(spark, scratch_dir):
    """Claimed from Aero in January, rebilled by Fleet in March: Aero gets credit."""
    row = lambda line, awb, carrier, month, misc: (line, awb, carrier, dt.datetime(2026, month, 9), Decimal(misc))
    rows = [row(1, "W1", "Aero", 1, "5"), row(2, "W2", "Aero", 1, "2"), row(3, "W1", "Fleet", 3, "4"), row(4, " ", "Aero", 3, "9")]
    bills = spark.createDataFrame(rows * 2, "line_id bigint, awb_number string, carrier string, ingested_at timestamp, misc_charges decimal(18,2)")
    empty = {c: F.lit(None).cast("string") for c in ("payment_mode", "actual_weight_slab", "billed_weight_slab", "destination_zone", "billed_zone")}
    money = {c: F.lit(None).cast("decimal(18,2)") for c in ("contracted_rate", "billed_rate", "cod_charge", "rto_charge")}
    bills = bills.withColumns({**empty, **money, "delivered": F.lit(True)})
    card = spark.createDataFrame([], "carrier_name string, zone string, weight_slab string, rate decimal(18,2)")
    book = ClaimBook(spark, scratch_dir)
    book.run(rating.resolve_rates(bills, card))
    notes = sorted((c, m.month, int(a), int(t)) for c, m, a, t in book.notes().collect())
    assert notes == [("Aero", 1, 7, 7), ("Aero", 3, -5, 2), ("Fleet", 3, 4, 4)]


def test_weeks_add_up_to_the_incidence(spark, odd):
    weeks = recovery.violation_control_chart(spark, odd).groupBy("carrier", "overbilling_type").agg(F.sum("flagged"), F.sum("eligible"))
    whole = dashboard.violation_incidence(spark, odd).where("eligible > 0").drop("rate")
    assert sorted(spark_rows(weeks)[1]) == sorted(spark_rows(whole)[1])


def test_only_rates_above_the_limit_raise_an_alarm(spark):
    """With 16 lines and a usual rate of 0.2, the limit is 0.5: half the lines are a tie."""
    counts = [(9, 16, 0.2), (8, 16, 0.2), (10, 10, 1.0), (0, 5, 0.0), (64, 64, 0.64)]
    charted = with_control_limit(spark.createDataFrame(counts, "flagged bigint, eligible bigint, usual_rate double")).collect()
    assert [r["alarm"] for r in charted] == [True, False, False, False, True]


def test_set_off_takes_earlier_payments_first(spark):
    """A claim of 100 against payments of 60, -5 and 70; the other carrier owes nothing."""
    rows = [(1, "Aero", 3, "70"), (2, "Aero", 1, "60"), (3, "Aero", 2, "-5"), (4, "Fleet", 1, "8")]
    proposal = spark.createDataFrame(
        [(i, c, dt.date(2026, 1, d), Decimal(p)) for i, c, d, p in rows], "invoice_id bigint, carrier string, due_date date, pay_now decimal(38,2)"
    )
    claims = spark.createDataFrame([("Aero", Decimal(100)), ("Gone", Decimal(3))], "carrier string, claim decimal(38,2)")
    plan = payments.set_off(proposal, claims)
    got = {r["invoice_id"]: tuple(int(r[c]) for c in ("set_off", "to_pay", "claim_left")) for r in plan.collect()}
    assert got == {2: (60, 0, 40), 3: (0, -5, 40), 1: (40, 30, 0), 4: (0, 8, 0)}
    assert [(r["carrier"], int(r["claim_left"])) for r in payments.unrecovered(plan, claims).collect()] == [("Gone", 3)]


def shuffled_types(plan) -> list[str]:
    """The columns and types of every exchange in a physical plan."""
    own = [plan.schema().simpleString()] if plan.nodeName() == "Exchange" else []
    children = plan.children()
    return own + [types for i in range(children.size()) for types in shuffled_types(children.apply(i))]


def test_segments_count_lines_once_and_shuffle_no_amounts(spark):
    """Made-up lines that come twice each, priced by a card that lists their price twice.

    Only the lower price makes lines 0 to 9 overcharged. They have no payment mode.
    """
    bills = spark.range(20).selectExpr(
        "id AS line_id", "'Aero' AS carrier", "IF(id < 10, NULL, 'COD') AS payment_mode", "CAST(NULL AS boolean) AS delivered",
        "'1kg' AS actual_weight_slab", "IF(id < 10, '2kg', '1kg') AS billed_weight_slab", "'A' AS destination_zone", "'A' AS billed_zone",
        "50.00 AS contracted_rate", "50.00 AS billed_rate", "0.00 AS cod_charge", "0.00 AS rto_charge", "CAST(NULL AS decimal(18,2)) AS misc_charges",
    )
    card = spark.createDataFrame([("Aero", "A", "1kg", 10), ("Aero", "A", "1kg", 90)], "carrier_name string, zone string, weight_slab string, rate int")
    segments = systemic_error_segments(rating.resolve_rates(bills.union(bills), card))
    shuffled = shuffled_types(segments._jdf.queryExecution().executedPlan().executedPlan())
    assert any("line_id" in types for types in shuffled) and not any("decimal" in types for types in shuffled)
    found = segments.where("attributes = 'payment_mode'").select("overbilling_type", "payment_mode", "flagged", "eligible", "usual_rate")
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("Weight Slab Mismatch", "COD", 0, 10, 0.5),
        ("Weight Slab Mismatch", None, 10, 10, 0.5),
    ]
