"""Laws that hold for any bills and any card with unique keys.

Bills and cards are generated; carrier, zone and slab names are made up.
"""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.operators import line_items, rating, reports
from freightlens.sources import schemas
from freightlens.sources.tables import scan_shipments

CARRIERS = ["C1", "C2", "C3"]
ZONES = ["Z0", "Z1", "Z2"]
SLABS = ["S0", "S1"]

money = st.integers(min_value=-5000, max_value=30000).map(lambda p: Decimal(p).scaleb(-2))
positive = st.integers(min_value=0, max_value=30000).map(lambda p: Decimal(p).scaleb(-2))


def bill(complete: bool):
    label = (lambda xs: st.sampled_from(xs)) if complete else (lambda xs: st.sampled_from(xs + [None]))
    rate = positive if complete else st.one_of(st.none(), positive)
    return st.tuples(
        st.sampled_from(CARRIERS),
        st.sampled_from(["Prepaid", "COD", "prepaid", None]),
        st.sampled_from([True, False, None]),
        label(SLABS),
        label(SLABS),
        label(ZONES),
        label(ZONES),
        rate,
        rate,
        st.one_of(st.none(), money),
        st.one_of(st.none(), money),
        st.one_of(st.none(), money),
    )


card_rows = st.dictionaries(
    st.tuples(st.sampled_from(CARRIERS), st.sampled_from(ZONES), st.sampled_from(SLABS)),
    st.one_of(st.none(), positive),
    max_size=18,
)


def _frames(spark, bills, card):
    data = [
        (i + 1, None, f"W{i}", c, pm, dl, None, aws, bws, dz, bz, cr, br, cod, rto, misc, None, None, None, None)
        for i, (c, pm, dl, aws, bws, dz, bz, cr, br, cod, rto, misc) in enumerate(bills)
    ]
    b = scan_shipments(spark.createDataFrame(data, schemas.FREIGHT_BILLS))
    k = spark.createDataFrame(
        [(i + 1, c, z, s, r) for i, ((c, z, s), r) in enumerate(card.items())], schemas.RATE_CARDS
    )
    return b, k


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(bills=st.lists(bill(False), min_size=1, max_size=25), card=card_rows)
def test_policy_laws(spark, bills, card):
    b, k = _frames(spark, bills, card)
    rated = rating.resolve_rates(b, k)
    assert rated.count() == len(bills)

    items = line_items.with_exclusive_amounts(rated)
    freight = ["weight_slab_overbilling", "zone_overbilling", "weight_and_zone_overbilling"]
    nonzero = sum(F.when(F.col(c) != 0, 1).otherwise(0) for c in freight)
    assert items.where(nonzero > 1).count() == 0
    assert items.where(F.least(*[F.col(c) for c in rules.EXCLUSIVE_COLUMNS]) < 0).count() == 0

    report_total = reports.carrier_overbilling(rated).agg(F.sum("total_overbilling")).first()[0]
    findings = line_items.findings_ledger(rated)
    findings_total = findings.agg(F.sum("amount")).first()[0] or Decimal("0.00")
    matrix_total = (
        reports.overbilling_matrix(findings, CARRIERS).agg(F.sum("Total Overbilling")).first()[0]
        or Decimal("0.00")
    )
    assert report_total == findings_total == matrix_total

    s = reports.reconciliation_summary(rated).first()
    assert s.total_overcharge >= report_total
    assert s.net_amount_owed == s.total_overcharge - s.total_undercharge


@SETTINGS
@given(bills=st.lists(bill(True), min_size=1, max_size=25), card=card_rows)
def test_split_net_equals_signed_total_without_null_deltas(spark, bills, card):
    b, k = _frames(spark, bills, card)
    rated = rating.resolve_rates(b, k)
    signed = reports.carrier_signed_audit(rated).agg(F.sum("total_overcharge")).first()[0]
    net = reports.reconciliation_summary(rated).first().net_amount_owed
    assert signed == net


@SETTINGS
@given(bills=st.lists(bill(False), min_size=1, max_size=30), card=card_rows)
def test_partitioning_does_not_change_reports(spark, bills, card):
    b, k = _frames(spark, bills, card)
    one = reports.carrier_overbilling_report(rating.resolve_rates(b.repartition(1), k)).collect()
    many = reports.carrier_overbilling_report(rating.resolve_rates(b.repartition(7), k)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
