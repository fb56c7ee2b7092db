"""Estimates are within their stated error of the exact answer."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from freightlens.operators import line_items, quality, reports
from freightlens.plans import audit, checks, dashboard


def test_quantiles_are_group_values_within_one_percent_rank(spark, sf001):
    got = {r.carrier: r for r in checks.approx_overbilling_quantiles(spark, sf001).collect()}
    items = line_items.with_exclusive_amounts(audit.priced_bills(spark, sf001)).where(
        F.col("total_overbilling") > 0
    )
    values = defaultdict(list)
    for r in items.select("carrier", "total_overbilling").collect():
        values[r.carrier].append(float(r.total_overbilling))
    assert set(got) == set(values)
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[carrier].lines == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[carrier], name)
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (carrier, name)


def test_distinct_waybills_within_five_percent(spark, sf001):
    got = {r.carrier: r for r in checks.approx_distinct_awbs(spark, sf001).collect()}
    bills = audit.AuditTables(spark, sf001).bills().where(~quality.blank(F.col("awb_number")))
    exact = {
        r.carrier: (r.lines, r.d)
        for r in bills.groupBy("carrier").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("awb_number").alias("d")).collect()
    }
    assert set(got) == set(exact)
    for carrier, (lines, d) in exact.items():
        assert got[carrier].lines == lines
        assert abs(got[carrier].distinct_awbs - d) <= max(1, 0.05 * d)


def test_sampled_report_estimates_the_whole_report(spark, sf001):
    est = checks.sampled_carrier_overbilling(spark, sf001).agg(F.sum("est_total_overbilling")).first()[0]
    exact = reports.carrier_overbilling(audit.priced_bills(spark, sf001)).agg(F.sum("total_overbilling")).first()[0]
    assert abs(est - exact) <= Decimal("0.15") * exact
    again = checks.sampled_carrier_overbilling(spark, sf001).agg(F.sum("est_total_overbilling")).first()[0]
    assert again == est


def test_matrix_csv_round_trip(spark, sf001):
    back = dashboard.matrix_csv_export(spark, sf001).collect()
    table = {r.overbilling_type: r for r in dashboard.filtered_matrix(spark, sf001).collect()}
    assert back and list(back[0].asDict()) == ["Overbilling Type", "Brisklane", "Dunmore", "Fynbolt Express", "Total"]
    for row in back:
        src = table[row["Overbilling Type"]]
        for c in ("Brisklane", "Dunmore", "Fynbolt Express", "Total"):
            assert Decimal(row[c]) == src[c]
    assert len(back) == len(table) - 1
