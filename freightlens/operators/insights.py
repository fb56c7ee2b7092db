"""Findings analysis: category shares, primary drivers, rule incidence, lanes.

All of these read priced lines or findings once and aggregate; the few
windows run over already-aggregated rows (one per category or carrier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import LINE_MONEY, TOTAL_MONEY
from freightlens.operators import line_items
from freightlens.operators.uploads import driver_order_key


def category_share(findings: DataFrame) -> DataFrame:
    """Per category: amount, share of all findings (one decimal) and rank.

    Accepts the findings ledger or cells already summed from it.

    Rank is by amount, ties by the fixed label order.
    """
    per_type = findings.groupBy("overbilling_type").agg(
        rules.exact_sum(F.col("amount")).alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy())
    pos = rules.category_label_position(F.col("overbilling_type"))
    rank = Window.orderBy(F.desc("amount"), pos.asc_nulls_last(), F.asc("overbilling_type"))
    return per_type.select(
        "overbilling_type",
        "amount",
        rules.share_percent(F.col("amount"), total).alias("share_pct"),
        F.row_number().over(rank).cast("int").alias("position"),
    )


def carrier_primary_driver(findings: DataFrame) -> DataFrame:
    """Each carrier's largest category (ties: earlier label) and its sum.

    Accepts the findings ledger or cells already summed from it.
    """
    cells = findings.groupBy("carrier", "overbilling_type").agg(
        rules.exact_sum(F.col("amount")).alias("amount")
    )
    best = cells.groupBy("carrier").agg(
        F.min_by(F.struct("overbilling_type", "amount"), driver_order_key()).alias("best")
    )
    return best.select(
        "carrier",
        F.col("best.overbilling_type").alias("overbilling_type"),
        F.col("best.amount").alias("amount"),
    )


def rule_counts(items: DataFrame, *keys: str | Column) -> DataFrame:
    """Flagged and eligible lines of each category by ``keys``.

    ``items`` has the exclusive amounts beside the bill columns.

    Eligible lines are prepaid ones for the COD rule, delivered ones for the
    RTO rule and all lines otherwise. One aggregation computes all twelve
    counts; ``inline`` then turns them into six rows per group.
    """
    eligible = {
        "cod_overbilling": F.col("payment_mode") == F.lit(rules.PREPAID),
        "rto_overbilling": F.col("delivered"),
    }
    aggs = []
    for r in rules.exclusive_rules():
        aggs.append(F.count(F.when(F.col(r.column) > 0, 1)).alias(f"f_{r.column}"))
        cond = eligible.get(r.column)
        aggs.append(
            (F.count(F.when(cond, 1)) if cond is not None else F.count(F.lit(1))).alias(f"e_{r.column}")
        )
    counts = items.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(r.label).alias("overbilling_type"),
                F.col(f"f_{r.column}").alias("flagged"),
                F.col(f"e_{r.column}").alias("eligible"),
            )
            for r in rules.exclusive_rules()
        ]
    )
    return counts.select(*counts.columns[: len(keys)], F.inline(rows))


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def violation_incidence(rated: DataFrame) -> DataFrame:
    """Per carrier and category: flagged lines over eligible lines."""
    return rule_counts(line_items.with_exclusive_amounts(rated), "carrier").withColumn("rate", _share("flagged", "eligible"))


# Standard deviations above the usual rate from which a rate is no chance.
CONTROL_LIMIT = 3
# Rates that differ by less are the same; the limit is a rounded number.
SAME_RATE = 1e-9


def with_control_limit(counts: DataFrame) -> DataFrame:
    """Add ``rate``, ``upper_limit`` and ``alarm`` to counts with a ``usual_rate``.

    The limit is that of a p-chart: with so few or so many eligible lines, a rate
    above it is next to impossible if nothing has changed.
    """
    usual = F.col("usual_rate")
    limit = usual + CONTROL_LIMIT * F.sqrt(usual * (1 - usual) / F.col("eligible"))
    return counts.withColumns({"rate": _share("flagged", "eligible"), "upper_limit": limit}).withColumn(
        "alarm", F.col("rate") - F.col("upper_limit") > SAME_RATE
    )


def violation_control_chart(rated: DataFrame) -> DataFrame:
    """Weeks in which a rule fired for a carrier far more often than is usual for it.

    Lines are first counted by carrier, category and week, so the window that
    finds the usual rate runs over one row per week.
    """
    week = F.trunc(rules.utc_date(F.col("billed_at")), "week").alias("week")
    weekly = rule_counts(line_items.with_exclusive_amounts(rated), "carrier", week)
    whole = Window.partitionBy("carrier", "overbilling_type")
    usual = F.sum("flagged").over(whole) / F.sum("eligible").over(whole)
    return with_control_limit(weekly.where("eligible > 0").withColumn("usual_rate", usual)).select(
        "carrier", "overbilling_type", "week", "flagged", "eligible", "rate", "usual_rate", "upper_limit", "alarm"
    )


# What a segment of shipments can have in common.
SEGMENT_ATTRIBUTES = ("payment_mode", "delivered", "destination_zone", "actual_weight_slab")
# Violations that a segment must be expected to have before its rate says anything.
EXPECTED_VIOLATIONS = 5


def systemic_error_segments(rated: DataFrame) -> DataFrame:
    """Kinds of shipment for which a rule fires more often than usual for the carrier.

    A segment fixes one or more attributes; NULL is a value like any other.
    Re-delivered copies count once, and a line is flagged if any of its priced
    rows is. To tell copies, each line is shuffled once, with its flags instead of
    its amounts. Lines are counted by all attributes first, so only those counts are
    added up once for each choice of attributes.
    """
    flags = [F.bool_or(F.col(c) > 0).cast("int").alias(c) for c in rules.EXCLUSIVE_COLUMNS]
    lines = line_items.with_exclusive_amounts(rated).groupBy("line_id", "carrier", *SEGMENT_ATTRIBUTES).agg(*flags)
    counts = rule_counts(lines, "carrier", *SEGMENT_ATTRIBUTES)
    fixed = [F.col("choice").bitwiseAND(1 << i) != 0 for i in range(len(SEGMENT_ATTRIBUTES))]
    choices = F.sequence(F.lit(0), F.lit(2 ** len(SEGMENT_ATTRIBUTES) - 1))
    segments = (
        counts.withColumn("choice", F.explode(choices))
        .withColumns({c: F.when(is_fixed, F.col(c)) for c, is_fixed in zip(SEGMENT_ATTRIBUTES, fixed)})
        .groupBy("carrier", "overbilling_type", "choice", *SEGMENT_ATTRIBUTES)
        .agg(F.sum("flagged").alias("flagged"), F.sum("eligible").alias("eligible"))
    )
    whole = segments.where("choice = 0").select(
        "carrier", "overbilling_type", F.col("flagged").alias("all_flagged"), F.col("eligible").alias("all_eligible")
    )
    expected = F.col("eligible") * F.col("all_flagged") >= EXPECTED_VIOLATIONS * F.col("all_eligible")
    told = segments.where("choice > 0 AND eligible > 0").join(whole, ["carrier", "overbilling_type"]).where(expected)
    names = F.concat_ws(",", *[F.when(is_fixed, F.lit(c)) for c, is_fixed in zip(SEGMENT_ATTRIBUTES, fixed)])
    told = told.withColumns({"attributes": names, "usual_rate": _share("all_flagged", "all_eligible")})
    return with_control_limit(told).select(
        "carrier", "overbilling_type", "attributes", *SEGMENT_ATTRIBUTES, "flagged", "eligible", "rate", "usual_rate", "upper_limit", "alarm"
    )


def cap_misc_charges(bills: DataFrame, cap: float | str = "0.00") -> DataFrame:
    """Re-price misc surcharges under a per-shipment cap, per carrier.

    ``allowed`` is the cap where the charge exceeds it, else the charge
    (credits stay); at cap 0 the saving equals the positive misc charges.
    """
    cap_col = F.lit(cap).cast(LINE_MONEY)
    misc = F.col("misc_charges")
    allowed = F.when(misc > cap_col, cap_col).otherwise(misc)
    sums = bills.groupBy("carrier").agg(
        F.coalesce(rules.exact_sum(misc), F.lit(0).cast(TOTAL_MONEY)).alias("billed"),
        F.coalesce(rules.exact_sum(allowed), F.lit(0).cast(TOTAL_MONEY)).alias("allowed"),
    )
    return sums.withColumn("saving", (F.col("billed") - F.col("allowed")).cast(TOTAL_MONEY))


def _sums(items: DataFrame, columns) -> list:
    return [rules.exact_sum(F.col(c)).alias(c) for c in columns]


def zone_lane_overbilling(rated: DataFrame) -> DataFrame:
    """Lines and overbilling by (true zone, billed zone), both non-NULL."""
    items = line_items.with_exclusive_amounts(rated).where(
        F.col("destination_zone").isNotNull() & F.col("billed_zone").isNotNull()
    )
    return items.groupBy("destination_zone", "billed_zone").agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums(items, ("zone_overbilling", "weight_and_zone_overbilling", "total_overbilling")),
    )


def weight_slab_transitions(rated: DataFrame) -> DataFrame:
    """Lines and overbilling by (true slab, billed slab), both non-NULL."""
    items = line_items.with_exclusive_amounts(rated).where(
        F.col("actual_weight_slab").isNotNull() & F.col("billed_weight_slab").isNotNull()
    )
    return items.groupBy("actual_weight_slab", "billed_weight_slab").agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums(items, ("weight_slab_overbilling", "weight_and_zone_overbilling", "total_overbilling")),
    )


def payment_mode_fee_audit(bills: DataFrame) -> DataFrame:
    """Fee exposure by carrier, payment mode and delivery outcome as billed."""
    gated = line_items.with_payout_gate(bills)
    zero = F.lit(0).cast(TOTAL_MONEY)
    return gated.groupBy("carrier", "payment_mode", "delivered").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(rules.exact_sum(F.col("cod_charge")), zero).alias("cod_total"),
        rules.exact_sum(F.col("cod_fee")).alias("cod_flagged"),
        F.coalesce(rules.exact_sum(F.col("rto_charge")), zero).alias("rto_total"),
        rules.exact_sum(F.col("rto_fee")).alias("rto_flagged"),
    )


def overbilling_rollup(findings: DataFrame) -> DataFrame:
    """Findings at three levels: (carrier, category), carrier, grand total.

    Findings are summed per carrier and category first, so only those few rows
    are rolled up. Without findings there is still a grand total, of 0 findings
    and no amount.
    """
    cells = findings.groupBy("carrier", "overbilling_type").agg(
        F.count(F.lit(1)).alias("findings"), rules.exact_sum(F.col("amount")).alias("amount")
    )
    nothing = findings.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("carrier"),
        F.lit(None).cast("string").alias("overbilling_type"),
        F.lit(0).cast("bigint").alias("findings"),
        F.lit(None).cast(TOTAL_MONEY).alias("amount"),
    )
    rolled = cells.unionByName(nothing).rollup("carrier", "overbilling_type").agg(
        F.grouping_id("carrier", "overbilling_type").alias("_gid"),
        F.sum("findings").alias("findings"),
        rules.exact_sum(F.col("amount")).alias("amount"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("cell"))
        .when(F.col("_gid") == 1, F.lit("carrier"))
        .otherwise(F.lit("all"))
    )
    out = rolled.select(level.alias("level"), "carrier", "overbilling_type", "findings", "amount")
    return out.where((F.col("level") == "all") | (F.col("findings") > 0))
