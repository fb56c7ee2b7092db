"""Pricing bill lines against a rate card.

Two left equi-joins on (carrier, zone, slab) resolve the contract price at the
true zone (A) and at the billed zone (M), both at the true slab. Matching is
exact text; NULL keys match nothing. A key that appears k times in the card
yields k rows, exactly as a SQL join would, so a duplicated card key is never
hidden; ``operators.quality.rate_card_validation`` reports such keys.

The card is small and fixed per carrier, so it is broadcast after a size check
and both joins reuse the same broadcast; the bill table is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from freightlens.sources.tables import scan_rate_card

RATED_COLUMNS = (
    "line_id",
    "awb_number",
    "carrier",
    "a_rate",
    "m_rate",
    "b_rate",
    "a_from_card",
    "m_from_card",
    "weight_wrong",
    "zone_wrong",
)

# Bill columns that pricing and the line-item rules read.
PRICING_INPUT_COLUMNS = (
    "line_id",
    "awb_number",
    "carrier",
    "payment_mode",
    "delivered",
    "actual_weight_slab",
    "billed_weight_slab",
    "destination_zone",
    "billed_zone",
    "contracted_rate",
    "billed_rate",
    "cod_charge",
    "rto_charge",
    "misc_charges",
)


def _card_side(card: DataFrame, prefix: str, keep: Sequence[Column] = ()) -> DataFrame:
    return card.select(
        F.col("carrier_name").alias(f"{prefix}_carrier"),
        F.col("zone").alias(f"{prefix}_zone"),
        F.col("weight_slab").alias(f"{prefix}_slab"),
        F.col("rate").alias(f"{prefix}_rate"),
        *keep,
    )


def lookup_contract_rate(bills: DataFrame, card: DataFrame, prefix: str = "_ca") -> DataFrame:
    """Left-join the card price at (carrier, true zone, true slab)."""
    side = _card_side(card, prefix)
    cond = (
        (F.col("carrier") == F.col(f"{prefix}_carrier"))
        & (F.col("destination_zone") == F.col(f"{prefix}_zone"))
        & (F.col("actual_weight_slab") == F.col(f"{prefix}_slab"))
    )
    return bills.join(side, cond, "left").drop(f"{prefix}_carrier", f"{prefix}_zone", f"{prefix}_slab")


def lookup_billed_zone_rate(bills: DataFrame, card: DataFrame, prefix: str = "_cm") -> DataFrame:
    """Left-join the card price at (carrier, billed zone, true slab)."""
    side = _card_side(card, prefix)
    cond = (
        (F.col("carrier") == F.col(f"{prefix}_carrier"))
        & (F.col("billed_zone") == F.col(f"{prefix}_zone"))
        & (F.col("actual_weight_slab") == F.col(f"{prefix}_slab"))
    )
    return bills.join(side, cond, "left").drop(f"{prefix}_carrier", f"{prefix}_zone", f"{prefix}_slab")


def resolve_rates(
    bills: DataFrame,
    card: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Price every bill line: A, M, B, card-hit flags and mismatch flags.

    All bill columns are kept, so any report can group by its own keys
    (invoice, month, lane) after pricing. A bill yields
    ``max(1, A matches) × max(1, M matches)`` rows.
    """
    card = bounded_broadcast(scan_rate_card(card), broadcast_rows)
    return _with_prices(lookup_billed_zone_rate(lookup_contract_rate(bills, card), card))


def resolve_rates_in_force(
    bills: DataFrame,
    card: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``resolve_rates`` with a card whose prices change over time.

    Besides the lookup columns, ``card`` has ``valid_from`` and ``valid_until``
    (NULL: still valid). A line only finds prices valid when it was billed, the
    first instant included and the last one not.
    """
    validity = F.col("valid_from"), F.col("valid_until")
    card = bounded_broadcast(scan_rate_card(card, keep=validity), broadcast_rows)

    def lookup(lines: DataFrame, zone: str, prefix: str) -> DataFrame:
        side = _card_side(card, prefix, keep=validity)
        cond = (
            (F.col("carrier") == F.col(f"{prefix}_carrier"))
            & (F.col(zone) == F.col(f"{prefix}_zone"))
            & (F.col("actual_weight_slab") == F.col(f"{prefix}_slab"))
            & (F.col("billed_at") >= F.col("valid_from"))
            & (F.col("valid_until").isNull() | (F.col("billed_at") < F.col("valid_until")))
        )
        used = [c for c in side.columns if c != f"{prefix}_rate"]
        return lines.join(side, cond, "left").drop(*used)

    return _with_prices(lookup(lookup(bills, "destination_zone", "_ca"), "billed_zone", "_cm"))


def _keyed_card(card: DataFrame) -> DataFrame:
    """The card with one row per key and all its prices (NULL ones kept).

    A key's list holds its duplicate card rows only, so it stays as small as
    the card itself.
    """
    return card.groupBy("carrier_name", "zone", "weight_slab").agg(
        F.collect_list(F.struct(F.col("rate").alias("rate"))).alias("rates")
    )


def _keyed_side(keyed: DataFrame, prefix: str) -> DataFrame:
    return keyed.select(
        F.col("carrier_name").alias(f"{prefix}_carrier"),
        F.col("zone").alias(f"{prefix}_zone"),
        F.col("weight_slab").alias(f"{prefix}_slab"),
        F.col("rates").alias(f"{prefix}_rates"),
    )


def resolve_rates_marked(
    bills: DataFrame,
    card: DataFrame,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``resolve_rates`` plus ``first_of_line``: true on exactly one priced row
    of every bill row.

    The card is reduced to one row per key holding the list of its prices,
    joined on unique keys, and the lists are exploded. The result has the
    same rows as ``resolve_rates``; the marker lets one pass count bill rows
    (lines, billed amounts) and priced rows (findings) together.
    """
    keyed = bounded_broadcast(_keyed_card(scan_rate_card(card)), broadcast_rows)
    a_side = _keyed_side(keyed, "_ca")
    m_side = _keyed_side(keyed, "_cm")
    joined = bills.join(
        a_side,
        (F.col("carrier") == F.col("_ca_carrier"))
        & (F.col("destination_zone") == F.col("_ca_zone"))
        & (F.col("actual_weight_slab") == F.col("_ca_slab")),
        "left",
    ).join(
        m_side,
        (F.col("carrier") == F.col("_cm_carrier"))
        & (F.col("billed_zone") == F.col("_cm_zone"))
        & (F.col("actual_weight_slab") == F.col("_cm_slab")),
        "left",
    )
    exploded = (
        joined.select("*", F.posexplode_outer("_ca_rates").alias("_ca_pos", "_ca_hit"))
        .select("*", F.posexplode_outer("_cm_rates").alias("_cm_pos", "_cm_hit"))
        .withColumns(
            {
                "_ca_rate": F.col("_ca_hit.rate"),
                "_cm_rate": F.col("_cm_hit.rate"),
                "first_of_line": (F.coalesce(F.col("_ca_pos"), F.lit(0)) == 0)
                & (F.coalesce(F.col("_cm_pos"), F.lit(0)) == 0),
            }
        )
    )
    helper = [c for c in exploded.columns if c.startswith(("_ca_", "_cm_")) and c not in ("_ca_rate", "_cm_rate")]
    return _with_prices(exploded.drop(*helper))


def _with_prices(priced: DataFrame) -> DataFrame:
    flags = rules.mismatch_flags()
    return priced.withColumns(
        {
            "a_rate": F.coalesce(F.col("_ca_rate"), F.col("contracted_rate")),
            "m_rate": F.coalesce(F.col("_cm_rate"), F.col("billed_rate")),
            "b_rate": F.col("billed_rate"),
            "a_from_card": F.col("_ca_rate").isNotNull(),
            "m_from_card": F.col("_cm_rate").isNotNull(),
            **flags,
        }
    ).drop("_ca_rate", "_cm_rate")


def rated_shipments(rated: DataFrame) -> DataFrame:
    """The published pricing columns of a rated frame."""
    return rated.select(*RATED_COLUMNS)
