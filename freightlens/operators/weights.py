"""Deriving the true weight slab from measured weight and carrier tiers.

A tier fits when ``lower_g < weight <= upper_g`` for the bill's carrier. The
tier table is small (a handful of slabs per carrier), so it is broadcast after
a size check and the range join runs as a broadcast hash join on carrier with
the bounds as a join filter; bills are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def with_assigned_slab(
    bills: DataFrame, tiers: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Every bill column plus ``assigned_slab``: one row per fitting tier, or
    one row with NULL when no tier fits."""
    side = bounded_broadcast(
        tiers.select(
            F.col("carrier_name").alias("_t_carrier"),
            F.col("weight_slab").alias("assigned_slab"),
            F.col("lower_g").alias("_t_lower"),
            F.col("upper_g").alias("_t_upper"),
        ),
        broadcast_rows,
    )
    cond = (
        (F.col("carrier") == F.col("_t_carrier"))
        & (F.col("actual_weight_g") > F.col("_t_lower"))
        & (F.col("actual_weight_g") <= F.col("_t_upper"))
    )
    return bills.join(side, cond, "left").drop("_t_carrier", "_t_lower", "_t_upper")


def assign_weight_slab(
    bills: DataFrame, tiers: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One row per fitting tier (``assigned_slab``), or one with NULL if none.

    Overlapping tiers give a line several rows. ``label_agrees`` compares the
    assigned slab with the billed true-slab label exactly.
    """
    joined = with_assigned_slab(bills, tiers, broadcast_rows)
    return joined.select(
        "line_id",
        "carrier",
        "actual_weight_g",
        "actual_weight_slab",
        "assigned_slab",
        (F.col("assigned_slab") == F.col("actual_weight_slab")).alias("label_agrees"),
    )


def weight_verified_bills(
    bills: DataFrame, tiers: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Bills whose true slab is the tier that fits the measured weight.

    The labelled true slab is kept where no tier fits (no weight, no tiers
    for the carrier, weight outside every tier); overlapping tiers give one
    line per fitting tier, as in ``assign_weight_slab``.
    """
    assigned = with_assigned_slab(bills, tiers, broadcast_rows)
    return assigned.withColumn(
        "actual_weight_slab", F.coalesce(F.col("assigned_slab"), F.col("actual_weight_slab"))
    ).drop("assigned_slab")


def slab_label_disagreement(assigned: DataFrame) -> DataFrame:
    """Per carrier: rows, rows with no tier, rows whose label disagrees."""
    return assigned.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("assigned_slab").isNull(), 1)).alias("unassigned"),
        F.count(F.when(~F.col("label_agrees"), 1)).alias("disagreeing"),
    )
