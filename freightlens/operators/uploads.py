"""Uploaded category × carrier matrices as cells, and their headline figures.

An uploaded matrix has one row per category and one money column per carrier.
It is turned into long cells with one ``inline`` over an array of
(carrier, amount) structs, so the same dashboard views serve uploads and
findings computed from bills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY
from freightlens.sources.schemas import MATRIX_CARRIER_COLUMNS


def load_wide_matrix(
    wide: DataFrame,
    carrier_columns: Sequence[tuple[str, str]] = MATRIX_CARRIER_COLUMNS,
    keys: Sequence[str] = ("upload_id",),
) -> DataFrame:
    """Wide matrix → ``(keys…, overbilling_type, carrier, amount)`` cells.

    ``carrier_columns`` pairs each money column with the carrier it stands
    for. NULL cells are kept as NULL; labels are kept verbatim.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("carrier"), F.col(column).alias("amount"))
            for column, name in carrier_columns
        ]
    )
    return wide.select(*keys, "overbilling_type", F.inline(pairs))


def _ordered_carriers(carrier_columns: Sequence[tuple[str, str]]):
    return [name for _, name in carrier_columns]


def upload_kpis(
    cells: DataFrame,
    carrier_columns: Sequence[tuple[str, str]] = MATRIX_CARRIER_COLUMNS,
) -> DataFrame:
    """Per upload, with everything selected: gross and the top carrier.

    A tie for the top goes to the later carrier in column order; ``N/A`` with
    0 when the largest carrier total is not above 0.
    """
    order = F.array(*[F.lit(c) for c in _ordered_carriers(carrier_columns)])
    per_carrier = cells.groupBy("upload_id", "carrier").agg(F.sum("amount").alias("total"))
    ranked = per_carrier.withColumn("pos", F.array_position(order, F.col("carrier")))
    agg = ranked.groupBy("upload_id").agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL_MONEY).alias("gross"),
        F.max(F.when(F.col("total").isNotNull(), F.struct("total", "pos", "carrier"))).alias("best"),
    )
    positive = F.col("best.total") > 0
    return agg.select(
        "upload_id",
        "gross",
        F.when(positive, F.col("best.carrier")).otherwise(F.lit("N/A")).alias("top_carrier"),
        F.when(positive, F.col("best.total")).otherwise(F.lit(0)).cast(TOTAL_MONEY).alias("top_amount"),
    )


def upload_category_shares(cells: DataFrame) -> DataFrame:
    """Per upload and label as written: amount, share of the upload's gross
    (one decimal, see ``rules.share_percent``) and rank within the upload."""
    per_type = cells.groupBy("upload_id", "overbilling_type").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_MONEY).alias("amount")
    )
    per_upload = Window.partitionBy("upload_id")
    gross = F.sum("amount").over(per_upload)
    rank = Window.partitionBy("upload_id").orderBy(F.desc("amount"), F.asc("overbilling_type"))
    return per_type.select(
        "upload_id",
        "overbilling_type",
        "amount",
        rules.share_percent(F.col("amount"), gross).alias("share_pct"),
        F.row_number().over(rank).cast("int").alias("position"),
    )


def driver_order_key(amount: str = "amount", label: str = "overbilling_type"):
    """Sort key whose minimum is the largest amount, ties going to the label
    earlier in the fixed order, unknown labels after it by text."""
    pos = F.coalesce(rules.category_label_position(F.col(label)), F.lit(len(rules.CATEGORY_LABELS) + 1))
    return F.struct((-F.col(amount)).alias("neg"), pos.alias("pos"), F.col(label).alias("label"))


def upload_carrier_drivers(cells: DataFrame) -> DataFrame:
    """Per upload and carrier, the category with the largest non-NULL cell."""
    best = (
        cells.where(F.col("amount").isNotNull())
        .groupBy("upload_id", "carrier")
        .agg(F.min_by(F.struct("overbilling_type", "amount"), driver_order_key()).alias("best"))
    )
    return best.select(
        "upload_id",
        "carrier",
        F.col("best.overbilling_type").alias("overbilling_type"),
        F.col("best.amount").cast("decimal(18,2)").alias("amount"),
    )
