"""Card versions from the upload feed: the current card and version diffs.

Both work on loaded records (see ``sources.rate_card_json``) keyed by the
uploading carrier and version. The per-carrier version list is tiny, so it
is computed once and joined back; no window ever holds a carrier's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.sizing import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def current_card(records: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Records of each uploader's newest version that has any readable record.

    Documents that failed to load do not count; duplicate keys within a
    version are kept.
    """
    newest = records.groupBy("feed_carrier").agg(F.max("version").alias("version"))
    out = records.join(bounded_broadcast(newest, broadcast_rows), ["feed_carrier", "version"])
    return out.select("carrier_name", "version", "zone", "weight_slab", "rate")


def dated_card(records: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every record that was ever current, with the time for which it was.

    A record is valid from its upload (``valid_from``) until a higher readable
    version of the same uploader arrives (``valid_until``, NULL if none has). A
    record that arrives after a higher version is never current. At any instant
    the valid records are what ``current_card`` gives for the uploads until then.
    """
    uploads = records.groupBy("feed_carrier", "version").agg(F.min("received_at").alias("arrived"))
    higher = Window.partitionBy("feed_carrier").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
    ends = uploads.select("feed_carrier", "version", F.min("arrived").over(higher).alias("valid_until"))
    dated = records.join(bounded_broadcast(ends, broadcast_rows), ["feed_carrier", "version"])
    return dated.where(F.col("valid_until").isNull() | (F.col("received_at") < F.col("valid_until"))).select(
        "carrier_name", "version", "zone", "weight_slab", "rate", F.col("received_at").alias("valid_from"), "valid_until"
    )


def version_diff(records: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Keys added, removed or re-priced between consecutive loaded versions.

    Keys are (zone, weight_slab), exact text. Each version with a lower
    loaded version is compared with the highest such version.
    """
    versions = records.select("feed_carrier", "version").distinct()
    w = Window.partitionBy("feed_carrier").orderBy("version")
    pairs = bounded_broadcast(
        versions.withColumn("prev_version", F.lag("version").over(w)).where(
            F.col("prev_version").isNotNull()
        ),
        broadcast_rows,
    )
    keyed = records.select("feed_carrier", "version", "zone", "weight_slab", "rate")
    new = keyed.join(pairs, ["feed_carrier", "version"]).withColumnRenamed("rate", "new_rate")
    old = (
        keyed.withColumnRenamed("version", "prev_version")
        .join(pairs, ["feed_carrier", "prev_version"])
        .withColumnRenamed("rate", "old_rate")
    )
    both = new.join(old, ["feed_carrier", "version", "prev_version", "zone", "weight_slab"], "full_outer")
    change = (
        F.when(F.col("old_rate").isNull() & F.col("new_rate").isNotNull(), F.lit("added"))
        .when(F.col("new_rate").isNull() & F.col("old_rate").isNotNull(), F.lit("removed"))
        .when(~F.col("old_rate").eqNullSafe(F.col("new_rate")), F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            F.col("feed_carrier").alias("carrier_name"),
            "version",
            "prev_version",
            "zone",
            "weight_slab",
            "change",
            "old_rate",
            "new_rate",
        )
    )
