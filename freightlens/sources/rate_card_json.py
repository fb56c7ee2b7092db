"""Uploaded rate cards: JSON documents → flat card records plus a quarantine.

Each feed row carries one carrier's card version as a JSON array of
``{"carrier_name", "zone", "weight_slab", "rate"}`` objects. Documents are
parsed with Spark's VARIANT functions: ``try_parse_json`` yields NULL for an
empty or malformed payload, and ``schema_of_variant`` tells a JSON number
from a string such as ``"N/A"``, which a plain schema-on-read would coerce.
Text values are kept verbatim (no trimming or case change).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that mean "the JSON value is a number".
NUMERIC_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

RECORD_COLUMNS = ("doc_id", "version", "carrier_name", "zone", "weight_slab", "rate")


def _text(element: Column, field: str) -> Column:
    return F.try_variant_get(element, f"$.{field}", "string")


def parse_rate_card_feed(feed: DataFrame) -> DataFrame:
    """Every document element with a ``status`` of ``loaded`` or ``quarantined``.

    Columns: doc_id, feed_carrier (the uploader), version, received_at,
    element (position in the array, NULL for a document-level failure),
    carrier_name, zone, weight_slab, rate, status, reason.
    """
    doc = feed.select(
        "doc_id",
        F.col("carrier_name").alias("feed_carrier"),
        "version",
        "received_at",
        F.try_parse_json("payload").alias("_doc"),
    ).withColumn("_arr", F.try_variant_get("_doc", "$", "array<variant>"))

    bad_docs = doc.where(F.col("_arr").isNull()).select(
        "doc_id",
        "feed_carrier",
        "version",
        "received_at",
        F.lit(None).cast("int").alias("element"),
        *[F.lit(None).cast("string").alias(c) for c in ("carrier_name", "zone", "weight_slab")],
        F.lit(None).cast("decimal(18,2)").alias("rate"),
        F.lit("quarantined").alias("status"),
        F.when(F.col("_doc").isNull(), F.lit("payload is empty or not valid JSON"))
        .otherwise(F.lit("payload is not a JSON array"))
        .alias("reason"),
    )

    elements = doc.where(F.col("_arr").isNotNull()).select(
        "doc_id", "feed_carrier", "version", "received_at", F.posexplode("_arr").alias("element", "_el")
    )
    rate_type = F.schema_of_variant(F.try_variant_get("_el", "$.rate", "variant"))
    is_number = F.coalesce(rate_type.rlike(NUMERIC_VARIANT_TYPES), F.lit(False))
    is_object = F.coalesce(F.schema_of_variant("_el").startswith("OBJECT"), F.lit(False))
    good = is_object & is_number
    records = elements.select(
        "doc_id",
        "feed_carrier",
        "version",
        "received_at",
        F.col("element").cast("int").alias("element"),
        _text(F.col("_el"), "carrier_name").alias("carrier_name"),
        _text(F.col("_el"), "zone").alias("zone"),
        _text(F.col("_el"), "weight_slab").alias("weight_slab"),
        F.when(good, F.try_variant_get("_el", "$.rate", "decimal(18,2)")).alias("rate"),
        F.when(good, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(~is_object, F.lit("element is not a JSON object"))
        .when(~is_number, F.lit("rate is not a JSON number"))
        .alias("reason"),
    )
    return records.unionByName(bad_docs)


def loaded_records(parsed: DataFrame) -> DataFrame:
    """The readable card records, keeping the uploader as ``feed_carrier``."""
    return parsed.where(F.col("status") == "loaded")


def load_rate_card_json(parsed: DataFrame) -> DataFrame:
    """The flat card records: doc_id, version, carrier_name, zone, slab, rate."""
    return loaded_records(parsed).select(*RECORD_COLUMNS)


def read_rate_card_json(spark, path: str, multi_line: bool = True) -> DataFrame:
    """Read flat JSON card records (one object per record) from files.

    For cards kept as plain JSON files rather than feed documents; the
    schema is declared, never inferred.
    """
    return (
        spark.read.schema("carrier_name string, zone string, weight_slab string, rate decimal(18,2)")
        .option("multiLine", str(multi_line).lower())
        .json(path)
    )
