"""Readers for the audit tables of a folder, always with declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. The
readers only declare the plan; Catalyst prunes columns and pushes filters into
the scans of whatever the downstream report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.sources import schemas


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one audit table of ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(table_path(folder, table))


def scan_shipments(bills: DataFrame, money_scale: int = 2) -> DataFrame:
    """Cast a bill source to the audit's types; money to ``decimal(18, scale)``.

    Extra columns pass through untouched, so callers can carry their own keys
    (invoice, month, lane) through every report.
    """
    money = T.DecimalType(18, money_scale)
    out = []
    for field in schemas.FREIGHT_BILLS.fields:
        if field.name not in bills.columns:
            continue
        target = money if field.name in schemas.BILL_MONEY_COLUMNS else field.dataType
        out.append(F.col(field.name).cast(target).alias(field.name))
    known = {f.name for f in schemas.FREIGHT_BILLS.fields}
    out.extend(F.col(c) for c in bills.columns if c not in known)
    return bills.select(*out)


def scan_rate_card(card: DataFrame, money_scale: int = 2, keep: Sequence[Column] = ()) -> DataFrame:
    """Reduce any card source to the four lookup columns, rate as decimal, and those in ``keep``."""
    return card.select(
        F.col("carrier_name").cast("string").alias("carrier_name"),
        F.col("zone").cast("string").alias("zone"),
        F.col("weight_slab").cast("string").alias("weight_slab"),
        F.col("rate").cast(T.DecimalType(18, money_scale)).alias("rate"),
        *keep,
    )


class AuditTables:
    """The audit tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def bills(self) -> DataFrame:
        return scan_shipments(self.read("freight_bills"))

    def rate_cards(self) -> DataFrame:
        return self.read("rate_cards")

    def card(self) -> DataFrame:
        return scan_rate_card(self.rate_cards())

    def invoices(self) -> DataFrame:
        return self.read("carrier_invoices")

    def weight_tiers(self) -> DataFrame:
        return self.read("weight_tiers")

    def rate_card_feed(self) -> DataFrame:
        return self.read("rate_card_feed")

    def matrix_uploads(self) -> DataFrame:
        return self.read("matrix_uploads")
