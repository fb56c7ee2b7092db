"""Declared schemas of the audit's input tables.

Files are always read with these schemas, never inferred, so a carrier file
with a stray column type fails loudly instead of silently changing arithmetic.
Money is ``decimal(18,2)`` rupees; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

FREIGHT_BILLS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("awb_number", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("delivered", T.BooleanType()),
        T.StructField("actual_weight_g", T.IntegerType()),
        T.StructField("actual_weight_slab", T.StringType()),
        T.StructField("billed_weight_slab", T.StringType()),
        T.StructField("destination_zone", T.StringType()),
        T.StructField("billed_zone", T.StringType()),
        T.StructField("contracted_rate", MONEY),
        T.StructField("billed_rate", MONEY),
        T.StructField("cod_charge", MONEY),
        T.StructField("rto_charge", MONEY),
        T.StructField("misc_charges", MONEY),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("billed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# The money columns of a bill line, in table order.
BILL_MONEY_COLUMNS = (
    "contracted_rate",
    "billed_rate",
    "cod_charge",
    "rto_charge",
    "misc_charges",
)

RATE_CARDS = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("weight_slab", T.StringType()),
        T.StructField("rate", MONEY),
    ]
)

# The four columns a pricing lookup needs; any card source is reduced to these.
CARD_COLUMNS = ("carrier_name", "zone", "weight_slab", "rate")

CARRIER_INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("invoice_number", T.StringType()),
        T.StructField("period_start", T.TimestampType()),
        T.StructField("period_end", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payment_terms_days", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

WEIGHT_TIERS = T.StructType(
    [
        T.StructField("tier_id", T.LongType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("weight_slab", T.StringType()),
        T.StructField("lower_g", T.IntegerType()),
        T.StructField("upper_g", T.IntegerType()),
    ]
)

RATE_CARD_FEED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("carrier_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One element of an uploaded JSON card. ``rate`` is read as raw JSON text so a
# non-numeric value can be told apart from a missing one.
CARD_RECORD = T.StructType(
    [
        T.StructField("carrier_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("weight_slab", T.StringType()),
        T.StructField("rate", T.StringType()),
    ]
)

# Money columns of an uploaded wide matrix and the carrier each one stands
# for, in column order.
MATRIX_CARRIER_COLUMNS = (
    ("aravel", "Aravel"),
    ("brisklane", "Brisklane"),
    ("corvid_cargo", "Corvid Cargo"),
    ("dunmore", "Dunmore"),
    ("everfleet", "Everfleet"),
    ("fynbolt_express", "Fynbolt Express"),
)

MATRIX_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("overbilling_type", T.StringType()),
        *[T.StructField(column, MONEY) for column, _ in MATRIX_CARRIER_COLUMNS],
    ]
)

TABLE_SCHEMAS = {
    "freight_bills": FREIGHT_BILLS,
    "rate_cards": RATE_CARDS,
    "carrier_invoices": CARRIER_INVOICES,
    "weight_tiers": WEIGHT_TIERS,
    "rate_card_feed": RATE_CARD_FEED,
    "matrix_uploads": MATRIX_UPLOADS,
}
