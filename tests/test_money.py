"""Rupee statement text: Indian digit grouping and signs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freightlens.functions import money

CASES = [
    ("0.00", "₹0.00"),
    ("5.10", "₹5.10"),
    ("999.00", "₹999.00"),
    ("1000.00", "₹1,000.00"),
    ("99999.99", "₹99,999.99"),
    ("100000.00", "₹1,00,000.00"),
    ("1234567.50", "₹12,34,567.50"),
    ("123456789012.34", "₹1,23,45,67,89,012.34"),
    ("-434.16", "₹-434.16"),
    ("-14003.91", "₹-14,003.91"),
]


@pytest.mark.parametrize("amount,text", CASES)
def test_indian_grouping(spark, amount, text):
    df = spark.createDataFrame([(Decimal(amount),)], "a decimal(38,2)")
    got = df.select(money.rupees(F.col("a"))).first()[0]
    assert got == text


def test_label(spark):
    df = spark.createDataFrame([("Aravel", Decimal("3445.11"))], "c string, a decimal(38,2)")
    assert df.select(money.labelled(F.col("c"), F.col("a"))).first()[0] == "Aravel (₹3,445.11)"
