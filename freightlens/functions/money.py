"""Rupee amounts as statement text, with Indian digit grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"

# Indian grouping: the last three integer digits, then groups of two. A comma
# goes after every digit that is followed by an even number of digits and
# then three more before the decimal point.
INDIAN_GROUPING = r"(\d)(?=(\d\d)*\d{3}\.)"


def indian_grouped(amount: Column) -> Column:
    """Absolute value with two decimals, integer part grouped 12,34,567.50."""
    text = F.abs(amount).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, INDIAN_GROUPING, "$1,")


def rupees(amount: Column) -> Column:
    """``₹12,34,567.50``; a negative amount is written ``₹-434.16``."""
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit(RUPEE), sign, indian_grouped(amount))


def labelled(name: Column, amount: Column) -> Column:
    """``carrier (₹amount)``, as used in chart labels and statements."""
    return F.concat(name, F.lit(" ("), rupees(amount), F.lit(")"))
