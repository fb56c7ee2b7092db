"""The audit rules as named Spark ``Column`` expressions.

All rules work on a *rated* bill line (see ``operators.rating``), which has

* ``a_rate`` (A): card price at the true zone and true slab, else the bill's
  own ``contracted_rate``;
* ``m_rate`` (M): card price at the billed zone and true slab, else the
  billed rate;
* ``b_rate`` (B): the billed freight;
* ``weight_wrong`` (W) and ``zone_wrong`` (Z): three-valued label mismatches.

Pricing is a two-step bridge A → M → B: the zone effect is priced at the true
slab (``dz = M − A``) and the weight effect takes the rest (``dw = B − M``).
Three attribution policies share these deltas:

* **signed** – each cause keeps its sign, undercharges offset overcharges;
* **exclusive** – only clean single-cause or same-sign double-cause
  overcharges count, each in one of three freight categories;
* **split** – deltas are rounded per line and split into overcharged and
  underpaid parts; mixed-sign lines count in the totals but in no category.

Every rule gives 0 when its condition is false *or NULL*.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_MONEY = "decimal(18,2)"
TOTAL_MONEY = "decimal(38,2)"

# Category labels of the exclusive policy, in their fixed business order.
CATEGORY_LABELS = (
    "Weight Slab Mismatch",
    "Zone Discrepancy",
    "Weight + Zone Both Overcharged",
    "Prepaid COD Charges",
    "Delivered RTO Charges",
    "Uncontracted Misc Charges",
)

# The payment-mode text that marks an online-paid order; compared exactly.
PREPAID = "Prepaid"


def a() -> Column:
    return F.col("a_rate")


def m() -> Column:
    return F.col("m_rate")


def b() -> Column:
    return F.col("b_rate")


def weight_wrong() -> Column:
    return F.col("weight_wrong")


def zone_wrong() -> Column:
    return F.col("zone_wrong")


def mismatch_flags() -> dict[str, Column]:
    """W and Z: exact-text label comparison, NULL when a side is NULL."""
    return {
        "weight_wrong": F.col("actual_weight_slab") != F.col("billed_weight_slab"),
        "zone_wrong": F.col("destination_zone") != F.col("billed_zone"),
    }


def weight_gap() -> Column:
    """dw = B − M, the part of the bill the weight label explains."""
    return b() - m()


def zone_gap() -> Column:
    """dz = M − A, the zone effect priced at the true slab."""
    return m() - a()


def _zero_unless(cond: Column, value: Column) -> Column:
    return F.when(cond, value).otherwise(F.lit(0))


# ---------------------------------------------------------------- fee rules


def prepaid_cod() -> Column:
    """A positive cash-collection fee on an order paid online."""
    return _zero_unless(
        (F.col("payment_mode") == F.lit(PREPAID)) & (F.col("cod_charge") > 0),
        F.col("cod_charge"),
    )


def delivered_rto() -> Column:
    """A positive return-to-origin fee on a parcel that was delivered."""
    return _zero_unless(F.col("delivered") & (F.col("rto_charge") > 0), F.col("rto_charge"))


def uncontracted_misc() -> Column:
    """Any positive miscellaneous surcharge; negative credits give 0."""
    return _zero_unless(F.col("misc_charges") > 0, F.col("misc_charges"))


# ------------------------------------------------------------ signed policy


def signed_weight() -> Column:
    """dw when the slab label is wrong, else 0; NULL if an operand is NULL."""
    return _zero_unless(weight_wrong(), weight_gap())


def signed_zone() -> Column:
    """dz when the zone label is wrong, else 0; NULL if an operand is NULL."""
    return _zero_unless(zone_wrong(), zone_gap())


# --------------------------------------------------------- exclusive policy


def weight_only_overbilling() -> Column:
    """dw when only the slab is wrong and dw is positive."""
    return _zero_unless(weight_wrong() & ~zone_wrong() & (weight_gap() > 0), weight_gap())


def zone_only_overbilling() -> Column:
    """dz when only the zone is wrong and dz is positive."""
    return _zero_unless(zone_wrong() & ~weight_wrong() & (zone_gap() > 0), zone_gap())


def weight_and_zone_overbilling() -> Column:
    """B − A when both labels are wrong and both deltas are positive."""
    return _zero_unless(
        weight_wrong() & zone_wrong() & (weight_gap() > 0) & (zone_gap() > 0),
        b() - a(),
    )


@dataclass(frozen=True)
class Rule:
    """One exclusive-policy category: its label, output column and amount."""

    label: str
    column: str
    position: int
    amount: Column


# Output columns of the six exclusive categories, in the order of the labels.
EXCLUSIVE_COLUMNS = (
    "weight_slab_overbilling",
    "zone_overbilling",
    "weight_and_zone_overbilling",
    "cod_overbilling",
    "rto_overbilling",
    "misc_overbilling",
)


def exclusive_rules() -> list[Rule]:
    """The six exclusive-policy categories in business order."""
    amounts = (
        weight_only_overbilling(),
        zone_only_overbilling(),
        weight_and_zone_overbilling(),
        prepaid_cod(),
        delivered_rto(),
        uncontracted_misc(),
    )
    return [
        Rule(label, column, i + 1, amount)
        for i, (label, column, amount) in enumerate(zip(CATEGORY_LABELS, EXCLUSIVE_COLUMNS, amounts))
    ]

SIGNED_COLUMNS = (
    "weight_slab_overcharge",
    "zone_overcharge",
    "cod_overcharge",
    "rto_overcharge",
    "misc_overcharge",
)


def signed_amounts() -> dict[str, Column]:
    return dict(
        zip(
            SIGNED_COLUMNS,
            (signed_weight(), signed_zone(), prepaid_cod(), delivered_rto(), uncontracted_misc()),
        )
    )


# ------------------------------------------------------------- split policy


def rounded_weight_diff() -> Column:
    """wd: dw rounded half away from zero to 2 places when W, else 0."""
    return _zero_unless(weight_wrong(), F.round(weight_gap(), 2))


def rounded_zone_diff() -> Column:
    """zd: dz rounded half away from zero to 2 places when Z, else 0."""
    return _zero_unless(zone_wrong(), F.round(zone_gap(), 2))


def over_part(diff: Column) -> Column:
    """The overcharged part of a delta; NULL gives 0 (``greatest`` skips NULL)."""
    return F.greatest(diff, F.lit(0))


def under_part(diff: Column) -> Column:
    """The underpaid part of a delta, as a positive number; NULL gives 0."""
    return F.greatest(-diff, F.lit(0))


def category_label_position(label: Column) -> Column:
    """1-based place of a label in the fixed business order, NULL if absent."""
    order = F.array(*[F.lit(x) for x in CATEGORY_LABELS])
    pos = F.array_position(order, label)
    return F.when(pos > 0, pos.cast("int"))


# ------------------------------------------------------------------ totals

def exact_sum(amount: Column) -> Column:
    """Exact sum of decimal amounts, rounded to 2 places as ``decimal(38,2)``.

    Amounts are summed at their own scale and the total is rounded once, half
    away from zero. NULL amounts are skipped; a sum with no value is NULL.
    """
    return F.round(F.sum(amount), 2).cast(TOTAL_MONEY)


def share_percent(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` in percent, rounded once, half away from zero, to one place.

    NULL where the whole is 0 or NULL, and where the share has more than four
    digits before the point, as odd negative amounts can give.
    """
    twice = 2 * F.abs(whole)
    raised = 2000 * F.abs(part) + F.abs(whole)
    tenths = F.try_divide(raised - F.try_mod(raised, twice), twice).try_cast("decimal(20,0)")
    signed = F.when((part < 0) != (whole < 0), -tenths).otherwise(tenths)
    return (signed * F.lit(Decimal("0.1"))).try_cast("decimal(5,1)")


# ------------------------------------------------------------- calendar

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
