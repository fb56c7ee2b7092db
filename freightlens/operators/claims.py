"""Debit notes month by month, so that nothing is claimed twice.

A waybill is claimed at the figures of its latest line. When it is billed again,
the earlier claim is taken back and the new one takes its place, also if another
carrier bills it. Each run keeps what every waybill was last claimed at, and the
next one starts from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY
from freightlens.operators import line_items
from freightlens.operators.ledger import split_named
from freightlens.sources.run_log import RunLog

CLAIMS = "awb_number string, month date, carrier string, claim decimal(38,2)"
NOTES = "carrier string, month date, amount decimal(38,2), claimed_to_date decimal(38,2)"


def line_net(rated: DataFrame) -> DataFrame:
    """Add ``net``: what a priced line was overcharged, less what it was undercharged."""
    return line_items.with_split_parts(rated).withColumn("net", (F.col("row_over") - F.col("row_under")).cast(TOTAL_MONEY))


def monthly_claims(rated: DataFrame) -> DataFrame:
    """The claim of each waybill's latest line by the UTC month in which it arrived.

    Where a card key is repeated, the smallest of a line's nets counts. Lines
    without a waybill make no claim.
    """
    named, _ = split_named(line_net(rated))
    latest = F.max_by(F.struct("carrier", "net"), F.struct("ingested_at", "line_id", -F.col("net")))
    claims = named.groupBy("awb_number", rules.utc_month(F.col("ingested_at")).alias("month")).agg(latest.alias("_v"))
    return claims.select("awb_number", "month", F.col("_v.carrier").alias("carrier"), F.col("_v.net").alias("claim"))


def claim_changes(claims: DataFrame) -> DataFrame:
    """What each claim adds to its carrier, and takes back from the one claimed before it."""
    before = Window.partitionBy("awb_number").orderBy("month")
    changes = F.array(
        F.struct("carrier", F.col("claim").alias("amount")),
        F.struct(F.lag("carrier").over(before).alias("carrier"), (-F.lag("claim").over(before)).alias("amount")),
    )
    return claims.select("month", changes.alias("changes")).select("month", F.inline("changes")).where("carrier IS NOT NULL")


def month_number(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


class ClaimBook:
    """Claims and debit notes below ``root``, kept from run to run."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = RunLog(spark, root)

    def run(self, rated: DataFrame) -> None:
        """Write the notes of every month in which lines of ``rated`` arrived.

        ``rated`` has all lines that arrived in those months. Each month's notes
        build on the months before it. Running a month again puts the same notes
        in place of the old ones.
        """
        arrived = month_number(rules.utc_month(F.col("ingested_at")))
        first, last = rated.agg(F.min(arrived), F.max(arrived)).first()
        if first is None:
            return
        before = month_number(F.col("month")) < first
        self.log.add("claims", {"claims": monthly_claims(rated)}, first, last)
        new = self.log.read("claims", CLAIMS, self.log.runs("claims")[-1:])
        earlier = self._table("claims", CLAIMS).where(before).join(new.select("awb_number").distinct(), "awb_number", "left_semi")

        amounts = claim_changes(new.unionByName(earlier)).where(~before)
        amounts = amounts.groupBy("carrier", "month").agg(rules.exact_sum(F.col("amount")).alias("amount")).where("amount <> 0")
        claimed = self.notes().where(before).groupBy("carrier").agg(F.sum("amount").alias("claimed"))
        so_far = F.sum("amount").over(Window.partitionBy("carrier").orderBy("month")) + F.coalesce("claimed", F.lit(0))
        notes = amounts.join(claimed, "carrier", "left").select(
            "carrier", "month", "amount", so_far.cast(TOTAL_MONEY).alias("claimed_to_date")
        )
        self.log.add("notes", {"notes": notes}, first, last)

    def notes(self) -> DataFrame:
        """One row per carrier and month in which what is claimed from it changed."""
        return self._table("notes", NOTES)

    def _table(self, kind: str, schema: str) -> DataFrame:
        """A table's months, each from the last run that wrote it."""
        runs = self.log.runs(kind)
        writer = {month: i for i, run in enumerate(runs) for month in range(run["first"], run["last"] + 1)}
        parts = [
            self.log.read(kind, schema, [runs[i]]).where(month_number(F.col("month")).isin([m for m, w in writer.items() if w == i]))
            for i in sorted(set(writer.values()))
        ]
        return reduce(DataFrame.union, parts, self.log.read(kind, schema, []))
