"""Carriers' prices compared: what they bill by, and what others would charge.

Bill lines are counted by carrier, zone and slab first. The card only meets
these few rows, so a bill is never multiplied by the card, however many prices
or carriers it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import LINE_MONEY, TOTAL_MONEY
from freightlens.functions.sizing import bounded_broadcast


def lowest_prices(card: DataFrame) -> DataFrame:
    """One price per carrier, zone and slab: the lowest where the card repeats a key."""
    return card.where("rate IS NOT NULL").groupBy("carrier_name", "zone", "weight_slab").agg(F.min("rate").alias("price"))


def carrier_switch_costs(bills: DataFrame, card: DataFrame) -> DataFrame:
    """What each carrier's lines would cost on every other carrier's card.

    Re-delivered copies count once. A line counts for a pair of carriers if both
    have a price for its true zone and slab.
    """
    lines = bills.select("line_id", "carrier", "destination_zone", "actual_weight_slab", "billed_rate").distinct()
    volumes = lines.groupBy("carrier", F.col("destination_zone").alias("zone"), F.col("actual_weight_slab").alias("weight_slab")).agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("billed_rate"), F.lit(0)).alias("billed")
    )
    prices = bounded_broadcast(lowest_prices(card))
    own = prices.select(F.col("carrier_name").alias("carrier"), "zone", "weight_slab", F.col("price").alias("own"))
    other = prices.select(F.col("carrier_name").alias("other_carrier"), "zone", "weight_slab", F.col("price").alias("other"))
    both = volumes.join(own, ["carrier", "zone", "weight_slab"]).join(other, ["zone", "weight_slab"]).where("carrier <> other_carrier")
    costs = both.groupBy("carrier", "other_carrier").agg(
        F.sum("lines").alias("lines"),
        F.sum("billed").cast(TOTAL_MONEY).alias("billed"),
        F.sum(F.col("lines") * F.col("own")).cast(TOTAL_MONEY).alias("own_cost"),
        F.sum(F.col("lines") * F.col("other")).cast(TOTAL_MONEY).alias("other_cost"),
    )
    return costs.withColumn("saving", (F.col("own_cost") - F.col("other_cost")).cast(TOTAL_MONEY))


def billed_price_list(bills: DataFrame, card: DataFrame) -> DataFrame:
    """The rate that each carrier usually bills for a zone and slab, next to the card's.

    Re-delivered copies count once. Of equally frequent rates, the lowest is the
    usual one. Rates are counted first, so the most frequent one is picked among
    one row per rate.
    """
    key = ["carrier", "billed_zone", "billed_weight_slab"]
    lines = bills.select("line_id", *key, "billed_rate").dropna(subset=[*key, "billed_rate"]).distinct()
    rates = lines.groupBy(*key, "billed_rate").agg(F.count("*").alias("lines"))
    usual = rates.groupBy(*key).agg(
        F.sum("lines").alias("lines"), F.max(F.struct("lines", (-F.col("billed_rate")).alias("minus_rate"))).alias("usual")
    )
    prices = lowest_prices(card).toDF(*key, "card_rate")
    rate = -F.col("usual.minus_rate")
    return usual.join(bounded_broadcast(prices), key, "left").select(
        *key,
        "lines",
        rate.cast(LINE_MONEY).alias("usual_rate"),
        F.col("usual.lines").alias("usual_lines"),
        "card_rate",
        (rate - F.col("card_rate")).cast(LINE_MONEY).alias("markup"),
    )


def card_change_impact(bills: DataFrame, records: DataFrame) -> DataFrame:
    """What each uploaded card version changes in cost at the carrier's real volumes.

    Versions are compared with the highest readable one below. Re-delivered
    copies of a line, and repeated card records, count once.
    """
    prices = records.groupBy("feed_carrier", "version", "zone", "weight_slab").agg(F.min("rate").alias("price"))
    versions = records.select("feed_carrier", "version").distinct()
    pairs = versions.join(versions.withColumnRenamed("version", "lower"), "feed_carrier").where("lower < version")
    pairs = pairs.groupBy("feed_carrier", "version").agg(F.max("lower").alias("prev_version"))
    new = prices.join(pairs, ["feed_carrier", "version"]).withColumnRenamed("price", "new")
    old = prices.select("feed_carrier", F.col("version").alias("prev_version"), "zone", "weight_slab", F.col("price").alias("old"))
    old = old.join(pairs, ["feed_carrier", "prev_version"])
    changes = new.join(old, ["feed_carrier", "version", "prev_version", "zone", "weight_slab"], "full_outer")

    lines = bills.select("line_id", F.col("carrier").alias("feed_carrier"), F.col("destination_zone").alias("zone"), F.col("actual_weight_slab").alias("weight_slab"))
    volumes = lines.distinct().groupBy("feed_carrier", "zone", "weight_slab").agg(F.count("*").alias("n"))
    known = F.coalesce("n", F.lit(0))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()

    def total(amount, when):
        return F.coalesce(F.sum(F.when(when, amount)), F.lit(0))

    impact = changes.join(volumes, ["feed_carrier", "zone", "weight_slab"], "left").groupBy("feed_carrier", "version", "prev_version").agg(
        total(known, both).alias("lines"),
        total(known * F.col("old"), both).cast(TOTAL_MONEY).alias("old_cost"),
        total(known * F.col("new"), both).cast(TOTAL_MONEY).alias("new_cost"),
        total(known, F.col("new").isNull()).alias("lost_lines"),
        total(known, F.col("old").isNull()).alias("gained_lines"),
    )
    change = (F.col("new_cost") - F.col("old_cost")).cast(TOTAL_MONEY).alias("change")
    return impact.select(
        F.col("feed_carrier").alias("carrier_name"), "version", "prev_version", "lines", "old_cost", "new_cost", change, "lost_lines", "gained_lines"
    )
