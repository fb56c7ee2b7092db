"""Dashboard views over findings cells.

A *cell* is ``(overbilling_type, carrier, amount)``: findings summed by
category and carrier, or loaded from an uploaded matrix. A ``Selection`` holds
the dashboard's choices and turns them into ``Column`` predicates, so every
view is an ordinary filter plus aggregate that runs wherever the cells live.

In a selection, ``None`` means *everything* and an empty tuple means
*nothing*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions import rules
from freightlens.functions.rules import TOTAL_MONEY


@dataclass(frozen=True)
class Selection:
    """Chosen carriers and categories, search text and the undercharge policy.

    ``undercharge="full_only"`` subtracts the bills' total undercharge only
    when every carrier of the list and every category is chosen (the search
    text does not matter); ``"selected"`` always subtracts the undercharge
    the caller passes for the chosen carriers.
    """

    carriers: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None
    search: str = ""
    undercharge: str = "full_only"

    def carrier_filter(self) -> Column:
        if self.carriers is None:
            return F.lit(True)
        if not self.carriers:
            return F.lit(False)
        return F.col("carrier").isin(list(self.carriers))

    def category_filter(self) -> Column:
        if self.categories is None:
            return F.lit(True)
        if not self.categories:
            return F.lit(False)
        return F.col("overbilling_type").isin(list(self.categories))

    def search_filter(self) -> Column:
        """Case-insensitive literal substring of the label; empty matches all."""
        if not self.search:
            return F.lit(True)
        return F.lower(F.col("overbilling_type")).contains(self.search.lower())

    def label_filter(self) -> Column:
        return self.category_filter() & self.search_filter()

    def cell_filter(self) -> Column:
        return self.carrier_filter() & self.label_filter()

    def label_matches(self, label: str) -> bool:
        """The label filter evaluated for one known label."""
        chosen = self.categories is None or label in self.categories
        return chosen and self.search.lower() in label.lower()

    def everything_chosen(self, carrier_list: Sequence[str]) -> bool:
        carriers_all = self.carriers is None or set(carrier_list) <= set(self.carriers)
        categories_all = self.categories is None or set(rules.CATEGORY_LABELS) <= set(self.categories)
        return carriers_all and categories_all


def _zero() -> Column:
    return F.lit(0).cast(TOTAL_MONEY)


def selected_cells(cells: DataFrame, sel: Selection) -> DataFrame:
    """The cells of the chosen carriers whose label is chosen and matches."""
    return cells.where(sel.cell_filter()).select("overbilling_type", "carrier", "amount")


def carrier_totals(cells: DataFrame, sel: Selection) -> DataFrame:
    """Bar-chart series: one row per chosen carrier, 0 when nothing matches.

    The chosen carriers are a parameter of the view, so they come from the
    selection itself; with ``carriers=None`` every carrier with a cell is
    chosen, ordered by name.
    """
    spark = cells.sparkSession
    picked = cells.where(sel.label_filter())
    if sel.carriers is None:
        per_carrier = picked.groupBy("carrier").agg(F.sum("amount").alias("amount"))
        everyone = cells.select("carrier").distinct()
        out = everyone.join(per_carrier, "carrier", "left")
        return out.select(
            "carrier",
            F.coalesce(F.col("amount"), _zero()).cast(TOTAL_MONEY).alias("amount"),
            F.row_number().over(Window.orderBy("carrier")).cast("int").alias("position"),
        )
    chosen = spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(dict.fromkeys(sel.carriers))],
        "carrier string, position int",
    )
    per_carrier = (
        picked.where(sel.carrier_filter())
        .groupBy("carrier")
        .agg(F.sum("amount").alias("amount"))
    )
    return chosen.join(F.broadcast(per_carrier), "carrier", "left").select(
        "carrier",
        F.coalesce(F.col("amount"), _zero()).cast(TOTAL_MONEY).alias("amount"),
        "position",
    )


def category_totals(cells: DataFrame, sel: Selection) -> DataFrame:
    """Doughnut-chart series: per label that has any cell and passes the
    category choice and search, its total over the chosen carriers."""
    chosen = sel.carrier_filter()
    return (
        cells.where(sel.label_filter())
        .groupBy("overbilling_type")
        .agg(
            F.coalesce(F.sum(F.when(chosen, F.col("amount"))), _zero())
            .cast(TOTAL_MONEY)
            .alias("amount")
        )
        .withColumn("position", rules.category_label_position(F.col("overbilling_type")))
    )


def top_of(totals: DataFrame) -> DataFrame:
    """Largest ``amount`` of (carrier, amount, position) rows; a tie goes to
    the later position. ``N/A`` and 0 when there is no row or it is not
    above 0. One row, also on empty input."""
    best = totals.agg(F.max(F.struct("amount", "position", "carrier")).alias("best"))
    positive = F.col("best.amount") > 0
    return best.select(
        F.when(positive, F.col("best.carrier")).otherwise(F.lit("N/A")).alias("carrier"),
        F.when(positive, F.col("best.amount")).otherwise(_zero()).cast(TOTAL_MONEY).alias("amount"),
    )


def top_carrier(cells: DataFrame, sel: Selection) -> DataFrame:
    return top_of(carrier_totals(cells, sel))


def filtered_kpis(
    cells: DataFrame,
    sel: Selection,
    carrier_list: Sequence[str],
    undercharge: DataFrame | None = None,
) -> DataFrame:
    """Gross of the selected cells, undercharge per the policy, net, top carrier.

    ``undercharge`` is a one-row frame with ``total_undercharge``. Under
    ``full_only`` it counts only when every carrier of ``carrier_list`` and
    every category is chosen. Everything is folded into one aggregation over
    the per-carrier totals plus that one row, so no join is needed.
    """
    apply_under = undercharge is not None and (
        sel.undercharge == "selected" or sel.everything_chosen(carrier_list)
    )
    totals = carrier_totals(cells, sel).select(
        "carrier", "amount", "position", F.lit(None).cast(TOTAL_MONEY).alias("under")
    )
    if apply_under:
        extra = undercharge.select(
            F.lit(None).cast("string").alias("carrier"),
            F.lit(None).cast(TOTAL_MONEY).alias("amount"),
            F.lit(None).cast("int").alias("position"),
            F.col("total_undercharge").cast(TOTAL_MONEY).alias("under"),
        )
        totals = totals.unionByName(extra)
    best = F.max(F.when(F.col("carrier").isNotNull(), F.struct("amount", "position", "carrier")))
    agg = totals.agg(
        F.coalesce(F.sum("amount"), _zero()).alias("gross"),
        F.coalesce(F.sum("under"), _zero()).alias("undercharge"),
        best.alias("best"),
    )
    positive = F.col("best.amount") > 0
    return agg.select(
        F.col("gross").cast(TOTAL_MONEY).alias("gross"),
        F.col("undercharge").cast(TOTAL_MONEY).alias("undercharge"),
        (F.col("gross") - F.col("undercharge")).cast(TOTAL_MONEY).alias("net"),
        F.when(positive, F.col("best.carrier")).otherwise(F.lit("N/A")).alias("top_carrier"),
        F.when(positive, F.col("best.amount")).otherwise(_zero()).cast(TOTAL_MONEY).alias("top_amount"),
    )


def kpis_from_category_sums(
    sums: DataFrame,
    sel: Selection,
    carrier_list: Sequence[str],
    under: str = "_under",
) -> DataFrame:
    """``filtered_kpis`` computed from per-carrier category sums in one pass.

    ``sums`` has one row per carrier with the six exclusive category columns
    and the carrier's undercharge in ``under``. The label choice is resolved
    on the six known labels; the carrier choice is applied after the
    aggregate, so the bills are read once for gross, undercharge and the top
    carrier together. Under ``undercharge="selected"`` only the chosen
    carriers' undercharge counts.
    """
    picked = [r.column for r in rules.exclusive_rules() if sel.label_matches(r.label)]
    selected = sum((F.col(c) for c in picked[1:]), F.col(picked[0])) if picked else _zero()
    chosen = sel.carrier_filter()
    order = F.array(*[F.lit(c) for c in (sel.carriers or ())]) if sel.carriers else None
    pos = F.array_position(order, F.col("carrier")).cast("int") if order is not None else F.lit(0)
    if sel.undercharge == "selected":
        under_sum = F.sum(F.when(chosen, F.col(under)))
    elif sel.everything_chosen(carrier_list):
        under_sum = F.sum(F.col(under))
    else:
        under_sum = _zero()
    agg = sums.agg(
        F.coalesce(F.sum(F.when(chosen, selected)), _zero()).alias("gross"),
        F.coalesce(under_sum, _zero()).alias("undercharge"),
        F.max(F.when(chosen, F.struct(selected.alias("amount"), pos.alias("position"), F.col("carrier")))).alias("best"),
    )
    positive = F.col("best.amount") > 0
    return agg.select(
        F.col("gross").cast(TOTAL_MONEY).alias("gross"),
        F.col("undercharge").cast(TOTAL_MONEY).alias("undercharge"),
        (F.col("gross") - F.col("undercharge")).cast(TOTAL_MONEY).alias("net"),
        F.when(positive, F.col("best.carrier")).otherwise(F.lit("N/A")).alias("top_carrier"),
        F.when(positive, F.col("best.amount")).otherwise(_zero()).cast(TOTAL_MONEY).alias("top_amount"),
    )


def matrix_with_totals(
    cells: DataFrame,
    sel: Selection,
    carriers: Sequence[str],
    total_column: bool = True,
    total_row: bool = True,
) -> DataFrame:
    """Filtered matrix: one column per chosen carrier, a ``Total`` column over
    the chosen carriers only, and a ``Total Overbilling`` footer row.

    ``total_column`` and ``total_row`` leave either out. A category that the
    chosen carriers don't have keeps its row, with zeros. The footer is a
    global aggregate, which gives its row of zeros on an empty selection too.
    """
    chosen = [c for c in carriers if sel.carriers is None or c in sel.carriers]
    picked = cells.where(sel.label_filter())
    wanted = {c: F.col("carrier") == F.lit(c) for c in chosen}
    if total_column:
        wanted["Total"] = sel.carrier_filter()
    aggs = [
        F.coalesce(F.sum(F.when(cond, F.col("amount"))), _zero()).cast(TOTAL_MONEY).alias(name)
        for name, cond in wanted.items()
    ]
    position = rules.category_label_position(F.col("overbilling_type")).alias("position")
    body = picked.groupBy("overbilling_type").agg(F.count(F.lit(1)), *aggs)
    body = body.select("overbilling_type", *[F.col(f"`{c}`") for c in wanted], position)
    if not total_row:
        return body
    footer = picked.agg(F.count(F.lit(1)), *aggs).select(
        F.lit("Total Overbilling").alias("overbilling_type"),
        *[F.col(f"`{c}`") for c in wanted],
        F.lit(len(rules.CATEGORY_LABELS) + 1).alias("position"),
    )
    return body.unionByName(footer)
