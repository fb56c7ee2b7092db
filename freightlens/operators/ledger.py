"""A bill ledger keyed by waybill, maintained by merging batches of lines.

The ledger keeps, per waybill, the line with the latest ``ingested_at`` (ties to
the larger ``line_id``) and the number of distinct lines seen. Neither depends on
the order of merges or on how lines are cut into batches. A merge writes only the
lines that are new, so merging a batch again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.quality import blank
from freightlens.sources.run_log import RunLog

LEDGER_COLUMNS = ("awb_number", "line_id", "invoice_id", "carrier", "billed_rate", "ingested_at")
_VALUES = LEDGER_COLUMNS[1:]
LEDGER_SCHEMA = (
    "awb_number string, line_id bigint, invoice_id bigint, carrier string, billed_rate decimal(18,2), ingested_at timestamp"
)
# Merges after which the ledger becomes one row per waybill again.
COMPACT_EVERY = 16
LEDGER_KEYS = ("awb_number", "line_id", "ingested_at")


def split_named(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with a waybill, lines without one for quarantine)."""
    named = ~blank(F.col("awb_number"))
    return batch.where(named), batch.where(~named)


def current_lines(bills: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each waybill's current line, the one the ledger keeps.

    The ledger's rule (latest ``ingested_at``, ties to the larger ``line_id``)
    applied to all the lines at once, so the result equals the merged ledger
    whatever the batches were. ``max_by`` combines partially
    before the shuffle, so a waybill billed many times costs one row per task;
    lines without a waybill are left out, as the ledger quarantines them.

    ``columns`` (default: all) are the columns to keep besides the waybill,
    line id and ingestion time. The optimizer cannot prune fields of the
    struct carried through ``max_by``, so naming only what the caller needs
    keeps the scan and the shuffle narrow.
    """
    wanted = list(bills.columns) if columns is None else list(columns)
    keep = ["awb_number", "line_id", "ingested_at", *[c for c in wanted if c not in LEDGER_KEYS]]
    named, _ = split_named(bills.select(*keep))
    values = keep[1:]
    latest = named.groupBy("awb_number").agg(
        F.max_by(F.struct(*values), F.struct("ingested_at", "line_id")).alias("_v")
    )
    return latest.select("awb_number", *[F.col(f"_v.{c}").alias(c) for c in values])


class BillLedger:
    """A ledger below ``root`` that bills are merged into, in batches of any size.

    ``lines`` has each line with a waybill once, ``quarantine`` whole bill lines
    without one. From time to time all lines so far become one row per waybill,
    so reading the ledger takes that table and the few merges since.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        self.log = RunLog(spark, root)
        self.compact_every = compact_every

    def merge(self, bills: DataFrame) -> None:
        """Add the lines of ``bills`` that the ledger doesn't have yet.

        Copies of a line arrive with the same ``ingested_at``, so only merges that
        cover the batch's span of time are searched for them.
        """
        span = bills.agg(*[F.unix_micros(f("ingested_at")) for f in (F.min, F.max)]).first()
        if span[0] is None:
            return
        near = [run for run in self.log.runs("merge") if run["first"] <= span[1] and run["last"] >= span[0]]
        new = {}
        for name, lines in zip(("lines", "quarantine"), split_named(bills), strict=True):
            lines = lines.select(*LEDGER_COLUMNS) if name == "lines" else lines
            known = self.log.read(name, "line_id bigint, ingested_at timestamp", near)
            known = known.where(F.col("ingested_at").between(*[F.timestamp_micros(F.lit(t)) for t in span])).select("line_id")
            new[name] = lines.dropDuplicates(["line_id"]).join(known, "line_id", "left_anti")
        self.log.add("merge", new, *span)
        if len(self._merges_since_compaction()) >= self.compact_every:
            self.log.add("current", {"current": self.table()})

    def _merges_since_compaction(self) -> list:
        last = max((run["run"] for run in self.log.runs("current")), default=0)
        return [run for run in self.log.runs("merge") if run["run"] > last]

    def table(self) -> DataFrame:
        """One row per waybill: its latest line, and ``versions``, its distinct lines."""
        current = self.log.read("current", f"{LEDGER_SCHEMA}, versions bigint", self.log.runs("current")[-1:])
        lines = self.log.read("lines", LEDGER_SCHEMA, self._merges_since_compaction()).withColumn("versions", F.lit(1))
        latest = current.unionByName(lines).groupBy("awb_number").agg(
            F.max_by(F.struct(*_VALUES), F.struct("ingested_at", "line_id")).alias("_v"),
            F.sum("versions").alias("versions"),
        )
        return latest.select("awb_number", *[F.col(f"_v.{c}").alias(c) for c in _VALUES], "versions")
