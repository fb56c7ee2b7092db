"""Tables that the micro-batches of a stream keep current.

Every batch writes the rows that it changed as a run of its own. A batch that is
repeated after a restart takes the place of its first attempt. After some batches
the tables are written as a whole, and the runs that this makes superfluous are
deleted, so neither reading nor the number of files grows with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.sources.run_log import RunLog

# Batches after which tables are written as a whole.
COMPACT_EVERY = 10

Rule = Callable[[DataFrame], DataFrame]


def latest_by(*keys: str) -> Rule:
    """Keep the row of each key that the last batch wrote."""

    def latest(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        kept = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return kept.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    return latest


def first_of(*keys: str) -> Rule:
    """Keep one row of each key, for rows that never change."""
    return lambda rows: rows.dropDuplicates([*keys])


class BatchTables:
    """Tables below ``root``, each with its schema and the rule that merges its rows."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, tuple[str, Rule]], compact_every: int = COMPACT_EVERY):
        self.log = RunLog(spark, root)
        self.tables = tables
        self.compact_every = compact_every

    def write(self, batch_id: int, changed: dict[str, DataFrame]) -> None:
        """Store what a batch changed, whole tables if it is time to."""
        rows = {name: df.withColumn("batch_id", F.lit(batch_id).cast("bigint")) for name, df in changed.items()}
        self.log.add("batch", rows, batch_id, batch_id)
        whole, batches = self._runs()
        if len(batches) >= self.compact_every:
            self.log.add("whole", {name: self._merged(name) for name in self.tables}, batch_id, batch_id)
            self.log.forget([*whole, *batches])

    def current(self, name: str, before: int | None = None) -> DataFrame:
        """A table as of now, or without what batch ``before`` and later ones changed."""
        return self._merged(name, before).drop("batch_id")

    def _runs(self, before: int | None = None) -> tuple[list, list]:
        """The last run with whole tables, and the last attempt of each batch since."""
        runs = [r for r in self.log.runs() if before is None or r["first"] < before]
        whole = [r for r in runs if r["kind"] == "whole"][-1:]
        since = whole[0]["run"] if whole else 0
        return whole, [*{r["first"]: r for r in runs if r["kind"] == "batch" and r["run"] > since}.values()]

    def _merged(self, name: str, before: int | None = None) -> DataFrame:
        schema, rule = self.tables[name]
        whole, batches = self._runs(before)
        return rule(self.log.read(name, f"{schema}, batch_id bigint", [*whole, *batches]))
