"""Tables that grow by whole runs of a job.

Each run writes folders of its own and then one marker row. Only runs with a
marker count, so a run that fails halfway leaves nothing behind that readers
see, and nothing written before is changed. One job at a time may write to a log.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

MARKER = "run bigint, folder string, kind string, first bigint, last bigint"


class RunLog:
    """The runs below ``root``, in the order in which they ended."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        #: The tables of each folder that this object wrote.
        self._written: dict[str, list[str]] = {}

    def runs(self, kind: str | None = None) -> list[Row]:
        """Markers of finished runs, oldest first: one small row for each."""
        try:
            markers = self.spark.read.schema(MARKER).option("recursiveFileLookup", True).parquet(f"{self.root}/runs").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((m for m in markers if kind in (None, m["kind"])), key=lambda m: m["run"])

    def add(self, kind: str, tables: dict[str, DataFrame], first: int | None = None, last: int | None = None) -> None:
        """Write a run's tables, then the marker that makes them count.

        ``first`` and ``last`` tell what the run covers, such as its first and last month.
        """
        folder = uuid.uuid4().hex
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{name}/{folder}")
        number = max((m["run"] for m in self.runs()), default=0) + 1
        marker = self.spark.createDataFrame([(number, folder, kind, first, last)], MARKER)
        marker.coalesce(1).write.parquet(f"{self.root}/runs/{folder}")
        self._written[folder] = [*tables, "runs"]

    def forget(self, runs: Iterable[Row]) -> None:
        """Delete runs that a later one has made superfluous, their markers first.

        Only those that this object wrote go; runs of earlier jobs stay where they are.
        """
        jvm = self.spark.sparkContext._jvm
        for run in runs:
            for name in reversed(self._written.pop(run["folder"], [])):
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/{run['folder']}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def read(self, name: str, schema: str, runs: Iterable[Row]) -> DataFrame:
        """A table's rows from the given runs.

        Without runs, the limit tells Spark that there are none, so it plans no join with them.
        """
        folders = [f"{self.root}/{name}/{run['folder']}" for run in runs]
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*folders)
