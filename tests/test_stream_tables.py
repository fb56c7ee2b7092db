"""Tables kept by micro-batches: latest rows, repeated batches, few files."""

from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.streaming.tables import BatchTables, latest_by


def test_many_batches_leave_few_files_and_the_latest_rows(spark, scratch_dir):
    """Every batch changes keys 0 and its own; some are repeated as after a restart."""
    tables = BatchTables(spark, scratch_dir, {"rows": ("key bigint, value bigint", latest_by("key"))}, compact_every=4)
    wanted, most = {}, 0
    for batch in (0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13):
        changed = {0: batch, batch: batch * 10}
        tables.write(batch, {"rows": spark.createDataFrame([*changed.items()], "key bigint, value bigint").coalesce(1)})
        wanted.update(changed)
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(scratch_dir)
        most = max(most, files.select("path").count())
    assert dict(map(tuple, tables.current("rows").collect())) == wanted
    assert most <= 20
    assert tables.current("rows", before=13).where(F.col("key") == 13).count() == 0


def test_earlier_jobs_files_stay(spark, scratch_dir):
    row = spark.createDataFrame([(1, 1)], "key bigint, value bigint")
    make = lambda: BatchTables(spark, scratch_dir, {"rows": ("key bigint, value bigint", latest_by("key"))}, compact_every=2)
    make().write(0, {"rows": row})
    old = {r["folder"] for r in make().log.runs()}
    make().write(1, {"rows": row})
    assert old <= {r["folder"] for r in make().log.runs()}


def test_an_empty_table_costs_no_join(spark, scratch_dir):
    tables = BatchTables(spark, scratch_dir, {"rows": ("key bigint, value bigint", latest_by("key"))})
    known = spark.range(3).withColumnRenamed("id", "key").join(tables.current("rows"), "key")
    assert known.count() == 0
    assert "Join" not in known._jdf.queryExecution().optimizedPlan().toString()
