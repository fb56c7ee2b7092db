"""The waybill ledger: merges in any batches, idempotent replays, SQL check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from freightlens.functions.rules import utc_date
from freightlens.operators import ledger
from freightlens.plans import checks, checks_sql
from freightlens.sources.tables import AuditTables
from helpers import assert_same_rows, spark_rows


def files(spark, path: str) -> dict[str, int]:
    """Data files below a folder, with their times."""
    rows = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
    return {r["path"]: r["modificationTime"] for r in rows.select("path", "modificationTime").collect()}


def test_ledger_matches_sql_and_a_second_run_continues_it(spark, odd):
    for _ in range(2):
        assert_same_rows(checks.merge_bill_ledger(spark, odd), odd, checks_sql.MERGE_BILL_LEDGER_SQL)


@pytest.mark.parametrize("compact_every", [2, 100])
def test_batches_of_any_size_and_order_give_the_same_ledger(spark, odd, scratch_dir, compact_every):
    """Half days merged twice and out of order equal one merge of everything."""
    bills = AuditTables(spark, odd).bills().withColumn("d", utc_date(F.col("ingested_at")))
    days = [r["d"] for r in bills.groupBy("d").count().orderBy(F.desc("count"), "d").limit(2).collect()]
    some = bills.where(F.col("d").isin(days))
    book = ledger.BillLedger(spark, f"{scratch_dir}/book", compact_every)
    for day, half in ((1, 0), (0, 1), (1, 0), (0, 0), (1, 1), (0, 1)):
        before = files(spark, f"{scratch_dir}/book") if book.log.runs() else {}
        book.merge(some.where((F.col("d") == days[day]) & (F.col("line_id") % 2 == half)).drop("d"))
        assert before.items() <= files(spark, f"{scratch_dir}/book").items()
    at_once = ledger.BillLedger(spark, f"{scratch_dir}/once")
    at_once.merge(some.drop("d"))
    assert sorted(spark_rows(book.table())[1]) == sorted(spark_rows(at_once.table())[1])
    assert len(book._merges_since_compaction()) < compact_every


def test_an_unfinished_merge_does_not_count(spark, odd, scratch_dir):
    bills = AuditTables(spark, odd).bills()
    book = ledger.BillLedger(spark, f"{scratch_dir}/book")
    bills.select(*ledger.LEDGER_COLUMNS).write.parquet(f"{scratch_dir}/book/lines/unfinished")
    assert book.table().count() == 0
    book.merge(bills.limit(0))
    assert book.table().count() == 0


def test_unnamed_lines_are_quarantined_once(spark, odd, scratch_dir):
    bills = AuditTables(spark, odd).bills()
    book = ledger.BillLedger(spark, f"{scratch_dir}/q")
    book.merge(bills)
    book.merge(bills)
    quarantined = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch_dir}/q/quarantine")
    unnamed = bills.where(F.col("awb_number").isNull() | (F.trim(F.col("awb_number")) == ""))
    assert quarantined.count() == unnamed.select("line_id").distinct().count()
    assert quarantined.columns == bills.columns


def test_current_lines_equal_the_merged_ledger(spark, odd):
    merged = checks.merge_bill_ledger(spark, odd).drop("versions")
    current = ledger.current_lines(AuditTables(spark, odd).bills()).select(*ledger.LEDGER_COLUMNS)
    assert sorted(spark_rows(current)[1]) == sorted(spark_rows(merged)[1])


def test_current_lines_keep_only_named_columns(spark, odd):
    bills = AuditTables(spark, odd).bills()
    narrow = ledger.current_lines(bills, ("carrier", "billed_rate"))
    assert narrow.columns == ["awb_number", "line_id", "ingested_at", "carrier", "billed_rate"]
    full = ledger.current_lines(bills).select(*narrow.columns)
    assert sorted(spark_rows(narrow)[1]) == sorted(spark_rows(full)[1])
