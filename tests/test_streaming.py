"""Streaming jobs end with the batch result, also across a stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightlens.plans import streams, streams_sql
from freightlens.sources.tables import AuditTables
from freightlens.streaming.bills import StreamSource, alert_tables, duplicate_awb_alerts, find_duplicate_awbs, read_bill_stream
from helpers import assert_same_rows

JOBS = [
    (streams.stream_pre_audit, streams_sql.STREAM_PRE_AUDIT_SQL),
    (streams.stream_bill_intake, streams_sql.STREAM_BILL_INTAKE_SQL),
    (streams.stream_findings_ledger, streams_sql.STREAM_FINDINGS_LEDGER_SQL),
    (streams.stream_carrier_overbilling_totals, streams_sql.STREAM_CARRIER_OVERBILLING_TOTALS_SQL),
    (streams.stream_daily_overbilling, streams_sql.STREAM_DAILY_OVERBILLING_SQL),
    (streams.stream_invoice_holds, streams_sql.STREAM_INVOICE_HOLDS_SQL),
    (streams.stream_duplicate_awb_alerts, streams_sql.STREAM_DUPLICATE_AWB_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_stream_over_table_equals_batch(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_restart_neither_loses_nor_repeats(spark, odd, scratch_dir, job, sql):
    """Half the files arrive, the job stops; the rest arrive, it resumes."""
    bills = AuditTables(spark, odd).read("freight_bills")
    first, second = bills.where(F.col("line_id") % 2 == 0), bills.where(F.col("line_id") % 2 == 1)
    src = f"{scratch_dir}/incoming"
    first.repartition(3).write.mode("append").parquet(src)
    source = StreamSource(src, max_files_per_trigger=1)
    work = f"{scratch_dir}/work"
    job(spark, odd, source=source, work=work)
    second.repartition(2).write.mode("append").parquet(src)
    final = job(spark, odd, source=source, work=work)
    assert_same_rows(final, odd, sql)


def test_duplicate_alerts_read_each_batch_once(spark, scratch_dir):
    """Made-up lines arrive in three batches; the last one brings an earlier first line for A."""
    batches = [
        [("A", 5, 3), ("A", 5, 3), ("A", 6, 3), ("B", 7, 1), (None, 8, 1), (" \t", 9, 1), (None, 10, 1), ("", 11, 1)],
        [("B", 7, 1), ("C", 12, 4), ("C", 13, 2), ("a", 14, 1)],
        [("A", 20, 1), ("A", 6, 3), ("B", 4, 1), ("D", 21, None), ("D", 3, 1)],
    ]
    source = StreamSource(f"{scratch_dir}/incoming", max_files_per_trigger=1)
    read = 0
    for rows in batches:
        lines = [(awb, line, day and dt.datetime(2026, 1, day)) for awb, line, day in rows]
        bills = spark.createDataFrame(lines, "awb_number string, line_id bigint, ingested_at timestamp")
        bills.coalesce(1).write.mode("append").parquet(source.path)
        tables = alert_tables(spark, f"{scratch_dir}/table")
        query = find_duplicate_awbs(read_bill_stream(spark, source), tables, f"{scratch_dir}/checkpoint")
        query.awaitTermination()
        read += sum(progress["numInputRows"] for progress in query.recentProgress)
    alerts = duplicate_awb_alerts(tables).select("awb_number", "line_id", "first_line_id").collect()
    assert sorted(map(tuple, alerts)) == [("A", 5, 20), ("A", 6, 20), ("B", 7, 4), ("C", 12, 13), ("D", 3, 21)]
    assert read == sum(map(len, batches))
