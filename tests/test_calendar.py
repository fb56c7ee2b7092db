"""UTC calendar columns do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlens.functions import rules


def test_utc_date_and_month_ignore_session_zone(spark):
    # Instants made up for the test, either side of midnight UTC.
    instants = [
        dt.datetime(2026, 1, 31, 23, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2026, 2, 1, 0, 30, tzinfo=dt.timezone.utc),
        dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.timezone.utc),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    expected = [(dt.date(2026, 1, 31), dt.date(2026, 1, 1)), (dt.date(2026, 2, 1), dt.date(2026, 2, 1)), (dt.date(1969, 12, 31), dt.date(1969, 12, 1))]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [tuple(r) for r in df.select(rules.utc_date(F.col("ts")), rules.utc_month(F.col("ts"))).collect()]
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
