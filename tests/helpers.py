"""Comparison helpers: run check SQL in DuckDB and compare row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "freight_bills",
    "carrier_invoices",
    "rate_cards",
    "weight_tiers",
    "rate_card_feed",
    "matrix_uploads",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v
    return v


def _key(row) -> tuple:
    return tuple(_norm(v) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    """Spark result and DuckDB result hold the same rows, as multisets."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    keep = [c for c in s_cols if c not in ignore]
    missing = [c for c in keep if c not in d_cols]
    assert not missing, f"SQL result lacks columns {missing}"
    si = [s_cols.index(c) for c in keep]
    di = [d_cols.index(c) for c in keep]
    sc = Counter(_key([r[i] for i in si]) for r in s_rows)
    dc = Counter(_key([r[i] for i in di]) for r in d_rows)
    only_s = list((sc - dc).elements())[:5]
    only_d = list((dc - sc).elements())[:5]
    assert sc == dc, (
        f"{len(s_rows)} spark rows vs {len(d_rows)} SQL rows; "
        f"only in spark: {only_s}; only in SQL: {only_d}"
    )
    return s_rows
