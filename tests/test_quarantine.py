"""Unreadable inputs are quarantined with a reason and never silently lost."""

from __future__ import annotations

import glob
import json
from decimal import Decimal

from pyspark.sql import functions as F

from freightlens.plans import checks
from freightlens.sources import rate_card_json, schemas
from freightlens.sources.tables import AuditTables


def test_feed_documents_and_records_are_loaded_or_quarantined(spark, sf001):
    parsed = checks.parsed_feed(spark, sf001)
    rows = parsed.collect()
    feed = AuditTables(spark, sf001).rate_card_feed().collect()
    bad_docs = {r.doc_id for r in rows if r.status == "quarantined" and r.element is None}
    empty_or_broken = set()
    for doc in feed:
        try:
            ok = isinstance(json.loads(doc.payload), list)
        except ValueError:
            ok = False
        if not ok:
            empty_or_broken.add(doc.doc_id)
    assert bad_docs == empty_or_broken and bad_docs
    bad_records = [r for r in rows if r.status == "quarantined" and r.element is not None]
    assert bad_records and all(r.reason == "rate is not a JSON number" for r in bad_records)
    expected_loaded = 0
    for doc in feed:
        if doc.doc_id in empty_or_broken:
            continue
        expected_loaded += sum(
            1 for e in json.loads(doc.payload) if isinstance(e.get("rate"), (int, float)) and not isinstance(e.get("rate"), bool)
        )
    assert sum(1 for r in rows if r.status == "loaded") == expected_loaded
    loaded_zones = {r.zone for r in rows if r.status == "loaded"}
    assert any(z != z.strip() or z != z.upper() for z in loaded_zones)


def test_json_load_writes_both_tables(spark, sf001):
    flat = checks.rate_card_json_load(spark, sf001)
    path = flat.inputFiles()[0].split("/status=")[0].replace("file:", "")
    assert glob.glob(f"{path}/status=loaded/*.parquet")
    assert glob.glob(f"{path}/status=quarantined/*.parquet")


def test_intake_writes_clean_and_quarantine_tables(spark, odd):
    out = checks.bill_intake_validation(spark, odd)
    path = out.inputFiles()[0].split("/status=")[0].replace("file:", "")
    quarantine = spark.read.parquet(f"{path}/status=quarantine")
    clean = spark.read.parquet(f"{path}/status=clean")
    bills = AuditTables(spark, odd).bills()
    assert quarantine.count() + clean.count() == bills.count()
    assert quarantine.where(F.col("reasons").isNull()).count() == 0
    assert clean.where(F.col("reasons").isNotNull()).count() == 0
    assert set(quarantine.columns) >= {f.name for f in schemas.FREIGHT_BILLS.fields}


def test_flat_json_card_files(spark, scratch_dir):
    # Card records made up for the test, one JSON object per line.
    records = [
        {"carrier_name": "Aero", "zone": "Z0", "weight_slab": "S0", "rate": 40.5},
        {"carrier_name": "Aero", "zone": " z1", "weight_slab": "S0", "rate": 55},
    ]
    with open(f"{scratch_dir}/card.json", "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in records))
    got = rate_card_json.read_rate_card_json(spark, f"{scratch_dir}/card.json", multi_line=False).collect()
    assert [(r.carrier_name, r.zone, r.weight_slab, r.rate) for r in got] == [
        ("Aero", "Z0", "S0", Decimal("40.50")),
        ("Aero", " z1", "S0", Decimal("55.00")),
    ]
