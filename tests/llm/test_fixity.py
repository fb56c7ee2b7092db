from __future__ import annotations

from pyspark.sql import functions as F

from freightlens.llm import fixity
from freightlens.llm.fixity import audit_replicas, stored_records

PAGES = "page_id bigint, url string, html string"


def test_exactly_the_damaged_records_are_found(spark, monkeypatch):
    monkeypatch.setattr(fixity, "ARCHIVE_BYTES", 40_000)
    monkeypatch.setattr(fixity, "RANGE_BYTES", 1_000)
    pages = [(i, f"http://host.test/{i}", "<p>page</p>" * (i % 40)) for i in range(1500)]
    records = stored_records(spark.createDataFrame([*pages, (None, None, None), (7, "http://host.test/7", None)], PAGES))
    lost, spoilt = [3, 700], [11, 12, 1400]
    content = F.when(F.col("page_id").isin(spoilt), F.encode(F.lit("spoilt"), "UTF-8")).otherwise(F.col("content"))
    replica = records.filter(~F.coalesce(F.col("page_id").isin(lost), F.lit(False))).withColumn("content", content)
    found = audit_replicas(records, replica).join(records, ["archive", "offset"]).select("page_id", "damage").collect()
    assert sorted(map(tuple, found)) == sorted([(i, "missing") for i in lost] + [(i, "changed") for i in spoilt])
    added = audit_replicas(replica, records).filter("damage = 'added'").count()
    assert added == len(lost)


def test_equal_and_empty_replicas(spark):
    records = stored_records(spark.createDataFrame([(1, "u", "x"), (1, "u", "x")], PAGES))
    assert audit_replicas(records, records).count() == 0
    assert audit_replicas(records.limit(0), records.limit(0)).count() == 0
    assert {r["damage"] for r in audit_replicas(records, records.limit(0)).collect()} == {"missing"}


def test_offsets_follow_each_other(spark, corpus):
    for r in stored_records(spark.read.parquet(f"{corpus}/pages.parquet")).groupBy("archive").agg(
        F.sum(F.octet_length("content")).alias("bytes"), F.max(F.col("offset") + F.octet_length("content")).alias("end"), F.min("offset").alias("start")
    ).collect():
        assert (r["start"], r["end"]) == (0, r["bytes"])
