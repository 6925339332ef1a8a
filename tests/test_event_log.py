"""The versioned event log: several writers, retention, id index and merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlab.plans import jobs
from eventlab.plans.ingest import ingest_payloads
from eventlab.sources import eventlog
from eventlab.sources.warehouse import Warehouse

DAY = dt.datetime(2026, 10, 3, tzinfo=dt.timezone.utc)
BODY = '{"event_id": "%s", "user_id": "u", "event_type": "click", "timestamp": "2026-10-0%dT00:00:00Z"}'


def received(spark, *ids: str, day: int = 1):
    rows = [(i, DAY, BODY % (name, day)) for i, name in enumerate(ids)]
    return spark.createDataFrame(rows, "batch_id long, received_at timestamp, payload string")


def receipts(out) -> dict:
    return {r.batch_id: (r.accepted, r.duplicate_count) for r in out["receipts"].collect()}


def ids(rows) -> list[str]:
    return sorted(r.event_id for r in rows.collect())


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_a_writer_opened_before_a_retention_run_loses_nothing(spark, wh):
    first = ingest_payloads(wh, received(spark, "old"), jobs.NOW, part="epoch-s-000000000001")
    writer = Warehouse(spark, wh.root)
    writer.log.read()
    assert wh.log.archive_before(DAY).where("archived").count() == 1
    ingest_payloads(writer, received(spark, "late", "new"), jobs.NOW)
    assert ids(wh.log.read()) == ["late", "new"] and ids(wh.log.archive()) == ["old"]
    # The archived micro-batch again: its receipts stay true, and nothing is stored twice.
    again = ingest_payloads(wh, received(spark, "old"), jobs.NOW, part="epoch-s-000000000001")
    assert receipts(again) == receipts(first) == {0: (1, 0)} and ids(again["accepted"]) == ["old"]
    assert ids(wh.log.read()) == ["late", "new"] and ids(wh.log.archive()) == ["old"]


def test_two_writers_do_not_both_store_an_id(spark, wh, monkeypatch):
    append = eventlog.EventLog.append
    other = Warehouse(spark, wh.root)

    def overtaken(log, events, part, ingested_at, seen=None):
        if log is wh.log and seen.number == 0:  # the other writer comes first
            ingest_payloads(other, received(spark, "same", "theirs"), jobs.NOW)
        return append(log, events, part, ingested_at, seen)

    monkeypatch.setattr(eventlog.EventLog, "append", overtaken)
    out = ingest_payloads(wh, received(spark, "same", "ours"), jobs.NOW)
    assert receipts(out) == {0: (0, 1), 1: (1, 0)}
    assert ids(wh.log.read()) == ["ours", "same", "theirs"]


def test_a_version_has_one_writer(wh):
    version = eventlog.Version(number=1, live=("part",))
    assert wh.log._publish(version) and not wh.log._publish(version)
    assert wh.log.version() == version


def test_lookups_read_only_the_buckets_of_their_ids(spark, wh, monkeypatch):
    monkeypatch.setattr(eventlog, "BUCKET_IDS", 5)
    monkeypatch.setattr(eventlog, "MERGED_PARTS", 2)
    stored = spark.range(60).select(
        F.concat(F.lit("e"), "id").alias("event_id"), F.lit("u").alias("user_id"), F.lit("click").alias("event_type"),
        F.lit(DAY).alias("timestamp"), F.lit("{}").alias("properties"))
    for low in range(0, 60, 15):
        wh.log.append(stored.where(F.substring("event_id", 2, 2).cast("int").between(low, low + 14)), None, DAY)
        wh.log.maintain()
    version = wh.log.version()
    assert not version.recent and len(version.live) < 4 and version.buckets > 1
    assert wh.log.read().count() == 60 == wh.log.known_ids(stored).count()
    asked = spark.createDataFrame([("e7",), ("unknown",)], "event_id string")
    near = wh.log.known_ids(asked)
    assert "e7" in ids(near) and near.count() < 30
    assert receipts(ingest_payloads(wh, received(spark, "e7", "e60"), jobs.NOW)) == {0: (0, 1), 1: (1, 0)}
