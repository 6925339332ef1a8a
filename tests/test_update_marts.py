"""Marts that follow the log equal marts built anew."""

from __future__ import annotations

import datetime as dt

from eventlab.plans import jobs
from eventlab.sources import eventlog
from eventlab.sources.warehouse import Warehouse, read_mart
from helpers import assert_same_rows, spark_rows

AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
ARM = '{"experiment_id": "e", "variant": "%s"}'
FIRST = [("a", "page_view", 5, None), ("a", "experiment_assignment", 6, ARM % "control"), (None, "signup", 1, None), ("b", "click", 2, None)]
LATER = [("a", "page_view", 1, None), ("a", "purchase", 9, '{"plan": "pro", "amount": "7.5"}'), (None, "purchase", 3, '{"amount": 2}'),
         ("c", "experiment_assignment", 4, ARM % "treatment"), ("a", "experiment_assignment", 8, ARM % "control")]
MARTS = ("fct_user_journey", "fct_funnel", "fct_experiment_results")


def test_updated_marts_equal_new_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(eventlog, "MERGED_PARTS", 2)
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def store(rows):
        events = [(f"{len(rows)}-{i}", user, kind, AT + dt.timedelta(hours=h), text) for i, (user, kind, h, text) in enumerate(rows)]
        wh.log.append(spark.createDataFrame(events, "event_id string, user_id string, event_type string, timestamp timestamp, properties string"), None, AT)

    def same_as_new():
        fresh = str(tmp_path / f"fresh-{wh.log.version().number}")
        jobs.build_marts_into(spark, wh.log.read(), fresh)
        for mart in MARTS:
            assert_same_rows(spark_rows(read_mart(spark, wh.table("marts"), mart)), spark_rows(read_mart(spark, fresh, mart)))

    store(FIRST)
    assert jobs.refresh_marts(wh) is None
    store(LATER)
    wh.log.maintain()  # merged parts are not read again
    changed = {r.user_id: (r.is_new, r.new_events, r.total_events, r.newly_converted) for r in jobs.refresh_marts(wh).collect()}
    assert changed == {"a": (False, 3, 5, True), None: (False, 1, 2, True), "c": (True, 1, 1, False)}
    same_as_new()
    assert jobs.refresh_marts(wh).isEmpty()
    wh.log.archive_before(AT + dt.timedelta(hours=3))
    assert jobs.refresh_marts(wh) is None
    same_as_new()


def test_received_bodies_update_the_marts(spark, sf0001):
    changed = jobs.update_marts(spark, sf0001)
    accepted = jobs.ingest_receipts(spark, sf0001).agg({"accepted": "sum"}).first()[0]
    assert changed.agg({"new_events": "sum"}).first()[0] == accepted > 0
