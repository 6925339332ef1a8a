"""Body verdicts, element checks and receipts over the payload tables,
against the body-at-a-time statement of the rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import collector_rules as rules
from helpers import data_root
from eventlab.operators import ingest as ops
from eventlab.plans import jobs
from eventlab.sources.tables import read_table

NOW = dt.datetime(2027, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_tables_follow_the_rules(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    payloads = read_table(spark, data_dir, "event_payloads")
    bodies = {r.batch_id: r.payload for r in payloads.select("batch_id", "payload").collect()}
    verdicts = {r.batch_id: r for r in jobs.validate_batches(spark, data_dir).collect()}
    events = {(r.batch_id, r.pos): r for r in jobs.validate_events(spark, data_dir).collect()}
    assert set(verdicts) == set(bodies)
    n_objects = 0
    for batch_id, payload in bodies.items():
        n, invalid, reason, _ = rules.verdict(payload, NOW)
        v = verdicts[batch_id]
        assert (v.n_events, v.invalid_events, v.reason) == (n, invalid, reason), payload[:200]
        for pos, e in enumerate(rules.elements(payload) or []):
            if not isinstance(e, dict):
                continue
            n_objects += 1
            eid, user, etype, ts, _, codes = rules.check(e, NOW)
            r = events[(batch_id, pos)]
            assert r.errors == codes, (e, r)
            assert (r.user_id, r.event_type, r.timestamp) == (user, etype, ts), (e, r)
            if eid is not rules.ABSENT:
                assert r.event_id == eid
    assert len(events) == n_objects


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_receipts_follow_first_arrival(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    payloads = sorted(read_table(spark, data_dir, "event_payloads").select("batch_id", "payload").collect())
    seen = {r.event_id for r in read_table(spark, data_dir, "event_log").select("event_id").collect()}
    want = {}
    for batch_id, payload in payloads:
        n, _, reason, errors = rules.verdict(payload, NOW)
        if reason != "ok":
            want[batch_id] = (0, 0, [reason] + errors)
            continue
        accepted = 0
        for pos, e in enumerate(rules.elements(payload)):
            eid = e.get("event_id", ("generated", batch_id, pos))
            if eid not in seen:
                seen.add(eid)
                accepted += 1
        want[batch_id] = (accepted, n - accepted, [])
    got = {r.batch_id: (r.accepted, r.duplicate_count, r.errors) for r in jobs.ingest_receipts(spark, data_dir).collect()}
    assert got == want
