"""Ingest of received bodies, checked against a body-at-a-time Python
statement of the rules, on bodies built here with every odd case.

All bodies, ids and users below are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import collector_rules as rules
from eventlab.operators import ingest as ops
from eventlab.plans.ingest import ingest_payloads
from eventlab.sources.tables import EVENT_LOG, EVENT_PAYLOADS
from eventlab.sources.warehouse import Warehouse

NOW = dt.datetime(2027, 1, 1)
RECEIVED = dt.datetime(2026, 12, 5, 12, 0, 0)


def ev(eid=None, user="u1", etype="page_view", ts="2026-12-01T10:00:00Z", props=None, **extra):
    e = {"user_id": user, "event_type": etype, "timestamp": ts, "properties": props or {"page": "/"}}
    if eid is not None:
        e["event_id"] = eid
    e.update(extra)
    return e


def batch(*events):
    return json.dumps({"events": list(events)})


BODIES = [
    json.dumps(ev("e1")),                                             # bare event
    batch(ev("e2"), ev(None, user="u2"), ev("e2", props={"page": "/other"})),  # repeat inside
    "",                                                               # empty body
    json.dumps({"events": []}),                                       # empty batch
    json.dumps({"events": "none"}),                                   # events not a list
    json.dumps([ev("e3")]),                                           # top-level array
    '{"events": [{"user_id": "u1", "event_type": "click"',            # truncated
    batch(ev("e4"), ev("e5", user=123), 5),                           # numeric user, non-object
    batch(ev("e6", user="\u00a0\u3000 u9 \t\u2003"), ev("e7", user="  u10")),  # padded users
    batch(ev("e8", etype="Page_View")),                               # wrong case
    batch(ev("e9", etype="click ")),                                  # trailing space
    batch(ev("e10", ts=1764583200), ev("e11", ts=1764583200123), ev("e12", ts=1764583200.25)),
    batch(ev("e13", ts="2026-12-01 10:00:00"), ev("e14", ts="2026-12-01T10:00:00.123456+02:00")),
    batch(ev("e15", ts="2026-13-01T00:00:00Z")),                      # impossible month
    batch(ev("e16", ts="2099-01-01T00:00:00Z")),                      # future
    batch(ev("e17", ts="")),                                          # empty time text
    batch(ev("e18", ts=None)),                                        # explicit null time
    batch(ev("e19", props=[1, 2])),                                   # properties a list
    batch(ev("e20", props=None) | {"properties": None}),              # explicit null properties
    batch({"event_id": "e21", "user_id": "u1", "event_type": "signup"}),  # absent time, properties
    batch(ev(42)),                                                    # numeric id
    batch(ev("x") | {"event_id": None}),                              # null id
    json.dumps(ev("e1", props={"page": "/retry"})),                  # retry of e1
    batch(ev("stored1")),                                             # already in the log
    batch(ev(None, user="u3"), ev(None, user="u4")),                  # id-less body ...
    batch(ev(None, user="u3"), ev(None, user="u4")),                  # ... delivered again
    batch(*[ev(f"big{i}") for i in range(1001)]),                     # too large
    batch(*[ev(f"max{i}") for i in range(1000)]),                     # exactly the limit
    '{"event_id": "dup", "event_id": "e22", "user_id": "u5", "event_type": "click"}',  # repeated key
    batch(ev("e23", extra_key="kept out", note="x" * 5000)),          # unknown keys, long text
    json.dumps(ev("e24", user="")),                                   # empty user
    "null",
    "   ",
]


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(1000 + i, RECEIVED + dt.timedelta(seconds=i), body) for i, body in enumerate(BODIES)]
    return spark.createDataFrame(rows, EVENT_PAYLOADS)


@pytest.fixture(scope="module")
def bodies(payloads):
    return ops.check_bodies(payloads, NOW)


def test_decode_matches_rules(payloads):
    got = {(r.batch_id, r.pos): r for r in ops.decode_events(payloads).collect()}
    want = {}
    for i, body in enumerate(BODIES):
        els = rules.elements(body)
        for pos, e in enumerate(els or []):
            want[(1000 + i, pos)] = (len(els), body.lstrip().startswith("{") and "events" in json.loads(body), e)
    assert set(got) == set(want)
    for key, (size, is_batch, element) in want.items():
        r = got[key]
        assert r.batch_size == size and r.is_batch == is_batch
        assert json.loads(r.event) == element


def test_validate_events_matches_rules(bodies):
    got = {(r.batch_id, r.pos): r for r in ops.validate_events(ops.checked_events(bodies)).collect()}
    n = 0
    for i, body in enumerate(BODIES):
        for pos, e in enumerate(rules.elements(body) or []):
            if not isinstance(e, dict):
                assert (1000 + i, pos) not in got
                continue
            n += 1
            eid, user, etype, ts, props, codes = rules.check(e, NOW)
            r = got[(1000 + i, pos)]
            assert r.errors == codes, (body[:80], r)
            assert r.user_id == user and r.event_type == etype and r.timestamp == ts
            if eid is rules.ABSENT:
                assert rules.generated_id_is_hex(r.event_id)
            else:
                assert r.event_id == eid
            assert (json.loads(r.properties) if r.properties is not None else None) == (
                props if isinstance(props, dict) else None)
    assert len(got) == n


def test_fill_defaults_only_for_absent_keys(payloads):
    rows = {(r.batch_id, r.pos): r for r in ops.fill_event_defaults(ops.check_elements(payloads, NOW)).collect()}
    absent = rows[(1000 + BODIES.index(batch({"event_id": "e21", "user_id": "u1", "event_type": "signup"})), 0)]
    assert json.loads(absent.timestamp) == "2027-01-01T00:00:00Z"
    assert json.loads(absent.properties) == {}
    null_time = rows[(1000 + BODIES.index(batch(ev("e18", ts=None))), 0)]
    assert null_time.timestamp == "null"
    generated = rows[(1001, 1)]
    assert rules.generated_id_is_hex(json.loads(generated.event_id))
    numeric = rows[(1000 + BODIES.index(json.dumps(ev("e24", user=""))), 0)]
    assert json.loads(numeric.user_id) == ""


def test_validate_batches_matches_rules(bodies):
    got = {r.batch_id: r for r in ops.validate_batches(bodies).collect()}
    assert len(got) == len(BODIES)
    for i, body in enumerate(BODIES):
        n, invalid, reason, _ = rules.verdict(body, NOW)
        r = got[1000 + i]
        assert (r.n_events, r.invalid_events, r.reason, r.valid) == (n, invalid, reason, reason == "ok"), body[:80]


def _expected_ingest(stored_ids):
    """Receipts and accepted keys by first arrival, from the rules."""
    seen = set(stored_ids)
    receipts, accepted = {}, []
    for i, body in enumerate(BODIES):
        batch_id = 1000 + i
        n, _, reason, errors = rules.verdict(body, NOW)
        if reason != "ok":
            receipts[batch_id] = (0, 0, [reason] + errors)
            continue
        acc = 0
        for pos, e in enumerate(rules.elements(body)):
            eid = e.get("event_id", ("generated", batch_id, pos))
            if eid not in seen:
                seen.add(eid)
                acc += 1
                accepted.append((batch_id, pos))
        receipts[batch_id] = (acc, n - acc, [])
    return receipts, accepted


@pytest.fixture()
def warehouse(spark, tmp_path):
    base = str(tmp_path / "stored_log")
    stored = [("stored1", "u0", "click", dt.datetime(2026, 11, 1), '{"target": "x"}', dt.datetime(2026, 11, 1, 1)),
              ("stored2", "u0", "purchase", dt.datetime(2026, 11, 2), None, dt.datetime(2026, 11, 2, 1))]
    spark.createDataFrame(stored, EVENT_LOG).write.parquet(base)
    return Warehouse(spark, str(tmp_path / "warehouse"), base_log=base)


def test_ingest_receipts_rejects_and_append(spark, payloads, warehouse):
    want_receipts, want_accepted = _expected_ingest({"stored1", "stored2"})
    out = ingest_payloads(warehouse, payloads, NOW, part="run1")
    got = {r.batch_id: (r.accepted, r.duplicate_count, r.errors) for r in out["receipts"].collect()}
    assert got == want_receipts
    assert sorted((r.batch_id, r.pos) for r in out["accepted"].collect()) == sorted(want_accepted)

    rejects = {r.batch_id: r for r in out["rejects"].collect()}
    refused = {b: v for b, v in want_receipts.items() if v[2]}
    assert set(rejects) == set(refused)
    for b, r in rejects.items():
        assert r.payload == BODIES[b - 1000]
        assert r.errors == refused[b][2] and r.reason == refused[b][2][0]

    log = warehouse.log.read()
    assert log.count() == 2 + len(want_accepted)
    assert log.select("event_id").distinct().count() == log.count()
    stored = log.filter(F.col("event_id").isin("stored1", "stored2")).orderBy("event_id").collect()
    assert stored[0].ingested_at == dt.datetime(2026, 11, 1, 1) and stored[1].properties is None
    assert log.filter(F.col("event_id") == "e1").first().properties == '{"page":"/"}'

    # Replaying the same append replaces it; a new run appends nothing.
    ingest_payloads(warehouse, payloads, NOW, part="run1")
    assert warehouse.log.read().count() == 2 + len(want_accepted)
    again = ingest_payloads(warehouse, payloads, NOW, part="run2")
    assert sum(r.accepted for r in again["receipts"].collect()) == 0
    assert warehouse.log.read().count() == 2 + len(want_accepted)


def test_bulk_load_keeps_valid_events_of_refused_bodies(spark, payloads, warehouse):
    out = ingest_payloads(warehouse, payloads, NOW, part="bulk", whole_bodies=False)
    rows = out["candidates"].collect()
    keys = {(r.batch_id, r.pos) for r in rows}
    big = 1000 + BODIES.index(batch(*[ev(f"big{i}") for i in range(1001)]))
    assert all((big, p) in keys for p in range(1001))
    mixed = 1000 + BODIES.index(batch(ev("e4"), ev("e5", user=123), 5))
    assert (mixed, 0) in keys and (mixed, 1) not in keys
    assert not any(r.accepted for r in rows if r.event_id == "stored1")
    rejects = {(r.batch_id, r.pos): r.errors for r in out["rejects"].collect()}
    assert rejects[(mixed, 1)] == ["missing_user"] and rejects[(mixed, 2)] == ["not_object"]
    again = ingest_payloads(warehouse, payloads, NOW, part="bulk2", whole_bodies=False)
    assert not any(r.accepted for r in again["candidates"].collect())


def test_error_summary_counts_codes_and_bodies(bodies):
    got = {r.code: (r.level, r.events, r.bodies) for r in ops.ingest_error_summary(bodies, ops.checked_events(bodies)).collect()}
    events, holders, body_level = {}, {}, {}
    for i, body in enumerate(BODIES):
        n, _, reason, _ = rules.verdict(body, NOW)
        if reason in ("undecodable", "empty_batch", "too_large"):
            e, b = body_level.get(reason, (0, 0))
            body_level[reason] = (e + n, b + 1)
        for e in rules.elements(body) or []:
            for code in rules.check(e, NOW)[5]:
                events[code] = events.get(code, 0) + 1
                holders.setdefault(code, set()).add(i)
    want = {c: ("event", events[c], len(holders[c])) for c in events}
    want.update({c: ("body", e, b) for c, (e, b) in body_level.items()})
    assert got == want


def test_sent_id_repeats(payloads):
    got = {r.event_id: (r.occurrences, r.bodies) for r in ops.sent_id_repeats(ops.decode_events(payloads)).collect()}
    assert got["e1"] == (2, 2)
    assert got["e2"] == (2, 1)
    assert "stored1" not in got


def test_element_checks_equal_body_checks(payloads, bodies):
    cols = ["batch_id", "pos", "event_id", "user_id", "event_type", "timestamp", "properties", "codes", "is_object"]
    by_body = sorted(tuple(r) for r in ops.checked_events(bodies).select(*cols).collect())
    by_element = sorted(tuple(r) for r in ops.check_elements(payloads, NOW).select(*cols).collect())
    assert by_body == by_element


def test_event_times_are_read_once(payloads):
    """Reading the time again for each rule made up much of the body check."""
    plan = ops.check_bodies(payloads, NOW)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" as timestamp)") == 1


def test_broken_ingest_can_be_repeated(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    at = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    received = [(i, at, f'{{"event_id": "e{i % 2}", "user_id": "u", "event_type": "click"}}') for i in range(3)]
    payloads = spark.createDataFrame(received, "batch_id long, received_at timestamp, payload string")

    def stop(*_, **__):
        raise OSError("stopped before the log was written")

    with monkeypatch.context() as broken:
        broken.setattr(wh.log, "append", stop)
        with pytest.raises(OSError):
            ingest_payloads(wh, payloads, at)
    assert wh.log.read().isEmpty()
    for expected in ([(0, 1, 0), (1, 1, 0), (2, 0, 1)], [(0, 0, 1), (1, 0, 1), (2, 0, 1)]):
        receipts = ingest_payloads(wh, payloads, at)["receipts"].collect()
        assert sorted((r.batch_id, r.accepted, r.duplicate_count) for r in receipts) == expected
    assert wh.log.read().count() == 2
