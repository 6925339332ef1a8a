"""Staging, journeys, funnels, experiment marts and the stored log on a
small log built here.  Users, events and amounts are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventlab.operators import analysis, marts, staging
from eventlab.sources.eventlog import EventLog, open_event_log
from eventlab.sources.tables import EVENT_LOG

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


ROWS = [
    # full funnel, in control, converts
    ("e01", "alice", "page_view", at(0), '{"page": "/pricing"}'),
    ("e02", "alice", "experiment_assignment", at(1), '{"experiment_id": "exp_p", "variant": "control"}'),
    ("e03", "alice", "click", at(2), '{"target": "btn_signup"}'),
    ("e04", "alice", "signup", at(3), '{"source": "organic"}'),
    ("e05", "alice", "purchase", at(4), '{"plan": "pro", "amount": "48.00"}'),
    ("e06", "alice", "purchase", at(9), '{"plan": "basic", "amount": 12}'),
    # partial funnel, in treatment, no purchase
    ("e07", "bob", "page_view", at(5), '{"page": "/"}'),
    ("e08", "bob", "experiment_assignment", at(6), '{"experiment_id": "exp_p", "variant": "treatment"}'),
    ("e09", "bob", "signup", at(7), '{"source": "ads"}'),
    # page view only; odd properties
    ("e10", "carol", "page_view", at(8), None),
    ("e11", "carol", "page_view", at(10), '{"page": null, "amount": "n/a"}'),
    ("e12", "carol", "Page_View", at(11), "[1, 2]"),
    # buyer without signup, assigned twice to treatment, amount missing
    ("e13", "dave", "experiment_assignment", at(12), '{"experiment_id": "exp_p", "variant": "treatment"}'),
    ("e14", "dave", "experiment_assignment", at(13), '{"experiment_id": "exp_p", "variant": "treatment"}'),
    ("e15", "dave", "purchase", at(14), '{"plan": "pro"}'),
    ("e16", "erin", "experiment_assignment", at(15), '{"variant": "Control"}'),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame([(*r, at(100)) for r in ROWS], EVENT_LOG)


def test_staging_extracts_properties(log):
    staged = {r.event_id: r for r in staging.stage_events(log).collect()}
    assert len(staged) == len(ROWS)
    assert staged["e01"].page == "/pricing" and staged["e01"].event_timestamp == at(0)
    assert staged["e03"].click_target == "btn_signup" and staged["e04"].signup_source == "organic"
    assert staged["e05"].purchase_plan == "pro" and staged["e05"].purchase_amount == 48.0
    assert staged["e06"].purchase_amount == 12.0
    assert staged["e10"].page is None and staged["e11"].page is None and staged["e11"].purchase_amount is None
    assert staged["e12"].page is None


def test_journeys(log):
    j = {r.user_id: r for r in marts.user_journey(staging.stage_events(log)).collect()}
    assert set(j) == {"alice", "bob", "carol", "dave", "erin"}
    a = j["alice"]
    assert (a.reached_page_view, a.reached_signup, a.reached_purchase, a.is_converted) == (True,) * 4
    assert (a.page_view_count, a.click_count, a.signup_count, a.purchase_count, a.total_events) == (1, 1, 1, 2, 6)
    assert a.first_purchase_plan == "basic" and a.first_purchase_amount == 12.0 and a.first_purchase_at == at(4)
    assert j["bob"].reached_signup and not j["bob"].reached_purchase
    c = j["carol"]
    assert c.reached_page_view and c.page_view_count == 2 and c.total_events == 3 and not c.reached_signup
    d = j["dave"]
    assert d.reached_purchase and not d.reached_signup and d.first_purchase_amount is None and d.assigned_at == at(12)


def test_funnels(log):
    f = {r.step: r for r in marts.funnel(marts.user_journey(staging.stage_events(log))).collect()}
    assert [f[s].users_reached for s in ("page_view", "signup", "purchase")] == [3, 2, 2]
    assert f["signup"].conversion_rate_pct == 66.67 and f["purchase"].step_conversion_rate_pct == 100.0
    assert f["page_view"].step_conversion_rate_pct is None
    report = {r.step: r for r in marts.funnel_report(marts.user_step_flags(log)).collect()}
    assert report["page_view"].step_conversion_rate_pct == 100.0 and report["purchase"].users == 2


def test_experiment_marts(log):
    assignments = staging.extract_assignments(log)
    counts = {(r.experiment_id, r.variant): (r.users, r.conversions)
              for r in analysis.count_variants(assignments, log).collect()}
    assert counts == {("exp_p", "control"): (1, 1), ("exp_p", "treatment"): (3, 2), (None, "Control"): (1, 0)}
    journey = marts.user_journey(staging.stage_events(log))
    metrics = {(r.experiment_id, r.variant): r for r in analysis.arm_metrics(assignments, journey).collect()}
    assert metrics[("exp_p", "control")].avg_revenue == 12.0
    assert metrics[("exp_p", "treatment")].avg_revenue == 0.0
    summary = {r.event_type: (r["count"], r.unique_users) for r in marts.event_summary(log).collect()}
    assert summary["experiment_assignment"] == (5, 4) and summary["Page_View"] == (1, 1)
    overview = marts.event_overview(marts.event_summary(log)).first()
    assert (overview.total_events, overview.max_type_users, overview.event_types) == (16, 4, 6)


def test_open_log_creates_an_empty_log_once(spark, tmp_path):
    path = str(tmp_path / "log")
    first = open_event_log(spark, path)
    assert first.count() == 0 and first.columns == [f.name for f in EVENT_LOG.fields]
    assert open_event_log(spark, path).count() == 0
    assert first.schema == spark.createDataFrame([], EVENT_LOG).schema


def test_append_keeps_stored_rows_and_ignores_empty_input(spark, tmp_path, log):
    store = EventLog(spark, str(tmp_path / "log"))
    store.append(log.drop("ingested_at"), "first", ingested_at=at(200))
    store.append(log.drop("ingested_at").limit(0), "empty", ingested_at=at(300))
    rows = store.read().collect()
    assert len(rows) == len(ROWS) and {r.ingested_at for r in rows} == {at(200)}
    props = {r.event_id: r.properties for r in rows}
    assert json.loads(props["e05"]) == {"plan": "pro", "amount": "48.00"}
    assert store.read().filter(F.col("event_id") == "e10").first().properties is None
