"""The release gate: ingest, export the dashboard document, audit it."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from eventlab.plans import jobs
from eventlab.sources.tables import EVENT_LOG, EVENT_PAYLOADS
from eventlab.sources.warehouse import Warehouse


def _warehouse(spark, tmp_path, rows=()):
    base = str(tmp_path / "log")
    spark.createDataFrame(list(rows), EVENT_LOG).write.parquet(base)
    return Warehouse(spark, str(tmp_path / "wh"), base_log=base)


def test_empty_log_exports_empty_sections_and_fails(spark, tmp_path):
    wh = _warehouse(spark, tmp_path)
    payloads = spark.createDataFrame([], EVENT_PAYLOADS)
    verdict = jobs.refresh_and_audit_into(spark, wh, payloads).first()
    assert not verdict.passed
    assert verdict.errors == ["experiments_empty", "funnel_empty", "summary_empty"]
    document = json.loads(spark.read.text(wh.table("exports") + "/run=*/dashboard").first().value)
    assert document == {"funnel": [], "experiments": [], "event_summary": []}
    with pytest.raises(jobs.AuditFailed):
        jobs.refresh_and_audit_into(spark, wh, payloads, fail_on_error=True)


def test_clean_export_passes(spark, tmp_path):
    t = dt.datetime(2026, 11, 1)
    rows = []
    for i in range(4):
        user = f"u{i}"  # made-up users
        rows.append((f"pv{i}", user, "page_view", t, '{"page": "/"}', t))
        rows.append((f"as{i}", user, "experiment_assignment", t,
                     json.dumps({"experiment_id": "exp_a", "variant": "control" if i % 2 else "treatment"}), t))
    rows += [("su0", "u0", "signup", t, "{}", t), ("pu0", "u0", "purchase", t, '{"amount": 10}', t)]
    wh = _warehouse(spark, tmp_path, rows)
    verdict = jobs.refresh_and_audit_into(spark, wh, spark.createDataFrame([], EVENT_PAYLOADS),
                                          fail_on_error=True).first()
    assert verdict.passed and verdict.errors == []
    assert (verdict.total_events, verdict.first_step_users, verdict.last_step_users) == (10, 4, 1)


def test_export_keeps_a_null_experiment_id(spark, tmp_path):
    t = dt.datetime(2026, 11, 1)
    rows = [("a1", "u1", "experiment_assignment", t, '{"variant": "control"}', t),
            ("p1", "u1", "page_view", t, "{}", t)]  # made-up events
    wh = _warehouse(spark, tmp_path, rows)
    verdict = jobs.refresh_and_audit_into(spark, wh, spark.createDataFrame([], EVENT_PAYLOADS)).first()
    document = json.loads(spark.read.text(wh.table("exports") + "/run=*/dashboard").first().value)
    assert document["experiments"] == [{"experiment_id": None, "variants": [
        {"name": "control", "users": 1, "conversions": 0, "conversion_rate": 0.0}]}]
    assert "missing_analysis" in verdict.errors and "missing_treatment" in verdict.errors
