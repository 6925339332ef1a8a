"""Marts build, data tests and approximate dashboards over the tables."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import data_root
from eventlab.operators import marts
from eventlab.plans import jobs
from eventlab.sources.tables import EVENT_LOG
from eventlab.sources.warehouse import Warehouse, read_mart


def test_build_marts_writes_and_replaces(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), base_log=f"{sf001}/event_log.parquet")
    first = {r.mart: r.row_count for r in jobs.build_marts_into(spark, wh.log.read(), wh.table("marts")).collect()}
    again = {r.mart: r.row_count for r in jobs.build_marts_into(spark, wh.log.read(), wh.table("marts")).collect()}
    assert first == again
    assert first["fct_funnel"] == 3
    assert first["fct_user_journey"] == jobs.user_journey(spark, sf001).count()
    assert first["fct_experiment_results"] == jobs.variant_counts(spark, sf001).count()
    assert spark.table("stg_events").count() == jobs.count_events(spark, sf001).first().events
    # A build that broke off before its row counts is not read.
    (tmp_path / "wh/marts/build=9/fct_funnel").mkdir(parents=True)
    for current in (read_mart(spark, wh.table("marts"), "fct_funnel"), spark.table("fct_funnel")):
        assert sorted(r.step for r in current.collect()) == ["page_view", "purchase", "signup"]
    assert len(list((tmp_path / "wh/marts").glob("build=*/row_counts"))) == 2


def test_build_marts_on_empty_log(spark, tmp_path):
    empty = spark.createDataFrame([], EVENT_LOG)
    got = {r.mart: r.row_count for r in jobs.build_marts_into(spark, empty, str(tmp_path / "m")).collect()}
    assert got == {"fct_user_journey": 0, "fct_funnel": 3, "fct_experiment_results": 0}
    assert marts.funnel_report(marts.user_step_flags(empty)).count() == 0
    assert marts.event_overview(marts.event_summary(empty)).first().asDict() == {
        "total_events": 0, "max_type_users": None, "event_types": 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_data_tests(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    got = {r.test: r for r in jobs.run_data_tests(spark, data_dir).collect()}
    assert len(got) == 26
    accepted = {r.value: r.rows for r in jobs.check_accepted_values(spark, data_dir).collect()}
    assert got["raw_events.event_type.accepted_values"].failures == sum(accepted.values())
    assert got["fct_funnel.step_order.unique"].passed
    monotonic = jobs.check_funnel_monotonic(spark, data_dir).count()
    assert got["assert_funnel_monotonic"].failures == monotonic


def test_data_tests_count_each_failure(spark, tmp_path):
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "u", "page_view", at, None, at), ("a", "u", "click", at, None, at), ("a", "v", "Click", at, None, at),
        ("b", None, "signup", at, None, at), ("b", "v", "signup", None, None, at), (None, "w", None, at, None, at),
        (None, "w", "signup", at, None, at),
    ]
    spark.createDataFrame(rows, EVENT_LOG).write.parquet(str(tmp_path / "event_log.parquet"))
    failed = {r.test: r.failures for r in jobs.run_data_tests(spark, str(tmp_path)).collect() if not r.passed}
    for model, time in (("raw_events", "timestamp"), ("stg_events", "event_timestamp")):
        assert failed.pop(f"{model}.event_id.unique") == 2 and failed.pop(f"{model}.event_id.not_null") == 2
        assert failed.pop(f"{model}.user_id.not_null") == 1 and failed.pop(f"{model}.{time}.not_null") == 1
        assert failed.pop(f"{model}.event_type.not_null") == 1 and failed.pop(f"{model}.event_type.accepted_values") == 1
    assert failed.pop("assert_funnel_monotonic") == 1
    assert set(failed) <= {"fct_user_journey.user_id.not_null"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    exact = {r.event_type: r.unique_users for r in jobs.event_summary(spark, data_dir).collect()}
    approx = {r.event_type: r for r in jobs.approx_event_summary(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for t, n in exact.items():
        a = approx[t].approx_unique_users
        assert a == n if n < 100 else abs(a - n) <= 0.05 * n
    steps = {r.step: r.users for r in jobs.funnel_report(spark, data_dir).collect()}
    approx_steps = {r.step: r.approx_users for r in jobs.approx_funnel_report(spark, data_dir).collect()}
    assert set(steps) == set(approx_steps)
    for s, n in steps.items():
        a = approx_steps[s]
        assert a == n if n < 100 else abs(a - n) <= 0.05 * n


def test_check_unique_on_payloads(spark, sf001):
    rows = jobs.check_unique(spark, sf001).collect()
    assert all(r.occurrences > 1 and r.bodies >= 1 for r in rows)
