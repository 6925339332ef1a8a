"""Trends, segments, sample ratios, posteriors, released decisions and the
archive, compared with plainer ways to the same results."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.functions.numeric import chi_square_tail
from eventlab.operators import analysis, monitoring, staging
from eventlab.plans import jobs
from eventlab.plans.ingest import ingest_payloads
from eventlab.sources.tables import EVENT_LOG, read_table
from eventlab.sources.warehouse import Warehouse
from helpers import assert_same_rows, spark_rows

NOT_LISTED = ("control_rate", "treatment_rate", "reason")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_trend_equals_the_analysis_of_the_log_so_far(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = read_table(spark, data_dir, "event_log")
    trend = jobs.experiment_trend(spark, data_dir).cache()
    days = sorted(r[0] for r in log.select(F.to_date("timestamp")).distinct().collect())
    for day in (days[0], days[len(days) // 3], days[-1]):
        so_far = jobs.log_results(log.where(F.to_date("timestamp") <= day)).drop(*NOT_LISTED)
        assert_same_rows(spark_rows(trend.where(F.col("day") == day).drop("day")), spark_rows(so_far), so_far.columns)


def test_segments_equal_the_analysis_of_their_users(spark, sf0001):
    log, visitors = read_table(spark, sf0001, "event_log"), read_table(spark, sf0001, "visitors")
    segments = jobs.segment_experiments(spark, sf0001).cache()
    assignments = staging.extract_assignments(log)
    on_web = assignments.join(visitors.where("platform = 'web'"), "user_id", "left_semi")
    unknown = assignments.join(visitors.where("platform is not null"), "user_id", "left_anti")
    for part, segment in ((on_web, "platform = 'web'"), (unknown, "platform is null")):
        expected = analysis.analyze_pairs(analysis.pair_variants(analysis.count_variants(part, log))).drop(*NOT_LISTED)
        assert_same_rows(spark_rows(segments.where(segment).drop("platform")), spark_rows(expected), expected.columns)


def test_chi_square_tail(spark):
    # With two degrees of freedom the tail is exp(-x / 2), with one it is that of a squared normal variable.
    def tail(x: float, k: int) -> float:
        h, odd = x / 2, k % 2
        total = math.erfc(math.sqrt(h)) if odd else 0.0
        return total + sum(math.exp(-h + (i + odd / 2) * math.log(h) - math.lgamma(i + 1 + odd / 2)) for i in range(k // 2))

    rows = [(x, k) for x in (0.001, 0.7, 3.84, 25.0, 900.0, 3000.0) for k in (1, 2, 3, 4, 7, 10, 3001)]
    found = spark.createDataFrame(rows, "x double, k int").select("x", "k", chi_square_tail(F.col("x"), F.col("k"))).collect()
    for x, k, p in found:
        assert p == pytest.approx(tail(x, k), abs=1e-9), (x, k)


def test_sample_ratio(spark):
    arms = "experiment_id string, variants array<struct<name string, weight double>>"
    defs = spark.createDataFrame([
        ("even", [("a", 0.5), (None, 0.5)]), ("skewed", [("a", 0.5), ("b", 0.5)]), ("unused", [("a", 0.5), ("b", 0.5)]),
        ("closed", [("a", 1.0), ("b", 0.0)]), ("invalid", [("a", 1.0)]), ("rest", [("a", 0.5), ("b", 0.25), ("c", 0.2495)]),
    ], arms)
    logged = [("even", "a")] * 11 + [("even", None)] * 9 + [("even", "A")] * 50 + [("skewed", "a")] * 30 + [("skewed", "b")] * 10
    logged += [("closed", "a"), ("closed", "b"), ("rest", "a"), ("rest", "a"), ("rest", "b"), ("rest", "c"), (None, "a")]
    found = {r.experiment_id: r for r in monitoring.sample_ratio_check(
        spark.createDataFrame(logged, "experiment_id string, variant string"), defs).collect()}
    assert sorted(found) == ["closed", "even", "rest", "skewed", "unused"]
    assert [tuple(a) for a in found["even"].arms] == [("a", 11, 10.0), (None, 9, 10.0)]
    assert found["even"].chi_square == pytest.approx(0.2) and found["even"].p_value == pytest.approx(math.erfc(math.sqrt(0.1)))
    assert found["skewed"].chi_square == pytest.approx(10.0) and found["skewed"].mismatch
    assert (found["unused"].n, found["unused"].chi_square, found["unused"].p_value) == (0, 0.0, 1.0)
    assert found["closed"].p_value == 0.0 and found["closed"].mismatch
    assert [a.expected for a in found["rest"].arms] == [2.0, 1.0, 1.0] and found["rest"].p_value == 1.0


def test_posteriors(spark):
    counts = [(0, 0, 0, 0), (0, 0, 50, 50), (1, 1, 1, 0), (980, 39, 1020, 47), (500, 0, 300, 2), (4_000_000_000, 10, 7, 7),
              (3_000_000, 60_000, 3_000_000, 60_500)]
    pairs = spark.createDataFrame(
        [(str(i), *c, True) for i, c in enumerate(counts)] + [("one arm", 5, 1, None, None, False)],
        "experiment_id string, control_users long, control_conversions long, treatment_users long, "
        "treatment_conversions long, has_both boolean")
    found = {r.experiment_id: r for r in monitoring.bayesian_results(pairs).collect()}
    assert len(found) == len(counts)
    # The difference of two uniform rates has a triangular distribution.
    assert found["0"].prob_treatment_better == pytest.approx(0.5, abs=1e-3)
    assert found["0"].upper == pytest.approx(1 - math.sqrt(0.05), abs=2e-3)
    rng = np.random.default_rng(1)
    for i, (nc, xc, nt, xt) in enumerate(counts):
        d = rng.beta(1 + xt, 1 + nt - xt, 400_000) - rng.beta(1 + xc, 1 + nc - xc, 400_000)
        r = found[str(i)]
        assert r.prob_treatment_better == pytest.approx((d > 0).mean(), abs=0.004)
        assert (d < r.lower).mean() == pytest.approx(0.025, abs=0.003) and (d < r.upper).mean() == pytest.approx(0.975, abs=0.003)


def test_released_decisions_come_from_documents_that_pass(spark, sf0001):
    rows = jobs.released_decisions(spark, sf0001)
    passed = {r.snapshot_id for r in jobs.audit_snapshot(spark, sf0001).where("passed").collect()}
    assert {r.snapshot_id for r in rows.collect()} == passed
    assert rows.where("decision is null or p_value not between 0 and 1").isEmpty()


def test_archived_events_leave_the_live_log_and_stay_known(spark, tmp_path):
    limit = dt.datetime(2026, 10, 3, tzinfo=dt.timezone.utc)
    at = [limit - dt.timedelta(microseconds=1), limit, limit - dt.timedelta(days=9), limit + dt.timedelta(days=1)]
    rows = [(f"e{i}", "u", "click", t, None, limit) for i, t in enumerate(at)]
    spark.createDataFrame(rows, EVENT_LOG).write.parquet(str(tmp_path / "base"))
    wh = Warehouse(spark, str(tmp_path / "wh"), base_log=str(tmp_path / "base"))
    # A run that broke off leaves a folder without a completion mark.
    (tmp_path / "wh/retention/build=0/archived=true").mkdir(parents=True)
    assert wh.log.archive_before(limit).where("archived").count() == 2
    assert wh.log.archive_before(limit).where("archived").count() == 0
    for current in (wh, Warehouse(spark, wh.root, base_log=str(tmp_path / "base"))):
        assert sorted(r.event_id for r in current.log.read().collect()) == ["e1", "e3"]
        assert sorted(r.event_id for r in current.log.archive().collect()) == ["e0", "e2"]
    body = '{"event_id": "%s", "user_id": "u", "event_type": "click", "timestamp": "2026-10-01T00:00:00Z"}'
    received = [(1, limit, body % "e0"), (2, limit, body % "new")]
    payloads = spark.createDataFrame(received, "batch_id long, received_at timestamp, payload string")
    receipts = {r.batch_id: (r.accepted, r.duplicate_count) for r in ingest_payloads(wh, payloads, jobs.NOW)["receipts"].collect()}
    assert receipts == {1: (0, 1), 2: (1, 0)}
    assert wh.log.archive_before(limit).where("archived").count() == 1
    assert wh.log.archive().count() == 3 and wh.log.read().count() == 2
