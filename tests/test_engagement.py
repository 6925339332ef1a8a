"""The ordered funnel and revenue tests against plain Python; all events are made up."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics

import numpy as np
import pytest

from eventlab.operators import analysis, engagement, monitoring, staging
from eventlab.plans import jobs
from eventlab.sources.tables import EVENT_LOG, read_table

START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
STEPS = ("page_view", "signup", "purchase")


def test_ordered_funnel_equals_all_ways_through_it(spark):
    draw = np.random.default_rng(3)
    rows = [(str(i), f"u{draw.integers(0, 60)}", str(draw.choice([*STEPS, "click"])), START + dt.timedelta(hours=int(draw.integers(0, 40))), None, None)
            for i in range(400)]
    window = dt.timedelta(hours=12)
    users: dict[str, list] = {}
    for _, user, kind, at, *_ in rows:
        users.setdefault(user, []).append((at, kind))
    took = [[], [], []]
    for events in users.values():
        ways = [(at, at) for at, kind in events if kind == STEPS[0]]
        for i, step in enumerate(STEPS):
            if i:
                ways = [(first, at) for first, last in ways for at, kind in events if kind == step and at > last]
            within = [(last - first).total_seconds() for first, last in ways if last - first <= window]
            took[i] += [min(within)] if within else []
    found = engagement.ordered_funnel(spark.createDataFrame(rows, EVENT_LOG), window=window).orderBy("step_order").collect()
    assert [r.users for r in found] == [len(t) for t in took] and 0 < len(took[2]) < len(took[1])
    assert [r.median_seconds for r in found] == [statistics.median(t) for t in took]
    empty = engagement.ordered_funnel(spark.createDataFrame([], EVENT_LOG)).collect()
    assert [(r.users, r.median_seconds) for r in empty] == [(0, None)] * 3


def test_revenue_per_user(spark, sf0001):
    log = read_table(spark, sf0001, "event_log")
    revenue: dict[str, float] = {}
    for r in staging.stage_events(log).where("event_type = 'purchase' and purchase_amount is not null").collect():
        revenue[r.user_id] = revenue.get(r.user_id, 0) + r.purchase_amount
    seen: dict[tuple, list] = {}
    for r in staging.extract_assignments(log).collect():
        seen.setdefault((r.experiment_id, r.variant), []).append(revenue.get(r.user_id, 0.0))
    found = monitoring.revenue_results(staging.extract_assignments(log), log, min_sample_size=5).collect()
    assert {r.experiment_id for r in found} == {r.experiment_id for r in jobs.analyze_experiments(spark, sf0001).collect()}
    for r in found:
        c, t = seen[r.experiment_id, "control"], seen[r.experiment_id, "treatment"]
        d = statistics.fmean(t) - statistics.fmean(c)
        assert (r.control_users, r.treatment_users) == (len(c), len(t)) and r.difference == pytest.approx(d, abs=2e-6)
        if r.reason_code != "insufficient_sample":
            error = math.sqrt(statistics.variance(c) / len(c) + statistics.variance(t) / len(t))
            assert r.p_value == pytest.approx(math.erfc(abs(d) / error / math.sqrt(2)) if error else 1, abs=2e-6)
            assert r.ci_upper == pytest.approx(d + 1.959963984540054 * error, abs=2e-6)


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_adjusted_decisions(spark, request, data):
    folder = request.getfixturevalue(data)
    pairs = analysis.pair_variants(analysis.distinct_arms(read_table(spark, folder, "arm_tallies")))
    tested = {r.experiment_id: r for r in analysis.tested_pairs(pairs).collect()}
    p = {e: r.p_value for e, r in tested.items() if min(r.control_users, r.treatment_users) >= 100}
    scaled = {v: v * len(p) / sum(q <= v for q in p.values()) for v in set(p.values())}
    plain = {r.experiment_id: r.decision for r in analysis.ship_decision(pairs).collect()}
    found = jobs.adjusted_decisions(spark, folder).collect()
    assert len(found) == len(tested) and {r.experiment_id for r in found} == set(tested)
    for r in found:
        if r.experiment_id not in p:
            assert r.adjusted_p is None and r.reason_code == "insufficient_sample"
            continue
        expected = min(s for v, s in scaled.items() if v >= p[r.experiment_id])
        assert r.adjusted_p == pytest.approx(expected, abs=2e-6) and r.adjusted_p >= r.p_value
        assert (r.reason_code != "not_significant") == (expected < 0.05)
        assert r.decision != "SHIP" or plain[r.experiment_id] == "SHIP"


def test_rates_of_many_different_p_values(spark):
    """No minimum is computed anew for each row; that takes hours for millions of p-values."""
    p = np.sort(np.random.default_rng(3).random(5000)) ** 2
    found = monitoring.false_discovery_rates(spark.createDataFrame([(float(v),) for v in p], "p_value double"))
    plan = found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert not re.search(r"rowframe, (?!unboundedpreceding)[^,]*, unboundedfollowing", plan)
    rates = dict(map(tuple, found.collect()))
    expected = np.minimum.accumulate((p * len(p) / np.arange(1, len(p) + 1))[::-1])[::-1]
    assert [rates[v] for v in p] == pytest.approx(list(expected))
