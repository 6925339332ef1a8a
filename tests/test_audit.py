"""Audits of exported dashboard documents, on documents built here (made
up for the test) with one defect each."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from eventlab.operators import audit
from eventlab.sources.tables import DASHBOARD_SNAPSHOTS

ANALYSIS = {"absolute_uplift": 0.01, "relative_uplift": 0.1, "p_value": 0.2, "ci_lower": -0.01,
            "ci_upper": 0.03, "is_significant": False, "decision": "DO NOT SHIP", "reason": "r"}
GOOD = {
    "funnel": [
        {"step": "page_view", "step_order": 1, "users": 100, "conversion_rate_pct": 100.0},
        {"step": "signup", "step_order": 2, "users": 40, "conversion_rate_pct": 40.0},
        {"step": "purchase", "step_order": 3, "users": 10, "conversion_rate_pct": 10.0},
    ],
    "experiments": [{"experiment_id": "exp_a", "variants": [
        {"name": "control", "users": 50, "conversions": 5, "conversion_rate": 0.1},
        {"name": "treatment", "users": 50, "conversions": 6, "conversion_rate": 0.12}], "analysis": ANALYSIS}],
    "event_summary": [{"event_type": t, "count": c, "unique_users": u} for t, c, u in
                      (("page_view", 500, 100), ("signup", 40, 40), ("purchase", 12, 10))],
}


def doc(**changes):
    d = copy.deepcopy(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def exp(**changes):
    e = copy.deepcopy(GOOD["experiments"][0])
    for k, v in changes.items():
        if v is KeyError:
            e.pop(k)
        else:
            e[k] = v
    return e


def analysis_without(*keys, **values):
    a = {k: v for k, v in ANALYSIS.items() if k not in keys}
    a.update(values)
    return a


DOCS = {
    1: doc(),
    2: doc(event_summary=[]),
    3: doc(event_summary=GOOD["event_summary"][:2] + [{"event_type": "purchase", "count": 0}]),
    4: doc(event_summary=[{"event_type": "page_view", "unique_users": 3}]),
    5: doc(funnel={}),
    6: doc(funnel=[GOOD["funnel"][1], GOOD["funnel"][0], GOOD["funnel"][2]]),
    7: doc(funnel=[GOOD["funnel"][0], GOOD["funnel"][1] | {"users": 120, "conversion_rate_pct": 120.0},
                   GOOD["funnel"][2] | {"conversion_rate_pct": -1}]),
    8: doc(experiments=[]),
    9: doc(experiments=[exp(variants=[]), exp(experiment_id=KeyError, variants=[{"name": "control", "users": 0}]),
                         exp(analysis=None), exp(analysis=KeyError)]),
    10: doc(experiments=[exp(analysis=analysis_without("reason", "ci_upper", p_value=1.5, decision="MAYBE")),
                          exp(analysis=analysis_without(p_value=None))]),
    11: doc(funnel=KeyError, experiments=KeyError),
    12: '{"funnel": [',
    13: "[1, 2]",
}


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [(k, dt.datetime(2026, 12, 1), v) for k, v in DOCS.items()]
    return spark.createDataFrame(rows, DASHBOARD_SNAPSHOTS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_event_summary(snapshots):
    assert rows(audit.audit_event_summary(snapshots)) == sorted([
        (2, "summary_empty", None),
        (3, "summary_count_not_positive", "purchase"),
        (4, "summary_count_not_positive", "page_view"),
        (4, "summary_missing_type", "purchase"),
        (4, "summary_missing_type", "signup"),
    ])


def test_funnel(snapshots):
    assert rows(audit.audit_funnel(snapshots)) == sorted([
        (5, "funnel_empty", None),
        (6, "funnel_steps", None),
        (6, "funnel_rising", "page_view"),
        (7, "funnel_rising", "signup"),
        (7, "funnel_rate_range", "signup"),
        (7, "funnel_rate_range", "purchase"),
    ])


def test_experiments(snapshots):
    assert sorted(rows(audit.audit_experiments(snapshots)), key=repr) == sorted([
        (8, "experiments_empty", None, None),
        (9, "no_variants", "exp_a", None),
        (9, "missing_treatment", "UNKNOWN", None),
        (9, "variant_zero_users", "UNKNOWN", "control"),
        (9, "missing_analysis", "exp_a", None),
        (9, "missing_analysis", "exp_a", None),
        (10, "analysis_missing_fields", "exp_a", "ci_upper,reason"),
        (10, "p_value_range", "exp_a", None),
        (10, "invalid_decision", "exp_a", None),
    ], key=repr)


def test_snapshot_verdicts(snapshots):
    got = {r.snapshot_id: r for r in audit.audit_snapshot(snapshots).collect()}
    assert got[1].passed and got[1].error_count == 0
    assert (got[1].total_events, got[1].first_step_users, got[1].last_step_users) == (552, 100, 10)
    assert [got[k].error_count for k in (2, 3, 4, 5, 6, 7, 8, 9, 10)] == [1, 1, 3, 1, 2, 3, 1, 5, 3]
    assert got[11].error_count == 2 and got[12].error_count == 1 and got[13].error_count == 1
    assert all(got[k].total_events is None for k in got if k != 1)


def test_release_verdict_lists_sorted_errors(snapshots):
    one = snapshots.filter("snapshot_id IN (4, 11)")
    got = sorted(audit.release_verdict(one).collect(), key=lambda r: r.error_count)
    assert got[0].errors == ["missing_key:experiments", "missing_key:funnel"]
    assert got[1].errors == ["summary_count_not_positive:page_view", "summary_missing_type:purchase",
                             "summary_missing_type:signup"]
