"""Audits of the exported documents in the snapshot tables, against the
document-at-a-time statement of the rules."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

import audit_rules as rules
from helpers import data_root
from eventlab.plans import jobs
from eventlab.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_audits_follow_the_rules(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    docs = {r.snapshot_id: r.document
            for r in read_table(spark, data_dir, "dashboard_snapshots").select("snapshot_id", "document").collect()}
    parsed = {}
    for sid, d in docs.items():
        try:
            v = json.loads(d)
        except ValueError:
            continue
        if isinstance(v, dict):
            parsed[sid] = v

    def want(section, fn):
        return Counter((sid, *row) for sid, d in parsed.items() if section in d for row in fn(d))

    got = Counter(tuple(r) for r in jobs.audit_event_summary(spark, data_dir).collect())
    assert got == want("event_summary", rules.summary)
    got = Counter(tuple(r) for r in jobs.audit_funnel(spark, data_dir).collect())
    assert got == want("funnel", rules.funnel)
    got = Counter(tuple(r) for r in jobs.audit_experiments(spark, data_dir).collect())
    assert got == want("experiments", rules.experiments)
    verdicts = {r.snapshot_id: r for r in jobs.audit_snapshot(spark, data_dir).collect()}
    assert set(verdicts) == set(docs)
    for sid, d in docs.items():
        count, total, first, last = rules.verdict(d)
        v = verdicts[sid]
        assert (v.error_count, v.passed, v.total_events, v.first_step_users, v.last_step_users) == (
            count, count == 0, total, first, last), d[:300]
