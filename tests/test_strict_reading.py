"""Texts are parsed once and read strictly; NULL keys keep their rows."""

from __future__ import annotations

import pytest

from eventlab.operators import analysis, marts, staging
from eventlab.plans import jobs
from eventlab.sources.tables import EVENT_LOG


@pytest.mark.parametrize("job", [
    jobs.decode_events, jobs.fill_event_defaults, jobs.normalize_events, jobs.validate_events, jobs.validate_batches,
    jobs.quarantine_rejects, jobs.audit_event_summary, jobs.audit_funnel, jobs.audit_experiments, jobs.audit_snapshot,
    jobs.released_decisions,
])
def test_each_text_is_parsed_once(spark, sf0001, job):
    assert job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_properties_are_read_strictly(spark):
    texts = {
        '{"page": "x"} tail': None, '{"page": "x"}{"page": "y"}': None, '["page"]': None, '"page"': None, "": None, None: None,
        '{"page": 48.10}': "48.10", '{"page": 1e3 , "a": 1}': "1e3", '{"page": "1.50"}': "1.50", '{"page": true}': "true",
        '{"page": null}': None, '{"page": "a \\"page\\": 5.0,"}': 'a "page": 5.0,', '{"Page": "x"}': None,
        '{"page": [1, "b"]}': '[1,"b"]', ' {"page": "\\u00e9"} ': "é", '{"inner": {"page": "x"}}': None,
    }
    log = spark.createDataFrame([(str(i), "u", "click", None, text, None) for i, text in enumerate(texts)], EVENT_LOG)
    found = {int(r.event_id): r.page for r in staging.stage_events(log).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_null_keys_keep_their_rows(spark):
    rows = [("1", None, "purchase", None, '{"amount": "5.00"}', None), ("2", "u", "click", None, None, None), ("3", "", "click", None, None, None)]
    journey = {r.user_id: r for r in marts.user_journey(staging.stage_events(spark.createDataFrame(rows, EVENT_LOG))).collect()}
    assert set(journey) == {None, "u", ""} and journey[None].purchase_count == 1 and journey[None].first_purchase_amount == 5.0
    arms = spark.createDataFrame(
        [("e", "a", 10, 5), (None, "a", 10, 1), (None, None, 10, 2)], "experiment_id string, variant string, users long, conversions long")
    assert sorted(r.rate_index for r in analysis.variant_rate_index(arms).collect()) == [50.0, 100.0, 100.0]
