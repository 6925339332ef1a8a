"""Every query with a closed-form SQL statement matches DuckDB running that
SQL over the same tables, on the regular tables and on the odd copy."""

from __future__ import annotations

import os

import pytest

from eventlab.operators import analysis, engagement, experiments, marts, monitoring, quality, staging
from eventlab.plans import jobs
from eventlab.sources import eventlog
from helpers import data_root, assert_same_rows, duck, spark_rows

CASES = {
    "validate_experiments": (jobs.validate_experiments, experiments.VALIDATE_EXPERIMENTS_SQL),
    "bucket_users": (jobs.bucket_users, experiments.BUCKET_USERS_SQL),
    "assign_variants": (jobs.assign_variants, experiments.ASSIGN_VARIANTS_SQL),
    "assignment_split": (jobs.assignment_split, experiments.ASSIGNMENT_SPLIT_SQL),
    "variant_rate_index": (jobs.variant_rate_index, analysis.VARIANT_RATE_INDEX_SQL),
    "pair_variants": (jobs.pair_variants, analysis.PAIR_VARIANTS_SQL),
    "uplift": (jobs.uplift, analysis.UPLIFT_SQL),
    "uplift_interval": (jobs.uplift_interval, analysis.UPLIFT_INTERVAL_SQL),
    "proportion_ztest": (jobs.proportion_ztest, analysis.PROPORTION_ZTEST_SQL),
    "flag_conversions": (jobs.flag_conversions, analysis.FLAG_CONVERSIONS_SQL),
    "variant_counts": (jobs.variant_counts, analysis.VARIANT_COUNTS_SQL),
    "experiment_users": (jobs.experiment_users, analysis.EXPERIMENT_USERS_SQL),
    "variant_metrics": (jobs.variant_metrics, analysis.VARIANT_METRICS_SQL),
    "open_event_log": (jobs.open_log, eventlog.OPEN_EVENT_LOG_SQL),
    "count_events": (jobs.count_events, eventlog.COUNT_EVENTS_SQL),
    "stage_events": (jobs.stage_events, staging.STAGE_EVENTS_SQL),
    "extract_assignments": (jobs.extract_assignments, staging.EXTRACT_ASSIGNMENTS_SQL),
    "user_journey": (jobs.user_journey, marts.USER_JOURNEY_SQL),
    "user_step_flags": (jobs.user_step_flags, marts.USER_STEP_FLAGS_SQL),
    "event_summary": (jobs.event_summary, marts.EVENT_SUMMARY_SQL),
    "event_overview": (jobs.event_overview, marts.EVENT_OVERVIEW_SQL),
    "funnel": (jobs.funnel, marts.FUNNEL_SQL),
    "funnel_report": (jobs.funnel_report, marts.FUNNEL_REPORT_SQL),
    "audit_assignments": (jobs.audit_assignments, monitoring.AUDIT_ASSIGNMENTS_SQL),
    "exclusive_assignments": (jobs.exclusive_assignments, experiments.EXCLUSIVE_ASSIGNMENTS_SQL),
    "active_users": (jobs.active_users, engagement.ACTIVE_USERS_SQL),
    "user_retention": (jobs.user_retention, engagement.USER_RETENTION_SQL),
    "user_sessions": (jobs.user_sessions, engagement.USER_SESSIONS_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    "check_funnel_monotonic": (jobs.check_funnel_monotonic, quality.CHECK_FUNNEL_MONOTONIC_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    query, sql = CASES[name]
    df = query(spark, data_dir)
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    assert columns == df.columns
    assert_same_rows(spark_rows(df), expected, df.columns)
