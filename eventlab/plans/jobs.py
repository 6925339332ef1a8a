"""Ready-to-run jobs over a folder of service tables.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the
service's Parquet tables by name (``event_payloads``, ``event_log``,
``experiment_defs``, ``visitors``, ``arm_tallies``,
``dashboard_snapshots``).  Jobs that only read return a lazy DataFrame.
Jobs that write use a fresh warehouse folder below the session's shared
checkpoint folder: its event log starts as ``data_dir/event_log.parquet``
(read, never modified) and receives the appends, so the input folder is
never written.

``NOW`` is the fixed run time of these packaged jobs, so that defaults
(generated times) and the future-time rule give the same result on every
run; the underlying operators take any ``now``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.operators import analysis, audit, engagement, experiments, ingest, marts, monitoring, quality, staging
from eventlab.plans.ingest import ingest_payloads
from eventlab.session import checkpoint_root, configure, spread
from eventlab.sources.eventlog import LOG_COLUMNS, open_event_log, run_id
from eventlab.sources.export import snapshot_document, write_snapshot
from eventlab.sources.tables import read_table, table_path
from eventlab.sources.warehouse import Warehouse, complete_builds, read_mart

#: Fixed run time of the packaged jobs.
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)

#: How long events stay in the live log.
RETENTION = dt.timedelta(days=90)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def _log(spark, data_dir):
    return _t(spark, data_dir, "event_log")


def warehouse_for(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A fresh warehouse whose log starts as ``data_dir/event_log.parquet``."""
    configure(spark)
    return Warehouse.fresh(spark, name, base_log=table_path(data_dir, "event_log"))


# ---------------------------------------------------------------- experiments

def _visitors(spark, data_dir):
    # Each small visitor row is hashed once per experiment, so even a small
    # file is worth spreading thinly.
    return spread(_t(spark, data_dir, "visitors"), bytes_per_task=32 * 1024)


def validate_experiments(spark, data_dir):
    return experiments.validate_experiments(_t(spark, data_dir, "experiment_defs"))


def bucket_users(spark, data_dir):
    return experiments.bucket_users(_visitors(spark, data_dir), _t(spark, data_dir, "experiment_defs"))


def assign_variants(spark, data_dir):
    return experiments.assign_variants(_visitors(spark, data_dir), _t(spark, data_dir, "experiment_defs"))


def assignment_split(spark, data_dir):
    return experiments.assignment_split(_visitors(spark, data_dir), _t(spark, data_dir, "experiment_defs"))


def append_assignment_events(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Append those assignment events whose ids are not stored yet, and return
    them.  Each visitor has one per experiment, so no id comes twice."""
    while True:
        seen = wh.log.version()
        known = ingest.stored_among(events, wh.log.known_ids(events, seen))
        accepted = events.join(known, "event_id", "left_anti").checkpoint(eager=True)
        if wh.log.append(accepted, None, ingested_at=dt.datetime.now(dt.timezone.utc), seen=seen):
            return accepted


def assignment_events(spark, data_dir):
    """Assignment events of all visitors, appended once to a warehouse log."""
    wh = warehouse_for(spark, data_dir, "assignment-events")
    events = experiments.assignment_events(_visitors(spark, data_dir), _t(spark, data_dir, "experiment_defs"))
    # Written once: the dedup, the append and the returned rows all read it.
    events = events.checkpoint(eager=True)
    append_assignment_events(wh, events)
    return events


# ------------------------------------------------------------- arm tallies

def _tallies(spark, data_dir):
    return analysis.distinct_arms(_t(spark, data_dir, "arm_tallies"))


def pair_variants(spark, data_dir):
    return analysis.pair_variants(_tallies(spark, data_dir))


def uplift(spark, data_dir):
    return analysis.uplift(analysis.pair_variants(_tallies(spark, data_dir)))


def proportion_ztest(spark, data_dir):
    return analysis.proportion_ztest(analysis.pair_variants(_tallies(spark, data_dir)))


def uplift_interval(spark, data_dir):
    return analysis.uplift_interval(analysis.pair_variants(_tallies(spark, data_dir)))


def ship_decision(spark, data_dir):
    return analysis.ship_decision(analysis.pair_variants(_tallies(spark, data_dir)))


def analyze_tallies(spark, data_dir):
    return analysis.analyze_pairs(analysis.pair_variants(_tallies(spark, data_dir)))


def variant_rate_index(spark, data_dir):
    return analysis.variant_rate_index(_tallies(spark, data_dir))


def bayesian_results(spark, data_dir):
    """How likely treatment is better, for every experiment of the tallies."""
    return monitoring.bayesian_results(analysis.pair_variants(_tallies(spark, data_dir)))


def adjusted_decisions(spark, data_dir):
    """Every experiment of the tallies decided with p-values adjusted for testing all."""
    return monitoring.adjusted_decisions(analysis.pair_variants(_tallies(spark, data_dir)))


# ------------------------------------------------------ experiments on the log

def log_variant_counts(log: DataFrame) -> DataFrame:
    return analysis.count_variants(staging.extract_assignments(log), log)


def log_results(log: DataFrame) -> DataFrame:
    return analysis.analyze_pairs(analysis.pair_variants(log_variant_counts(log)))


def flag_conversions(spark, data_dir):
    log = _log(spark, data_dir)
    return analysis.flag_conversions(staging.extract_assignments(log), log)


def _by_arm(df: DataFrame) -> DataFrame:
    """Small per-arm results in reading order: experiment, then arm, NULL last."""
    return df.orderBy(F.asc_nulls_last("experiment_id"), F.asc_nulls_last("variant"))


def _by_step(df: DataFrame) -> DataFrame:
    return df.orderBy("step_order")


def _by_count(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("count"), "event_type")


def variant_counts(spark, data_dir):
    return _by_arm(log_variant_counts(_log(spark, data_dir)))


def experiment_users(spark, data_dir):
    log = _log(spark, data_dir)
    journey = marts.user_journey(staging.stage_events(log))
    return analysis.experiment_users(staging.extract_assignments(log), journey)


def variant_metrics(spark, data_dir):
    log = _log(spark, data_dir)
    journey = marts.user_journey(staging.stage_events(log))
    return _by_arm(analysis.arm_metrics(staging.extract_assignments(log), journey))


def analyze_experiments(spark, data_dir):
    return log_results(_log(spark, data_dir))


def experiment_reports(spark, data_dir):
    return analysis.experiment_reports(log_results(_log(spark, data_dir)))


def nest_experiments(spark, data_dir):
    return analysis.nest_experiments(log_variant_counts(_log(spark, data_dir)))


def experiment_trend(spark, data_dir):
    """The result each experiment had reached, day by day."""
    log = _log(spark, data_dir)
    return monitoring.experiment_trend(staging.extract_assignments(log), log)


def segment_experiments(spark, data_dir):
    """Every experiment tested on each visitor platform."""
    log = _log(spark, data_dir)
    return monitoring.segment_experiments(staging.extract_assignments(log), log, _t(spark, data_dir, "visitors"))


def revenue_results(spark, data_dir):
    """Whether treatment earns more per assigned user, for every experiment."""
    log = _log(spark, data_dir)
    return monitoring.revenue_results(staging.extract_assignments(log), log)


def exclusive_assignments(spark, data_dir):
    """One experiment per visitor, for experiments that must not overlap."""
    return experiments.exclusive_assignments(_visitors(spark, data_dir), _t(spark, data_dir, "experiment_defs"))


def audit_assignments(spark, data_dir):
    """Logged assignments that the registry or the stable hash contradicts."""
    return monitoring.audit_assignments(extract_assignments(spark, data_dir), _t(spark, data_dir, "experiment_defs"))


def sample_ratio_check(spark, data_dir):
    """Whether logged users split as each experiment's weights promise."""
    return monitoring.sample_ratio_check(extract_assignments(spark, data_dir), _t(spark, data_dir, "experiment_defs"))


# ------------------------------------------------------------------- ingest

def _payloads(spark, data_dir):
    return spread(_t(spark, data_dir, "event_payloads"))


def _bodies(spark, data_dir):
    return ingest.check_bodies(_payloads(spark, data_dir), NOW)


def _bodies_once(spark, data_dir):
    """Checked bodies written once to the checkpoint folder, for jobs that
    read them more than once (ids, first arrivals and receipts)."""
    checkpoint_root(spark)
    return _bodies(spark, data_dir).checkpoint(eager=True)


def decode_events(spark, data_dir):
    return ingest.decode_events(_payloads(spark, data_dir))


def _elements_checked(spark, data_dir):
    return ingest.check_elements(_payloads(spark, data_dir), NOW)


def fill_event_defaults(spark, data_dir):
    return ingest.fill_event_defaults(_elements_checked(spark, data_dir))


def normalize_events(spark, data_dir):
    return ingest.normalize_events(_elements_checked(spark, data_dir))


def validate_events(spark, data_dir):
    return ingest.validate_events(_elements_checked(spark, data_dir))


def validate_batches(spark, data_dir):
    return ingest.validate_batches(_bodies(spark, data_dir))


def dedupe_events(spark, data_dir):
    events = ingest.checked_events(_bodies_once(spark, data_dir))
    return ingest.dedupe_events(events.filter("body_valid"), _log(spark, data_dir))


def ingest_receipts(spark, data_dir):
    bodies = _bodies_once(spark, data_dir)
    accepted = ingest.dedupe_events(ingest.checked_events(bodies).filter("body_valid"), _log(spark, data_dir))
    return ingest.ingest_receipts(bodies, accepted)


def quarantine_rejects(spark, data_dir):
    return ingest.quarantine_rejects(_bodies(spark, data_dir))


def ingest_error_summary(spark, data_dir):
    bodies = _bodies_once(spark, data_dir)
    return ingest.ingest_error_summary(bodies, ingest.checked_events(bodies))


def check_unique(spark, data_dir):
    return ingest.sent_id_repeats(ingest.decode_events(_payloads(spark, data_dir)))


def ingest_into(wh: Warehouse, spark, data_dir, now=NOW) -> dict[str, DataFrame]:
    return ingest_payloads(wh, _payloads(spark, data_dir), now)


def ingest_events(spark, data_dir):
    """Ingest every body into a warehouse log; returns one receipt per body."""
    wh = warehouse_for(spark, data_dir, "ingest")
    return ingest_into(wh, spark, data_dir)["receipts"]


def append_events(spark, data_dir):
    """The log after appending the accepted events of all bodies."""
    wh = warehouse_for(spark, data_dir, "append")
    ingest_into(wh, spark, data_dir)
    return wh.log.read()


def bulk_load_events(spark, data_dir):
    """Event-by-event load: every valid event of a decodable body counts."""
    wh = warehouse_for(spark, data_dir, "bulk-load")
    return ingest_payloads(wh, _payloads(spark, data_dir), NOW, whole_bodies=False)["candidates"]


# ----------------------------------------------------------- log and marts

def open_log(spark, data_dir):
    configure(spark)
    return open_event_log(spark, table_path(data_dir, "event_log"))


def count_events(spark, data_dir):
    return _log(spark, data_dir).agg(F.count("*").cast("long").alias("events"))


def stage_events(spark, data_dir):
    return staging.stage_events(_log(spark, data_dir))


def extract_assignments(spark, data_dir):
    return staging.extract_assignments(_log(spark, data_dir))


def archive_events(spark, data_dir):
    """Archive events past their retention; per day and type, the numbers of
    events archived and kept."""
    wh = warehouse_for(spark, data_dir, "archive")
    divided = wh.log.archive_before(NOW - RETENTION)
    return divided.groupBy(F.to_date("timestamp").alias("day"), "event_type").agg(
        F.count_if("archived").alias("archived"), F.count_if(~F.col("archived")).alias("kept"))


def user_journey(spark, data_dir):
    return marts.user_journey(staging.stage_events(_log(spark, data_dir)))


def user_step_flags(spark, data_dir):
    return marts.user_step_flags(_log(spark, data_dir))


def event_summary(spark, data_dir):
    return _by_count(marts.event_summary(_log(spark, data_dir)))


def event_overview(spark, data_dir):
    return marts.event_overview(marts.event_summary(_log(spark, data_dir)))


def funnel(spark, data_dir):
    return _by_step(marts.funnel(marts.user_journey(staging.stage_events(_log(spark, data_dir)))))


def funnel_report(spark, data_dir):
    return _by_step(marts.funnel_report(marts.user_step_flags(_log(spark, data_dir))))


def approx_event_summary(spark, data_dir):
    return _by_count(marts.approx_event_summary(_log(spark, data_dir)))


def approx_funnel_report(spark, data_dir):
    return _by_step(marts.approx_funnel_report(_log(spark, data_dir)))


def _write_marts(
    spark: SparkSession, out_dir: str, journey: DataFrame, assigned: DataFrame, parts: tuple[str, ...],
    changed: DataFrame | None = None,
) -> DataFrame:
    """Write the three marts as a new ``build=<run_id>`` folder in ``out_dir``.

    Beside them lie what the next update starts from: the assigned users and the
    parts of the log that the marts cover.  The row counts, which are returned,
    are written last and make the build current for ``read_mart``: readers never
    see marts of different builds.  Earlier builds are left in place.  In this
    session the marts are also views under their names.
    """
    build = f"{out_dir.rstrip('/')}/build={run_id()}"

    def written(mart: DataFrame, name: str) -> DataFrame:
        mart.write.parquet(f"{build}/{name}")
        return spark.read.parquet(f"{build}/{name}")

    if changed is not None:
        changed = written(changed, "changed_users")
        journey = marts.with_changes(journey, changed)
    journey = written(journey, "fct_user_journey")
    built = {
        "fct_user_journey": journey,
        "fct_funnel": written(marts.funnel(journey), "fct_funnel"),
        "fct_experiment_results": written(
            analysis.user_metrics(written(assigned, "assigned_users"), journey), "fct_experiment_results"),
    }
    written(spark.createDataFrame([(p,) for p in parts], "part string"), "log_parts")
    counts = [m.agg(F.lit(name).alias("mart"), F.count("*").alias("row_count")) for name, m in built.items()]
    row_counts = written(reduce(DataFrame.unionByName, counts), "row_counts")
    for name, mart in built.items():
        mart.createOrReplaceTempView(name)
    return row_counts


def build_marts_into(spark: SparkSession, log: DataFrame, out_dir: str, parts: tuple[str, ...] = ()) -> DataFrame:
    """Build all marts anew from ``log``, which consists of ``parts``."""
    staged = staging.stage_events(log)
    staged.createOrReplaceTempView("stg_events")
    assigned = analysis.assigned_users(staging.extract_assignments(log))
    return _write_marts(spark, out_dir, marts.user_journey(staged), assigned, parts)


def refresh_marts(wh: Warehouse) -> DataFrame | None:
    """Bring the marts up to date with the log.

    Only parts appended since the last build are read; their journeys and
    assignments are merged into the stored ones.  Returns the users whose journey
    changed, or None after a full build, which happens when there are no marts yet
    or when events that they cover have left the log.
    """
    spark, folder = wh.spark, wh.table("marts")
    parts = wh.log.version().appended()
    covered = {r.part for r in read_mart(spark, folder, "log_parts").collect()} if complete_builds(spark, folder) else set()
    if not covered or not covered <= set(parts):
        build_marts_into(spark, wh.log.rows(parts), folder, parts)
        return None
    journeys = read_mart(spark, folder, "fct_user_journey")
    new = tuple(p for p in parts if p not in covered)
    events = wh.log.rows(new)
    changed = marts.changed_journeys(journeys, marts.user_journey(staging.stage_events(events)))
    if not new or events.isEmpty():
        return changed.limit(0)
    assigned = read_mart(spark, folder, "assigned_users").unionByName(
        analysis.assigned_users(staging.extract_assignments(events))).groupBy(*analysis.VARIANT_KEYS, "user_id").agg(F.sum("n").alias("n"))
    _write_marts(spark, folder, journeys, assigned, parts, changed)
    return read_mart(spark, folder, "changed_users")


def update_marts(spark, data_dir):
    """Ingest all bodies, let the stored marts follow, and list the users whose
    journey changed."""
    wh = warehouse_for(spark, data_dir, "update-marts")
    refresh_marts(wh)
    ingest_into(wh, spark, data_dir)
    return refresh_marts(wh).select("user_id", "is_new", "new_events", "total_events", "newly_converted")


def build_marts(spark, data_dir):
    wh = warehouse_for(spark, data_dir, "marts")
    return build_marts_into(spark, wh.log.read(), wh.table("marts"))


def active_users(spark, data_dir):
    return engagement.active_users(_log(spark, data_dir)).orderBy("day")


def user_retention(spark, data_dir):
    return engagement.user_retention(_log(spark, data_dir)).orderBy("cohort_week", "week_number")


def user_sessions(spark, data_dir):
    return engagement.user_sessions(_log(spark, data_dir))


def ordered_funnel(spark, data_dir):
    return _by_step(engagement.ordered_funnel(_log(spark, data_dir)))


# -------------------------------------------------------------- data tests

def check_not_null(spark, data_dir):
    return quality.check_not_null(_log(spark, data_dir), LOG_COLUMNS)


def check_accepted_values(spark, data_dir):
    return quality.check_accepted_values(_log(spark, data_dir), "event_type", ingest.EVENT_TYPES)


def check_funnel_monotonic(spark, data_dir):
    return quality.check_funnel_monotonic(funnel(spark, data_dir))


def run_data_tests(spark, data_dir):
    """Build the marts, then run all data tests over the log and what was written."""
    folder = warehouse_for(spark, data_dir, "data-tests").table("marts")
    log = _log(spark, data_dir)
    build_marts_into(spark, log, folder)
    return quality.run_data_tests(
        log, staging.stage_events(log), read_mart(spark, folder, "fct_user_journey"), read_mart(spark, folder, "fct_funnel"))


# ------------------------------------------------------------------ audits

def _snapshots(spark, data_dir):
    # Each document is parsed and checked in its own row: use every core.
    return spread(_t(spark, data_dir, "dashboard_snapshots"))


def audit_event_summary(spark, data_dir):
    return audit.audit_event_summary(_snapshots(spark, data_dir))


def audit_funnel(spark, data_dir):
    return audit.audit_funnel(_snapshots(spark, data_dir))


def audit_experiments(spark, data_dir):
    return audit.audit_experiments(_snapshots(spark, data_dir))


def audit_snapshot(spark, data_dir):
    return audit.audit_snapshot(_snapshots(spark, data_dir))


def released_decisions(spark, data_dir):
    """Decisions and p-values in the dashboard documents that pass the audit."""
    return audit.released_decisions(_snapshots(spark, data_dir))


# -------------------------------------------------------------- composites

def export_snapshot_of(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Export the dashboard document of ``log`` to ``path``; returns it read back."""
    document = snapshot_document(
        marts.funnel_report(marts.user_step_flags(log)),
        analysis.nest_experiments(log_variant_counts(log)),
        marts.event_summary(log),
    )
    return write_snapshot(spark, document, path)


def ingest_then_analyze(spark, data_dir):
    """Ingest all bodies, then test every experiment on the updated log."""
    wh = warehouse_for(spark, data_dir, "ingest-analyze")
    ingest_into(wh, spark, data_dir)
    return log_results(wh.log.read())


class AuditFailed(RuntimeError):
    """The exported dashboard document did not pass its audit."""


def refresh_and_audit_into(spark, wh: Warehouse, payloads: DataFrame, now=NOW, fail_on_error=False) -> DataFrame:
    """Release gate: ingest, export from the updated log, audit the document.

    With ``fail_on_error`` the run raises ``AuditFailed`` after writing the
    verdict when the document does not pass.
    """
    ingest_payloads(wh, payloads, now)
    folder = f"{wh.table('exports')}/run={run_id()}"
    exported = export_snapshot_of(spark, wh.log.read(), f"{folder}/dashboard")
    verdict_path = f"{folder}/verdict"
    audit.release_verdict(exported).write.parquet(verdict_path)
    verdict = spark.read.parquet(verdict_path)
    if fail_on_error and not verdict.first()["passed"]:
        raise AuditFailed(f"dashboard export failed its audit; verdict at {verdict_path}")
    return verdict


def refresh_and_audit(spark, data_dir):
    wh = warehouse_for(spark, data_dir, "refresh-audit")
    return refresh_and_audit_into(spark, wh, _payloads(spark, data_dir))


def export_snapshot(spark, data_dir):
    """The dashboard document of the stored log, written and read back."""
    wh = warehouse_for(spark, data_dir, "export")
    exported = export_snapshot_of(spark, _log(spark, data_dir), f"{wh.table('exports')}/run={run_id()}/dashboard")
    return exported.select("document")

