"""Streaming ingest: bodies arrive as files in a landing folder; the stream
is stopped, restarted and made to replay a micro-batch, and must end with
the same log, receipts, rejects and live counts as one batch ingest."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlab.operators import analysis, marts, staging
from eventlab.plans.ingest import ingest_payloads
from eventlab.session import MOST_BYTES_PER_TASK, spread
from eventlab.sources.tables import EVENT_LOG, read_table
from eventlab.sources.warehouse import Warehouse
from eventlab.streaming.ingest import (
    StreamState, live_event_summary, live_funnel_report, live_variant_counts, start_ingest_stream,
)
from eventlab.streaming.jobs import run_stream, stream_event_summary, stream_funnel_report, stream_ingest

NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
AGGREGATES = ("event_summary", "funnel_flags", "variant_counts")


def _run(spark, landing, wh, checkpoint):
    q = start_ingest_stream(spark, landing, wh, checkpoint, now=NOW, aggregates=AGGREGATES, files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def streamed(spark, sf0001, tmp_path_factory):
    root = tmp_path_factory.mktemp("stream")
    payloads = read_table(spark, sf0001, "event_payloads")
    ids = sorted(r.batch_id for r in payloads.select("batch_id").collect())
    cuts = [ids[0], ids[len(ids) // 3], ids[2 * len(ids) // 3], ids[-1] + 1]
    landing = str(root / "landing")
    base = f"{sf0001}/event_log.parquet"
    wh = Warehouse(spark, str(root / "wh"), base_log=base)
    checkpoint = str(root / "checkpoint")

    def land(i):
        chunk = payloads.filter((F.col("batch_id") >= cuts[i]) & (F.col("batch_id") < cuts[i + 1]))
        chunk.coalesce(1).write.mode("append").parquet(landing)

    land(0)
    land(1)
    _run(spark, landing, wh, checkpoint)
    # Forget the commit of the last micro-batch: the restart replays it.
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    land(2)
    _run(spark, landing, wh, checkpoint)

    batch_wh = Warehouse(spark, str(root / "batch"), base_log=base)
    batch = ingest_payloads(batch_wh, payloads, NOW, part="all")
    return wh, batch_wh, batch


LOG_COLS = ("event_id", "user_id", "event_type", "timestamp", "properties")


def test_log_equals_one_batch_ingest(streamed):
    wh, batch_wh, _ = streamed
    streamed_log = wh.log.read()
    assert streamed_log.count() == streamed_log.select("event_id").distinct().count()
    assert _rows(streamed_log, LOG_COLS) == _rows(batch_wh.log.read(), LOG_COLS)


def test_one_receipt_and_reject_per_body(spark, streamed):
    wh, _, batch = streamed
    receipts = spark.read.parquet(wh.table("receipts"))
    cols = ("batch_id", "accepted", "duplicate_count", "errors")
    assert _rows(receipts, cols) == _rows(batch["receipts"], cols)
    rejects = spark.read.parquet(wh.table("rejects"))
    assert _rows(rejects, ("batch_id", "payload", "reason")) == _rows(batch["rejects"], ("batch_id", "payload", "reason"))


def test_live_counts_equal_batch_counts(streamed):
    wh, batch_wh, _ = streamed
    state = StreamState(wh, AGGREGATES)
    final = batch_wh.log.read()
    assert _rows(live_event_summary(state), ("event_type", "count", "unique_users")) == _rows(
        marts.event_summary(final), ("event_type", "count", "unique_users"))
    report_cols = ("step", "step_order", "users", "conversion_rate_pct", "step_conversion_rate_pct")
    assert _rows(live_funnel_report(state), report_cols) == _rows(
        marts.funnel_report(marts.user_step_flags(final)), report_cols)
    count_cols = ("experiment_id", "variant", "users", "conversions", "conversion_rate")
    want = analysis.variant_counts(analysis.flag_conversions(staging.extract_assignments(final), final))
    assert sorted(live_variant_counts(state).select(*count_cols).collect(), key=repr) == sorted(
        want.select(*count_cols).collect(), key=repr)


def test_state_counts_late_conversions_and_replays(spark, tmp_path):
    """Made-up events over three micro-batches: a purchase after the
    assignment converts it, a replayed batch counts once."""
    t = dt.datetime(2026, 12, 1)

    def events(*rows):
        return spark.createDataFrame(
            [(eid, user, etype, t, props, t) for eid, user, etype, props in rows], EVENT_LOG
        ).drop("ingested_at")

    base = str(tmp_path / "log")
    spark.createDataFrame([("s1", "u0", "purchase", t, "{}", t)], EVENT_LOG).write.parquet(base)
    wh = Warehouse(spark, str(tmp_path / "wh"), base_log=base)
    state = StreamState(wh, AGGREGATES)
    state.seed()
    assign = '{"experiment_id": "exp", "variant": "control"}'
    state.update(0, events(("a1", "u1", "experiment_assignment", assign), ("a0", "u0", "experiment_assignment", assign),
                           ("p1", "u2", "page_view", "{}")))
    batch1 = events(("b1", "u1", "purchase", "{}"), ("b2", "u1", "purchase", "{}"), ("p2", "u2", "page_view", "{}"))
    state.update(1, batch1)
    state.update(1, batch1)  # replay
    state.update(2, events(("a2", "u1", "experiment_assignment", assign)))
    counts = {(r.experiment_id, r.variant): (r.users, r.conversions) for r in live_variant_counts(state).collect()}
    assert counts == {("exp", "control"): (3, 3)}
    summary = {r.event_type: (r["count"], r.unique_users) for r in live_event_summary(state).collect()}
    assert summary == {"purchase": (3, 2), "experiment_assignment": (3, 2), "page_view": (2, 1)}
    funnel = {r.step: r.users for r in live_funnel_report(state).collect()}
    assert funnel == {"page_view": 1, "signup": 0, "purchase": 2}


def test_second_stream_does_not_overwrite_the_first(spark, sf0001, tmp_path):
    payloads = read_table(spark, sf0001, "event_payloads")
    ids = sorted(r.batch_id for r in payloads.select("batch_id").collect())
    half = ids[len(ids) // 2]
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    payloads.filter(F.col("batch_id") < half).coalesce(1).write.parquet(first)
    payloads.filter(F.col("batch_id") >= half).coalesce(1).write.parquet(second)
    base = f"{sf0001}/event_log.parquet"
    wh = Warehouse(spark, str(tmp_path / "wh"), base_log=base)
    _run(spark, first, wh, str(tmp_path / "cp1"))
    _run(spark, second, wh, str(tmp_path / "cp2"))
    batch_wh = Warehouse(spark, str(tmp_path / "batch"), base_log=base)
    ingest_payloads(batch_wh, payloads, NOW, part="all")
    assert _rows(wh.log.read(), LOG_COLS) == _rows(batch_wh.log.read(), LOG_COLS)


def test_odd_payloads_stream_like_one_batch(spark, odd, tmp_path):
    payloads = read_table(spark, odd, "event_payloads")
    ids = sorted(r.batch_id for r in payloads.select("batch_id").collect())
    half = ids[len(ids) // 2]
    landing = str(tmp_path / "landing")
    payloads.filter(F.col("batch_id") < half).coalesce(1).write.mode("append").parquet(landing)
    payloads.filter(F.col("batch_id") >= half).coalesce(1).write.mode("append").parquet(landing)
    base = f"{odd}/event_log.parquet"
    wh = Warehouse(spark, str(tmp_path / "wh"), base_log=base)
    _run(spark, landing, wh, str(tmp_path / "cp"))
    batch_wh = Warehouse(spark, str(tmp_path / "batch"), base_log=base)
    batch = ingest_payloads(batch_wh, payloads, NOW, part="all")
    assert _rows(wh.log.read(), LOG_COLS) == _rows(batch_wh.log.read(), LOG_COLS)
    cols = ("batch_id", "accepted", "duplicate_count", "errors")
    assert _rows(spark.read.parquet(wh.table("receipts")), cols) == _rows(batch["receipts"], cols)
    state = StreamState(wh, AGGREGATES)
    final = batch_wh.log.read()
    assert _rows(live_event_summary(state), ("event_type", "count", "unique_users")) == _rows(
        marts.event_summary(final), ("event_type", "count", "unique_users"))
    count_cols = ("experiment_id", "variant", "users", "conversions", "conversion_rate")
    want = analysis.count_variants(staging.extract_assignments(final), final)
    assert sorted(live_variant_counts(state).select(*count_cols).collect(), key=repr) == sorted(
        want.select(*count_cols).collect(), key=repr)
    report_cols = ("step", "step_order", "users", "conversion_rate_pct", "step_conversion_rate_pct")
    assert _rows(live_funnel_report(state), report_cols) == _rows(
        marts.funnel_report(marts.user_step_flags(final)), report_cols)


@pytest.mark.parametrize("aggregate, state", [
    ("variant_counts", "state/arm_counts"), ("event_summary", "state/summary_counts"), ("funnel_flags", "state/pairs"), (None, "receipts"),
])
def test_number_of_micro_batches_does_not_follow_that_of_files(spark, sf0001, tmp_path, aggregate, state):
    """Each micro-batch looks into the whole state, so small files share one."""
    read_table(spark, sf0001, "event_payloads").repartition(5).write.parquet(str(tmp_path / "event_payloads.parquet"))
    read_table(spark, sf0001, "event_log").write.parquet(str(tmp_path / "event_log.parquet"))
    wh, _ = run_stream(spark, str(tmp_path), "stream-files", (aggregate,) if aggregate else ())
    parts = [name for name in os.listdir(wh.table(state).removeprefix("file:")) if name.startswith("part=epoch")]
    assert len(parts) == 1
    batch_wh = Warehouse(spark, str(tmp_path / "batch"), base_log=f"{sf0001}/event_log.parquet")
    ingest_payloads(batch_wh, read_table(spark, sf0001, "event_payloads"), NOW, part="all")
    assert wh.log.read().count() == batch_wh.log.read().count()


@pytest.fixture(scope="module")
def late_first_arrival(spark, tmp_path_factory):
    """Made-up bodies: event "e" arrives first in the body with the smaller
    batch_id, which lies in the newer of two large files."""
    root = tmp_path_factory.mktemp("late")
    t = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    os.mkdir(root / "event_payloads.parquet")
    # A column that no reader asks for makes the files large.
    unread = pa.array([bytes(300 * 1024 * 1024)], pa.binary())
    for age, batch_id, event_type in ((2, 2, "purchase"), (1, 1, "page_view")):
        body = json.dumps({"event_id": "e", "user_id": "u", "event_type": event_type, "timestamp": "2026-12-01T00:00:00Z"})
        path = str(root / "event_payloads.parquet" / f"part-{age}.parquet")
        rows = pa.table({"batch_id": [batch_id], "received_at": pa.array([t], pa.timestamp("us", "UTC")),
                         "payload": [body], "unread": unread})
        pq.write_table(rows, path, compression="none", use_dictionary=False, write_statistics=False)
        os.utime(path, (1_800_000_000 - age * 60,) * 2)
    spark.createDataFrame([("s", "u0", "signup", t, "{}", t)], EVENT_LOG).write.parquet(str(root / "event_log.parquet"))
    return str(root)


def test_event_summary_counts_the_first_arrival_of_large_files(spark, late_first_arrival):
    rows = _rows(stream_event_summary(spark, late_first_arrival), ("event_type", "count", "unique_users"))
    assert rows == [("page_view", 1, 1), ("signup", 1, 1)]


def test_funnel_counts_the_first_arrival_of_large_files(spark, late_first_arrival):
    rows = _rows(stream_funnel_report(spark, late_first_arrival), ("step", "users"))
    assert rows == [("page_view", 1), ("purchase", 0), ("signup", 1)]


def test_log_keeps_the_first_arrival_of_large_files(spark, late_first_arrival):
    rows = _rows(stream_ingest(spark, late_first_arrival), ("event_id", "event_type"))
    assert rows == [("e", "page_view"), ("s", "signup")]


def test_large_payload_files_are_checked_in_small_tasks(spark, late_first_arrival):
    """So no core waits for a long last task, and checked bodies fit into memory."""
    tasks = spread(read_table(spark, late_first_arrival, "event_payloads")).rdd.getNumPartitions()
    assert tasks * MOST_BYTES_PER_TASK >= 2 * 300 * 1024 * 1024
