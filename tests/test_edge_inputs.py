"""Inputs that the tables don't hold: text after a JSON value, last newlines,
arms without a name, and a large experiment registry.  All made up here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventlab.functions.numeric import ratio_half_up
from eventlab.operators import audit, experiments, ingest, staging

NOW = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
EVENT = '{"user_id":"u","event_type":"click"}'


def test_only_whole_json_texts_are_decoded(spark):
    bodies = [EVENT, f" {EVENT}\n", f"{EVENT} trailing", f"{EVENT}{EVENT}", f"{EVENT},{EVENT}", f"{EVENT}]", f"{EVENT}}}", "", None]
    rows = spark.createDataFrame([(i, NOW, b) for i, b in enumerate(bodies)], "batch_id long, received_at timestamp, payload string")
    assert {r.batch_id for r in ingest.decode_events(rows).collect()} == {0, 1}
    assert {r.batch_id for r in ingest.check_bodies(rows, NOW).collect() if r.reason != "undecodable"} == {0, 1}


def test_document_with_trailing_text_is_no_object(spark):
    document = json.dumps({"funnel": [], "experiments": [], "event_summary": []})
    rows = spark.createDataFrame([(1, document), (2, document + " x"), (3, document + document)], "snapshot_id long, document string")
    errors = {r.snapshot_id: r.error_count for r in audit.audit_snapshot(rows).collect()}
    assert errors[1] > 1 and errors[2] == errors[3] == 1
    assert {r.snapshot_id for r in audit.audit_funnel(rows).collect()} == {1}


def test_last_newline_makes_numbers_and_times_invalid(spark):
    amounts = spark.createDataFrame([("48.00",), ("48.00\n",)], "t string").select(staging.decimal_or_null(F.col("t")).alias("n"))
    assert [r.n for r in amounts.collect()] == [48.0, None]
    events = [json.dumps({"user_id": "u", "event_type": "click", "timestamp": t}) for t in ("2026-12-01T10:00:00Z", "2026-12-01T10:00:00Z\n")]
    rows = spark.createDataFrame([(i, NOW, e) for i, e in enumerate(events)], "batch_id long, received_at timestamp, payload string")
    assert [r.valid for r in ingest.check_bodies(rows, NOW).orderBy("batch_id").collect()] == [True, False]


def test_arm_without_a_name_keeps_its_visitors(spark):
    visitors = spark.range(200).select(F.concat(F.lit("u"), "id").alias("user_id"), F.lit(NOW).cast("timestamp").alias("first_seen_at"))
    defs = spark.createDataFrame([("e", [("control", 0.5), (None, 0.5)])], "experiment_id string, variants array<struct<name:string,weight:double>>")
    split = {r.variant: r for r in experiments.assignment_split(visitors, defs).collect()}
    assert split["control"].assigned + split[None].assigned == 200 and split[None].assigned > 50
    assert split["control"].share + split[None].share == pytest.approx(1)
    keys = {tuple(json.loads(r.properties)) for r in experiments.assignment_events(visitors, defs).collect()}
    assert keys == {("experiment_id", "variant")}


def test_registry_of_more_than_ten_thousand_definitions(spark):
    arms = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(0.5).alias("weight")) for n in ("control", "treatment")))
    defs = spark.range(10_500).select(F.concat(F.lit("e"), "id").alias("experiment_id"), arms.alias("variants"))
    visitors = spark.createDataFrame([("a",), ("b",)], "user_id string")
    assigned = experiments.assign_variants(visitors, defs)
    assert assigned.select("experiment_id", "user_id").distinct().count() == 21_000


def test_rounding_is_exact_for_very_large_counts(spark):
    pairs = [(n, d) for d in (9_007_199_254_741, 8_999_999_999_989) for n in (d // 3, d // 7, d - 1)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", ratio_half_up(F.col("n"), F.col("d"), 4).alias("r"))
    assert all(r.r == (2 * 10**4 * r.n + r.d) // (2 * r.d) / 10**4 for r in rows.collect())
