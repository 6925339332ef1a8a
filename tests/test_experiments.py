"""Experiment registry validation, stable buckets, weighted assignment and
assignment events.  Visitors and experiments here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlab.functions.hashing import bucket
from eventlab.operators import experiments
from eventlab.plans import jobs
from eventlab.sources.tables import EVENT_LOG, EXPERIMENT_DEFS, VISITORS
from eventlab.sources.warehouse import Warehouse


def defs(spark, rows):
    return spark.createDataFrame([(e, e, v, None) for e, v in rows], EXPERIMENT_DEFS)


def visitors(spark, n):
    return spark.createDataFrame(
        [(f"user_{i:05d}", dt.datetime(2026, 7, 1), "web") for i in range(n)], VISITORS)


def test_published_bucket(spark):
    df = spark.createDataFrame([("exp_pricing_page_v1", "user_001")], "e string, u string")
    assert df.select(bucket(F.col("e"), F.col("u"))).first()[0] == 0.20990571079729492


def test_validation_failures(spark):
    d = defs(spark, [
        ("thirds", [("a", 0.3333), ("b", 0.3333), ("c", 0.3333)]),
        ("short", [("a", 0.3), ("b", 0.3)]),
        ("single", [("a", 1.0)]),
        ("dupe", [("a", 0.5), ("a", 0.5)]),
        ("null_names", [(None, 0.5), (None, 0.5)]),
        ("null_weight", [("a", None), ("b", 1.0)]),
        ("over", [("a", 0.5), ("b", 0.502)]),
        ("empty", []),
    ])
    got = {r.experiment_id: r.failure for r in experiments.validate_experiments(d).collect()}
    assert got == {"thirds": None, "short": "weight_sum", "single": "too_few_variants", "dupe": "duplicate_names",
                   "null_names": "duplicate_names", "null_weight": "weight_sum", "over": "weight_sum",
                   "empty": "weight_sum"}


def test_split_tolerances(spark):
    d = defs(spark, [("half", [("control", 0.5), ("treatment", 0.5)]),
                     ("heavy", [("heavy", 0.9), ("light", 0.1)])])
    split = {(r.experiment_id, r.variant): r for r in experiments.assignment_split(visitors(spark, 10000), d).collect()}
    assert 4500 <= split[("half", "control")].assigned <= 5500
    assert 8500 <= split[("heavy", "heavy")].assigned <= 9500
    assert split[("half", "control")].share + split[("half", "treatment")].share == pytest.approx(1.0)


def test_assignment_is_stable_and_uses_running_sums(spark):
    d = defs(spark, [("thirds", [("a", 0.3333), ("b", 0.3333), ("c", 0.3333)]),
                     ("bad", [("a", 0.3), ("b", 0.3)])])
    v = visitors(spark, 3000)
    first = {(r.experiment_id, r.user_id): r.variant for r in experiments.assign_variants(v, d).collect()}
    again = {(r.experiment_id, r.user_id): r.variant
             for r in experiments.assign_variants(v.repartition(7), d).collect()}
    assert first == again and {e for e, _ in first} == {"thirds"}
    buckets = {(r.experiment_id, r.user_id): r.bucket for r in experiments.bucket_users(v, d).collect()}
    for key, variant in first.items():
        b = buckets[key]
        want = "a" if b < 0.3333 else "b" if b < 0.6666 else "c"
        assert variant == want
    arms = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(u).alias("upto")) for n, u in
                     (("a", 0.3333), ("b", 0.6666), ("c", 0.9999))])
    picked = spark.range(1).select(experiments.pick_arm(arms, F.lit(0.99995)).alias("v")).first().v
    assert picked == "c"


def test_assignment_events_append_once(spark, tmp_path):
    d = defs(spark, [("half", [("control", 0.5), ("treatment", 0.5)])])
    v = visitors(spark, 200)
    base = str(tmp_path / "log")
    spark.createDataFrame([], EVENT_LOG).write.parquet(base)
    wh = Warehouse(spark, str(tmp_path / "wh"), base_log=base)
    events = experiments.assignment_events(v, d)
    rows = events.collect()
    assert len(rows) == 200 and len({r.event_id for r in rows}) == 200
    assert all(len(r.event_id) == 32 and int(r.event_id, 16) >= 0 for r in rows)
    assert {r.event_type for r in rows} == {"experiment_assignment"}
    jobs.append_assignment_events(wh, events)
    assert wh.log.read().count() == 200
    jobs.append_assignment_events(wh, events)
    assert wh.log.read().count() == 200
