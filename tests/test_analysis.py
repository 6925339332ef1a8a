"""Experiment statistics: normal tail accuracy, the published example,
every decision rule, rounding, pairing of odd arms, and the whole analysis
of the log against a brute-force Python computation."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlab.functions.numeric import critical_value, two_sided_p
from eventlab.operators import analysis, marts, staging
from eventlab.plans import jobs
from eventlab.sources.tables import read_table
from helpers import data_root, duck

PAIR_SCHEMA = ("experiment_id string, control_users bigint, control_conversions bigint, "
               "treatment_users bigint, treatment_conversions bigint, other_arms int, has_both boolean")


def pairs(spark, rows):
    return spark.createDataFrame([(*r, 0, True) for r in rows], PAIR_SCHEMA)


def test_two_sided_p_matches_erfc(spark):
    zs = [0.0, 1e-9, 0.01, 0.5, 1.0, 1.959963984540054, 2.5, 3.3, 5.0, 7.0, 7.0710678, 7.1, 8.0, 10.0, 20.0,
          37.5, -1.3, -6.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double").select("z", two_sided_p(F.col("z")).alias("p"))
    for r in df.collect():
        assert abs(r.p - math.erfc(abs(r.z) / math.sqrt(2))) < 1e-12, r


def test_critical_value():
    assert critical_value(0.95) == pytest.approx(1.959963984540054, abs=1e-12)
    with pytest.raises(ValueError):
        critical_value(1.0)


def test_published_example(spark):
    r = analysis.analyze_pairs(pairs(spark, [("exp_pricing_page_v1", 980, 39, 1020, 47)])).first()
    assert round(r.absolute_uplift, 4) == 0.0063
    assert round(r.relative_uplift * 100, 1) == 15.8
    assert round(r.p_value, 4) == 0.4887
    assert (round(r.ci_lower, 4), round(r.ci_upper, 4)) == (-0.0115, 0.0240)
    assert (r.decision, r.reason_code, r.is_significant) == ("DO NOT SHIP", "not_significant", False)
    report = analysis.experiment_reports(analysis.analyze_pairs(
        pairs(spark, [("exp_pricing_page_v1", 980, 39, 1020, 47)]))).first().report
    lines = report.split("\n")
    assert lines[0].endswith("exp_pricing_page_v1")
    assert "39/980 (3.98%)" in lines[1] and "47/1020 (4.61%)" in lines[2]
    assert "+0.0063" in report and "+15.8%" in report and "0.4887" in report
    assert "[-0.0115, +0.0240]" in report and "95%" in report and "NO" in report


def test_each_decision_rule(spark):
    rows = [
        ("small", 99, 10, 5000, 900),          # 1: gate
        ("flat", 5000, 500, 5000, 505),        # 2: not significant
        ("better", 5000, 500, 5000, 700),      # 3: positive
        ("worse", 5000, 700, 5000, 500),       # 4: negative
        ("zero_arm", 0, 0, 500, 10),           # gate, rate 0
        ("all_convert", 500, 500, 500, 500),   # se 0: z 0, p 1
    ]
    got = {r.experiment_id: r for r in analysis.analyze_pairs(pairs(spark, rows)).collect()}
    assert got["small"].reason_code == "insufficient_sample" and got["small"].decision == "INCONCLUSIVE"
    assert got["small"].p_value == 1.0 and got["small"].ci_lower == 0.0 and not got["small"].is_significant
    assert "99" in got["small"].reason and "100" in got["small"].reason
    assert got["flat"].reason_code == "not_significant" and got["flat"].decision == "DO NOT SHIP"
    assert got["better"].reason_code == "positive_effect" and got["better"].decision == "SHIP"
    assert got["worse"].reason_code == "negative_effect" and got["worse"].decision == "DO NOT SHIP"
    assert got["zero_arm"].reason_code == "insufficient_sample" and got["zero_arm"].control_rate == 0.0
    assert got["all_convert"].p_value == 1.0 and got["all_convert"].reason_code == "not_significant"
    # An interval that spans zero while the pooled test is significant.
    spans = analysis.decide(spark.createDataFrame(
        [("s", 1000, 1000, 0.01, 0.001, True, -0.001, 0.02)],
        "experiment_id string, control_users long, treatment_users long, absolute_uplift double, "
        "p_value double, is_significant boolean, ci_lower double, ci_upper double")
        .withColumn("relative_uplift", F.lit(0.1))).first()
    assert (spans.decision, spans.reason_code) == ("DO NOT SHIP", "interval_spans_zero")


def test_interval_null_when_an_arm_is_empty(spark):
    r = analysis.uplift_interval(pairs(spark, [("e", 0, 0, 10, 1)])).first()
    assert r.ci_lower is None and r.ci_upper is None
    z = analysis.proportion_ztest(pairs(spark, [("e", 0, 0, 10, 1)])).first()
    assert (z.z, z.p_value) == (0.0, 1.0)


def test_pair_variants_matches_names_exactly(spark):
    tallies = spark.createDataFrame(
        [("a", "control", 10, 1), ("a", "treatment", 10, 2), ("a", None, 5, 0), ("b", "Control", 10, 1),
         ("b", "treatment", 10, 1), ("c", "heavy", 9, 1), ("c", "light", 1, 0), ("d", "control", 0, 0),
         ("d", "treatment", 0, 0)],
        "experiment_id string, variant string, users bigint, conversions bigint")
    got = {r.experiment_id: r for r in analysis.pair_variants(tallies).collect()}
    assert got["a"].has_both and got["a"].other_arms == 1
    assert not got["b"].has_both and got["b"].control_users is None and got["b"].other_arms == 1
    assert not got["c"].has_both and got["c"].other_arms == 2
    assert got["d"].has_both


def _brute_force(data_dir, tallies=False):
    """analyze_experiments (or analyze_tallies) from per-arm counts read by
    DuckDB and the statistics written out in Python."""
    con = duck(data_dir)
    if tallies:
        counts = con.execute("SELECT DISTINCT experiment_id, variant, users, conversions, 0 FROM arm_tallies").fetchall()
    else:
        counts = con.execute(analysis.VARIANT_COUNTS_SQL).fetchall()
    arms = {}
    for exp, variant, users, conv, _ in counts:
        arms.setdefault(exp, {})[variant] = (users, conv)
    out = {}
    for exp, a in arms.items():
        if "control" not in a or "treatment" not in a:
            continue
        (nc, xc), (nt, xt) = a["control"], a["treatment"]
        rc = xc / nc if nc else 0.0
        rt = xt / nt if nt else 0.0
        d = rt - rc
        small = nc < 100 or nt < 100
        q = (xc + xt) / (nc + nt) if nc and nt else None
        se = math.sqrt(q * (1 - q) * (1 / nc + 1 / nt)) if q is not None else 0.0
        p = math.erfc(abs(d / se) / math.sqrt(2)) if se > 0 else 1.0
        s = math.sqrt(rc * (1 - rc) / nc + rt * (1 - rt) / nt) if nc and nt else None
        k = 1.959963984540054
        lo, hi = (d - k * s, d + k * s) if s is not None else (None, None)
        if small:
            code = "insufficient_sample"
        elif not p < 0.05:
            code = "not_significant"
        elif d > 0 and lo > 0:
            code = "positive_effect"
        elif d < 0 and hi < 0:
            code = "negative_effect"
        else:
            code = "interval_spans_zero"
        out[exp] = (nc, xc, nt, xt, rc, rt, d, p, lo, hi, code)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analyze_experiments_matches_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = _brute_force(data_dir)
    got = {r.experiment_id: r for r in jobs.analyze_experiments(spark, data_dir).collect()}
    assert set(got) == set(want)
    for exp, (nc, xc, nt, xt, rc, rt, d, p, lo, hi, code) in want.items():
        r = got[exp]
        assert (r.control_users, r.control_conversions, r.treatment_users, r.treatment_conversions) == (nc, xc, nt, xt)
        assert r.control_rate == pytest.approx(rc, abs=1e-15) and r.treatment_rate == pytest.approx(rt, abs=1e-15)
        assert r.reason_code == code
        if code == "insufficient_sample":
            assert r.p_value == 1.0 and r.ci_lower == 0.0 and r.ci_upper == 0.0
            assert r.absolute_uplift == pytest.approx(d, abs=1e-15)
        else:
            assert r.p_value == pytest.approx(round(p, 6), abs=1.1e-6)
            assert r.absolute_uplift == pytest.approx(round(d, 6), abs=1.1e-6)
            assert r.ci_lower == pytest.approx(round(lo, 6), abs=1.1e-6)
            assert r.ci_upper == pytest.approx(round(hi, 6), abs=1.1e-6)


def test_nest_experiments_lists_every_arm(spark, sf001):
    counts = {(r.experiment_id, r.variant): r for r in jobs.variant_counts(spark, sf001).collect()}
    results = {r.experiment_id: r for r in jobs.analyze_experiments(spark, sf001).collect()}
    nested = jobs.nest_experiments(spark, sf001).collect()
    assert len(nested) == len({e for e, _ in counts})
    for n in nested:
        names = [a.name for a in n.variants]
        assert names == sorted([x for x in names if x is not None]) + [None] * names.count(None)
        for a in n.variants:
            c = counts[(n.experiment_id, a.name)]
            assert (a.users, a.conversions, a.conversion_rate) == (c.users, c.conversions, c.conversion_rate)
        if n.experiment_id in results:
            assert n.analysis.decision == results[n.experiment_id].decision
            assert n.analysis.p_value == results[n.experiment_id].p_value
        else:
            assert n.analysis is None


def test_counting_per_user_first_equals_row_counting(spark, odd):
    log = read_table(spark, odd, "event_log")
    assignments = staging.extract_assignments(log)
    cols = ["experiment_id", "variant", "users", "conversions", "conversion_rate"]
    rows = analysis.variant_counts(analysis.flag_conversions(assignments, log)).select(*cols).collect()
    grouped = analysis.count_variants(assignments, log).select(*cols).collect()
    assert sorted(rows, key=repr) == sorted(grouped, key=repr)
    journey = marts.user_journey(staging.stage_events(log))
    by_row = {(r.experiment_id, r.variant): r for r in
              analysis.variant_metrics(analysis.experiment_users(assignments, journey)).collect()}
    by_user = {(r.experiment_id, r.variant): r for r in analysis.arm_metrics(assignments, journey).collect()}
    assert set(by_row) == set(by_user)
    for k, r in by_row.items():
        u = by_user[k]
        assert (r.users, r.conversions, r.conversion_rate) == (u.users, u.conversions, u.conversion_rate)
        assert u.avg_revenue == pytest.approx(r.avg_revenue, rel=1e-12)


def test_edge_results_and_custom_level(spark):
    rows = [("none", 500, 0, 500, 0), ("all", 500, 500, 500, 500), ("mid", 1000, 100, 1000, 130)]
    got = {r.experiment_id: r for r in analysis.analyze_pairs(pairs(spark, rows)).collect()}
    assert got["none"].p_value == 1.0 and got["none"].relative_uplift == 0.0 and got["none"].decision == "DO NOT SHIP"
    assert got["all"].p_value == 1.0 and got["all"].ci_lower == 0.0 and got["all"].ci_upper == 0.0
    mid = got["mid"]
    assert mid.ci_lower <= mid.absolute_uplift <= mid.ci_upper
    narrow = analysis.analyze_pairs(pairs(spark, [rows[2]]), level=0.9).first()
    assert narrow.ci_lower > mid.ci_lower and narrow.ci_upper < mid.ci_upper
    assert narrow.p_value == mid.p_value
    assert "90%" in analysis.experiment_reports(
        analysis.analyze_pairs(pairs(spark, [rows[2]]), level=0.9), level=0.9).first().report


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_analyze_tallies_and_decisions_match_brute_force(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = _brute_force(data_dir, tallies=True)
    got = {r.experiment_id: r for r in jobs.analyze_tallies(spark, data_dir).collect()}
    decisions = {r.experiment_id: r for r in jobs.ship_decision(spark, data_dir).collect()}
    assert set(got) == set(want) == set(decisions)
    names = {"insufficient_sample": "INCONCLUSIVE", "positive_effect": "SHIP"}
    for exp, (nc, xc, nt, xt, rc, rt, d, p, lo, hi, code) in want.items():
        r = got[exp]
        assert (r.control_users, r.control_conversions, r.treatment_users, r.treatment_conversions) == (nc, xc, nt, xt)
        assert r.reason_code == code == decisions[exp].reason_code
        assert r.decision == names.get(code, "DO NOT SHIP") == decisions[exp].decision
        if code != "insufficient_sample":
            assert r.p_value == pytest.approx(round(p, 6), abs=1.1e-6)
            assert f"{p:.4f}" in decisions[exp].reason


def test_analysis_after_ingest_matches_brute_force(spark, sf0001, tmp_path):
    updated = jobs.append_events(spark, sf0001).toArrow()
    assert updated.num_rows > jobs.count_events(spark, sf0001).first().events
    pq.write_table(updated, tmp_path / "event_log.parquet")
    want = _brute_force(str(tmp_path))
    got = {r.experiment_id: r for r in jobs.ingest_then_analyze(spark, sf0001).collect()}
    assert set(got) == set(want)
    for exp, (nc, xc, nt, xt, *_, code) in want.items():
        r = got[exp]
        assert (r.control_users, r.control_conversions, r.treatment_users, r.treatment_conversions) == (nc, xc, nt, xt)
        assert r.reason_code == code
