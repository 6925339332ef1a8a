"""Watching experiments: results day by day and by platform, wrong or uneven
assignments, and the probability that treatment is better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlab.functions.hashing import bucket
from eventlab.functions.numeric import chi_square_tail, critical_value, two_sided_p
from eventlab.operators.analysis import (
    CONTROL, CONVERSION_EVENT, LEVEL, MIN_SAMPLE_SIZE, TREATMENT, VARIANT_KEYS, analyze_pairs, arm_counts, arm_users,
    assigned_users, decide, pair_variants, tested_pairs,
)
from eventlab.operators.experiments import VALID_ARMS_SQL, VALIDATE_EXPERIMENTS_SQL, pick_arm, prepared_experiments
from eventlab.operators.staging import EXTRACT_ASSIGNMENTS_SQL, decimal_or_null, with_properties
from eventlab.session import checkpoint_root

#: Below this p-value, users do not split as the weights promise.
MISMATCH_BELOW = 0.05

_COUNTS = ("control_users", "control_conversions", "treatment_users", "treatment_conversions")
_NOT_LISTED = ("control_rate", "treatment_rate", "reason")


def experiment_trend(
    assignments: DataFrame, log: DataFrame, conversion_event: str = CONVERSION_EVENT,
    level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """The result each experiment had reached by the end of each UTC day.

    A day counts if the log has any event on it.  An assignment row counts as
    converted from the day by which both it and a conversion of its user have
    happened.  Only daily gains are summed up, so the log is read once for all
    days; what is kept of an experiment is one row a day.
    """
    converters = log.where(F.col("event_type") == conversion_event).groupBy("user_id").agg(
        F.to_date(F.min("timestamp")).alias("converted_on"))
    users = (
        assignments.where(F.col("variant").isin(CONTROL, TREATMENT))
        .groupBy(*VARIANT_KEYS, "user_id", F.to_date("assigned_at").alias("day")).agg(F.count("*").alias("n"))
        .join(converters, "user_id", "left")
    )
    none = F.lit(0).cast("long")
    converted_on = F.when(F.col("converted_on").isNotNull(), F.greatest("day", "converted_on"))
    gains = F.array(
        F.struct("day", F.col("n").alias("users"), none.alias("conversions")),
        F.struct(converted_on.alias("day"), none.alias("users"), F.col("n").alias("conversions")),
    )
    gained = users.select(*VARIANT_KEYS, F.inline(gains)).where("day is not null")
    daily = gained.groupBy("experiment_id", "day").agg(*[
        F.sum(F.when(F.col("variant") == arm, F.col(count)).otherwise(none)).alias(f"{arm}_{count}")
        for arm in (CONTROL, TREATMENT) for count in ("users", "conversions")
    ])
    # One row with every day of the log; it grows with time, not with events.
    calendar = log.select(F.to_date("timestamp").alias("day")).distinct().agg(F.collect_list("day").alias("days"))
    quiet = F.transform("days", lambda d: F.struct(d.alias("day"), *[none.alias(c) for c in _COUNTS]))
    all_days = (
        daily.groupBy("experiment_id").agg(F.collect_list(F.struct("day", *_COUNTS)).alias("gains"))
        .join(F.broadcast(calendar))
        .select("experiment_id", F.inline(F.concat("gains", quiet)))
        .groupBy("experiment_id", "day").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    )
    so_far = Window.partitionBy("experiment_id").orderBy("day")
    running = all_days.select("experiment_id", "day", *[F.sum(c).over(so_far).alias(c) for c in _COUNTS])
    pairs = running.withColumn("has_both", (F.col("control_users") > 0) & (F.col("treatment_users") > 0))
    return analyze_pairs(pairs, level, min_sample_size, keys=("experiment_id", "day")).drop(*_NOT_LISTED)


def segment_experiments(
    assignments: DataFrame, log: DataFrame, visitors: DataFrame, conversion_event: str = CONVERSION_EVENT,
    level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Every experiment tested separately on each visitor platform.

    Users without a visitor record or a platform form the segment NULL.
    """
    users = arm_users(assignments, log, conversion_event).join(visitors.select("user_id", "platform"), "user_id", "left")
    keys = ("experiment_id", "platform")
    pairs = pair_variants(arm_counts(users, *keys, "variant"), keys=keys)
    return analyze_pairs(pairs, level, min_sample_size, keys=keys).drop(*_NOT_LISTED)


def revenue_results(
    assignments: DataFrame, log: DataFrame, level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Whether treatment earns more revenue per assigned user than control.

    Each assignment row is an observation: the amounts of all purchases of its
    user, 0 without any.  The means are compared by a z-test with separate
    variances, and decided like conversion rates.
    """
    purchases = with_properties(log.where(F.col("event_type") == "purchase").select("user_id", "properties"), "amount")
    amount = decimal_or_null(F.col("_amount"))
    revenue = purchases.select("user_id", F.when(F.abs(amount) < float("inf"), amount).alias("amount")).groupBy("user_id").agg(
        F.sum("amount").alias("revenue"))
    users = assigned_users(assignments.where(F.col("variant").isin(CONTROL, TREATMENT))).join(revenue, "user_id", "left")
    earned = F.coalesce("revenue", F.lit(0.0))
    sides = []
    for arm in (CONTROL, TREATMENT):
        n = F.when(F.col("variant") == arm, F.col("n"))
        sides += [F.sum(n).alias(f"{arm}_users"), F.sum(n * earned).alias(f"{arm}_sum"), F.sum(n * earned * earned).alias(f"{arm}_squares")]
    arms = users.groupBy("experiment_id").agg(*sides).where("control_users is not null and treatment_users is not null")
    arms = arms.selectExpr(
        "*", *[f"{arm}_sum / {arm}_users as {arm}_mean" for arm in (CONTROL, TREATMENT)]).selectExpr(
        "*", *[f"greatest({arm}_squares - {arm}_sum * {arm}_mean, 0) / greatest({arm}_users - 1, 1) as {arm}_variance" for arm in (CONTROL, TREATMENT)])
    difference = F.col("treatment_mean") - F.col("control_mean")
    error = F.sqrt(F.col("control_variance") / F.col("control_users") + F.col("treatment_variance") / F.col("treatment_users"))
    k = critical_value(level)
    tested = arms.withColumns({"absolute_uplift": difference, "relative_uplift": F.lit(0.0), "error": error}).withColumns({
        "p_value": F.when(F.col("error") > 0, two_sided_p(F.col("absolute_uplift") / F.col("error"))).otherwise(1.0),
        "ci_lower": F.col("absolute_uplift") - k * F.col("error"), "ci_upper": F.col("absolute_uplift") + k * F.col("error"),
    }).withColumn("is_significant", F.col("p_value") < 1.0 - level)
    decided = decide(tested, level, min_sample_size)
    gated = F.col("reason_code") == "insufficient_sample"
    return decided.select(
        "experiment_id", "control_users", "control_mean", "treatment_users", "treatment_mean",
        F.round("absolute_uplift", 6).alias("difference"), F.when(gated, 1.0).otherwise(F.round("p_value", 6)).alias("p_value"),
        *[F.when(gated, 0.0).otherwise(F.round(c, 6)).alias(c) for c in ("ci_lower", "ci_upper")], "decision", "reason_code")


def false_discovery_rates(tests: DataFrame) -> DataFrame:
    """``p_value`` with ``adjusted_p``, one row per distinct p-value of ``tests``.

    The adjusted value is the smallest p x tests / (tests with at most p) over all
    p-values from this one up (Benjamini and Hochberg).  Ranks are summed within
    ranges of p-values and then over the ranges, so no task sees all tests.
    Minima from a row up run from the largest p-value down: Spark carries a minimum
    on over the rows before, but would compute one over the rows after anew for each row.
    """
    checkpoint_root(tests.sparkSession)
    values = tests.groupBy("p_value").agg(F.count("*").alias("n"))
    values = values.repartitionByRange("p_value").withColumn("range", F.spark_partition_id()).checkpoint()
    ranges = Window.orderBy("range")  # one row per range
    before = values.groupBy("range").agg(F.sum("n").alias("own")).select(
        "range", (F.sum("own").over(ranges) - F.col("own")).alias("below"),
        F.sum("own").over(Window.partitionBy()).alias("tests"))
    within = Window.partitionBy("range").orderBy("p_value")
    ranked = values.join(F.broadcast(before), "range").withColumn("rank", F.col("below") + F.sum("n").over(within))
    scaled = ranked.withColumn("scaled", F.col("p_value") * F.col("tests") / F.col("rank"))
    later = scaled.groupBy("range").agg(F.min("scaled").alias("own")).select(
        "range", F.min("own").over(Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    falling = Window.partitionBy("range").orderBy(F.desc("p_value"))
    lowest = F.min("scaled").over(falling.rowsBetween(Window.unboundedPreceding, 0))
    return scaled.withColumn("lowest", lowest).join(F.broadcast(later), "range").select(
        "p_value", F.least("lowest", "later").alias("adjusted_p"))


def adjusted_decisions(pairs: DataFrame, level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE) -> DataFrame:
    """Decisions on many experiments at once, of which few are flukes.

    P-values are adjusted over all experiments with enough users in both arms;
    the others have none and take no part.
    """
    tested = tested_pairs(pairs, level)
    enough = (F.col("control_users") >= min_sample_size) & (F.col("treatment_users") >= min_sample_size)
    rates = false_discovery_rates(tested.where(enough)).withColumnRenamed("p_value", "_p")
    adjusted = tested.join(rates, enough & (F.col("p_value") == F.col("_p")), "left")
    decided = decide(adjusted.withColumn("is_significant", F.col("adjusted_p") < 1.0 - level), level, min_sample_size)
    return decided.select(
        "experiment_id", F.round("p_value", 6).alias("p_value"), F.round("adjusted_p", 6).alias("adjusted_p"), "decision", "reason_code")


def audit_assignments(assignments: DataFrame, defs: DataFrame) -> DataFrame:
    """Assignment rows that the registry or the stable hash contradicts.

    ``problem`` is the first that applies: missing_experiment,
    unknown_experiment, invalid_experiment or wrong_variant.  Arm names are
    compared exactly.  Correct rows are left out.
    """
    known = prepared_experiments(defs).withColumnRenamed("experiment_id", "defined")
    due = pick_arm(F.col("arms"), bucket(F.col("experiment_id"), F.col("user_id")))
    checked = assignments.join(known, F.col("experiment_id") == F.col("defined"), "left").withColumn("due", due)
    problem = (
        F.when(F.col("experiment_id").isNull(), "missing_experiment")
        .when(F.col("defined").isNull(), "unknown_experiment")
        .when(~F.col("valid"), "invalid_experiment")
        .when(~F.col("variant").eqNullSafe(F.col("due")), "wrong_variant")
    )
    return checked.withColumn("problem", problem).where("problem is not null").select(
        "event_id", "user_id", "assigned_at", "experiment_id", "variant",
        F.when(F.col("problem") == "wrong_variant", F.col("due")).alias("expected_variant"), "problem",
    )


def sample_ratio_check(assignments: DataFrame, defs: DataFrame) -> DataFrame:
    """Whether the logged users of each valid experiment split by its weights.

    A chi-square test over the declared arms.  An arm's expected share is the
    width of its range of buckets, so the last arm takes what the others leave.
    Undeclared arms are ignored.
    """
    before = F.array_max(F.concat(F.array(F.lit(0.0)), F.transform(F.slice("arms", 1, F.col("pos")), lambda a: a["upto"])))
    end = F.when(F.col("pos") == F.size("arms") - 1, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.col("arm.upto")))
    declared = (
        prepared_experiments(defs).where("valid").select("experiment_id", "arms", F.posexplode("arms").alias("pos", "arm"))
        .select("experiment_id", "pos", F.col("arm.name").alias("name"), F.greatest(F.lit(0.0), end - before).alias("width"))
    )
    counts = assignments.groupBy(F.col("experiment_id").alias("id"), F.col("variant").alias("logged")).agg(F.count("*").alias("users"))
    same_arm = F.col("experiment_id").eqNullSafe(F.col("id")) & F.col("name").eqNullSafe(F.col("logged"))
    arms = declared.join(counts, same_arm, "left").withColumn("users", F.coalesce("users", F.lit(0).cast("long")))
    grouped = arms.groupBy("experiment_id").agg(
        F.sum("users").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "name", "users", "width"))).alias("split"))
    expected = F.transform("split", lambda a: F.struct(
        a["name"].alias("name"), a["users"].alias("users"), (a["width"] * F.col("n")).alias("expected")))
    distance = F.aggregate(
        F.filter("arms", lambda a: a["expected"] > 0), F.lit(0.0),
        lambda total, a: total + (a["users"] - a["expected"]) * (a["users"] - a["expected"]) / a["expected"])
    wide = F.size(F.filter("split", lambda a: a["width"] > 0))
    p = (
        F.when(F.exists("split", lambda a: (a["width"] <= 0) & (a["users"] > 0)), 0.0)
        .when((F.col("n") == 0) | (wide < 2), 1.0)
        .otherwise(chi_square_tail(F.col("chi_square"), wide - 1))
    )
    return (
        grouped.withColumn("arms", expected).withColumn("chi_square", distance).withColumn("p_value", p)
        .select("experiment_id", "n", "arms", "chi_square", "p_value", (F.col("p_value") < MISMATCH_BELOW).alias("mismatch"))
    )


#: Cells in which the possible rates of an arm are weighed.
_CELLS = 256
#: Experiments computed together in a task.
_TOGETHER = 128


def _posterior(users: np.ndarray, conversions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and width of each arm's cells, and the probability of each cell."""
    a, b = conversions + 1.0, users - conversions + 1.0
    mean, spread = a / (a + b), np.sqrt(a * b / (a + b + 1.0)) / (a + b)
    low, high = np.maximum(0.0, mean - 10 * spread), np.minimum(1.0, mean + 10 * spread)
    width = (high - low) / _CELLS
    at = low[:, None] + (np.arange(_CELLS) + 0.5) * width[:, None]
    # Relative to the most likely rate, which keeps large counts exact.
    top = np.clip(conversions / np.maximum(users, 1.0), 1e-300, 1.0)[:, None]
    rest = np.maximum(1.0 - top, 1e-300)
    logs = conversions[:, None] * np.log(at / top) + (users - conversions)[:, None] * np.log((1.0 - at) / rest)
    weight = np.exp(logs - logs.max(axis=1, keepdims=True))
    return low, width, weight / weight.sum(axis=1, keepdims=True)


def _difference(nc: np.ndarray, xc: np.ndarray, nt: np.ndarray, xt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that treatment's rate is higher, and the 2.5% and 97.5%
    quantiles of treatment's rate minus control's, for arrays of counts."""
    c_low, c_width, c_weight = _posterior(nc, xc)
    t_low, t_width, t_weight = _posterior(nt, xt)
    c_rates = c_low[:, None] + (np.arange(_CELLS) + 0.5) * c_width[:, None]
    below = np.concatenate([np.zeros((len(nc), 1)), np.cumsum(t_weight, axis=1)], axis=1)

    def chance_below(d: np.ndarray) -> np.ndarray:
        place = np.clip((c_rates + d[:, None] - t_low[:, None]) / t_width[:, None], 0, _CELLS)
        cell = np.minimum(place.astype(np.int64), _CELLS - 1)
        left, right = np.take_along_axis(below, cell, 1), np.take_along_axis(below, cell + 1, 1)
        return (c_weight * (left + (place - cell) * (right - left))).sum(axis=1)

    def quantile(q: float) -> np.ndarray:
        low = t_low - c_low - _CELLS * c_width
        high = t_low + _CELLS * t_width - c_low
        for _ in range(17):
            middle = (low + high) / 2
            under = chance_below(middle) < q
            low, high = np.where(under, middle, low), np.where(under, high, middle)
        return (low + high) / 2

    return 1.0 - chance_below(np.zeros(len(nc))), quantile(0.025), quantile(0.975)


def bayesian_results(pairs: DataFrame) -> DataFrame:
    """Probability that treatment beats control, and a 95% credible interval
    for the difference of the true rates, for experiments with both arms.

    Each true rate is uniform on 0 to 1 before the data.  The posteriors are
    weighed cell by cell, without random numbers, so a rerun gives the same.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _TOGETHER):
                rows = batch.iloc[start : start + _TOGETHER]
                better, lower, upper = _difference(*[rows[c].to_numpy(float) for c in (
                    "control_users", "control_conversions", "treatment_users", "treatment_conversions")])
                yield pd.DataFrame({"experiment_id": rows["experiment_id"].to_numpy(), "prob_treatment_better": better,
                                    "lower": lower, "upper": upper})

    return pairs.where("has_both").select("experiment_id", *_COUNTS).mapInPandas(
        run, "experiment_id string, prob_treatment_better double, lower double, upper double")


# Reference SQL (DuckDB dialect) over ``event_log`` and ``experiment_defs``.
AUDIT_ASSIGNMENTS_SQL = f"""
WITH arms AS ({VALID_ARMS_SQL}),
logged AS (
  SELECT a.*, ('0x' || substr(sha256(experiment_id || ':' || user_id), 1, 16))::UBIGINT::DOUBLE
              / 18446744073709551616.0 AS bucket
  FROM ({EXTRACT_ASSIGNMENTS_SQL}) a
),
due AS (
  SELECT event_id, coalesce(min(r.i) FILTER (WHERE r.upto > l.bucket), max(r.i)) AS i
  FROM logged l JOIN arms r ON r.experiment_id = l.experiment_id
  GROUP BY event_id
),
judged AS (
  SELECT l.*, r.variant AS due,
         CASE WHEN l.experiment_id IS NULL THEN 'missing_experiment'
              WHEN v.experiment_id IS NULL THEN 'unknown_experiment'
              WHEN NOT v.valid THEN 'invalid_experiment'
              WHEN l.variant IS DISTINCT FROM r.variant THEN 'wrong_variant' END AS problem
  FROM logged l
  LEFT JOIN ({VALIDATE_EXPERIMENTS_SQL}) v ON v.experiment_id = l.experiment_id
  LEFT JOIN due d ON d.event_id = l.event_id
  LEFT JOIN arms r ON r.experiment_id = l.experiment_id AND r.i = d.i
)
SELECT event_id, user_id, assigned_at, experiment_id, variant,
       CASE WHEN problem = 'wrong_variant' THEN due END AS expected_variant, problem
FROM judged WHERE problem IS NOT NULL
"""
