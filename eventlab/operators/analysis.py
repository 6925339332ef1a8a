"""Experiment analysis: conversion flags, per-arm counts, pairing of arms,
uplift, pooled z-test, Wald interval, ship decision and reports.

Everything after the per-arm counts runs on one row per experiment with
column expressions, so a whole registry of experiments is tested in one
job with no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.functions.numeric import (
    HART_CUTOFF, HART_DENOMINATOR, HART_NUMERATOR, SQRT_TWO_PI, critical_value, rate, ratio_half_up, two_sided_p,
)
from eventlab.operators.marts import USER_JOURNEY_SQL
from eventlab.operators.staging import EXTRACT_ASSIGNMENTS_SQL

CONTROL = "control"
TREATMENT = "treatment"
CONVERSION_EVENT = "purchase"
LEVEL = 0.95
MIN_SAMPLE_SIZE = 100

#: Decisions, as written in results and exported documents.
SHIP, DO_NOT_SHIP, INCONCLUSIVE = "SHIP", "DO NOT SHIP", "INCONCLUSIVE"

VARIANT_KEYS = ["experiment_id", "variant"]


def flag_conversions(assignments: DataFrame, log: DataFrame, conversion_event: str = CONVERSION_EVENT) -> DataFrame:
    """Each assignment row with converted = 1 if its user ever produced the
    conversion event, at any time.

    Converting users are reduced to distinct ids before the join, so a
    frequent buyer cannot multiply assignment rows.
    """
    converters = (
        log.filter(F.col("event_type") == conversion_event)
        .select("user_id").distinct().withColumn("_hit", F.lit(1))
    )
    return assignments.join(converters, "user_id", "left").select(
        "event_id", "experiment_id", "variant", "user_id",
        F.coalesce(F.col("_hit"), F.lit(0)).cast("int").alias("converted"),
    )


def variant_counts(flagged: DataFrame) -> DataFrame:
    """Assignment rows and converted rows per (experiment, arm), NULLs as
    their own groups, with the rate rounded half up to 6 places."""
    return flagged.groupBy(*VARIANT_KEYS).agg(
        F.count("*").cast("long").alias("users"),
        F.sum("converted").cast("long").alias("conversions"),
    ).withColumn("conversion_rate", ratio_half_up(F.col("conversions"), F.col("users"), 6))


def arm_users(assignments: DataFrame, log: DataFrame, conversion_event: str = CONVERSION_EVENT) -> DataFrame:
    """Each user of each (experiment, arm) with ``n``, their assignment rows,
    and ``converted``, true if they ever produced the conversion event.

    The partial aggregation collapses a user with many rows inside each task,
    so no join task is skewed by a hot user.
    """
    per_user = assignments.groupBy(*VARIANT_KEYS, "user_id").agg(F.count("*").alias("n"))
    converters = (
        log.filter(F.col("event_type") == conversion_event)
        .select("user_id").distinct().withColumn("_hit", F.lit(True))
    )
    return per_user.join(converters, "user_id", "left").select(
        *VARIANT_KEYS, "user_id", "n", F.coalesce("_hit", F.lit(False)).alias("converted"))


def arm_counts(users: DataFrame, *keys: str) -> DataFrame:
    """Assignment rows and converted ones of ``arm_users`` rows, by ``keys``."""
    return users.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("users"),
        F.sum(F.when(F.col("converted"), F.col("n")).otherwise(0)).cast("long").alias("conversions"),
    )


def count_variants(assignments: DataFrame, log: DataFrame, conversion_event: str = CONVERSION_EVENT) -> DataFrame:
    """``variant_counts(flag_conversions(assignments, log))`` without a row
    per assignment in the join."""
    return arm_counts(arm_users(assignments, log, conversion_event), *VARIANT_KEYS).withColumn(
        "conversion_rate", ratio_half_up(F.col("conversions"), F.col("users"), 6))


def arm_metrics(assignments: DataFrame, journey: DataFrame) -> DataFrame:
    """``variant_metrics(experiment_users(assignments, journey))`` with the
    assignment rows counted per (experiment, arm, user) before the join,
    as in ``count_variants``."""
    return user_metrics(assigned_users(assignments), journey)


def assigned_users(assignments: DataFrame) -> DataFrame:
    """Assignment rows ``n`` of each user of each (experiment, arm)."""
    return assignments.groupBy(*VARIANT_KEYS, "user_id").agg(F.count("*").alias("n"))


def user_metrics(per_user: DataFrame, journey: DataFrame) -> DataFrame:
    """The experiment results mart from ``assigned_users`` rows.  avg_revenue
    weights each user's first purchase amount by their assignment rows, so it
    equals the mean over converted assignment rows."""
    j = journey.select("user_id", "is_converted", "first_purchase_amount")
    n = F.col("n")
    converted = F.coalesce(F.col("is_converted"), F.lit(False))
    amount = F.when(converted, F.col("first_purchase_amount"))
    agg = per_user.join(j, "user_id", "left").groupBy(*VARIANT_KEYS).agg(
        F.sum(n).cast("long").alias("users"),
        F.sum(F.when(converted, n).otherwise(0)).cast("long").alias("conversions"),
        F.sum(amount * n).alias("_revenue"),
        F.sum(F.when(amount.isNotNull(), n)).alias("_priced"),
    )
    return agg.select(
        *VARIANT_KEYS, "users", "conversions",
        ratio_half_up(F.col("conversions"), F.col("users"), 6).alias("conversion_rate"),
        F.coalesce(F.col("_revenue") / F.col("_priced"), F.lit(0.0)).alias("avg_revenue"),
    )


def experiment_users(assignments: DataFrame, journey: DataFrame) -> DataFrame:
    """Each assignment with its user's conversion flag and first purchase."""
    j = journey.select("user_id", "is_converted", "first_purchase_amount", "first_purchase_at")
    return assignments.join(j, "user_id", "left").select(
        "event_id", "experiment_id", "variant", "user_id", "assigned_at",
        F.coalesce(F.col("is_converted"), F.lit(False)).alias("is_converted"),
        "first_purchase_amount", "first_purchase_at",
    )


def variant_metrics(users: DataFrame) -> DataFrame:
    """The experiment results mart: counts, rate and average revenue per
    converter (over non-NULL amounts; 0 when there is none)."""
    converted = F.col("is_converted")
    return users.groupBy(*VARIANT_KEYS).agg(
        F.count("*").cast("long").alias("users"),
        F.count_if(converted).cast("long").alias("conversions"),
        F.avg(F.when(converted, F.col("first_purchase_amount"))).alias("_avg"),
    ).select(
        *VARIANT_KEYS, "users", "conversions",
        ratio_half_up(F.col("conversions"), F.col("users"), 6).alias("conversion_rate"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_revenue"),
    )


def distinct_arms(tallies: DataFrame) -> DataFrame:
    """Arm tallies with copies of the same (experiment, arm) removed."""
    return tallies.dropDuplicates(VARIANT_KEYS)


def pair_variants(
    counts: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, keys: tuple[str, ...] = ("experiment_id",),
) -> DataFrame:
    """Control and treatment counts of each experiment on one row.

    ``counts`` has at most one row per ``keys`` and variant with users
    and conversions.  Names match exactly; other arms are only counted.
    """
    return counts.groupBy(*keys).agg(*_pair_columns(control, treatment))


def _pair_columns(control: str = CONTROL, treatment: str = TREATMENT) -> list[Column]:
    v = F.col("variant")
    is_c = F.coalesce(v == control, F.lit(False))
    is_t = F.coalesce(v == treatment, F.lit(False))
    return [
        F.max(F.when(is_c, F.col("users"))).cast("long").alias("control_users"),
        F.max(F.when(is_c, F.col("conversions"))).cast("long").alias("control_conversions"),
        F.max(F.when(is_t, F.col("users"))).cast("long").alias("treatment_users"),
        F.max(F.when(is_t, F.col("conversions"))).cast("long").alias("treatment_conversions"),
        F.count_if(~is_c & ~is_t).cast("int").alias("other_arms"),
        (F.max(is_c.cast("int")) + F.max(is_t.cast("int")) == 2).alias("has_both"),
    ]


def _stats(level: float) -> dict[str, Column]:
    """Unrounded statistics of a paired row, as named expressions."""
    nc, xc = F.col("control_users").cast("double"), F.col("control_conversions").cast("double")
    nt, xt = F.col("treatment_users").cast("double"), F.col("treatment_conversions").cast("double")
    rc, rt = rate(xc, nc), rate(xt, nt)
    d = rt - rc
    both = (nc > 0) & (nt > 0)
    pooled = F.when(both, (xc + xt) / (nc + nt))
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / nc + F.lit(1.0) / nt))
    testable = both & (se > 0)
    z = F.when(testable, d / se).otherwise(F.lit(0.0))
    p = F.when(testable, two_sided_p(d / se)).otherwise(F.lit(1.0))
    s = F.when(both, F.sqrt(rc * (F.lit(1.0) - rc) / nc + rt * (F.lit(1.0) - rt) / nt))
    k = F.lit(critical_value(level))
    return {
        "control_rate": rc,
        "treatment_rate": rt,
        "absolute_uplift": d,
        "relative_uplift": F.when(rc == 0, F.lit(0.0)).otherwise(d / rc),
        "z": z,
        "p_value": p,
        "is_significant": p < F.lit(1.0 - level),
        "ci_lower": d - k * s,
        "ci_upper": d + k * s,
    }


def tested_pairs(pairs: DataFrame, level: float = LEVEL, keys: tuple[str, ...] = ("experiment_id",)) -> DataFrame:
    """Experiments having both arms, with unrounded uplift, test and interval."""
    stats = _stats(level)
    return pairs.filter("has_both").select(
        *keys, "control_users", "control_conversions",
        "treatment_users", "treatment_conversions",
        *[e.alias(n) for n, e in stats.items()],
    )


def uplift(pairs: DataFrame) -> DataFrame:
    """Arm rates and the absolute and relative uplift, unrounded."""
    return tested_pairs(pairs).select(
        "experiment_id", "control_rate", "treatment_rate", "absolute_uplift", "relative_uplift")


def proportion_ztest(pairs: DataFrame, level: float = LEVEL) -> DataFrame:
    """Pooled two-sided z-test: z, p-value and significance at ``level``."""
    return tested_pairs(pairs, level).select("experiment_id", "z", "p_value", "is_significant")


def uplift_interval(pairs: DataFrame, level: float = LEVEL) -> DataFrame:
    """Unpooled Wald interval on treatment minus control, not clipped."""
    return tested_pairs(pairs, level).select("experiment_id", "ci_lower", "ci_upper")


def _pct(x: Column, places: int) -> Column:
    return F.format_string(f"%+.{places}f%%", F.round(x * 100.0, places))


def _fixed(x: Column, places: int, signed: bool = False) -> Column:
    return F.format_string(f"%{'+' if signed else ''}.{places}f", F.round(x, places))


def level_label(level: float) -> str:
    """The confidence level as a percent label, e.g. ``95%``."""
    return f"{round(level * 100, 6):g}%"


def decide(tested: DataFrame, level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE) -> DataFrame:
    """Adds decision, reason_code and reason; the first matching rule wins,
    on unrounded values: sample-size gate, significance, positive interval,
    negative interval, otherwise the interval spans zero."""
    alpha = 1.0 - level
    label = level_label(level)
    nc, nt = F.col("control_users"), F.col("treatment_users")
    d, lo, hi = F.col("absolute_uplift"), F.col("ci_lower"), F.col("ci_upper")
    small = (nc < min_sample_size) | (nt < min_sample_size)
    sig = F.col("is_significant")
    rule = (
        F.when(small, 1).when(~sig, 2)
        .when((d > 0) & (lo > 0), 3).when((d < 0) & (hi < 0), 4).otherwise(5)
    )
    p4 = _fixed(F.col("p_value"), 4)
    rel = _pct(F.col("relative_uplift"), 1)
    interval = F.concat(F.lit("["), _fixed(lo, 4, True), F.lit(", "), _fixed(hi, 4, True), F.lit("]"))
    reason = (
        F.when(F.col("_rule") == 1, F.format_string(
            f"Sample size too small: control has %d users and treatment has %d; "
            f"at least {min_sample_size} per arm are needed.", nc, nt))
        .when(F.col("_rule") == 2, F.concat(
            F.lit("No significant difference (p = "), p4,
            F.lit(f", alpha = {alpha:.4g}); relative uplift "), rel, F.lit(".")))
        .when(F.col("_rule") == 3, F.concat(
            F.lit("Treatment converts better (p = "), p4, F.lit(", relative uplift "), rel,
            F.lit(f"); the {label} interval "), interval, F.lit(" lies above zero.")))
        .when(F.col("_rule") == 4, F.concat(
            F.lit("NEGATIVE effect: treatment converts worse (p = "), p4,
            F.lit(", relative uplift "), rel, F.lit(").")))
        .otherwise(F.concat(
            F.lit("The test is significant (p = "), p4,
            F.lit(f") but the {label} interval "), interval, F.lit(" includes zero.")))
    )
    decision = F.when(F.col("_rule") == 1, INCONCLUSIVE).when(F.col("_rule") == 3, SHIP).otherwise(DO_NOT_SHIP)
    code = (
        F.when(F.col("_rule") == 1, "insufficient_sample").when(F.col("_rule") == 2, "not_significant")
        .when(F.col("_rule") == 3, "positive_effect").when(F.col("_rule") == 4, "negative_effect")
        .otherwise("interval_spans_zero")
    )
    return (
        tested.withColumn("_rule", rule)
        .withColumn("decision", decision)
        .withColumn("reason_code", code)
        .withColumn("reason", reason)
        .drop("_rule")
    )


def ship_decision(pairs: DataFrame, level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE) -> DataFrame:
    """Decision, reason code and reason per experiment with both arms."""
    return decide(tested_pairs(pairs, level), level, min_sample_size).select(
        "experiment_id", "decision", "reason_code", "reason")


RESULT_COLUMNS = [
    "experiment_id", "control_users", "control_conversions", "control_rate",
    "treatment_users", "treatment_conversions", "treatment_rate",
    "absolute_uplift", "relative_uplift", "p_value", "ci_lower", "ci_upper",
    "is_significant", "decision", "reason_code", "reason",
]


def analyze_pairs(
    pairs: DataFrame, level: float = LEVEL, min_sample_size: int = MIN_SAMPLE_SIZE,
    keys: tuple[str, ...] = ("experiment_id",),
) -> DataFrame:
    """Tested and decided results, one per ``keys``, rounded for reporting.

    Uplift, p and bounds are rounded to 6 places (relative uplift to 4);
    under the sample-size gate p is 1, the bounds 0, significance false and
    both uplifts stay unrounded.  Decisions use unrounded values.
    """
    decided = decide(tested_pairs(pairs, level, keys), level, min_sample_size)
    gated = F.col("reason_code") == "insufficient_sample"
    return decided.select(
        *keys,
        F.col("control_users").cast("long"), F.col("control_conversions").cast("long"), "control_rate",
        F.col("treatment_users").cast("long"), F.col("treatment_conversions").cast("long"), "treatment_rate",
        F.when(gated, F.col("absolute_uplift")).otherwise(F.round("absolute_uplift", 6)).alias("absolute_uplift"),
        F.when(gated, F.col("relative_uplift")).otherwise(F.round("relative_uplift", 4)).alias("relative_uplift"),
        F.when(gated, F.lit(1.0)).otherwise(F.round("p_value", 6)).alias("p_value"),
        F.when(gated, F.lit(0.0)).otherwise(F.round("ci_lower", 6)).alias("ci_lower"),
        F.when(gated, F.lit(0.0)).otherwise(F.round("ci_upper", 6)).alias("ci_upper"),
        F.when(gated, F.lit(False)).otherwise(F.col("is_significant")).alias("is_significant"),
        "decision", "reason_code", "reason",
    )


def experiment_reports(results: DataFrame, level: float = LEVEL) -> DataFrame:
    """A readable multi-line report per analysed experiment."""
    label = level_label(level)

    def arm(prefix: str) -> Column:
        return F.concat(
            F.col(f"{prefix}_conversions").cast("string"), F.lit("/"), F.col(f"{prefix}_users").cast("string"),
            F.lit(" ("), F.format_string("%.2f%%", F.round(F.col(f"{prefix}_rate") * 100.0, 2)), F.lit(")"),
        )

    lines = [
        F.concat(F.lit("Experiment: "), F.coalesce(F.col("experiment_id"), F.lit("NULL"))),
        F.concat(F.lit("  Control:         "), arm("control")),
        F.concat(F.lit("  Treatment:       "), arm("treatment")),
        F.concat(F.lit("  Absolute uplift: "), _fixed(F.col("absolute_uplift"), 4, True)),
        F.concat(F.lit("  Relative uplift: "), _pct(F.col("relative_uplift"), 1)),
        F.concat(F.lit("  p-value:         "), _fixed(F.col("p_value"), 4)),
        F.concat(F.lit(f"  {label} CI:         ["), _fixed(F.col("ci_lower"), 4, True), F.lit(", "),
                 _fixed(F.col("ci_upper"), 4, True), F.lit("]")),
        F.concat(F.lit("  Significant:     "), F.when(F.col("is_significant"), "YES").otherwise("NO")),
        F.concat(F.lit("  Decision:        "), F.col("decision")),
        F.concat(F.lit("  Reason:          "), F.col("reason")),
    ]
    return results.select("experiment_id", "decision", F.concat_ws("\n", *lines).alias("report"))


def variant_rate_index(counts: DataFrame) -> DataFrame:
    """Each arm's rate as a percent of the best rate in its experiment.

    The best rate is aggregated per experiment and joined back, so a large
    experiment is pre-aggregated rather than buffered in one window task.
    """
    rated = counts.withColumn("conversion_rate", rate(F.col("conversions"), F.col("users")))
    best = rated.groupBy(F.col("experiment_id").alias("_id")).agg(F.max("conversion_rate").alias("_best"))
    return rated.join(best, F.col("experiment_id").eqNullSafe(F.col("_id"))).select(
        "experiment_id", "variant", "conversion_rate",
        F.when(F.col("_best") == 0, F.lit(0.0))
        .otherwise(F.lit(100.0) * F.col("conversion_rate") / F.col("_best")).alias("rate_index"),
    )


ANALYSIS_FIELDS = [
    "absolute_uplift", "relative_uplift", "p_value", "ci_lower", "ci_upper",
    "is_significant", "decision", "reason",
]


def nest_experiments(counts: DataFrame) -> DataFrame:
    """One nested record per experiment: its arms sorted by name (NULL
    last), plus the analysis when it has both control and treatment.

    One aggregation of the arm counts feeds both the list and the test.
    """
    arms = counts.groupBy("experiment_id").agg(
        *_pair_columns(),
        F.array_sort(F.collect_list(F.struct(
            F.col("variant").isNull().alias("_null_last"),
            F.col("variant").alias("name"), "users", "conversions", "conversion_rate",
        ))).alias("_arms")
    ).select(
        "*", F.col("has_both").alias("_tested"),
        F.transform("_arms", lambda a: F.struct(
            a["name"].alias("name"), a["users"].alias("users"),
            a["conversions"].alias("conversions"), a["conversion_rate"].alias("conversion_rate"),
        )).alias("variants"),
    )
    # All experiments stay; those that lack an arm have no statistics to show.
    results = analyze_pairs(arms.withColumn("has_both", F.lit(True)), keys=("experiment_id", "variants", "_tested"))
    return results.select("experiment_id", "variants", F.when(F.col("_tested"), F.struct(*ANALYSIS_FIELDS)).alias("analysis"))


# Reference SQL (DuckDB dialect), used to test the counting and the
# closed-form statistics.  Counts over ``event_log``; pairs, uplift and
# interval over ``arm_tallies``.
FLAG_CONVERSIONS_SQL = f"""
SELECT a.event_id, a.experiment_id, a.variant, a.user_id,
       CASE WHEN b.user_id IS NULL THEN 0 ELSE 1 END AS converted
FROM ({EXTRACT_ASSIGNMENTS_SQL}) a
LEFT JOIN (SELECT DISTINCT user_id FROM event_log WHERE event_type = 'purchase') b
  ON a.user_id = b.user_id
"""

VARIANT_COUNTS_SQL = f"""
SELECT experiment_id, variant, count(*) AS users, sum(converted)::BIGINT AS conversions,
       ((sum(converted) * 2000000 + count(*)) // (2 * count(*)))::DOUBLE / 1000000 AS conversion_rate
FROM ({FLAG_CONVERSIONS_SQL}) f
GROUP BY experiment_id, variant
"""

EXPERIMENT_USERS_SQL = f"""
SELECT a.event_id, a.experiment_id, a.variant, a.user_id, a.assigned_at,
       coalesce(j.is_converted, false) AS is_converted,
       j.first_purchase_amount, j.first_purchase_at
FROM ({EXTRACT_ASSIGNMENTS_SQL}) a
LEFT JOIN ({USER_JOURNEY_SQL}) j ON a.user_id = j.user_id
"""

VARIANT_METRICS_SQL = f"""
SELECT experiment_id, variant, count(*) AS users,
       count(*) FILTER (WHERE is_converted) AS conversions,
       ((count(*) FILTER (WHERE is_converted) * 2000000 + count(*)) // (2 * count(*)))::DOUBLE / 1000000
         AS conversion_rate,
       coalesce(avg(first_purchase_amount) FILTER (WHERE is_converted), 0.0) AS avg_revenue
FROM ({EXPERIMENT_USERS_SQL}) u
GROUP BY experiment_id, variant
"""

PAIR_VARIANTS_SQL = """
SELECT experiment_id,
       max(users) FILTER (WHERE variant = 'control') AS control_users,
       max(conversions) FILTER (WHERE variant = 'control') AS control_conversions,
       max(users) FILTER (WHERE variant = 'treatment') AS treatment_users,
       max(conversions) FILTER (WHERE variant = 'treatment') AS treatment_conversions,
       count(*) FILTER (WHERE variant IS NULL OR variant NOT IN ('control', 'treatment'))::INTEGER
         AS other_arms,
       count(*) FILTER (WHERE variant = 'control') > 0
         AND count(*) FILTER (WHERE variant = 'treatment') > 0 AS has_both
FROM arm_tallies
GROUP BY experiment_id
"""

_RATES_SQL = f"""
SELECT experiment_id, control_users AS nc, treatment_users AS nt,
       CASE WHEN control_users = 0 THEN 0.0 ELSE control_conversions / control_users END AS rc,
       CASE WHEN treatment_users = 0 THEN 0.0 ELSE treatment_conversions / treatment_users END AS rt
FROM ({PAIR_VARIANTS_SQL}) p
WHERE has_both
"""

UPLIFT_SQL = f"""
SELECT experiment_id, rc AS control_rate, rt AS treatment_rate, rt - rc AS absolute_uplift,
       CASE WHEN rc = 0 THEN 0.0 ELSE (rt - rc) / rc END AS relative_uplift
FROM ({_RATES_SQL}) r
"""

# 1.959963984540054 is the standard normal quantile at 0.975 (level 0.95).
UPLIFT_INTERVAL_SQL = f"""
SELECT experiment_id,
       CASE WHEN nc > 0 AND nt > 0
            THEN (rt - rc) - 1.959963984540054 * sqrt(rc * (1 - rc) / nc + rt * (1 - rt) / nt) END
         AS ci_lower,
       CASE WHEN nc > 0 AND nt > 0
            THEN (rt - rc) + 1.959963984540054 * sqrt(rc * (1 - rc) / nc + rt * (1 - rt) / nt) END
         AS ci_upper
FROM ({_RATES_SQL}) r
"""

VARIANT_RATE_INDEX_SQL = """
SELECT experiment_id, variant, conversion_rate,
       CASE WHEN best = 0 THEN 0.0 ELSE 100.0 * conversion_rate / best END AS rate_index
FROM (
  SELECT *, max(conversion_rate) OVER (PARTITION BY experiment_id) AS best
  FROM (
    SELECT experiment_id, variant,
           CASE WHEN users = 0 THEN 0.0 ELSE conversions / users END AS conversion_rate
    FROM arm_tallies
  ) r
) b
"""


def _horner_sql(x: str, coefficients) -> str:
    out = repr(coefficients[0])
    for c in coefficients[1:]:
        out = f"({out} * {x} + {c!r})"
    return out


def _normal_tail_sql(x: str) -> str:
    """P(Z > x) for x >= 0 as a DuckDB expression, by the same published
    approximation as ``eventlab.functions.numeric.normal_tail``."""
    rational = f"exp(-{x} * {x} / 2) * {_horner_sql(x, HART_NUMERATOR)} / {_horner_sql(x, HART_DENOMINATOR)}"
    cf = f"({x} + 0.65)"
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = f"({x} + {k} / {cf})"
    continued = f"exp(-{x} * {x} / 2) / {cf} / {SQRT_TWO_PI!r}"
    return f"CASE WHEN {x} < {HART_CUTOFF!r} THEN {rational} WHEN {x} <= 37.0 THEN {continued} ELSE 0.0 END"


PROPORTION_ZTEST_SQL = f"""
SELECT experiment_id,
       CASE WHEN se > 0 THEN (rt - rc) / se ELSE 0.0 END AS z,
       CASE WHEN se > 0 THEN 2 * ({_normal_tail_sql("abs((rt - rc) / se)")}) ELSE 1.0 END AS p_value,
       CASE WHEN se > 0 THEN 2 * ({_normal_tail_sql("abs((rt - rc) / se)")}) ELSE 1.0 END < 0.05
         AS is_significant
FROM (
  SELECT *, CASE WHEN nc > 0 AND nt > 0
                 THEN sqrt(q * (1 - q) * (1.0 / nc + 1.0 / nt)) ELSE 0.0 END AS se
  FROM (
    SELECT r.*, CASE WHEN nc > 0 AND nt > 0 THEN (xc + xt) / (nc + nt) END AS q
    FROM (
      SELECT experiment_id, control_users AS nc, treatment_users AS nt,
             control_conversions AS xc, treatment_conversions AS xt,
             CASE WHEN control_users = 0 THEN 0.0 ELSE control_conversions / control_users END AS rc,
             CASE WHEN treatment_users = 0 THEN 0.0 ELSE treatment_conversions / treatment_users END AS rt
      FROM ({PAIR_VARIANTS_SQL}) p
      WHERE has_both
    ) r
  ) w
) s
"""
