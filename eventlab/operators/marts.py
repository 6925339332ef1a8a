"""Marts and dashboard aggregates: user journeys, step flags, event
summaries and the two funnel forms.

All aggregations group by user or event type with partial (map-side)
aggregation, so a monitor user holding a large share of rows is collapsed
inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.functions.numeric import ratio_half_up
from eventlab.operators.staging import STAGE_EVENTS_SQL

#: Funnel steps in order: (step, event type that reaches it).
FUNNEL_STEPS = ("page_view", "signup", "purchase")

#: Size of the sketches of distinct users, as a power of two: counts up to it
#: are exact, larger ones estimates within about 1 percent.
SKETCH_POWER = 14


def user_journey(staged: DataFrame) -> DataFrame:
    """One row per user: first time of each step, step counts, purchase
    plan and amount minimums, first assignment time, total and flags.

    Purchases are aggregated on their own (they are few) so that the string
    minimum of the plan does not force a sort-based aggregate over the
    whole log; both aggregates are hash-partitioned by the same keys, so the
    join adds no shuffle.  NULL is one user, told apart by a second key, since a
    join on user_id alone would lose its purchases.
    """
    t = F.col("event_type")
    ts = F.col("event_timestamp")
    user = {"_user": F.coalesce("user_id", F.lit("")), "_no_user": F.col("user_id").isNull()}
    staged = staged.withColumns(user)
    main = staged.groupBy(*user).agg(
        F.min(F.when(t == "page_view", ts)).alias("first_page_view_at"),
        F.min(F.when(t == "signup", ts)).alias("first_signup_at"),
        F.count_if(t == "page_view").alias("page_view_count"),
        F.count_if(t == "click").alias("click_count"),
        F.count_if(t == "signup").alias("signup_count"),
        F.min(F.when(t == "experiment_assignment", ts)).alias("assigned_at"),
        F.count("*").alias("total_events"),
    )
    purchases = staged.filter(t == "purchase").groupBy(*user).agg(
        F.min(ts).alias("first_purchase_at"),
        F.count("*").alias("purchase_count"),
        F.min("purchase_plan").alias("first_purchase_plan"),
        F.min("purchase_amount").alias("first_purchase_amount"),
    )
    j = main.join(purchases, list(user), "left")
    return j.select(
        F.when(~F.col("_no_user"), F.col("_user")).alias("user_id"), "first_page_view_at", "first_signup_at", "first_purchase_at",
        F.col("page_view_count").cast("long"), F.col("click_count").cast("long"),
        F.col("signup_count").cast("long"),
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long").alias("purchase_count"),
        "first_purchase_plan", "first_purchase_amount", "assigned_at",
        F.col("total_events").cast("long"),
        F.col("first_page_view_at").isNotNull().alias("reached_page_view"),
        F.col("first_signup_at").isNotNull().alias("reached_signup"),
        F.col("first_purchase_at").isNotNull().alias("reached_purchase"),
        F.col("first_purchase_at").isNotNull().alias("is_converted"),
    )


#: Journey columns that add up over parts of the log; of the others, the smallest value counts.
SUMMED = ("page_view_count", "click_count", "signup_count", "purchase_count", "total_events")
FLAGS = ("reached_page_view", "reached_signup", "reached_purchase", "is_converted")


def changed_journeys(journeys: DataFrame, added: DataFrame) -> DataFrame:
    """The journeys that further events change, as if built from all events.

    ``added`` has the journeys of the further events alone.  Also returned:
    ``is_new``, ``new_events`` and ``newly_converted``.
    """
    old = journeys.select(*[F.col(c).alias(f"_{c}") for c in journeys.columns], F.lit(True).alias("_known"))
    both = added.join(old, F.col("user_id").eqNullSafe(F.col("_user_id")), "left")
    was = {c: F.coalesce(f"_{c}", F.lit(False)) for c in (*FLAGS, "known")}

    def merged(c: str) -> Column:
        if c == "user_id":
            return F.col(c)
        if c in SUMMED:
            return F.col(c) + F.coalesce(f"_{c}", F.lit(0))
        return F.col(c) | was[c] if c in FLAGS else F.least(c, f"_{c}")

    return both.select(
        *[merged(c).alias(c) for c in journeys.columns], (~was["known"]).alias("is_new"),
        F.col("total_events").alias("new_events"), (F.col("is_converted") & ~was["is_converted"]).alias("newly_converted"))


def with_changes(journeys: DataFrame, changed: DataFrame) -> DataFrame:
    """``journeys`` with the ``changed`` ones in place of their earlier state."""
    users = changed.select(F.col("user_id").alias("_changed"))
    kept = journeys.join(users, F.col("user_id").eqNullSafe(F.col("_changed")), "left_anti")
    return kept.unionByName(changed.select(*journeys.columns))


def user_step_flags(log: DataFrame) -> DataFrame:
    """Per user, 1 or 0 for ever having a page_view, signup and purchase row."""
    t = F.col("event_type")
    return log.groupBy("user_id").agg(
        *[F.max(F.when(t == s, 1).otherwise(0)).cast("int").alias(f"reached_{s}") for s in FUNNEL_STEPS]
    )


def event_summary(log: DataFrame) -> DataFrame:
    """Events and exact distinct users per event type.

    Two explicit aggregation steps: per (type, user) first, so each pair is
    shuffled once and a hot user is pre-aggregated map-side; then per type
    over the (small) pair counts.
    """
    return (
        log.groupBy("event_type", "user_id").agg(F.count("*").alias("n"))
        .groupBy("event_type")
        .agg(F.sum("n").cast("long").alias("count"), F.count("*").cast("long").alias("unique_users"))
    )


def event_overview(summary: DataFrame) -> DataFrame:
    """Total events, the largest per-type user count and the number of types."""
    return summary.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total_events"),
        F.max("unique_users").cast("long").alias("max_type_users"),
        F.count("*").cast("long").alias("event_types"),
    )


def _distinct_users(power: int) -> Column:
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", power))).cast("long")


def approx_event_summary(log: DataFrame, power: int = SKETCH_POWER) -> DataFrame:
    """Exact event counts with estimated distinct users per type, in one pass."""
    return log.groupBy("event_type").agg(
        F.count("*").cast("long").alias("count"), _distinct_users(power).alias("approx_unique_users")
    )


def _steps_frame(counts: DataFrame, value: str) -> DataFrame:
    """Turn one row of per-step counts (columns named like the steps) into
    one row per step with its order and the previous step's count."""
    rows = [
        F.struct(
            F.lit(s).alias("step"), F.lit(i + 1).alias("step_order"),
            F.col(s).cast("long").alias(value),
            (F.col(FUNNEL_STEPS[i - 1]).cast("long") if i else F.lit(None).cast("long")).alias("prev"),
            F.col(FUNNEL_STEPS[0]).cast("long").alias("first"),
        )
        for i, s in enumerate(FUNNEL_STEPS)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def funnel(journey: DataFrame) -> DataFrame:
    """The funnel mart: always three rows, steps counted independently."""
    counts = journey.agg(*[F.count_if(F.col(f"reached_{s}")).alias(s) for s in FUNNEL_STEPS])
    steps = _steps_frame(counts, "users_reached")
    return steps.select(
        "step", F.col("step_order").cast("int"), "users_reached",
        F.col("first").alias("total_users"),
        ratio_half_up(F.col("users_reached"), F.col("first"), 2, scale=100).alias("conversion_rate_pct"),
        F.col("prev").alias("prev_step_users"),
        ratio_half_up(F.col("users_reached"), F.col("prev"), 2, scale=100).alias("step_conversion_rate_pct"),
    )


def _report(steps: DataFrame, value: str) -> DataFrame:
    """The export's funnel rules: no rows without page views, 100.0 for the
    first step, 0.0 after an empty step."""
    step_rate = (
        F.when(F.col("step_order") == 1, F.lit(100.0))
        .when(F.col("prev") == 0, F.lit(0.0))
        .otherwise(ratio_half_up(F.col(value), F.col("prev"), 2, scale=100))
    )
    return steps.filter(F.col("first") > 0).select(
        "step", F.col("step_order").cast("int"), value,
        ratio_half_up(F.col(value), F.col("first"), 2, scale=100).alias("conversion_rate_pct"),
        step_rate.alias("step_conversion_rate_pct"),
    )


def funnel_report(flags: DataFrame) -> DataFrame:
    """The dashboard funnel from per-user step flags."""
    counts = flags.agg(*[F.sum(f"reached_{s}").alias(s) for s in FUNNEL_STEPS]).na.fill(0)
    return _report(_steps_frame(counts, "users"), "users")


def approx_funnel_report(log: DataFrame, power: int = SKETCH_POWER) -> DataFrame:
    """The dashboard funnel from estimated distinct users per step type."""
    users = log.where(F.col("event_type").isin(*FUNNEL_STEPS)).groupBy("event_type").agg(_distinct_users(power).alias("users"))
    counts = users.agg(*[
        F.coalesce(F.max(F.when(F.col("event_type") == s, F.col("users"))), F.lit(0)).alias(s) for s in FUNNEL_STEPS
    ])
    return _report(_steps_frame(counts, "approx_users"), "approx_users")


# Reference SQL (DuckDB dialect) over the ``event_log`` table, used to test
# the marts.  Rates are rounded half up in integer arithmetic:
# round(100 * a / b, 2) = ((20000 * a + b) // (2 * b)) / 100.
USER_JOURNEY_SQL = f"""
SELECT *, first_page_view_at IS NOT NULL AS reached_page_view,
       first_signup_at IS NOT NULL AS reached_signup,
       first_purchase_at IS NOT NULL AS reached_purchase,
       first_purchase_at IS NOT NULL AS is_converted
FROM (
  SELECT user_id,
         min(event_timestamp) FILTER (WHERE event_type = 'page_view') AS first_page_view_at,
         min(event_timestamp) FILTER (WHERE event_type = 'signup') AS first_signup_at,
         min(event_timestamp) FILTER (WHERE event_type = 'purchase') AS first_purchase_at,
         count(*) FILTER (WHERE event_type = 'page_view') AS page_view_count,
         count(*) FILTER (WHERE event_type = 'click') AS click_count,
         count(*) FILTER (WHERE event_type = 'signup') AS signup_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count,
         min(purchase_plan) FILTER (WHERE event_type = 'purchase') AS first_purchase_plan,
         min(purchase_amount) FILTER (WHERE event_type = 'purchase') AS first_purchase_amount,
         min(event_timestamp) FILTER (WHERE event_type = 'experiment_assignment') AS assigned_at,
         count(*) AS total_events
  FROM ({STAGE_EVENTS_SQL}) s
  GROUP BY user_id
) j
"""

USER_STEP_FLAGS_SQL = """
SELECT user_id,
       max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END)::INTEGER AS reached_page_view,
       max(CASE WHEN event_type = 'signup' THEN 1 ELSE 0 END)::INTEGER AS reached_signup,
       max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS reached_purchase
FROM event_log
GROUP BY user_id
"""

EVENT_SUMMARY_SQL = """
SELECT event_type, count(*) AS count, count(DISTINCT user_id) AS unique_users
FROM event_log
GROUP BY event_type
"""

EVENT_OVERVIEW_SQL = f"""
SELECT coalesce(sum(count), 0)::BIGINT AS total_events, max(unique_users) AS max_type_users,
       count(*) AS event_types
FROM ({EVENT_SUMMARY_SQL}) s
"""

FUNNEL_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE reached_page_view) AS pv,
         count(*) FILTER (WHERE reached_signup) AS su,
         count(*) FILTER (WHERE reached_purchase) AS pu
  FROM ({USER_JOURNEY_SQL}) j
), steps AS (
  SELECT 'page_view' AS step, 1 AS step_order, pv AS users_reached, pv AS total_users,
         NULL::BIGINT AS prev_step_users FROM c
  UNION ALL SELECT 'signup', 2, su, pv, pv FROM c
  UNION ALL SELECT 'purchase', 3, pu, pv, su FROM c
)
SELECT step, step_order, users_reached, total_users,
       CASE WHEN total_users > 0
            THEN ((users_reached * 20000 + total_users) // (2 * total_users))::DOUBLE / 100 END
         AS conversion_rate_pct,
       prev_step_users,
       CASE WHEN prev_step_users > 0
            THEN ((users_reached * 20000 + prev_step_users) // (2 * prev_step_users))::DOUBLE / 100 END
         AS step_conversion_rate_pct
FROM steps
"""

FUNNEL_REPORT_SQL = f"""
WITH c AS (
  SELECT coalesce(sum(reached_page_view), 0) AS pv, coalesce(sum(reached_signup), 0) AS su,
         coalesce(sum(reached_purchase), 0) AS pu
  FROM ({USER_STEP_FLAGS_SQL}) f
), steps AS (
  SELECT 'page_view' AS step, 1 AS step_order, pv AS users, pv AS first, NULL AS prev FROM c
  UNION ALL SELECT 'signup', 2, su, pv, pv FROM c
  UNION ALL SELECT 'purchase', 3, pu, pv, su FROM c
)
SELECT step, step_order, users,
       ((users * 20000 + first) // (2 * first))::DOUBLE / 100 AS conversion_rate_pct,
       CASE WHEN step_order = 1 THEN 100.0
            WHEN prev = 0 THEN 0.0
            ELSE ((users * 20000 + prev) // (2 * prev))::DOUBLE / 100 END AS step_conversion_rate_pct
FROM steps
WHERE first > 0
"""
