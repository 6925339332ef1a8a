"""How people use the service over time: active users, retention, visits and
the way through the funnel.

A user with a large share of all events is reduced to days, weeks or pieces of
visits before anything looks at one user's whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlab.functions.numeric import ratio_half_up
from eventlab.operators.marts import FUNNEL_STEPS
from eventlab.operators.staging import with_properties

#: A longer pause ends a visit.
VISIT_GAP = dt.timedelta(minutes=30)
#: How long a user may take from the first step of a funnel to the last.
FUNNEL_WINDOW = dt.timedelta(hours=168)


def active_users(log: DataFrame) -> DataFrame:
    """Distinct users per day, in the 7 and 30 days up to it, and new ones.

    Each active day keeps its user in a span until the span ends or the next
    active day takes over.  So spans of any length are exact sums of what begins
    and ends each day, with no user counted twice.  Events without a time are
    left out; NULL is one user.
    """
    days = log.where("timestamp is not null").select("user_id", F.to_date("timestamp").alias("day")).distinct()
    history = Window.partitionBy("user_id").orderBy("day")
    days = days.select("day", F.lag("day").over(history).isNull().alias("new"), F.lead("day").over(history).alias("next"))

    def change(day, daily=0, weekly=0, monthly=0, new=0):
        counts = {"daily_users": daily, "weekly_users": weekly, "monthly_users": monthly, "new_users": new}
        return F.struct(day.alias("day"), *[(F.lit(n) if isinstance(n, int) else n).alias(c) for c, n in counts.items()])

    def end(length: int):
        return F.least(F.date_add("day", length), "next")

    changes = days.select(F.explode(F.array(
        change(F.col("day"), 1, 1, 1, F.col("new").cast("int")), change(end(7), weekly=-1), change(end(30), monthly=-1))).alias("c"))
    sums = changes.groupBy("c.day").agg(*[
        F.sum(f"c.{c}").alias(c) for c in ("daily_users", "weekly_users", "monthly_users", "new_users")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    running = sums.select(
        "day", "daily_users", F.sum("weekly_users").over(so_far).alias("weekly_users"),
        F.sum("monthly_users").over(so_far).alias("monthly_users"), "new_users")
    return running.where("daily_users > 0")


def user_retention(log: DataFrame) -> DataFrame:
    """Of the users who came in one week, the share active in each later week."""
    week = F.to_date(F.date_trunc("week", "timestamp"))
    weeks = log.where("timestamp is not null").select("user_id", week.alias("week")).distinct()
    users = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))
    active = users.select("cohort_week", F.explode("weeks").alias("week")).groupBy(
        "cohort_week", F.expr("int(datediff(week, cohort_week) div 7)").alias("week_number")).agg(F.count("*").alias("active_users"))
    # Everyone is active in the first week.
    everyone = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_users", everyone).select(
        "cohort_week", "week_number", "cohort_users", "active_users",
        ratio_half_up(F.col("active_users"), F.col("cohort_users"), 2, scale=100).alias("retention_pct"))


def user_sessions(log: DataFrame, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """Each user's visits: stretches of events without a pause longer than ``gap``.

    Visits are first cut within each day and then joined across days, so no task
    sorts a user's whole history of events.
    """
    page_text = F.when(F.col("event_type") == "page_view", F.col("properties"))
    events = with_properties(log.select("user_id", "event_id", "event_type", "timestamp", page_text.alias("properties")), "page")
    place = F.struct("timestamp", "event_id", F.col("_page").alias("page"))
    view = F.when(F.col("event_type") == "page_view", place)
    pieces = events.select(
        "user_id", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"), F.lit(1).alias("events"),
        view.isNotNull().cast("int").alias("page_views"), view.alias("entry"), view.alias("exit"),
        (F.col("event_type") == "purchase").alias("purchased"), F.to_date("timestamp").alias("day"))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
        pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
        begins = (pause > gap // dt.timedelta(microseconds=1)).cast("int")
        numbered = rows.withColumn("begins", begins).withColumn("visit", F.sum(F.coalesce("begins", F.lit(0))).over(order))
        return numbered.groupBy(*keys, "visit").agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"),
            F.sum("page_views").alias("page_views"), F.min("entry").alias("entry"), F.max("exit").alias("exit"),
            F.max("purchased").alias("purchased")).drop("visit")

    return joined(joined(pieces, "user_id", "day"), "user_id").select(
        "user_id", "started_at", "ended_at", "events", "page_views", F.col("entry.page").alias("entry_page"),
        F.col("exit.page").alias("exit_page"), "purchased")


def ordered_funnel(log: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, window: dt.timedelta = FUNNEL_WINDOW) -> DataFrame:
    """Users who take ``steps`` one after the other within ``window``, and the
    median of their fastest times.

    For every event, the latest start from which its step can be reached follows
    from the latest such start of an earlier event of the step before.
    """
    times = log.where(F.col("event_type").isin(*steps)).select("user_id", "event_type", F.unix_micros("timestamp").alias("at")).distinct()
    earlier = Window.partitionBy("user_id").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    for i, step in enumerate(steps):
        start = F.max(f"start_{i - 1}").over(earlier) if i else F.col("at")
        times = times.withColumn(f"start_{i}", F.when(F.col("event_type") == step, start))
    fastest = times.groupBy("user_id").agg(*[F.min(F.col("at") - F.col(f"start_{i}")).alias(f"took_{i}") for i in range(len(steps))])
    limit = window // dt.timedelta(microseconds=1)
    within = [F.when(F.col(f"took_{i}") <= limit, F.col(f"took_{i}")) for i in range(len(steps))]
    totals = fastest.agg(*[F.count(w).alias(f"users_{i}") for i, w in enumerate(within)],
                         *[F.median(w).alias(f"median_{i}") for i, w in enumerate(within)])

    def users(i: int):
        return F.col(f"users_{i}")

    none = F.lit(None).cast("double")
    return totals.select(F.explode(F.array(*[F.struct(
        F.lit(i + 1).alias("step_order"), F.lit(step).alias("step"), users(i).alias("users"),
        ratio_half_up(users(i), users(0), 2, scale=100).alias("conversion_rate_pct"),
        (ratio_half_up(users(i), users(i - 1), 2, scale=100) if i else none).alias("step_conversion_rate_pct"),
        (F.col(f"median_{i}") / 1e6).alias("median_seconds"),
    ) for i, step in enumerate(steps)])).alias("s")).select("s.*")


# Reference SQL (DuckDB dialect) over the ``event_log`` table, used to test the
# operators: each span is counted on its own, each visit from all its events.
ACTIVE_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, "timestamp"::DATE AS day FROM event_log),
     firsts AS (SELECT user_id, min(day) AS day FROM d GROUP BY user_id)
SELECT a.day,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.day = a.day) AS daily_users,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.day BETWEEN a.day - 6 AND a.day) AS weekly_users,
       (SELECT count(DISTINCT user_id) FROM d WHERE d.day BETWEEN a.day - 29 AND a.day) AS monthly_users,
       (SELECT count(*) FROM firsts WHERE firsts.day = a.day) AS new_users
FROM (SELECT DISTINCT day FROM d) a
"""

USER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', "timestamp")::DATE AS week FROM event_log),
     c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
     n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, cohort_users, count(*) AS active_users,
       ((count(*) * 20000 + cohort_users) // (2 * cohort_users))::DOUBLE / 100 AS retention_pct
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
"""

USER_SESSIONS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER u > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS begins
  FROM event_log WINDOW u AS (PARTITION BY user_id ORDER BY "timestamp", event_id)
), s AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY "timestamp", event_id) AS visit,
         json_extract_string(properties, '$.page') AS page
  FROM e
)
SELECT user_id, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       (list(page ORDER BY "timestamp", event_id) FILTER (WHERE event_type = 'page_view'))[1] AS entry_page,
       (list(page ORDER BY "timestamp", event_id) FILTER (WHERE event_type = 'page_view'))[-1] AS exit_page,
       bool_or(event_type = 'purchase') AS purchased
FROM s
GROUP BY user_id, visit
"""
