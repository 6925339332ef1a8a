"""Data tests over the log, staging and marts.  Each check returns its
violations, so an empty result means the check passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.operators.ingest import EVENT_TYPES
from eventlab.operators.marts import FUNNEL_SQL, FUNNEL_STEPS


def null_counts(df: DataFrame, columns) -> DataFrame:
    """Rows holding NULL, per column, computed in one pass: (column, null_rows)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column", "null_rows")


def check_not_null(df: DataFrame, columns) -> DataFrame:
    """Columns that hold at least one NULL, with how many rows do."""
    return null_counts(df, columns).filter(F.col("null_rows") > 0)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column).agg(F.count("*").cast("long").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match) and their rows."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("value")).agg(F.count("*").cast("long").alias("rows"))
    )


def check_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    """Steps with strictly more users than the step before; ties pass."""
    return funnel.filter(F.col("users_reached") > F.col("prev_step_users")).select(
        "step", "step_order", "users_reached", "prev_step_users")


def _model_tests(df: DataFrame, model: str, not_null=(), accepted=None, unique=(), also=()) -> list[DataFrame]:
    """One row per declared test of one model: (test, failures).

    ``also`` names models that hold the same rows; values that occur more
    than once are counted once and reported for them too.
    """
    tests = [(f"{model}.{c}.not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    if accepted:
        column, values = accepted
        c = F.col(column)
        tests.append((f"{model}.{column}.accepted_values", F.count_if(c.isNotNull() & ~c.isin(*values))))
    frames = []
    if tests:
        one_pass = df.agg(F.array(*[
            F.struct(F.lit(name).alias("test"), e.alias("failures")) for name, e in tests
        ]).alias("t"))
        frames.append(one_pass.select(F.explode("t").alias("t")).select("t.test", "t.failures"))
    for column in unique:
        repeated = (
            df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
            .agg(F.count("*").alias("failures"))
            .select(F.explode(F.array(*(F.lit(f"{m}.{column}.unique") for m in (model, *also)))).alias("test"), "failures")
        )
        frames.append(repeated)
    return frames


def run_data_tests(log: DataFrame, staged: DataFrame, journey: DataFrame, funnel: DataFrame) -> DataFrame:
    """All declared data tests, one row each: test, failures, passed."""
    frames = []
    frames += _model_tests(log, "raw_events", ("event_id", "user_id", "event_type", "timestamp"),
                           ("event_type", EVENT_TYPES), ("event_id",), also=("stg_events",))
    frames += _model_tests(staged, "stg_events", ("event_id", "user_id", "event_type", "event_timestamp"),
                           ("event_type", EVENT_TYPES))
    frames += _model_tests(journey, "fct_user_journey",
                           ("user_id", "reached_page_view", "reached_signup", "reached_purchase",
                            "is_converted", "total_events"), None, ("user_id",))
    frames += _model_tests(funnel, "fct_funnel",
                           ("step", "step_order", "users_reached", "conversion_rate_pct"),
                           ("step", FUNNEL_STEPS), ("step_order",))
    frames.append(
        check_funnel_monotonic(funnel).agg(F.count("*").alias("failures"))
        .select(F.lit("assert_funnel_monotonic").alias("test"), "failures")
    )
    tests = reduce(DataFrame.unionByName, [f.select("test", F.col("failures").cast("long")) for f in frames])
    return tests.withColumn("passed", F.col("failures") == 0)


# Reference SQL (DuckDB dialect) of the single checks over ``event_log``.
CHECK_NOT_NULL_SQL = """
SELECT "column", null_rows FROM (
  SELECT 'event_id' AS "column", count(*) FILTER (WHERE event_id IS NULL) AS null_rows FROM event_log
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM event_log
  UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM event_log
  UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM event_log
  UNION ALL SELECT 'properties', count(*) FILTER (WHERE properties IS NULL) FROM event_log
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM event_log
) c
WHERE null_rows > 0
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT event_type AS value, count(*) AS rows
FROM event_log
WHERE event_type IS NOT NULL
  AND event_type NOT IN ('page_view', 'click', 'signup', 'purchase', 'experiment_assignment', 'custom')
GROUP BY event_type
"""

CHECK_FUNNEL_MONOTONIC_SQL = f"""
SELECT step, step_order, users_reached, prev_step_users
FROM ({FUNNEL_SQL}) f
WHERE users_reached > prev_step_users
"""
