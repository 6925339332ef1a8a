"""Staging: the log with common properties extracted, and assignment events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.functions.json_text import as_written, whole_object

# A decimal number with optional sign, fraction and exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

#: Properties keys extracted by staging, and the column each becomes.
STAGED_PROPERTIES = (
    ("page", "page"),
    ("target", "click_target"),
    ("source", "signup_source"),
    ("plan", "purchase_plan"),
)


def decimal_or_null(text):
    """A decimal-number text as a double; any other text gives NULL."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def with_properties(events: DataFrame, *keys: str) -> DataFrame:
    """``events`` with ``_<key>``, the text of each top-level key of ``properties``.

    Strings come unescaped; other values as JSON text, numbers as written.  A
    missing key or JSON null gives NULL, and so does every key of a text that is
    not a JSON object.  Of a repeated key, the last value counts.
    """
    read = F.json_tuple(whole_object(F.col("properties")), *keys).alias(*[f"_{k}" for k in keys])
    return events.select("*", read).select(
        *events.columns, *[as_written(F.col(f"_{k}"), F.col("properties"), k).alias(f"_{k}") for k in keys])


def stage_events(log: DataFrame) -> DataFrame:
    """Every log row with ``timestamp`` renamed ``event_timestamp`` and five
    properties read from the top level of the JSON object, whatever the
    event type."""
    keys = [k for k, _ in STAGED_PROPERTIES] + ["amount"]
    renamed = log.select(
        "event_id", "user_id", "event_type", F.col("timestamp").alias("event_timestamp"), "properties", "ingested_at")
    return with_properties(renamed, *keys).select(
        "event_id", "user_id", "event_type", "event_timestamp", "properties", "ingested_at",
        *[F.col(f"_{k}").alias(name) for k, name in STAGED_PROPERTIES],
        decimal_or_null(F.col("_amount")).alias("purchase_amount"),
    )


def extract_assignments(log: DataFrame) -> DataFrame:
    """Every experiment_assignment row with its experiment and arm, no dedup."""
    rows = log.filter(F.col("event_type") == "experiment_assignment").select(
        "event_id", "user_id", F.col("timestamp").alias("assigned_at"), "properties")
    return with_properties(rows, "experiment_id", "variant").select(
        "event_id", "user_id", "assigned_at", F.col("_experiment_id").alias("experiment_id"), F.col("_variant").alias("variant"))


# Reference SQL (DuckDB dialect) over the ``event_log`` table: what
# stage_events and extract_assignments return, used to test them.
STAGE_EVENTS_SQL = r"""
SELECT event_id, user_id, event_type, "timestamp" AS event_timestamp, properties, ingested_at,
       json_extract_string(properties, '$.page') AS page,
       json_extract_string(properties, '$.target') AS click_target,
       json_extract_string(properties, '$.source') AS signup_source,
       json_extract_string(properties, '$.plan') AS purchase_plan,
       CASE WHEN regexp_full_match(json_extract_string(properties, '$.amount'),
                                   '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(json_extract_string(properties, '$.amount') AS DOUBLE) END AS purchase_amount
FROM event_log
"""

EXTRACT_ASSIGNMENTS_SQL = r"""
SELECT event_id, user_id, "timestamp" AS assigned_at,
       json_extract_string(properties, '$.experiment_id') AS experiment_id,
       json_extract_string(properties, '$.variant') AS variant
FROM event_log
WHERE event_type = 'experiment_assignment'
"""
