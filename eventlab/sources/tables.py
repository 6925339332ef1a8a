"""Declared schemas of the service's tables; tables are read with them,
never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

EVENT_PAYLOADS = StructType([
    StructField("batch_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])

EVENT_LOG = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("event_type", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("properties", StringType()),
    StructField("ingested_at", TimestampType()),
])

EXPERIMENT_DEFS = StructType([
    StructField("experiment_id", StringType()),
    StructField("name", StringType()),
    StructField("variants", ArrayType(StructType([
        StructField("name", StringType()),
        StructField("weight", DoubleType()),
    ]))),
    StructField("target_metric", StringType()),
])

VISITORS = StructType([
    StructField("user_id", StringType()),
    StructField("first_seen_at", TimestampType()),
    StructField("platform", StringType()),
])

ARM_TALLIES = StructType([
    StructField("experiment_id", StringType()),
    StructField("variant", StringType()),
    StructField("users", LongType()),
    StructField("conversions", LongType()),
])

DASHBOARD_SNAPSHOTS = StructType([
    StructField("snapshot_id", LongType()),
    StructField("exported_at", TimestampType()),
    StructField("document", StringType()),
])

SCHEMAS = {
    "event_payloads": EVENT_PAYLOADS,
    "event_log": EVENT_LOG,
    "experiment_defs": EXPERIMENT_DEFS,
    "visitors": VISITORS,
    "arm_tallies": ARM_TALLIES,
    "dashboard_snapshots": DASHBOARD_SNAPSHOTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
