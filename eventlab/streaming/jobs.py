"""Streaming jobs over a folder of service tables, run to completion.

Each job streams ``data_dir/event_payloads*.parquet`` (every payload file
there) into a fresh warehouse whose log starts as
``data_dir/event_log.parquet``, with an available-now trigger: the stream
processes what has arrived as one micro-batch, commits it to its checkpoint
and stops.  So the first arrival of an id wins whichever file its body lies
in, and the log and the state are looked through once, however much has
arrived.  Calling ``start_ingest_stream`` again with the same warehouse and
checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.plans.jobs import NOW, warehouse_for
from eventlab.streaming.ingest import (
    StreamState, live_event_summary, live_funnel_report, live_variant_counts, start_ingest_stream,
)
from eventlab.sources.warehouse import Warehouse


def landing_glob(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/event_payloads*.parquet"


def run_stream(spark: SparkSession, data_dir: str, name: str, aggregates=()) -> tuple[Warehouse, StreamState]:
    wh = warehouse_for(spark, data_dir, name)
    query = start_ingest_stream(
        spark, landing_glob(data_dir), wh, wh.table("stream_checkpoint"), now=NOW, aggregates=aggregates,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return wh, StreamState(wh, aggregates)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log after streaming every received body through ingest."""
    wh, _ = run_stream(spark, data_dir, "stream-ingest")
    return wh.log.read()


def stream_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, state = run_stream(spark, data_dir, "stream-summary", ("event_summary",))
    return live_event_summary(state).orderBy(F.desc("count"), "event_type")


def stream_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, state = run_stream(spark, data_dir, "stream-variants", ("variant_counts",))
    return live_variant_counts(state).orderBy(F.asc_nulls_last("experiment_id"), F.asc_nulls_last("variant"))


def stream_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, state = run_stream(spark, data_dir, "stream-funnel", ("funnel_flags",))
    return live_funnel_report(state).orderBy("step_order")
