"""Continuous ingest of received bodies with Structured Streaming.

Bodies arrive as Parquet files (``batch_id, received_at, payload``) in a
landing folder.  Each micro-batch runs the batch ingest job
(``eventlab.plans.ingest``) inside ``foreachBatch``:

* the stream (its checkpoint location) and the epoch id name the append, the
  receipts and the rejects.  An epoch replayed before its append overwrites
  its receipts and rejects; replayed after it, it keeps them.  So every accepted
  event is stored once and every body gets one true receipt after a failure;
* ids stored by earlier epochs (or the base log) win and never expire: late
  events are accepted however old, and no id is forgotten.  The index of ids
  keeps the lookup as small as the micro-batch;
* optional live aggregates are kept as append-only state tables with one
  part per epoch (see ``StreamState``): an epoch probes the earlier parts
  with its own accepted events and writes only what is new, so its cost
  follows the batch, not the history.  A replayed epoch rewrites its own
  parts from the same inputs, so counts are exact.

The streaming checkpoint records which files each epoch read; restarting
from it resumes after the last committed epoch.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlab.functions.numeric import ratio_half_up
from eventlab.operators import marts, staging
from eventlab.plans.ingest import ingest_payloads
from eventlab.session import spread
from eventlab.sources.tables import EVENT_PAYLOADS
from eventlab.sources.warehouse import Warehouse

AGGREGATES = ("event_summary", "funnel_flags", "variant_counts")

#: Epoch deltas with up to this many distinct keys are broadcast to probe
#: the state, so the state itself is scanned in place and never shuffled.
PROBE_BROADCAST_LIMIT = 2_000_000

SEED = "seed"


def stream_key(checkpoint: str) -> str:
    """A short name of one stream, from its checkpoint location.

    Parts written by a stream carry it, so a restart from the same
    checkpoint replays onto its own parts while another stream into the
    same warehouse (another checkpoint, epochs again from 0) never
    overwrites them.
    """
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]


def epoch_part(epoch: int, stream: str = "") -> str:
    return f"epoch-{stream}-{epoch:012d}" if stream else f"epoch-{epoch:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


class PartTable:
    """An append-only table of named parts ``part=<name>`` below ``folder``.

    A part is written whole and replaced when written again, so a replayed
    micro-batch rewrites exactly its own part.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def _path(self, part: str) -> str:
        return f"{self.folder}/part={part}"

    def has(self, part: str) -> bool:
        fs, hpath = _fs(self.spark, self._path(part) + "/_SUCCESS")
        return bool(fs.exists(hpath))

    def write(self, part: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._path(part))
        return self.read_part(part)

    def read_part(self, part: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path(part))

    def read(self, exclude: str | None = None) -> DataFrame:
        df = self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(f"{self.folder}/part=*")
        if exclude is not None:
            df = df.filter(F.col("part") != exclude)
        return df.select(*[f.name for f in df.schema.fields if f.name != "part"])


def present_in(big: DataFrame, keys: DataFrame, on: list[str], limit: int = PROBE_BROADCAST_LIMIT) -> DataFrame:
    """Rows of ``big`` whose ``on`` values occur in ``keys``.

    The distinct keys are counted first; within ``limit`` they are broadcast
    and ``big`` is probed where it lies, otherwise both sides shuffle.
    """
    distinct = keys.select(*on).distinct()
    if distinct.count() <= limit:
        return big.join(F.broadcast(distinct), on, "left_semi")
    return big.join(distinct, on, "left_semi")


class StreamState:
    """Incremental state of the live aggregates, below ``<root>/state``.

    Every table is append-only with one part per micro-batch (plus a seed
    part from the log as it was when the stream started):

    * ``pairs`` (event_type, user_id) first seen in that part, and
      ``summary_counts`` (event_type, events, new_users) added by it; they
      serve the event summary and the funnel;
    * ``assignments`` (experiment_id, variant, user_id, n), ``buyers``
      (user_id) first seen in that part, and ``arm_counts``
      (experiment_id, variant, users, conversions) added by it.

    A micro-batch reads only its own accepted events and probes the earlier
    parts with them; it never rewrites what earlier parts hold.  Live
    results sum the small count parts.
    """

    def __init__(self, wh: Warehouse, aggregates: Iterable[str]):
        self.wh = wh
        self.spark = wh.spark
        unknown = set(aggregates) - set(AGGREGATES)
        if unknown:
            raise ValueError(f"unknown live aggregates: {sorted(unknown)}")
        self.summary = bool({"event_summary", "funnel_flags"} & set(aggregates))
        self.variants = "variant_counts" in aggregates
        t = self._table
        self.pairs = t("pairs", "event_type string, user_id string")
        self.summary_counts = t("summary_counts", "event_type string, events bigint, new_users bigint")
        self.assignments = t("assignments", "experiment_id string, variant string, user_id string, n bigint")
        self.buyers = t("buyers", "user_id string")
        self.arm_counts = t("arm_counts", "experiment_id string, variant string, users bigint, conversions bigint")

    def _table(self, name: str, schema: str) -> PartTable:
        return PartTable(self.spark, f"{self.wh.root}/state/{name}", schema)

    @property
    def active(self) -> bool:
        return self.summary or self.variants

    def seed(self) -> None:
        """The seed parts, from the log as it is before the first micro-batch."""
        log = self.wh.log.read()
        if self.summary and not self.summary_counts.has(SEED):
            pairs = self.pairs.write(SEED, log.select("event_type", "user_id").distinct())
            self.summary_counts.write(SEED, _summary_delta(log, pairs))
        if self.variants and not self.arm_counts.has(SEED):
            rows = self.assignments.write(SEED, _assignment_rows(log))
            buyers = self.buyers.write(SEED, _purchasers(log))
            flagged = rows.join(buyers.withColumn("_hit", F.lit(1)), "user_id", "left")
            counts = flagged.groupBy("experiment_id", "variant").agg(
                F.sum("n").cast("long").alias("users"),
                F.sum(F.when(F.col("_hit") == 1, F.col("n")).otherwise(0)).cast("long").alias("conversions"))
            self.arm_counts.write(SEED, counts)

    def update(self, epoch: int, accepted: DataFrame, stream: str = "") -> None:
        """Add the parts of one micro-batch from its accepted events."""
        part = epoch_part(epoch, stream)
        if self.summary:
            pairs = accepted.select("event_type", "user_id").distinct()
            known = present_in(self.pairs.read(exclude=part), pairs, ["event_type", "user_id"])
            new_pairs = self.pairs.write(part, pairs.join(known, ["event_type", "user_id"], "left_anti"))
            self.summary_counts.write(part, _summary_delta(accepted, new_pairs))
        if self.variants:
            rows = self.assignments.write(part, _assignment_rows(accepted))
            bought = _purchasers(accepted)
            known = present_in(self.buyers.read(exclude=part), bought, ["user_id"])
            new_buyers = self.buyers.write(part, bought.join(known, "user_id", "left_anti"))
            # Rows of this batch whose user bought at any time so far ...
            buyers_of_rows = present_in(self.buyers.read(), rows, ["user_id"])
            converted_now = rows.join(buyers_of_rows, "user_id", "left_semi")
            # ... and earlier rows of users whose first purchase is in this batch.
            converted_late = present_in(self.assignments.read(exclude=part), new_buyers, ["user_id"])
            zero = F.lit(0).cast("long")
            delta = (
                rows.select("experiment_id", "variant", F.col("n").alias("users"), zero.alias("conversions"))
                .unionByName(converted_now.select("experiment_id", "variant", zero.alias("users"),
                                                  F.col("n").alias("conversions")))
                .unionByName(converted_late.select("experiment_id", "variant", zero.alias("users"),
                                                   F.col("n").alias("conversions")))
                .groupBy("experiment_id", "variant")
                .agg(F.sum("users").cast("long").alias("users"), F.sum("conversions").cast("long").alias("conversions"))
            )
            self.arm_counts.write(part, delta)


def _summary_delta(events: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Events per type and users new to each type, as one delta."""
    zero = F.lit(0).cast("long")
    return (
        events.groupBy("event_type").agg(F.count("*").cast("long").alias("events")).withColumn("new_users", zero)
        .unionByName(new_pairs.groupBy("event_type").agg(F.count("*").cast("long").alias("new_users"))
                     .withColumn("events", zero))
        .groupBy("event_type")
        .agg(F.sum("events").cast("long").alias("events"), F.sum("new_users").cast("long").alias("new_users"))
    )


def _assignment_rows(events: DataFrame) -> DataFrame:
    return (
        staging.extract_assignments(events)
        .groupBy("experiment_id", "variant", "user_id").agg(F.count("*").cast("long").alias("n"))
    )


def _purchasers(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == "purchase").select("user_id").distinct()


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    wh: Warehouse,
    checkpoint: str,
    now: dt.datetime | None = None,
    aggregates: Iterable[str] = (),
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ingesting bodies from ``landing`` (a folder or glob of Parquet
    files read with the declared schema) into ``wh``.

    ``now`` fixes the run time used for defaults and the future-time rule
    (the wall clock of each micro-batch when None).  ``aggregates`` names
    live aggregates to keep (see ``AGGREGATES``).  A micro-batch takes all files
    that have arrived, or up to ``files_per_trigger`` files or about
    ``bytes_per_trigger`` bytes of them.  Each one looks its events up in the log
    and the state, so few large micro-batches cost less than many small ones.
    Of events with one id, that of the earliest micro-batch wins.
    """
    state = StreamState(wh, aggregates)
    if state.active:
        state.seed()
    stream = stream_key(checkpoint)

    def run_epoch(batch: DataFrame, epoch: int) -> None:
        run_now = now or dt.datetime.now(dt.timezone.utc)
        out = ingest_payloads(wh, spread(batch), run_now, part=epoch_part(epoch, stream))
        if state.active:
            state.update(epoch, out["accepted"], stream)
        wh.log.maintain()

    reader = spark.readStream.schema(EVENT_PAYLOADS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(run_epoch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_event_summary(state: StreamState) -> DataFrame:
    return (
        state.summary_counts.read().groupBy("event_type")
        .agg(F.sum("events").cast("long").alias("count"), F.sum("new_users").cast("long").alias("unique_users"))
    )


def live_funnel_report(state: StreamState) -> DataFrame:
    """The dashboard funnel: users per step are the distinct users of each
    step's event type, which the summary state already counts."""
    users = live_event_summary(state).filter(F.col("event_type").isin(*marts.FUNNEL_STEPS))
    counts = users.agg(*[
        F.coalesce(F.sum(F.when(F.col("event_type") == s, F.col("unique_users"))), F.lit(0)).alias(f"reached_{s}")
        for s in marts.FUNNEL_STEPS
    ])
    return marts.funnel_report(counts)


def live_variant_counts(state: StreamState) -> DataFrame:
    counts = state.arm_counts.read().groupBy("experiment_id", "variant").agg(
        F.sum("users").cast("long").alias("users"), F.sum("conversions").cast("long").alias("conversions"))
    return counts.withColumn("conversion_rate", ratio_half_up(F.col("conversions"), F.col("users"), 6))
