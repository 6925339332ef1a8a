"""The collector's ingest job over received bodies, in batch or per
micro-batch.

Steps: check every body (decode, defaults, normalize, validate, whole-body
verdict), deduplicate valid events by first arrival and against the stored
log, append accepted events, write refused bodies to the rejects table and
one receipt per body.

The accepted events are checkpointed (reliably, to the shared checkpoint
folder) before the append: recomputing them after the append would find
their own ids in the log and report them as duplicates.  The append comes
last: a run that dies before it has stored no event, so repeating the run
accepts the same events again and gives true receipts.  Every other step
is a deterministic function of the input, ``now`` and the log as it was,
so lost executors simply recompute their share.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.operators import ingest as ops
from eventlab.sources.eventlog import writer_of
from eventlab.sources.warehouse import Warehouse


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ingest_payloads(
    wh: Warehouse,
    payloads: DataFrame,
    now: dt.datetime,
    part: str | None = None,
    whole_bodies: bool = True,
) -> dict[str, DataFrame]:
    """Run one ingest over ``payloads`` into the warehouse.

    ``part`` names a run that may be repeated, such as a micro-batch: once its
    events are stored, a repetition returns what the first run wrote.  If another
    writer appends to the log meanwhile, the ids are looked up again.  With
    ``whole_bodies=False`` bodies are not refused as a whole: every valid
    event of a decodable body is a candidate (bulk loading).

    Returns the frames read back from storage: ``receipts`` (or
    ``candidates`` for bulk loads), ``rejects`` and ``accepted``.
    """
    spark = wh.spark
    writer = writer_of(part) if part else None
    name = part or uuid.uuid4().hex
    kinds = ("rejects", "receipts") if whole_bodies else ("rejects", "candidates")
    paths = {"rejects": wh.table("rejects", name), "receipts": wh.table("receipts", name),
             "candidates": wh.table("bulk_candidates", name)}

    bodies = ops.check_bodies(payloads.select(*ops.PAYLOAD_COLUMNS), now)
    bodies = bodies.persist(StorageLevel.MEMORY_AND_DISK)
    events = ops.checked_events(bodies)
    if whole_bodies:
        candidates = events.filter(F.col("body_valid"))
    else:
        candidates = events.filter(F.col("is_object") & (F.size("codes") == 0))
    while True:
        seen = wh.log.version()
        done, stored_in = seen.done.get(writer, (None, None))
        if part and done == part:
            accepted = wh.log.rows((stored_in,))
            break
        accepted = ops.dedupe_events(candidates, lambda ids: wh.log.known_ids(ids, seen)).checkpoint(eager=True)
        if whole_bodies:
            ops.quarantine_rejects(bodies).write.mode("overwrite").parquet(paths["rejects"])
            ops.ingest_receipts(bodies, accepted).write.mode("overwrite").parquet(paths["receipts"])
        else:
            invalid = events.filter(F.size("codes") > 0).select(
                "batch_id", "pos", "event_id", F.col("codes").alias("errors"))
            invalid.write.mode("overwrite").parquet(paths["rejects"])
            keys = accepted.select("event_id", "batch_id", "pos", F.lit(True).alias("accepted"))
            rows = candidates.select("event_id", "batch_id", "pos").join(
                keys, ["event_id", "batch_id", "pos"], "left")
            rows.select("event_id", "batch_id", "pos",
                        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted")
                        ).write.mode("overwrite").parquet(paths["candidates"])
        if wh.log.append(accepted, part, ingested_at=utc_now(), seen=seen):
            break
    bodies.unpersist()
    return {"accepted": accepted, **{kind: spark.read.parquet(paths[kind]) for kind in kinds}}
