"""Collector operators: decode received bodies, fill defaults, normalize,
validate, accept or refuse whole bodies, and deduplicate against the log.

A body is one event object or ``{"events": [...]}``.  Each body is parsed
once into a VARIANT and every element is checked inside its own row with
higher-order functions, so deciding whether a body is valid needs no
shuffle.  Only first-arrival deduplication and the lookup against stored
ids move data between executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.functions.hashing import pair_id
from eventlab.functions.json_text import json_elements, strict_json
from eventlab.functions.once import computed_once
from eventlab.functions.text import strip_unicode
from eventlab.session import checkpoint_root

#: The event types the collector accepts, matched exactly.
EVENT_TYPES = ("page_view", "click", "signup", "purchase", "experiment_assignment", "custom")

#: Largest number of events one body may carry.
MAX_EVENTS_PER_BODY = 1000

#: Error codes of one event, in reporting order.
EVENT_ERROR_CODES = (
    "bad_event_id", "missing_user", "bad_type", "bad_timestamp", "future_timestamp", "bad_properties",
)

#: Above this absolute value an epoch number is read as milliseconds.
EPOCH_MILLIS_ABOVE = 2e10

# ISO 8601 date-time: date, "T" or space, hh:mm with optional seconds and
# fraction, optional "Z" or +hh:mm offset.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# Epoch seconds of 0001-01-01 and 9999-12-31T23:59:59, the timestamp range.
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799

PAYLOAD_COLUMNS = ("batch_id", "received_at", "payload")
LOG_FIELDS = ("event_id", "user_id", "event_type", "timestamp", "properties")


def utc(now: dt.datetime) -> dt.datetime:
    """``now`` as an aware UTC datetime (naive values are taken as UTC)."""
    return now.replace(tzinfo=dt.timezone.utc) if now.tzinfo is None else now.astimezone(dt.timezone.utc)


def iso_text(now: dt.datetime) -> str:
    """The JSON string written for a defaulted event time."""
    now = utc(now)
    text = now.strftime("%Y-%m-%dT%H:%M:%S")
    if now.microsecond:
        text += f".{now.microsecond:06d}"
    return f'"{text}Z"'


def _field(e: Column, key: str) -> Column:
    """A top-level field of a VARIANT object: SQL NULL when absent, a VARIANT
    null for an explicit JSON null."""
    return F.try_variant_get(e, f"$.{key}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    """True for a VARIANT holding a JSON object, false otherwise.

    A cast to a one-field struct succeeds only for objects and reads one
    key, where ``schema_of_variant`` would build the schema text of the
    whole (possibly large) value.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<_probe:variant>").isNotNull(), F.lit(False))


def _string_value(v: Column) -> Column:
    """The text of a VARIANT that holds a JSON string, else NULL."""
    return F.when(_kind(v) == "STRING", F.variant_get(v, "$", "string"))


def parse_event_time(t: Column) -> Column:
    """Read a JSON time value as a UTC instant.

    ISO text is read with its offset, or as UTC without one; a number is
    Unix time in seconds, or milliseconds above 2e10, kept to the
    microsecond.  Anything else gives NULL.
    """
    kind = _kind(t)
    text = F.variant_get(t, "$", "string")
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    from_text = F.when(text.rlike(_ISO_TIME), zoned.try_cast("timestamp"))
    num = F.try_variant_get(t, "$", "decimal(38,9)")
    seconds = F.when(F.abs(num) > F.lit(EPOCH_MILLIS_ABOVE), num / F.lit(1000)).otherwise(num)
    in_range = seconds.between(_MIN_EPOCH, _MAX_EPOCH)
    micros = F.round(seconds * F.lit(1_000_000)).cast("long")
    from_number = F.when(in_range, F.timestamp_micros(micros))
    return (
        F.when(kind == "STRING", from_text)
        .when(kind.rlike(_NUMERIC_VARIANT), from_number)
    )


# An event is checked in three steps, of which each reads the results of the one
# before.  Inside an array nothing shares equal expressions, so in one step a rule
# would read the event's time again, for example.

def sent_fields(e: Column) -> Column:
    """The fields of one decoded element as a struct: SQL NULL where absent, a
    VARIANT null for an explicit JSON null.  NULL for a non-object element."""
    return F.try_variant_get(e, "$", f"struct<{', '.join(f'{name}: variant' for name in LOG_FIELDS)}>")


def event_values(sent: Column, batch_id: Column, pos: Column, now: dt.datetime) -> Column:
    """The values that the log stores, with defaults for absent keys only, from
    ``sent_fields``.  A value of the wrong kind gives NULL; ``bad_id`` tells
    that from an id that is NULL for lack of a ``batch_id``."""
    f_id, f_time, f_props = sent["event_id"], sent["timestamp"], sent["properties"]
    return F.struct(
        sent.isNotNull().alias("is_object"),
        F.when(f_id.isNull(), pair_id(batch_id, pos)).otherwise(_string_value(f_id)).alias("event_id"),
        strip_unicode(_string_value(sent["user_id"])).alias("user_id"),
        _string_value(sent["event_type"]).alias("event_type"),
        F.when(f_time.isNull(), F.lit(utc(now))).otherwise(parse_event_time(f_time)).alias("timestamp"),
        F.when(f_props.isNull(), F.lit("{}")).when(_is_object(f_props), F.to_json(f_props)).alias("properties"),
        F.coalesce(_kind(f_id) != "STRING", F.lit(False)).alias("bad_id"),
    )


def check_values(v: Column, now: dt.datetime) -> Column:
    """``event_values`` with ``codes``: the broken rules in reporting order, or
    ``not_object`` for a non-object element."""
    rules = [
        ("bad_event_id", v["bad_id"]),
        ("missing_user", v["user_id"].isNull() | (v["user_id"] == "")),
        ("bad_type", ~F.coalesce(v["event_type"].isin(*EVENT_TYPES), F.lit(False))),
        ("bad_timestamp", v["timestamp"].isNull()),
        ("future_timestamp", F.coalesce(v["timestamp"] > F.lit(utc(now)), F.lit(False))),
        ("bad_properties", v["properties"].isNull()),
    ]
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))
    return F.struct(
        *[v[name].alias(name) for name in ("is_object", *LOG_FIELDS)],
        F.when(v["is_object"], codes).otherwise(F.array(F.lit("not_object"))).alias("codes"),
    )


def _elements(payloads: DataFrame) -> DataFrame:
    """Parse each body once: its elements as VARIANTs, or NULL if undecodable."""
    payloads = payloads.select(*PAYLOAD_COLUMNS, json_elements(F.col("payload")).alias("parsed"))
    payloads = payloads.select(*PAYLOAD_COLUMNS, strict_json(F.col("parsed"), F.col("payload")).alias("body"))
    body = F.col("body")
    starts_object = F.col("payload").rlike(r"^[ \t\r\n]*\{")
    events = _field(body, "events")
    events_array = F.try_variant_get(body, "$.events", "array<variant>")
    is_object = starts_object & body.isNotNull()
    is_batch = is_object & events_array.isNotNull()
    is_single = is_object & events.isNull()
    elements = F.when(is_batch, events_array).when(is_single, F.array(body))
    return computed_once(payloads, elements=elements, is_batch=is_batch).drop("body")


def _exploded(elements: str, *columns, name: str) -> list:
    """``columns`` with one row per element, for :func:`_present`.  A plain
    explode would first test the array, and parse the body again for that."""
    return [*columns, F.posexplode_outer(elements).alias("pos", name)]


def _present(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("pos").isNotNull())


def decode_events(payloads: DataFrame) -> DataFrame:
    """One row per event a body carries, with its delivery id and position.

    Batches give one row per array element (an empty array gives none); a
    bare object is one event at position 0; undecodable bodies give none.
    ``event`` is the element as JSON text.
    """
    size = F.size("elements").alias("batch_size")
    rows = _elements(payloads).select(*_exploded("elements", "batch_id", "received_at", "is_batch", size, name="element"))
    return _present(rows).select(
        "batch_id", "pos", "batch_size", "is_batch", "received_at",
        F.to_json("element").alias("event"),
    )


def check_bodies(payloads: DataFrame, now: dt.datetime, max_events: int = MAX_EVENTS_PER_BODY) -> DataFrame:
    """Every body with its checked elements and its verdict, one row per body.

    Columns: the payload columns, ``checked`` (array of
    ``check_values`` structs), ``n_events``, ``invalid_events``, ``reason`` (undecodable,
    empty_batch, too_large, invalid_event or ok), ``valid`` and
    ``element_errors`` ("<pos>:<code>" texts by position, then code order).
    """
    bodies = _elements(payloads)
    sent = F.transform("elements", sent_fields)
    values = F.transform(sent, lambda f, i: event_values(f, F.col("batch_id"), i, now))
    checked = F.transform(values, lambda v: check_values(v, now))
    n_events = F.coalesce(F.size("elements"), F.lit(0))
    bad = F.size(F.filter("checked", lambda x: F.size(x["codes"]) > 0))
    reason = (
        F.when(F.col("elements").isNull(), "undecodable")
        .when(F.col("n_events") == 0, "empty_batch")
        .when(F.col("n_events") > max_events, "too_large")
        .when(F.col("invalid_events") > 0, "invalid_event")
        .otherwise("ok")
    )
    element_errors = F.flatten(
        F.transform(
            "checked",
            lambda x, i: F.transform(x["codes"], lambda c: F.concat(i.cast("string"), F.lit(":"), c)),
        )
    )
    return (
        computed_once(bodies, checked=checked)
        .withColumn("n_events", n_events.cast("int"))
        .withColumn("invalid_events", F.coalesce(bad, F.lit(0)).cast("int"))
        .withColumn("reason", reason)
        .withColumn("valid", F.col("reason") == "ok")
        .withColumn("element_errors", F.coalesce(element_errors, F.array().cast("array<string>")))
        .drop("elements")
    )


def check_elements(payloads: DataFrame, now: dt.datetime) -> DataFrame:
    """Every decoded element checked on its own row, without body verdicts.

    Same columns as ``checked_events`` except ``body_valid``, and the JSON text of
    every field (``*_json``).  Checking
    after the explode keeps the per-event expressions in generated code,
    which is cheaper than evaluating them inside an array lambda; use it
    when the whole-body verdict is not needed.
    """
    exploded = _present(_elements(payloads).select(*_exploded("elements", "batch_id", "received_at", name="e")))
    rows = computed_once(exploded, sent=sent_fields(F.col("e")))
    rows = computed_once(rows, v=event_values(F.col("sent"), F.col("batch_id"), F.col("pos"), now))
    rows = computed_once(rows, c=check_values(F.col("v"), now))
    return rows.select("batch_id", "pos", "received_at", "c.is_object", *_json_texts(F.col("sent"), now),
                       *[f"c.{name}" for name in (*LOG_FIELDS, "codes")])


def _json_texts(sent: Column, now: dt.datetime) -> list[Column]:
    """The fields of an event as JSON texts (``*_json``), with defaults filled for absent keys only."""
    defaults = {
        "event_id": F.concat(F.lit('"'), pair_id(F.col("batch_id"), F.col("pos")), F.lit('"')),
        "timestamp": F.lit(iso_text(now)),
        "properties": F.lit("{}"),
    }
    texts = {name: F.to_json(sent[name]) for name in LOG_FIELDS}
    return [
        F.when(sent.isNotNull(), F.coalesce(text, defaults[name]) if name in defaults else text).alias(f"{name}_json")
        for name, text in texts.items()
    ]


def checked_events(bodies: DataFrame) -> DataFrame:
    """One row per element of ``check_bodies`` output, with its body's verdict."""
    rows = bodies.select(*_exploded("checked", "batch_id", "received_at", F.col("valid").alias("body_valid"), name="c"))
    return _present(rows).select("batch_id", "pos", "received_at", "body_valid", "c.*")


def fill_event_defaults(events: DataFrame) -> DataFrame:
    """JSON text of each object event's fields, defaults filled for absent
    keys: a generated id, the run time, empty properties."""
    return events.filter("is_object").select(
        "batch_id", "pos",
        F.col("event_id_json").alias("event_id"),
        F.col("user_id_json").alias("user_id"),
        F.col("event_type_json").alias("event_type"),
        F.col("timestamp_json").alias("timestamp"),
        F.col("properties_json").alias("properties"),
    )


def normalize_events(events: DataFrame) -> DataFrame:
    """Trimmed user ids and event times as UTC instants, per object event."""
    return events.filter("is_object").select("batch_id", "pos", "user_id", "timestamp")


def validate_events(events: DataFrame) -> DataFrame:
    """Each object event with its normalized fields and broken-rule codes."""
    return events.filter("is_object").select(
        "batch_id", "pos", "event_id", "user_id", "event_type", "timestamp", "properties",
        F.col("codes").alias("errors"),
    )


def validate_batches(bodies: DataFrame) -> DataFrame:
    """Whole-body verdict: one row per received body."""
    return bodies.select("batch_id", "n_events", "invalid_events", "valid", "reason")


def refused_errors(bodies: DataFrame) -> Column:
    """Receipt errors of a refused body: its reason, then per-element codes."""
    return F.when(
        ~F.col("valid"), F.concat(F.array(F.col("reason")), F.col("element_errors"))
    ).otherwise(F.array().cast("array<string>"))


def quarantine_rejects(bodies: DataFrame) -> DataFrame:
    """Every refused body unchanged, with its reason and receipt errors."""
    return bodies.filter(~F.col("valid")).select(
        "batch_id", "received_at", "payload", "reason", refused_errors(bodies).alias("errors")
    )



def first_arrivals(candidates: DataFrame) -> DataFrame:
    """Where each event_id arrived first: ``event_id``, ``batch_id``, ``pos``.

    One aggregation on event_id whose partial (map-side) step collapses a
    hot id inside each task before the shuffle, so a key holding a large
    share of rows costs no single task more than its own input.
    """
    first = F.min(F.struct("batch_id", "pos"))
    return candidates.groupBy("event_id").agg(first.alias("f")).select("event_id", "f.batch_id", "f.pos")


#: Incoming distinct ids up to this count are broadcast to probe the log.
BROADCAST_ID_LIMIT = 2_000_000


def stored_among(candidate_ids: DataFrame, log_ids: DataFrame, broadcast_limit: int = BROADCAST_ID_LIMIT) -> DataFrame:
    """The candidate ids already present in the log.

    When the candidates are few (counted, not guessed) they are broadcast
    and the log's id column is scanned once with a hash probe, so the log
    itself never shuffles.  Otherwise both sides shuffle on event_id.
    """
    ids = candidate_ids.select("event_id").distinct()
    if ids.count() <= broadcast_limit:
        return log_ids.select("event_id").join(F.broadcast(ids), "event_id", "left_semi").distinct()
    return log_ids.select("event_id").join(ids, "event_id", "left_semi").distinct()


def dedupe_events(
    candidates: DataFrame, log: DataFrame | Callable[[DataFrame], DataFrame], broadcast_limit: int = BROADCAST_ID_LIMIT,
) -> DataFrame:
    """Accepted events: first arrival of each id, ids already stored dropped.

    ``candidates`` holds valid events with ``event_id``, the log fields,
    ``batch_id`` and ``pos``; ``log`` is the stored event log, or a function that
    returns stored ids when given those to look for.  First arrivals are
    found once, on ids and places alone; the events themselves, with their
    properties, are only fetched for the places that won.
    """
    checkpoint_root(candidates.sparkSession)
    firsts = first_arrivals(candidates).checkpoint()
    known = stored_among(firsts, log(firsts) if callable(log) else log, broadcast_limit)
    won = firsts.join(known, "event_id", "left_anti").select("batch_id", "pos")
    return candidates.join(won, ["batch_id", "pos"], "left_semi").select(*LOG_FIELDS, "batch_id", "pos")


def ingest_receipts(bodies: DataFrame, accepted: DataFrame) -> DataFrame:
    """One receipt per body: accepted events, duplicates, and errors if refused."""
    per_body = accepted.groupBy("batch_id").agg(F.count("*").alias("n_accepted"))
    n_acc = F.coalesce(F.col("n_accepted"), F.lit(0)).cast("long")
    return (
        bodies.join(per_body, "batch_id", "left")
        .select(
            "batch_id",
            F.when(F.col("valid"), n_acc).otherwise(F.lit(0)).cast("long").alias("accepted"),
            F.when(F.col("valid"), F.col("n_events") - n_acc).otherwise(F.lit(0)).cast("long").alias("duplicate_count"),
            refused_errors(bodies).alias("errors"),
        )
    )


def ingest_error_summary(bodies: DataFrame, events: DataFrame) -> DataFrame:
    """Events and bodies per error code (event level) and per refusal
    reason that stops decoding (body level)."""
    event_level = (
        events.select("batch_id", F.explode("codes").alias("code"))
        .groupBy("code", "batch_id").agg(F.count("*").alias("n"))
        .groupBy("code").agg(F.sum("n").alias("events"), F.count("*").alias("bodies"))
        .withColumn("level", F.lit("event"))
    )
    body_level = (
        bodies.filter(F.col("reason").isin("undecodable", "empty_batch", "too_large"))
        .groupBy(F.col("reason").alias("code"))
        .agg(F.sum("n_events").alias("events"), F.count("*").alias("bodies"))
        .withColumn("level", F.lit("body"))
    )
    return event_level.unionByName(body_level).select(
        "code", "level", F.col("events").cast("long"), F.col("bodies").cast("long")
    )


def sent_id_repeats(decoded: DataFrame) -> DataFrame:
    """Client-sent event ids that occur in more than one event.

    ``decoded`` is ``decode_events`` output; only ids sent as JSON strings
    count.  Two aggregation steps keep a hot id cheap: per (id, body) first,
    then per id.
    """
    parsed = computed_once(decoded.select("batch_id", "event"), v=F.try_parse_json("event"))
    v = F.col("v")
    sent = F.when(_is_object(v), _string_value(_field(v, "event_id")))
    return (
        parsed.select("batch_id", sent.alias("event_id"))
        .filter(F.col("event_id").isNotNull())
        .groupBy("event_id", "batch_id").agg(F.count("*").alias("n"))
        .groupBy("event_id").agg(F.sum("n").cast("long").alias("occurrences"), F.count("*").cast("long").alias("bodies"))
        .filter(F.col("occurrences") > 1)
    )
