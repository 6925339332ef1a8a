"""A direct Python statement of the collector rules, one body at a time,
used as the brute-force side of the ingest tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

TYPES = {"page_view", "click", "signup", "purchase", "experiment_assignment", "custom"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$")
ABSENT = object()


def elements(payload: str):
    """The elements of a body, or None when it cannot be decoded."""
    try:
        body = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    if "events" not in body:
        return [body]
    return body["events"] if isinstance(body["events"], list) else None


def parse_time(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        seconds = v / 1000 if abs(v) > 2e10 else v
        micros = round(seconds * 1_000_000)
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
    if isinstance(v, str) and ISO.match(v):
        try:
            t = dt.datetime.fromisoformat(v.replace(" ", "T"))
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def check(e, now: dt.datetime):
    """(event_id, user_id, event_type, timestamp, properties, codes) of one
    element; ``event_id`` is ABSENT when the element has none."""
    if not isinstance(e, dict):
        return None, None, None, None, None, ["not_object"]
    eid = e.get("event_id", ABSENT)
    user = e.get("user_id")
    user = user.strip() if isinstance(user, str) else None
    etype = e.get("event_type")
    etype = etype if isinstance(etype, str) else None
    ts = now if "timestamp" not in e else parse_time(e["timestamp"])
    props = e.get("properties", {})
    codes = []
    if eid is not ABSENT and not isinstance(eid, str):
        codes.append("bad_event_id")
    if not user:
        codes.append("missing_user")
    if etype not in TYPES:
        codes.append("bad_type")
    if ts is None:
        codes.append("bad_timestamp")
    elif ts > now:
        codes.append("future_timestamp")
    if not isinstance(props, dict):
        codes.append("bad_properties")
    return (eid if eid is ABSENT or isinstance(eid, str) else None), user, etype, ts, props, codes


def verdict(payload: str, now: dt.datetime, max_events: int = 1000):
    """(n_events, invalid_events, reason, element_errors) of one body."""
    els = elements(payload)
    if els is None:
        return 0, 0, "undecodable", []
    checked = [check(e, now) for e in els]
    errors = [f"{i}:{c}" for i, ch in enumerate(checked) for c in ch[5]]
    invalid = sum(1 for ch in checked if ch[5])
    if not els:
        reason = "empty_batch"
    elif len(els) > max_events:
        reason = "too_large"
    elif invalid:
        reason = "invalid_event"
    else:
        reason = "ok"
    return len(els), invalid, reason, errors


def generated_id_is_hex(value: str) -> bool:
    return bool(re.fullmatch(r"[0-9a-f]{32}", value))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()
