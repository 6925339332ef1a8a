"""A direct Python statement of the dashboard audit rules, one document at
a time, used as the brute-force side of the audit tests."""

from __future__ import annotations

import json

STEPS = ["page_view", "signup", "purchase"]
DECISIONS = {"SHIP", "DO NOT SHIP", "INCONCLUSIVE"}
FIELDS = ["absolute_uplift", "relative_uplift", "p_value", "ci_lower", "ci_upper", "is_significant",
          "decision", "reason"]


def num(v):
    """A JSON number as a float; numeric text is read as its number."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def get(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def summary(doc):
    arr = doc["event_summary"]
    if not isinstance(arr, list) or not arr:
        return [("summary_empty", None)]
    types = [get(e, "event_type") for e in arr]
    out = [("summary_missing_type", t) for t in STEPS if t not in types]
    for e in arr:
        c = num(get(e, "count"))
        if c is None or c <= 0:
            out.append(("summary_count_not_positive", text(get(e, "event_type"))))
    return out


def funnel(doc):
    arr = doc["funnel"]
    if not isinstance(arr, list) or not arr:
        return [("funnel_empty", None)]
    out = []
    if [get(e, "step") for e in arr] != STEPS:
        out.append(("funnel_steps", None))
    for i in range(1, len(arr)):
        u, prev = num(get(arr[i], "users")), num(get(arr[i - 1], "users"))
        if u is not None and prev is not None and u > prev:
            out.append(("funnel_rising", text(get(arr[i], "step"))))
    for e in arr:
        r = num(get(e, "conversion_rate_pct"))
        if r is not None and (r < 0 or r > 100):
            out.append(("funnel_rate_range", text(get(e, "step"))))
    return out


def experiments(doc):
    arr = doc["experiments"]
    if not isinstance(arr, list) or not arr:
        return [("experiments_empty", None, None)]
    out = []
    for e in arr:
        subject = "UNKNOWN" if not isinstance(e, dict) or "experiment_id" not in e else text(e["experiment_id"])
        arms = get(e, "variants")
        if not isinstance(arms, list) or not arms:
            out.append(("no_variants", subject, None))
            continue
        names = [get(a, "name") for a in arms]
        if "control" not in names:
            out.append(("missing_control", subject, None))
        if "treatment" not in names:
            out.append(("missing_treatment", subject, None))
        for a in arms:
            u = num(get(a, "users"))
            if u is not None and u <= 0:
                out.append(("variant_zero_users", subject, text(get(a, "name"))))
        if not isinstance(e, dict) or e.get("analysis") is None:
            out.append(("missing_analysis", subject, None))
            continue
        analysis = e["analysis"]
        absent = sorted(f for f in FIELDS if not isinstance(analysis, dict) or f not in analysis)
        if absent:
            out.append(("analysis_missing_fields", subject, ",".join(absent)))
        p = get(analysis, "p_value")
        if isinstance(p, (int, float)) and not isinstance(p, bool) and (p < 0 or p > 1):
            out.append(("p_value_range", subject, None))
        if get(analysis, "decision") not in DECISIONS:
            out.append(("invalid_decision", subject, None))
    return out


def verdict(document: str):
    """(error_count, total_events, first_step_users, last_step_users)."""
    try:
        doc = json.loads(document)
    except ValueError:
        return 1, None, None, None
    if not isinstance(doc, dict):
        return 1, None, None, None
    absent = [k for k in ("funnel", "experiments", "event_summary") if k not in doc]
    if absent:
        return len(absent), None, None, None
    errors = len(summary(doc)) + len(funnel(doc)) + len(experiments(doc))
    if errors:
        return errors, None, None, None
    total = sum(int(num(get(e, "count")) or 0) for e in doc["event_summary"])
    first, last = num(get(doc["funnel"][0], "users")), num(get(doc["funnel"][-1], "users"))
    return 0, total, None if first is None else int(first), None if last is None else int(last)
