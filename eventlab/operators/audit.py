"""Audits of exported dashboard documents.

Each document is parsed once into a VARIANT and all rules run inside its
row with higher-order functions; violations are exploded at the end.  No
shuffle is needed, whatever the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.functions.json_text import json_elements, strict_json
from eventlab.functions.once import computed_once
from eventlab.operators.analysis import ANALYSIS_FIELDS, DO_NOT_SHIP, INCONCLUSIVE, SHIP
from eventlab.operators.marts import FUNNEL_STEPS

SECTIONS = ("funnel", "experiments", "event_summary")
DECISIONS = (SHIP, DO_NOT_SHIP, INCONCLUSIVE)
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

_VIOLATION = "array<struct<check:string,subject:string,detail:string>>"


def _get(v: Column, key: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{key}", type_)


def _v(check: str, subject: Column | None = None, detail: Column | None = None) -> Column:
    return F.struct(
        F.lit(check).alias("check"),
        (subject if subject is not None else F.lit(None)).cast("string").alias("subject"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def _none() -> Column:
    return F.array().cast(_VIOLATION)


def _list(*items: Column) -> Column:
    """Violations from conditional items (NULL items are dropped)."""
    return F.array_compact(F.array(*items)) if items else _none()


def _section(doc: Column, key: str) -> Column:
    return _get(doc, key, "array<variant>")


def summary_violations(doc: Column) -> Column:
    arr = _section(doc, "event_summary")
    empty = arr.isNull() | (F.size(arr) == 0)
    types = F.transform(arr, lambda e: _get(e, "event_type", "string"))
    missing = [F.when(~F.coalesce(F.array_contains(types, t), F.lit(False)), _v("summary_missing_type", F.lit(t)))
               for t in FUNNEL_STEPS]
    not_positive = F.transform(
        F.filter(arr, lambda e: F.coalesce(_get(e, "count", "double") <= 0, F.lit(True))),
        lambda e: _v("summary_count_not_positive", _get(e, "event_type", "string")),
    )
    return F.when(empty, F.array(_v("summary_empty"))).otherwise(F.concat(_list(*missing), not_positive))


def funnel_violations(doc: Column) -> Column:
    arr = _section(doc, "funnel")
    empty = arr.isNull() | (F.size(arr) == 0)
    steps = F.transform(arr, lambda e: _get(e, "step", "string"))
    expected = F.array(*[F.lit(s) for s in FUNNEL_STEPS])
    wrong_steps = F.when(~F.coalesce(steps == expected, F.lit(False)), _v("funnel_steps"))
    rising = F.transform(
        F.filter(
            F.transform(arr, lambda e, i: F.struct(
                i.alias("i"), _get(e, "step", "string").alias("step"),
                _get(e, "users", "double").alias("users"),
                _get(F.get(arr, i - 1), "users", "double").alias("prev"),
            )),
            lambda x: (x["i"] > 0) & F.coalesce(x["users"] > x["prev"], F.lit(False)),
        ),
        lambda x: _v("funnel_rising", x["step"]),
    )
    out_of_range = F.transform(
        F.filter(arr, lambda e: F.coalesce(
            (_get(e, "conversion_rate_pct", "double") < 0) | (_get(e, "conversion_rate_pct", "double") > 100),
            F.lit(False))),
        lambda e: _v("funnel_rate_range", _get(e, "step", "string")),
    )
    return F.when(empty, F.array(_v("funnel_empty"))).otherwise(
        F.concat(_list(wrong_steps), rising, out_of_range))


def _experiment_violations(e: Column) -> Column:
    subject = F.when(_get(e, "experiment_id").isNull(), F.lit("UNKNOWN")).otherwise(
        _get(e, "experiment_id", "string"))
    arms = _get(e, "variants", "array<variant>")
    names = F.transform(arms, lambda a: _get(a, "name", "string"))
    no_variants = arms.isNull() | (F.size(arms) == 0)
    zero_users = F.transform(
        F.filter(arms, lambda a: F.coalesce(_get(a, "users", "double") <= 0, F.lit(False))),
        lambda a: _v("variant_zero_users", subject, _get(a, "name", "string")),
    )
    arm_checks = F.concat(
        _list(
            F.when(~F.coalesce(F.array_contains(names, "control"), F.lit(False)), _v("missing_control", subject)),
            F.when(~F.coalesce(F.array_contains(names, "treatment"), F.lit(False)), _v("missing_treatment", subject)),
        ),
        zero_users,
    )
    analysis = _get(e, "analysis")
    no_analysis = analysis.isNull() | F.coalesce(F.is_variant_null(analysis), F.lit(False))
    absent = F.array_sort(F.array_compact(F.array(*[
        F.when(_get(analysis, f).isNull(), F.lit(f)) for f in ANALYSIS_FIELDS
    ])))
    p = _get(analysis, "p_value")
    p_num = _get(analysis, "p_value", "double")
    p_bad = F.coalesce(F.schema_of_variant(p).rlike(_NUMERIC) & ((p_num < 0) | (p_num > 1)), F.lit(False))
    decision = _get(analysis, "decision", "string")
    analysis_checks = _list(
        F.when(F.size(absent) > 0, _v("analysis_missing_fields", subject, F.array_join(absent, ","))),
        F.when(p_bad, _v("p_value_range", subject)),
        F.when(~F.coalesce(decision.isin(*DECISIONS), F.lit(False)), _v("invalid_decision", subject)),
    )
    return (
        F.when(no_variants, F.array(_v("no_variants", subject)))
        .when(no_analysis, F.concat(arm_checks, F.array(_v("missing_analysis", subject))))
        .otherwise(F.concat(arm_checks, analysis_checks))
    )


def experiment_violations(doc: Column) -> Column:
    arr = _section(doc, "experiments")
    empty = arr.isNull() | (F.size(arr) == 0)
    return F.when(empty, F.array(_v("experiments_empty"))).otherwise(
        F.flatten(F.transform(arr, _experiment_violations)))


def parsed(snapshots: DataFrame) -> DataFrame:
    """Documents with their VARIANT, object flag and present sections."""
    snapshots = snapshots.select("snapshot_id", "document", json_elements(F.col("document")).alias("parsed"))
    snapshots = snapshots.select("snapshot_id", "document", strict_json(F.col("parsed"), F.col("document")).alias("whole"))
    doc = F.col("whole")
    is_object = F.col("document").rlike(r"^[ \t\r\n]*\{") & doc.isNotNull()
    sections = {f"has_{k}": F.when(is_object, _get(doc, k).isNotNull()).otherwise(F.lit(False)) for k in SECTIONS}
    return computed_once(snapshots, doc=F.when(is_object, doc), is_object=is_object, **sections).drop("document", "whole")


def _explode(docs: DataFrame, section: str, violations: Column, with_detail: bool) -> DataFrame:
    cols = ["check", "subject"] + (["detail"] if with_detail else [])
    return (
        docs.filter(F.col(f"has_{section}"))
        .select("snapshot_id", F.explode_outer(violations).alias("v")).where("v is not null")
        .select("snapshot_id", *[F.col(f"v.{c}").alias(c) for c in cols])
    )


def audit_event_summary(snapshots: DataFrame) -> DataFrame:
    docs = parsed(snapshots)
    return _explode(docs, "event_summary", summary_violations(F.col("doc")), False)


def audit_funnel(snapshots: DataFrame) -> DataFrame:
    docs = parsed(snapshots)
    return _explode(docs, "funnel", funnel_violations(F.col("doc")), False)


def audit_experiments(snapshots: DataFrame) -> DataFrame:
    docs = parsed(snapshots)
    return _explode(docs, "experiments", experiment_violations(F.col("doc")), True)


def _verdicts(snapshots: DataFrame) -> DataFrame:
    doc = F.col("doc")
    docs = computed_once(
        parsed(snapshots),
        missing_keys=F.array_compact(F.array(*[F.when(~F.col(f"has_{k}"), F.lit(f"missing_key:{k}")) for k in SECTIONS])),
        violations=F.concat(summary_violations(doc), funnel_violations(doc), experiment_violations(doc)),
    )
    missing_keys, violations = F.col("missing_keys"), F.col("violations")
    messages = F.transform(violations, lambda v: F.when(
        v["subject"].isNull(), v["check"]).otherwise(F.concat(v["check"], F.lit(":"), v["subject"])))
    error_count = (
        F.when(~F.col("is_object"), F.lit(1))
        .when(F.size(missing_keys) > 0, F.size(missing_keys))
        .otherwise(F.size(violations))
    )
    funnel = _section(doc, "funnel")
    summary = _section(doc, "event_summary")
    passed = error_count == 0
    total = F.aggregate(summary, F.lit(0).cast("long"),
                        lambda acc, e: acc + F.coalesce(_get(e, "count", "double"), F.lit(0.0)).cast("long"))
    errors = (
        F.when(~F.col("is_object"), F.array(F.lit("not_an_object")))
        .when(F.size(missing_keys) > 0, F.array_sort(missing_keys))
        .otherwise(F.array_sort(messages))
    )
    return docs.select(
        "snapshot_id",
        passed.alias("passed"),
        error_count.cast("int").alias("error_count"),
        F.when(passed, total).alias("total_events"),
        F.when(passed, _get(F.get(funnel, 0), "users", "double").cast("long")).alias("first_step_users"),
        F.when(passed, _get(F.get(funnel, F.size(funnel) - 1), "users", "double").cast("long")).alias("last_step_users"),
        errors.alias("errors"),
        "doc",
    )


def audit_snapshot(snapshots: DataFrame) -> DataFrame:
    """A pass or fail verdict per document, with error count and headline
    numbers (only when it passes)."""
    return _verdicts(snapshots).drop("errors", "doc")


def release_verdict(snapshots: DataFrame) -> DataFrame:
    """The verdict of each document plus its broken checks as sorted
    ``check:subject`` texts (``missing_key:<key>`` for absent sections)."""
    return _verdicts(snapshots).drop("snapshot_id", "doc")


def released_decisions(snapshots: DataFrame) -> DataFrame:
    """Decision and p-value of each experiment in the documents that pass.

    An experiment without an id is UNKNOWN; a p-value that is not a number is
    NULL.
    """
    # Failed documents give a NULL element.  A filter on the verdict itself would
    # be pushed below the parsing and repeat it for each rule.
    elements = F.when(F.col("passed"), _section(F.col("doc"), "experiments"))
    released = _verdicts(snapshots).select("snapshot_id", F.explode_outer(elements).alias("e")).where("e is not null")
    e = F.col("e")
    analysis = _get(e, "analysis")
    is_number = F.schema_of_variant(_get(analysis, "p_value")).rlike(_NUMERIC)
    return released.select(
        "snapshot_id",
        F.when(_get(e, "experiment_id").isNull(), "UNKNOWN").otherwise(_get(e, "experiment_id", "string")).alias("experiment_id"),
        _get(analysis, "decision", "string").alias("decision"),
        F.when(is_number, _get(analysis, "p_value", "double")).alias("p_value"),
    )
