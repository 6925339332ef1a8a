"""The dashboard document: funnel, experiments and event summary in one
JSON object, written as a single-line JSON file and read back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_document(funnel: DataFrame, experiments: DataFrame, summary: DataFrame) -> DataFrame:
    """One row holding the three sections as arrays, ordered for reading.

    Each section is aggregated to one row; the three rows are unioned and
    folded, so no join is needed.  The sections are small (three steps,
    one entry per experiment or event type).
    """
    f = funnel.agg(F.array_sort(F.collect_list(F.struct(
        "step_order", "step", "users", "conversion_rate_pct", "step_conversion_rate_pct"))).alias("funnel"))
    e = experiments.agg(F.array_sort(F.collect_list(F.struct(
        F.col("experiment_id").isNull().alias("_null_last"), "experiment_id", "variants", "analysis",
    ))).alias("experiments"))
    s = summary.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("count")).alias("_order"), "event_type", "count", "unique_users",
    ))).alias("event_summary"))
    folded = (
        f.unionByName(e, allowMissingColumns=True).unionByName(s, allowMissingColumns=True)
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("funnel", "experiments", "event_summary")])
    )
    return folded.select(
        F.transform("funnel", lambda x: F.struct(
            x["step"].alias("step"), x["step_order"].alias("step_order"), x["users"].alias("users"),
            x["conversion_rate_pct"].alias("conversion_rate_pct"),
            x["step_conversion_rate_pct"].alias("step_conversion_rate_pct"))).alias("funnel"),
        F.transform("experiments", lambda x: F.struct(
            x["experiment_id"].alias("experiment_id"), x["variants"].alias("variants"),
            x["analysis"].alias("analysis"))).alias("experiments"),
        F.transform("event_summary", lambda x: F.struct(
            x["event_type"].alias("event_type"), x["count"].alias("count"),
            x["unique_users"].alias("unique_users"))).alias("event_summary"),
    )


def write_snapshot(spark: SparkSession, document: DataFrame, path: str) -> DataFrame:
    """Write the document as JSON text to ``path`` (which must not exist yet)
    and return it read back as ``(snapshot_id, exported_at, document)``."""
    keep_nulls = {"ignoreNullFields": "false"}

    def experiment(x):
        # NULL fields are written as null (a NULL experiment id stays an
        # explicit null); the analysis key is left out when there is none.
        base = [x["experiment_id"].alias("experiment_id"), x["variants"].alias("variants")]
        return F.when(x["analysis"].isNull(), F.to_json(F.struct(*base), keep_nulls)).otherwise(
            F.to_json(F.struct(*base, x["analysis"].alias("analysis")), keep_nulls))

    text = document.select(F.concat(
        F.lit('{"funnel":'), F.to_json("funnel", keep_nulls),
        F.lit(',"experiments":['), F.array_join(F.transform("experiments", experiment), ","),
        F.lit('],"event_summary":'), F.to_json("event_summary", keep_nulls), F.lit("}"),
    ).alias("value"))
    text.coalesce(1).write.text(path)
    return spark.read.text(path).select(
        F.lit(0).cast("long").alias("snapshot_id"),
        F.current_timestamp().alias("exported_at"),
        F.col("value").alias("document"),
    )
