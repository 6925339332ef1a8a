"""Experiment definitions and stable-hash assignment of visitors to arms.

The experiment registry is validated and packed in Spark into rows of a
bounded number of definitions.  Each such row is broadcast to all visitors,
which expand it locally.  Visitors are never shuffled: bucketing and assignment are pure
per-row expressions, so the same (experiment, user) pair gets the same arm
on any run and any partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlab.functions.hashing import bucket, pair_id

#: Definitions packed into one broadcast row; a larger registry gives more rows.
PACKED = 1000

#: Allowed distance of the summed weights from 1.
WEIGHT_TOLERANCE = 0.001


def _failure() -> Column:
    """The first failed rule of a definition row, NULL when it is valid."""
    total = F.aggregate("variants", F.lit(0.0), lambda acc, v: acc + v["weight"])
    names = F.transform("variants", lambda v: v["name"])
    return (
        F.when(F.coalesce(F.abs(total - 1.0) > WEIGHT_TOLERANCE, F.lit(True)), "weight_sum")
        .when(F.size("variants") < 2, "too_few_variants")
        .when(F.size(F.array_distinct(names)) < F.size(names), "duplicate_names")
    )


def validate_experiments(defs: DataFrame) -> DataFrame:
    """Each definition with its first failure: weight_sum, too_few_variants,
    duplicate_names; NULL and valid when none applies."""
    failure = _failure()
    return defs.select("experiment_id", failure.isNull().alias("valid"), failure.alias("failure"))


def prepared_experiments(defs: DataFrame) -> DataFrame:
    """Each definition with ``valid`` and its ``arms``: name, weight and
    ``upto``, the running weight sum.

    The running sums are computed in declared order, as doubles and without
    normalising.
    """
    running = F.transform(
        "variants",
        lambda v, i: F.struct(
            v["name"].alias("name"),
            v["weight"].alias("weight"),
            F.aggregate(F.slice("variants", 1, i + 1), F.lit(0.0), lambda acc, w: acc + w["weight"]).alias("upto"),
        ),
    )
    return defs.select("experiment_id", _failure().isNull().alias("valid"), running.alias("arms"))


def _packs(experiments: DataFrame) -> list[DataFrame]:
    """One row per about ``PACKED`` experiments, each small enough to broadcast."""
    packs = max(1, -(-experiments.count() // PACKED))
    definition = F.struct("experiment_id", "arms")
    in_pack = F.pmod(F.xxhash64("experiment_id"), F.lit(packs))
    return [experiments.where(in_pack == pack).agg(F.collect_list(definition).alias("definitions")) for pack in range(packs)]


def _expand(visitors: DataFrame, experiments: DataFrame, keep=("user_id",)) -> DataFrame:
    """Every visitor with every experiment, one packed row of them at a time."""
    def pairs(pack: DataFrame) -> DataFrame:
        return visitors.select(*keep).join(F.broadcast(pack)).select(*keep, F.explode("definitions").alias("x"))

    expanded = reduce(DataFrame.unionByName, map(pairs, _packs(experiments)))
    return expanded.select("x.experiment_id", *keep, "x.arms")


def bucket_users(visitors: DataFrame, defs: DataFrame) -> DataFrame:
    """A stable number in [0, 1) for every visitor and every definition."""
    pairs = _expand(visitors, prepared_experiments(defs))
    return pairs.select("experiment_id", "user_id",
                        bucket(F.col("experiment_id"), F.col("user_id")).alias("bucket"))


def pick_arm(arms: Column, b: Column) -> Column:
    """First arm whose running weight sum is strictly above ``b``, else the last."""
    above = F.filter(arms, lambda a: a["upto"] > b)
    return F.when(F.size(above) > 0, F.try_element_at(above, F.lit(1))["name"]).otherwise(
        F.try_element_at(arms, F.lit(-1))["name"])


def _assigned(visitors: DataFrame, defs: DataFrame, keep=("user_id",)) -> DataFrame:
    pairs = _expand(visitors, prepared_experiments(defs).where("valid"), keep=keep)
    b = bucket(F.col("experiment_id"), F.col("user_id"))
    return pairs.withColumn("variant", pick_arm(F.col("arms"), b))


def assign_variants(visitors: DataFrame, defs: DataFrame) -> DataFrame:
    """Every visitor's arm in every valid experiment."""
    return _assigned(visitors, defs).select("experiment_id", "user_id", "variant")


def exclusive_assignments(visitors: DataFrame, defs: DataFrame) -> DataFrame:
    """One valid experiment for every visitor, and its arm.

    Each experiment draws a number for the visitor, and the smallest wins.  So a
    further experiment only takes visitors, and a removed one only returns its own.
    """
    drawn = F.transform("definitions", lambda d: F.struct(
        bucket(d["experiment_id"], F.col("user_id"), "exclusive:").alias("number"), d["experiment_id"].alias("experiment_id"), d["arms"].alias("arms")))
    best = visitors.select("user_id", F.lit(None).alias("best"))
    for pack in _packs(prepared_experiments(defs).where("valid")):
        best = best.join(F.broadcast(pack)).select("user_id", F.least("best", F.array_min(drawn)).alias("best"))
    b = bucket(F.col("best.experiment_id"), F.col("user_id"))
    return best.where("best is not null").select(
        "user_id", F.col("best.experiment_id").alias("experiment_id"), pick_arm(F.col("best.arms"), b).alias("variant"))


def assignment_events(visitors: DataFrame, defs: DataFrame) -> DataFrame:
    """Assignments as log-ready experiment_assignment events.

    The id hashes (experiment_id, user_id), so a rerun produces the same
    ids and appending through deduplication adds nothing the second time.
    The event time is the visitor's first_seen_at.
    """
    a = _assigned(visitors, defs, keep=("user_id", "first_seen_at"))
    return a.select(
        pair_id(F.col("experiment_id"), F.col("user_id")).alias("event_id"),
        "user_id",
        F.lit("experiment_assignment").alias("event_type"),
        F.col("first_seen_at").alias("timestamp"),
        F.to_json(F.struct("experiment_id", "variant"), {"ignoreNullFields": "false"}).alias("properties"),
    )


def assignment_split(visitors: DataFrame, defs: DataFrame) -> DataFrame:
    """Per valid experiment and declared arm: weight, visitors assigned and
    their share; arms that got nobody are listed with 0."""
    counts = (
        _assigned(visitors, defs)
        .groupBy(F.col("experiment_id").alias("id"), F.col("variant").alias("arm")).agg(F.count("*").alias("assigned"))
    )
    arms = prepared_experiments(defs).where("valid").select("experiment_id", F.explode("arms").alias("a"))
    arms = arms.select("experiment_id", F.col("a.name").alias("variant"), F.col("a.weight").alias("weight"))
    same_arm = F.col("experiment_id").eqNullSafe(F.col("id")) & F.col("variant").eqNullSafe(F.col("arm"))
    joined = arms.join(counts, same_arm, "left").withColumn("assigned", F.coalesce(F.col("assigned"), F.lit(0)).cast("long"))
    # Every visitor lands in exactly one arm, so an experiment's arm counts
    # add up to the number of visitors (a tiny window over declared arms).
    n = F.sum("assigned").over(Window.partitionBy("experiment_id"))
    return joined.select(
        "experiment_id", "variant", "weight", "assigned",
        F.try_divide(F.col("assigned").cast("double"), n.cast("double")).alias("share"),
    )


# Reference SQL (DuckDB dialect) over ``experiment_defs`` and ``visitors``,
# used to test validation, buckets and assignment.
VALIDATE_EXPERIMENTS_SQL = """
SELECT experiment_id, failure IS NULL AS valid, failure
FROM (
  SELECT experiment_id,
         CASE WHEN len(variants) = 0
                OR len(list_filter(variants, lambda v: v.weight IS NULL)) > 0
                OR abs(list_sum(list_transform(variants, lambda v: v.weight)) - 1.0) > 0.001
              THEN 'weight_sum'
              WHEN len(variants) < 2 THEN 'too_few_variants'
              WHEN len(list_distinct(list_transform(variants, lambda v: [v.name]))) < len(variants)
              THEN 'duplicate_names'
         END AS failure
  FROM experiment_defs
) d
"""

BUCKET_USERS_SQL = """
SELECT d.experiment_id, v.user_id,
       ('0x' || substr(sha256(d.experiment_id || ':' || v.user_id), 1, 16))::UBIGINT::DOUBLE
         / 18446744073709551616.0 AS bucket
FROM experiment_defs d CROSS JOIN visitors v
"""

# Declared arms of valid experiments with their running weight sums.
VALID_ARMS_SQL = f"""
SELECT experiment_id, a.name AS variant, a.weight AS weight, i,
       sum(a.weight) OVER (PARTITION BY experiment_id ORDER BY i
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
FROM (
  SELECT experiment_id, unnest(variants) AS a, generate_subscripts(variants, 1) AS i
  FROM experiment_defs
  WHERE experiment_id IN (SELECT experiment_id FROM ({VALIDATE_EXPERIMENTS_SQL}) x WHERE valid)
) u
"""

ASSIGN_VARIANTS_SQL = f"""
WITH arms AS ({VALID_ARMS_SQL}),
b AS (
  SELECT * FROM ({BUCKET_USERS_SQL}) x
  WHERE experiment_id IN (SELECT experiment_id FROM arms)
),
pick AS (
  SELECT b.experiment_id, b.user_id,
         coalesce(min(a.i) FILTER (WHERE a.upto > b.bucket), max(a.i)) AS i
  FROM b JOIN arms a ON a.experiment_id = b.experiment_id
  GROUP BY b.experiment_id, b.user_id
)
SELECT p.experiment_id, p.user_id, a.variant
FROM pick p JOIN arms a ON a.experiment_id = p.experiment_id AND a.i = p.i
"""

ASSIGNMENT_SPLIT_SQL = f"""
WITH arms AS ({VALID_ARMS_SQL}),
counts AS (
  SELECT experiment_id, variant, count(*) AS assigned FROM ({ASSIGN_VARIANTS_SQL}) x
  GROUP BY experiment_id, variant
),
n AS (SELECT count(*) AS n FROM visitors)
SELECT a.experiment_id, a.variant, a.weight, coalesce(c.assigned, 0) AS assigned,
       coalesce(c.assigned, 0) / n.n AS share
FROM arms a
LEFT JOIN counts c ON c.experiment_id = a.experiment_id AND c.variant IS NOT DISTINCT FROM a.variant
CROSS JOIN n
"""

EXCLUSIVE_ASSIGNMENTS_SQL = f"""
WITH a AS ({ASSIGN_VARIANTS_SQL})
SELECT user_id, experiment_id, variant
FROM a
QUALIFY row_number() OVER (
  PARTITION BY user_id
  ORDER BY ('0x' || substr(sha256('exclusive:' || experiment_id || ':' || user_id), 1, 16))::UBIGINT, experiment_id) = 1
"""
