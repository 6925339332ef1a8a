"""Columns that a plan computes once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row.

    The optimizer moves filters below the columns they test and repeats the
    expressions there, which is costly for parsed texts.  It moves nothing below
    a generator, so the columns come from one that gives one row per row.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(row)))
