"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlab.session import work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Later steps read the files, so they neither repeat the work above nor
    depend on executors that may be lost.
    """
    path = f"{work_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
