"""A warehouse folder: the event log plus the tables jobs write beside it.

``<root>/event_log``  the log: its versions, parts and id index (over an optional base)
``<root>/rejects``    refused bodies, one part per ingest run
``<root>/receipts``   one receipt per body, one part per ingest run
``<root>/marts``      rebuilt marts, one new build per run; the latest is current
``<root>/exports``    exported dashboard documents and verdicts, one folder per run

Nothing here deletes data: a rebuild or a new export writes a new folder
named by ``run_id`` (time-ordered), and readers take the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlab.session import work_folder
from eventlab.sources.eventlog import EventLog


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base_log: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = EventLog(spark, f"{self.root}/event_log", base_log)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, base_log: str | None = None) -> "Warehouse":
        """A new warehouse below the session's shared checkpoint folder,
        whose log starts as ``base_log`` (read, never written)."""
        return cls(spark, work_folder(spark, name), base_log)

    def table(self, kind: str, part: str | None = None) -> str:
        path = f"{self.root}/{kind}"
        return f"{path}/part={part}" if part is not None else path


#: Mark of a complete build of all marts: their row counts are written last.
MARTS_DONE = "row_counts/_SUCCESS"


def complete_builds(spark: SparkSession, folder: str, mark: str = MARTS_DONE) -> list[str]:
    """The complete ``build=<run_id>`` folders below ``folder``, oldest first."""
    folder = folder.rstrip("/")
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/build=*/{mark}")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [str(st.getPath()).removesuffix(f"/{mark}") for st in fs.globStatus(marks) or []]
    return sorted(f"{folder}/{build.rsplit('/', 1)[-1]}" for build in found)


def read_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current version of a mart.  All marts switch to a new build together."""
    builds = complete_builds(spark, folder)
    if not builds:
        raise FileNotFoundError(f"no complete build below {folder}")
    return spark.read.parquet(f"{builds[-1]}/{name}")
