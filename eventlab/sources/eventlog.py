"""The append-only event log.

The log is a list of Parquet parts, kept in numbered versions: small files of
which each names all parts as of one change.  A change writes its parts first and
then publishes the next version under a name that only one writer can take.  So
readers see whole changes, and a writer that comes second starts again from the
version that won.  Stored rows are never updated, and no part is ever removed.

The first part can be a read-only *base*, for example an exported log.

Ids once stored stay known, whether their events are live or archived.  An index
deals them into buckets, sorted and with bloom filters, so a small batch of new
events only reads the buckets that its own ids fall into.  Parts appended since
the index was last brought up to date are read as they are; there are few, since
:meth:`EventLog.maintain` merges them from time to time.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from eventlab.sources.tables import EVENT_LOG

LOG_COLUMNS = [f.name for f in EVENT_LOG.fields]

#: Column of a divided part that tells archived rows from kept ones.
ARCHIVED = "archived"
DIVIDED = StructType([*EVENT_LOG.fields, StructField(ARCHIVED, BooleanType())])

#: Ids per bucket of the index, about.
BUCKET_IDS = 2_000_000
#: Appended parts that are merged into one, and layers of the index.
MERGED_PARTS = 16

_PART = r"/(events-[0-9T]+-[0-9a-f]+)"


def run_id() -> str:
    """A new, time-ordered name for one run's output folder."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclasses.dataclass(frozen=True)
class Version:
    """What the log consists of after one change: paths of parts.

    ``recent`` parts have ids that the index lacks, ``small`` ones wait to be
    merged.  ``merged`` lists what each merged part was made of.  ``done`` has the
    last repeatable append of each writer and its part.
    """

    number: int = 0
    live: tuple[str, ...] = ()
    archived: tuple[str, ...] = ()
    recent: tuple[str, ...] = ()
    small: tuple[str, ...] = ()
    layers: tuple[str, ...] = ()
    buckets: int = 1
    merged: dict = dataclasses.field(default_factory=dict)
    done: dict = dataclasses.field(default_factory=dict)

    def appended(self) -> tuple[str, ...]:
        """The live parts as they were appended.  Merges do not change this list."""
        return tuple(part for p in self.live for part in self.merged.get(p, [p]))

    def replacing(self, old: tuple[str, ...], new: tuple[str, ...]) -> dict:
        """Fields in which ``new`` parts take the place of ``old`` ones."""
        recent = tuple(p for p in self.recent if p not in old)
        return {
            "live": tuple(p for p in self.live if p not in old) + new,
            "small": tuple(p for p in self.small if p not in old),
            "recent": recent if len(recent) == len(self.recent) else recent + new,
        }


def writer_of(part: str) -> str:
    """The writer of a repeatable append: its name without the number of a micro-batch."""
    return re.sub(r"-\d{12}$", "", part)


class EventLog:
    """An event log at ``path``, which can begin with a read-only ``base``."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    # ------------------------------------------------------------- versions

    def _files(self, path: str):
        """The file system of ``path`` and the path as its object."""
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def version(self) -> Version:
        """The latest version.  A log without any consists of its base."""
        files, folder = self._files(f"{self.path}/versions")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        numbers = [name for name in names if name.endswith(".json")]
        if not numbers:
            base = (self.base,) if self.base else ()
            return Version(live=base, recent=base)
        stream = files.open(self._files(f"{self.path}/versions/{max(numbers)}")[1])
        try:
            found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(**{k: tuple(v) if isinstance(v, list) else v for k, v in found.items()})

    def _publish(self, version: Version) -> bool:
        """Publish a version; false if another writer took its number."""
        jvm = self.spark.sparkContext._jvm
        files, target = self._files(f"{self.path}/versions/{version.number:020d}.json")
        started = self._files(f"{target}.{uuid.uuid4().hex}")[1]
        out = files.create(started, True)
        out.write(bytearray(json.dumps(dataclasses.asdict(version)).encode("utf-8")))
        out.close()
        # A rename that fails when the name exists; one step on a distributed file system.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            files.makeQualified(target).toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(files.makeQualified(started), files.makeQualified(target), options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            files.delete(started, False)
            return False
        return True

    def change(self, changed: Callable[[Version], dict | None]) -> bool:
        """Publish ``changed`` fields of the latest version.

        ``changed`` is asked again when another writer comes first.  Its None
        means that the change no longer fits; then nothing happens.
        """
        while True:
            latest = self.version()
            fields = changed(latest)
            if fields is None:
                return False
            if self._publish(dataclasses.replace(latest, number=latest.number + 1, **fields)):
                return True

    # -------------------------------------------------------------- reading

    def rows(self, parts: tuple[str, ...]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], EVENT_LOG)
        return self.spark.read.schema(EVENT_LOG).parquet(*parts).select(*LOG_COLUMNS)

    def read(self) -> DataFrame:
        """The live rows exactly as stored, in declared column order."""
        return self.rows(self.version().live)

    def archive(self) -> DataFrame:
        """The rows that retention runs took out of the live log."""
        return self.rows(self.version().archived)

    def _layers(self, layers: tuple[str, ...]) -> DataFrame:
        return self.spark.read.schema("event_id string, bucket int").option("basePath", f"{self.path}/ids").parquet(*layers)

    def known_ids(self, ids: DataFrame, version: Version | None = None) -> DataFrame:
        """Ids of events ever stored, live or archived, as far as they can be
        among ``ids``: those of parts not indexed yet, and of the same buckets."""
        version = version or self.version()
        known = self.rows(version.recent).select("event_id")
        if not version.layers:
            return known
        touched = [r.bucket for r in ids.select(_bucket(version.buckets).alias("bucket")).distinct().collect()]
        return known.unionByName(self._layers(version.layers).where(F.col("bucket").isin(touched)).select("event_id"))

    # -------------------------------------------------------------- writing

    def create(self) -> "EventLog":
        """Publish a first version if the log has none."""
        self.change(lambda latest: {} if latest.number == 0 else None)
        return self

    def append(
        self, events: DataFrame, part: str | None, ingested_at: dt.datetime, seen: Version | None = None,
    ) -> bool:
        """Store ``events`` (the five event fields), stamped with one ``ingested_at``.

        A ``part`` names an append that may be repeated: once stored, it is not
        stored again.  With ``seen``, the version in which the ids were looked
        up, nothing is stored and the result is false if the log has changed
        since, because another writer may have stored the same ids.
        """
        folder = f"{self.path}/data/events-{run_id()}"
        events.select(
            "event_id", "user_id", "event_type", "timestamp", "properties",
            F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        ).write.parquet(folder)

        def appended(latest: Version) -> dict | None:
            if seen and latest.number != seen.number or part and latest.done.get(writer_of(part), [None])[0] == part:
                return None
            done = {writer_of(part): [part, folder]} if part else {}
            new = {name: (*getattr(latest, name), folder) for name in ("live", "recent", "small")}
            return {**new, "done": {**latest.done, **done}}

        return self.change(appended)

    def archive_before(self, limit: dt.datetime) -> DataFrame:
        """Move events that happened before ``limit`` to the archive.

        Only parts that hold such events are divided, in one write, and one new
        version puts the pieces in their place.  A run that breaks off changes
        nothing.  Events appended meanwhile stay live.

        Returns the rows the live log had before, with ``archived``.
        """
        old = F.coalesce(F.col("timestamp") < F.lit(limit), F.lit(False))
        while True:
            before = self.version()
            names = self.rows(before.live).where(old).select(F.regexp_extract(F.input_file_name(), _PART, 1).alias("name"))
            touched = {r.name for r in names.distinct().collect()}
            parts = tuple(p for p in before.live if "".join(re.findall(_PART, p)) in touched)
            rest = self.rows(tuple(p for p in before.live if p not in parts)).withColumn(ARCHIVED, F.lit(False))
            if not parts:
                return rest
            folder = f"{self.path}/data/events-{run_id()}"
            self.rows(parts).withColumn(ARCHIVED, old).write.partitionBy(ARCHIVED).parquet(folder)
            pieces = {flag: (f"{folder}/{ARCHIVED}={flag}",) for flag in ("true", "false")}
            pieces = {flag: p for flag, p in pieces.items() if (lambda files, path: files.exists(path))(*self._files(p[0]))}

            def divided(latest: Version) -> dict | None:
                if not set(parts) <= set(latest.live):
                    return None
                fields = latest.replacing(parts, pieces.get("false", ()))
                gone = pieces.get("true", ())
                unindexed = gone if set(parts) & set(latest.recent) else ()
                return {**fields, "archived": latest.archived + gone, "recent": fields["recent"] + unindexed}

            if self.change(divided):
                return rest.unionByName(self.spark.read.schema(DIVIDED).parquet(folder))

    # ---------------------------------------------------------- maintenance

    def index_ids(self) -> None:
        """Bring the index of ids up to date.

        New ids become a further layer; after some layers, all are merged.
        """
        seen = self.version()
        if not seen.recent:
            return
        merging = not seen.layers or len(seen.layers) >= MERGED_PARTS
        ids = self.rows(seen.recent).select("event_id")
        if merging and seen.layers:
            ids = ids.unionByName(self._layers(seen.layers).select("event_id"))
        buckets = ids.count() // BUCKET_IDS + 1 if merging else seen.buckets
        layer = f"{self.path}/ids/layer={run_id()}"
        bucketed = ids.withColumn("bucket", _bucket(buckets)).repartition("bucket").sortWithinPartitions("bucket", "event_id")
        bucketed.write.option("parquet.bloom.filter.enabled#event_id", "true").partitionBy("bucket").parquet(layer)
        self.change(lambda latest: None if latest.layers != seen.layers else {
            "layers": (layer,) if merging else (*seen.layers, layer), "buckets": buckets,
            "recent": tuple(p for p in latest.recent if p not in seen.recent),
        })

    def merge_parts(self) -> None:
        """Write the parts appended since the last merge as one, by type and
        time, so that reads of one type or time skip most of it."""
        seen = self.version()
        if len(seen.small) < 2:
            return
        folder = f"{self.path}/data/events-{run_id()}"
        order = ("event_type", "timestamp")
        self.rows(seen.small).repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
        self.change(lambda latest: None if not set(seen.small) <= set(latest.live) else {
            **latest.replacing(seen.small, (folder,)), "merged": {**latest.merged, folder: list(seen.small)}})

    def maintain(self) -> None:
        """Index and merge appended parts once there are enough of them.  The
        base is indexed after the second append, when lookups begin to repeat."""
        version = self.version()
        enough = len(version.small) >= MERGED_PARTS
        if enough or len(version.small) > 1 and not version.layers:
            self.index_ids()
        if enough:
            self.merge_parts()


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")


def open_event_log(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Scan the log at ``path`` with its declared schema, creating an empty
    log first when none exists there."""
    log = EventLog(spark, path, base)
    files, target = log._files(path)
    if base is None and files.exists(target) and not files.exists(log._files(f"{path}/versions")[1]):
        # A plain Parquet table (for example an exported log) is read as is.
        return log.rows((path,))
    return log.create().read()


# Reference SQL (DuckDB dialect) over a stored ``event_log`` table.
OPEN_EVENT_LOG_SQL = """
SELECT event_id, user_id, event_type, "timestamp", properties, ingested_at FROM event_log
"""

COUNT_EVENTS_SQL = """
SELECT count(*) AS events FROM event_log
"""
