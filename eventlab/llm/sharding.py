"""Shards of near-equal size through fixed virtual slots.

Records are hashed into a fixed number of slots.  A small, versioned table
maps slots to shards.  To rebalance, or to add a shard, the table is edited:
slots move, and no record is hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlab.llm.tables import free_name

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def record_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES


def text_checksum() -> Column:
    """CRC-32 of the UTF-8 text; a NULL text counts as an empty one."""
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record, from its id and content."""
    return F.pmod(F.xxhash64("doc_id", text_checksum()), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot that holds any of ``virtual_slot``, ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def edit_slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A slot map with near-equal bytes in ``shards`` shards.

    Slots keep the shard that ``previous`` gives them while it exists and
    holds no more than its share.  The others, largest first, go to the
    shard with the fewest bytes.  There are as many rows as slots, a fixed
    number.  Returns ``virtual_slot``, ``shard``, ``bytes`` and ``rows``.
    """
    if previous is None:
        placed = sizes.withColumn("old", F.lit(None).cast("int"))
    else:
        placed = sizes.join(previous.select("virtual_slot", F.col("shard").alias("old")), "virtual_slot", "left")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("old").orderBy(F.desc("bytes"), "virtual_slot"))
    placed = placed.withColumn("old", F.when((F.col("old") < shards) & (filled <= share), F.col("old")))

    slot = F.struct("bytes", "virtual_slot", "rows", "old")
    gathered = placed.agg(F.sort_array(F.collect_list(slot), asc=False).alias("slots"))
    load = lambda k: F.aggregate("slots", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(s["old"] == k, s["bytes"]).otherwise(0))
    start = F.struct(
        F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), load).alias("loads"),
        F.array().cast("array<int>").alias("shards"),
    )

    def place(state: Column, slot: Column) -> Column:
        lightest = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        shard = F.coalesce(slot["old"], lightest)
        added = F.when(slot["old"].isNull(), slot["bytes"]).otherwise(0)
        loads = F.transform(state["loads"], lambda held, k: held + F.when(k == shard, added).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["shards"], F.array(shard)).alias("shards"))

    dealt = gathered.select("slots", F.aggregate("slots", start, place)["shards"].alias("shards"))
    pairs = dealt.select(F.explode(F.arrays_zip("slots", "shards")).alias("pair"))
    return pairs.select("pair.slots.virtual_slot", F.col("pair.shards").alias("shard"), "pair.slots.bytes", "pair.slots.rows")


def store_slot_map(slot_map: DataFrame, store: str, version: int) -> None:
    """Add a version of the map to the folder ``store``; a version is written once."""
    slot_map.coalesce(1).write.parquet(f"{store}/version={version}")


def load_slot_map(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, the latest by default, with its ``version``."""
    versions = spark.read.parquet(store)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def shard_records(docs: DataFrame, shards: int, store: str, slots: int = SLOTS) -> DataFrame:
    """``docs`` with its ``shard``, after storing version 1 of their slot map.

    Every row gets a shard, also one with NULLs; an empty table stays empty.
    A column ``shard`` that ``docs`` already has is replaced.
    """
    sizes = slot_sizes(docs.select(virtual_slot(slots).alias("virtual_slot"), record_bytes().alias("size")))
    store_slot_map(edit_slot_map(sizes, shards), store, 1)
    slot = free_name(docs, "virtual_slot")
    slot_map = load_slot_map(docs.sparkSession, store).select(F.col("virtual_slot").alias(slot), F.col("shard").alias(slot + "_shard"))
    dealt = docs.withColumn(slot, virtual_slot(slots)).join(F.broadcast(slot_map), slot)
    return dealt.withColumn("shard", F.col(slot + "_shard")).drop(slot, slot + "_shard")


def shard_index(docs: DataFrame, shards: int, store: str, slots: int = SLOTS) -> DataFrame:
    """Where each record of ``docs`` goes, without its text.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (the
    record's place in its shard, without gaps from 0), ``virtual_slot`` and
    the map's ``version``.  Places are counted in each virtual slot and
    shifted by the slots before it, so no task holds a whole shard.
    """
    records = docs.select("doc_id", record_bytes().alias("size"), text_checksum().alias("text_crc32"), virtual_slot(slots).alias("virtual_slot"))
    store_slot_map(edit_slot_map(slot_sizes(records), shards), store, 1)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_map = load_slot_map(docs.sparkSession, store)
    slot_map = slot_map.select("virtual_slot", "shard", "version", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return records.withColumn("place", place).join(F.broadcast(slot_map), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"), "virtual_slot", "version"
    )
