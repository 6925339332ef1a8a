"""Groups of texts that share most of their five-word shingles.

The join is exact.  It has three steps:

1. Deal: the hash range is cut into so many classes that two similar sets
   agree in a whole class.  Sets that agree in a class, and whose short
   sketches are alike, get into one neighbourhood.  A passage that many
   texts share rarely fills a class, so it doesn't bring them together.
2. Search: a signature tree finds the links of each neighbourhood.
3. Join: linked sets form components.

Copies with equal shingle sets are one set throughout.
"""

from __future__ import annotations

import bisect
import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.components import connected_components
from eventlab.llm.shingles import mix, shingle_set, word_hashes
from eventlab.llm.signature_tree import SignatureTree
from eventlab.llm.tables import written

#: Least Jaccard similarity of two linked texts, in percent.
PERCENT = 80
#: Shingles that one task searches against themselves at most; larger
#: neighbourhoods are searched by pairs of blocks.
BLOCK_SHINGLES = 4_000_000
#: Chance to overlook a link between two sets that are barely similar enough.
MISS = 1e-9
#: Size ranges that start below this have parity sketches.
PARITY_UP_TO = 60
#: Sets with a common key that are compared by sketch; more are tied together unseen.
#: Comparing sketches is far cheaper than searching the neighbourhood they would make.
COMPARED = 32768
#: Lowest bits of a key: whether its set is small, and the number of the size range (0 if too high).
KIND_BITS = 5
DEALT = ("class_key", "set_key", "sketch", "sketch_2", "parity", "parity_2")


def _set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


@functools.cache
def _size_ranges(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the size ranges; for each, its number of classes, and the
    number of empty classes from which on a set counts them too."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * 1.6)))
    classes, many_empty = [], []
    for low, high in zip(bounds, bounds[1:]):
        # The most elements in which two linked sets differ if the larger one is in this range.
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        missed = lambda m: m * np.log1p(-np.exp(-differ / m) * -np.expm1(-low / m)) > np.log(MISS)
        best = (-np.inf, 1, 1)
        if differ and not missed(differ):
            # Up to ``differ`` classes, each further one makes a miss less likely.
            m = 1 + bisect.bisect_left(range(1, differ + 1), True, key=lambda m: not missed(m))
            best = (0, m, m + 1)
        else:
            for m in range(differ + 1, 3 * differ + 13):
                if not missed(m):
                    best = (0, m, m + 1)
                    break
                empty = np.exp(-low / m)
                spare = (m - differ - m * empty) / np.sqrt(m * empty * (1 - empty * (1 + low / m)) + 1e-9)
                best = max(best, (min(spare, 4), m, m - differ), key=lambda x: x[0])
                if spare >= 4 or not differ:
                    break
        classes.append(best[1])
        many_empty.append(best[2])
    return np.array(bounds), np.array(classes), np.array(many_empty)


def class_keys(shingles: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked sets share one, each with a sketch of the set.

    A key is the hash of all shingles in a class.  In small sets the number
    of classes makes a common key certain; empty classes then count for sets
    that have so many of them that they could be all they share.  In larger
    sets the chance of no common key is below ``MISS``.  A set near the upper
    end of its size range also has keys of the next range.
    """
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64), np.empty((2, 0), np.uint64)
    bounds, classes, many_empty = _size_ranges(percent)
    at = int(np.searchsorted(bounds, size, "right")) - 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    keys, sketches = [], []
    while bounds[at] <= size or 100 * size >= percent * bounds[at]:
        m = int(classes[at])
        edges = np.searchsorted(shingles, np.arange(m, dtype=np.uint64) * np.uint64((2**64 - 1) // m))
        ends = np.append(edges[1:], size)
        filled = ends > edges
        found = mix(sums[ends] - sums[edges] + np.arange(m, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at))
        small = bounds[at] <= PARITY_UP_TO
        found = found >> np.uint64(KIND_BITS) << np.uint64(KIND_BITS) | np.uint64(2 * at + small if 2 * at < 1 << KIND_BITS else 0)
        keys.append(found if m - filled.sum() >= many_empty[at] else found[filled])
        sketches.append(np.repeat(_sketch(shingles, small)[:, None], len(keys[-1]), axis=1))
        at += 1
    return np.concatenate(keys), np.concatenate(sketches, axis=1)


def _sketch(shingles: np.ndarray, small: bool) -> np.ndarray:
    """128 bits, as two numbers, of which few differ for linked sets.

    Small sets: the parity of the elements hashed to each bit, so the bits
    differ in no more places than the sets do.  Others: one bit of the first
    element from each of 128 places in the hash range.
    """
    if small:
        bits, upper = np.uint64(1) << (shingles & np.uint64(63)), (shingles & np.uint64(64)) > 0
        return np.array([np.bitwise_xor.reduce(bits[half]) for half in (~upper, upper)], np.uint64)
    firsts = np.searchsorted(shingles, np.arange(128, dtype=np.uint64) << np.uint64(57))
    return np.packbits(mix(shingles[firsts % len(shingles)]) & np.uint64(1)).view(np.uint64)


def _most_apart(small: bool, percent: int, at: int | None = None) -> int:
    """Places in which the sketches of two linked sets differ at most, when the
    larger set is in size range ``at`` (by default the last with parity sketches)."""
    if small:
        bounds = _size_ranges(percent)[0]
        high = bounds[np.searchsorted(bounds, PARITY_UP_TO, "right") if at is None else at + 1]
        return int(2 * (high - 1) * (100 - percent) // (100 + percent))
    share = (100 - percent) / 200
    return int(128 * share + 9 * np.sqrt(128 * share * (1 - share)))


@functools.cache
def _limits(percent: int) -> np.ndarray:
    """For each value of a key's lowest bits, how far its sketches and the parities
    of two linked sets are apart at most."""
    kinds = range(1 << KIND_BITS)
    parity = [_most_apart(True, percent, kind >> 1) if kind else 128 for kind in kinds]
    return np.array([[parity[kind] if kind & 1 else _most_apart(False, percent) for kind in kinds], parity])


def _alike(a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Whether both the sketches and the parities of sets are near enough for a link."""
    apart = np.bitwise_count(a ^ b)
    return (apart[0] + apart[1] <= limits[0]) & (apart[2] + apart[3] <= limits[1])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(word_hashes(t)) for t in batch.column("text").to_pylist()]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([_set_key(s) if len(s) and i.is_valid else None for s, i in zip(sets, batch.column("doc_id"))], pa.int64()),
        })


def _deal(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A row for each key of each set."""
    for batch in batches:
        keys, owners, sketches, seen = [], [], [], set()
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(word_hashes(text))
            if len(shingles) and (owner := _set_key(shingles)) not in seen:
                seen.add(owner)
                found, sketch = class_keys(shingles, percent)
                keys.append(found)
                # Larger sets that share a passage may have like sketches, but not like parities too.
                sketches.append(np.concatenate((sketch, np.repeat(_sketch(shingles, True)[:, None], len(found), axis=1))))
                owners.append(np.full(len(found), owner, np.int64))
        if keys:
            columns = (np.concatenate(keys).view(np.int64), np.concatenate(owners), *np.concatenate(sketches, axis=1).view(np.int64))
            yield pa.record_batch(dict(zip(DEALT, map(pa.array, columns))))


def _tie(keys: np.ndarray, sets: np.ndarray, sketches: np.ndarray, percent: int) -> list[np.ndarray]:
    """Pairs that tie together the sets with a common key and like sketches."""
    sketches = sketches.view(np.uint64)  # of a negative number, numpy counts other bits
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    limits = _limits(percent)[:, keys & (1 << KIND_BITS) - 1]
    two = starts[sizes == 2]
    near = two[_alike(sketches[:, two], sketches[:, two + 1], limits[:, two])]
    pairs = [np.stack((sets[near], sets[near + 1]))]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        own, marks, limit = sets[start : start + size], sketches[:, start : start + size], limits[:, start, None]
        if size > COMPARED:
            pairs.append(np.stack((own[1:], np.full(size - 1, own[0]))))
            continue
        left, frontier = np.arange(1, size), [0]
        while len(left):
            if not frontier:
                frontier, left = [left[0]], left[1:]
            at = frontier.pop()
            near = _alike(marks[:, left], marks[:, at, None], limit)
            if near.any():
                pairs.append(np.stack((own[left[near]], np.full(near.sum(), own[at]))))
                frontier += left[near].tolist()
                left = left[~near]
    return pairs


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of sets from rows sorted by key; a key may go on in the next batch."""
    rest = np.empty((len(DEALT), 0), np.int64)
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            whole, rest = rest, None
        else:
            rows = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            whole, rest = rows[:, :last], rows[:, last:]
        # Copies of one text give equal rows, of which one is enough.
        whole = whole[:, np.append(True, (whole[:2, 1:] != whole[:2, :-1]).any(axis=0))[: whole.shape[1]]]
        if whole.shape[1]:
            pairs = np.unique(np.concatenate(_tie(whole[0], whole[1], whole[2:], percent), axis=1), axis=1)
            yield pa.record_batch({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})


def _neighbours(texts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of sets; linked sets are tied together by them."""
    dealt = texts.mapInArrow(lambda rows: _deal(rows, percent), ", ".join(f"{c} long" for c in DEALT))
    by_key = dealt.repartition("class_key").sortWithinPartitions("class_key", "set_key")
    return by_key.mapInArrow(lambda rows: _meet(rows, percent), "a long, b long").where("a <> b")


def _search(left: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of one block, or between those of two blocks."""
    found = [
        (shingles, key, side)
        for text, key, side in zip(*(left.column(c).to_pylist() for c in ("text", "set_key", "side")))
        if _set_key(shingles := shingle_set(word_hashes(text))) == key  # else another text under the same doc_id
    ]
    sets, keys = [x[0] for x in found], [x[1] for x in found]
    sides = np.array([x[2] for x in found])
    tree = SignatureTree(sets, percent, sides if sides.any() else None)
    links = tree.links()
    return pa.table({
        "a": pa.array([keys[i] for i, _ in links], pa.int64()),
        "b": pa.array([keys[j] for _, j in links], pa.int64()),
    })


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of similar texts of each document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of at least ``percent``.  Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest doc_id reachable by links.  A NULL or
    blank text has no shingles and is linked with nothing, and neither is a row
    without a doc_id.  Rows that share a doc_id are compared one by one and
    each gives a row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = written(texts.mapInArrow(_measure, "doc_id long, n_shingles long, set_key long"), "shingle-sets")

    near = connected_components(_neighbours(texts.where("doc_id is not null").select("text"), percent))
    sets = measured.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = near.withColumnRenamed("node", "set_key").join(sets, "set_key")
    size = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(size, "component").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks"))
    members = written(members.select("doc_id", "set_key", "component", "block", "blocks"), "neighbourhoods")

    fetched = texts.join(members.hint("shuffle_hash"), "doc_id")
    # A set meets its own block once, and every other block in one task for each pair of blocks.
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with")
    pairs = fetched.select("text", "set_key", "component", "block", meets).select(
        "text", "set_key", "component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        (F.col("block") > F.col("with")).alias("side"),
    )
    links = pairs.groupBy("component", "low", "high").applyInArrow(lambda t: _search(t, percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "set_key")

    grouped = measured.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    groups = written(similar_groups(docs, percent), "groups")
    # A doc_id goes if any row with it has a smaller one in its group.
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
