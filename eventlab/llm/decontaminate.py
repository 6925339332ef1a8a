"""Test items that training texts contain.

A test item is short and a text may be long, so their similarity is small
even where the text holds the whole item.  The search therefore looks for
containment.  Items are partitioned by size.  An item's sketch holds its
smallest shingle hashes, one more than it may miss, so every text that
contains enough of the item holds at least one of them.  Such texts are then
verified with all shingles.  An item too short for a shingle is looked up as
the exact sequence of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.shingles import NOT_ALPHANUMERIC, WORDS, sequence_hashes, shingle_set, word_hashes
from eventlab.llm.tables import written

#: Least share of an item's shingles that a text must hold, in percent.
PERCENT = 80
#: Items are searched in blocks of about so many shingles, which each task holds.
BLOCK_SHINGLES = 4_000_000
#: Words of the shortest item for which a longer text is dropped: clean texts hold shorter ones by chance.
TELLING_ITEM = 3


def _words(text: str | None) -> np.ndarray:
    """Words of lower-case letters and digits, so punctuation hides nothing."""
    return word_hashes(text.lower() if text else text, NOT_ALPHANUMERIC)


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_words(t) for t in batch.column("text").to_pylist()]
        sets = [shingle_set(w) for w in words]
        yield pa.record_batch({
            "item_id": batch.column("item_id"),
            "words": pa.array([len(w) for w in words], pa.int64()),
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "shingles": pa.array([s.tobytes() for s in sets], pa.binary()),
        })


class ItemIndex:
    """Sketches of a block of items, partitioned by the items' sizes."""

    def __init__(self, items: list[tuple[int, int, np.ndarray]], percent: int, least_words: int):
        """``items`` are ids, numbers of words and shingles.  Items of fewer
        than ``least_words`` words count only as whole texts."""
        self.percent, self.least_words, self.partitions = percent, least_words, []
        self.items = [(i, s) for i, words, s in items if words >= WORDS]
        self.short = {
            n: (np.array([s[0] for _, words, s in items if words == n], np.uint64), [i for i, words, _ in items if words == n])
            for n in sorted({words for _, words, _ in items if words < WORDS})
        }
        sizes = np.array([len(s) for _, s in self.items], int)
        ranges = np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)
        for r in np.unique(ranges):
            own = np.flatnonzero(ranges == r)
            # An item of n shingles may miss n - ceil(n * percent / 100) of them.
            sketches = [self.items[i][1][: len(self.items[i][1]) * (100 - percent) // 100 + 1] for i in own]
            hashes = np.concatenate(sketches)
            order = np.argsort(hashes)
            holders = np.repeat(own, [len(s) for s in sketches])
            self.partitions.append((int(sizes[own].min()), hashes[order], holders[order]))

    def found_in(self, text: str | None) -> list[tuple[int, int, int]]:
        """(item_id, shingles of the item, those in the text) of each item found."""
        words = _words(text)
        result = []
        for n, (hashes, ids) in self.short.items():
            if len(words) == n or len(words) > n >= self.least_words:
                result += [(ids[i], 1, 1) for i in np.flatnonzero(np.isin(hashes, sequence_hashes(words, n)))]
        shingles = shingle_set(words)
        for smallest, hashes, holders in self.partitions:
            if 100 * len(shingles) < self.percent * smallest:
                continue
            at = np.searchsorted(shingles, hashes)
            at[at == len(shingles)] = 0
            for i in np.unique(holders[shingles[at] == hashes]):
                item_id, own = self.items[i]
                at_own = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                shared = int(np.count_nonzero(shingles[at_own] == own))
                if 100 * shared >= self.percent * len(own):
                    result.append((item_id, len(own), shared))
        return result


def _indexes(benchmark: DataFrame, percent: int, least_words: int) -> Iterator[ItemIndex]:
    """Indexes of all items, a block of bounded size at a time."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    rows = written(items.mapInArrow(_item_rows, "item_id long, words long, n long, shingles binary").where("n > 0"), "items")
    total = rows.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == k).toLocalIterator()
        yield ItemIndex([(r.item_id, r.words, np.frombuffer(r.shingles, np.uint64)) for r in own], percent, least_words)


def find_test_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, least_words: int = 1) -> DataFrame:
    """Each document with each test item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  A document contains an item when it holds at least ``percent``
    of the item's distinct five-word shingles.  An item of fewer than five
    words is found wherever its words follow each other, and one of fewer than
    ``least_words`` only where it is the whole text.  NULL and blank texts
    contain nothing and are found nowhere.  Returns ``doc_id``, ``item_id``,
    ``n_shingles`` (of the item) and ``n_shared``.
    """
    schema = "doc_id long, item_id long, n_shingles long, n_shared long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, *hit) for i, t in zip(*(c.to_pylist() for c in batch.columns)) for hit in index.found_in(t)]
                columns = zip(*rows) if rows else ([],) * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_shingles", "n_shared"])

        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, percent, least_words):
        found = found.unionByName(texts.mapInArrow(search(index), schema))
    return found


def without_test_items(docs: DataFrame, benchmark: DataFrame, percent: int = PERCENT, least_words: int = TELLING_ITEM) -> DataFrame:
    """``docs`` without the rows whose text contains a test item; see
    :func:`find_test_items`.  All columns stay as they are."""

    def keep(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not index.found_in(t) for t in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for index in _indexes(benchmark, percent, least_words):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs
