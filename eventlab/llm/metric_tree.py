"""Exact nearest vectors by inner product, with paged metric trees.

Vectors are stored in leaf pages.  A page has a pivot, a covering radius and
each vector's distance from the pivot; pages hang on a parent with the same
data.  For a query q and a vector x near pivot c, q.x is at most
q.c + |q| |x - c|, so stored distances rule out pages and vectors without
computing their scores.  Each search takes the page with the best bound first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlab.llm.tables import written
from eventlab.session import work_folder

#: Vectors of a leaf page, and pages under a parent, at most about.
PAGE, CHILDREN = 256, 16
#: Numbers in a block of queries, which every task holds.
BLOCK_NUMBERS = 1 << 21

_PAGES = "tree long, parent binary, parent_radius double, pivot binary, pivot_distance double, radius double, ids binary, vectors binary, distances binary"


def scaled(vector: Column) -> Column:
    """Components times 256, rounded down to whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers, and at least one."""
    limit = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _near(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and its distance."""
    best, at = np.full(len(vectors), np.inf), np.zeros(len(vectors), int)
    for k, pivot in enumerate(pivots):
        distance = np.linalg.norm(vectors - pivot, axis=1)
        closer = distance < best
        best[closer], at[closer] = distance[closer], k
    return at, best


def _parts(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of ``vectors`` in groups of near ones, of at most ``size``."""
    whole = np.arange(len(vectors))
    if len(vectors) <= size:
        return [whole]
    step = max(1, len(vectors) // min(CHILDREN, -(-len(vectors) // size) * 2))
    at, _ = _near(vectors, vectors[::step][:CHILDREN])
    groups = [np.flatnonzero(at == k) for k in np.unique(at)]
    if len(groups) == 1:  # equal vectors: cut them anywhere
        return [whole[i : i + size] for i in range(0, len(whole), size)]
    return [g[part] for g in groups for part in _parts(vectors[g], size)]


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaf pages of the trees of each batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("vec_id").to_numpy()
        rows = np.array(batch.column("vector").to_pylist(), dtype=np.int64)
        vectors, found = rows.astype(float), []
        for tree, own in enumerate(_parts(vectors, PAGE * CHILDREN)):
            parent = vectors[own].mean(axis=0)
            reach = np.linalg.norm(vectors[own] - parent, axis=1).max()
            for part in _parts(vectors[own], PAGE):
                page = own[part]
                pivot = vectors[page].mean(axis=0)
                distances = np.linalg.norm(vectors[page] - pivot, axis=1)
                far_first = np.argsort(-distances, kind="stable")
                page, distances = page[far_first], distances[far_first]
                found.append((
                    tree, parent.tobytes(), reach, pivot.tobytes(), np.linalg.norm(pivot - parent), distances[0],
                    ids[page].tobytes(), rows[page].tobytes(), distances.tobytes(),
                ))
        names = [part.split()[0] for part in _PAGES.split(", ")]
        kinds = [pa.int64(), pa.binary(), pa.float64(), pa.binary(), pa.float64(), pa.float64(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)


class Best:
    """The ``k`` best scores so far of a query, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]


class Forest:
    """The trees of some leaf pages."""

    def __init__(self, pages: list[dict]):
        self.pages, self.parents = [], {}
        for p in pages:
            ids = np.frombuffer(p["ids"], np.int64)
            vectors = np.frombuffer(p["vectors"], np.int64).reshape(len(ids), -1)
            self.parents.setdefault(p["parent"], (np.frombuffer(p["parent"]), p["parent_radius"], []))[2].append(len(self.pages))
            self.pages.append((np.frombuffer(p["pivot"]), p["pivot_distance"], p["radius"], ids, vectors, np.frombuffer(p["distances"])))
        largest = max((float(np.abs(v.astype(float)).max()) for *_, v, _ in self.pages), default=0.0)
        self.largest = largest
        self.floats = [p[4].astype(float) for p in self.pages]

    def search(self, query_id: int, query: np.ndarray, best: Best) -> None:
        """Add what these pages have to the ``best`` of a query, without its own row."""
        q = query.astype(float)
        norm = float(np.linalg.norm(q))
        exact = self.largest * float(np.abs(q).max()) * len(q) < 2**53  # then sums of doubles are whole numbers
        slack = 1e-9 * norm * (self.largest + 1) * len(q) + 1e-6
        heap = [(-(q @ c + norm * r + slack), 0, i, q @ c) for i, (c, r, _) in enumerate(self.parents.values()) if len(c) == len(q)]
        heapq.heapify(heap)
        children = [c for _, _, c in self.parents.values()]
        while heap and -heap[0][0] >= best.least:
            _, leaf, i, at = heapq.heappop(heap)
            if not leaf:
                for page in children[i]:  # bounded by the stored distance from the parent
                    _, apart, radius, *_ = self.pages[page]
                    heapq.heappush(heap, (-(at + norm * (apart + radius) + slack), 1, page, 0.0))
                continue
            pivot, _, radius, ids, vectors, distances = self.pages[i]
            at = q @ pivot + slack
            if at + norm * radius < best.least:
                continue
            n = len(ids)
            if norm and best.least > -np.inf:  # vectors come in order of falling distance from the pivot
                n = int(np.searchsorted(-distances, -(best.least - at) / norm, "right"))
            scores = (self.floats[i][:n] @ q).astype(np.int64) if exact else vectors[:n] @ query
            other = ids[:n] != query_id
            best.add(scores[other], ids[:n][other])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have ``vec_id`` (long) and ``vector`` (array<long>) without
    NULLs.  A query's own vec_id is no match, and vectors of another length
    aren't either.  Ties go to the smaller vec_id.  Queries go through all
    pages in blocks of bounded size.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; repeated query rows count once.
    """
    spark = vectors.sparkSession
    by_length = vectors.select("vec_id", "vector", F.size("vector").alias("length"))
    lengths = [r.length for r in by_length.select("length").distinct().collect()]
    schema = "block long, place long, query_id long, vec_id long, score long"
    folder = f"{work_folder(spark, 'matches')}/found"
    spark.createDataFrame([], schema).write.parquet(folder)
    searched = 0
    for length in lengths:
        same = by_length.where(F.col("length") == length).select("vec_id", "vector")
        pages = written(same.mapInArrow(_pages, _PAGES), "metric-pages")
        wanted = queries.where(F.size("vector") == length).select("vec_id", "vector").distinct()
        wanted = written(wanted, "queries")
        blocks = -(-wanted.count() * length // BLOCK_NUMBERS)
        for part in range(blocks):
            own = wanted.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == part).toArrow()
            ids, rows = own.column("vec_id").to_numpy(), np.array(own.column("vector").to_pylist(), np.int64)

            def search(batches: Iterator[pa.RecordBatch], ids=ids, rows=rows, block=searched) -> Iterator[pa.RecordBatch]:
                best = [Best(k) for _ in ids]
                for batch in batches:
                    forest = Forest(batch.to_pylist())
                    for query_id, query, own in zip(ids, rows, best):
                        forest.search(query_id, query, own)
                n = [len(b.ids) for b in best]
                columns = (np.full(sum(n), block), np.repeat(np.arange(len(ids)), n), np.repeat(ids, n))
                if sum(n):
                    found = (np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best]))
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in (*columns, *found)], ["block", "place", "query_id", "vec_id", "score"])

            pages.mapInArrow(search, schema).write.mode("append").parquet(folder)
            searched += 1
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.schema(schema).parquet(folder).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
