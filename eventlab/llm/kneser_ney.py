"""How likely texts are: an interpolated modified Kneser-Ney model of word n-grams.

Counting is one Spark job.  Tasks hash the words of their texts to 48 bits and
send packed arrays of distinct n-grams to buckets.  A bucket adds up its
n-grams, stores them as sorted arrays, and passes on what the next lower order
needs: each n-gram counts once for its last words.  Tasks that score texts map
the arrays into memory, so a machine loads only the pages that it looks up.

Nothing is pruned: the model grows with the texts it learns from.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that a task works on at once.
PIECE_BYTES = 12 << 20
#: Text bytes of the corpus for each bucket of n-grams.
BUCKET_BYTES = 16 << 20

#: Bytes of a word's hash.
WORD = 6


def _hashes(words: list) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - 8 * WORD)


#: Texts of these marks contain spaces, so they are no words.
BEGIN, END = _hashes(["begin of text", "end of text"])

PACKED = "kind string, n long, bucket long, words binary, counts binary"
_PACKED = pa.schema([("kind", pa.string()), ("n", pa.int64()), ("bucket", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())])
SCORES = "n_tokens long, n_known long, unigram_score double, score double, perplexity double"


@dataclass(frozen=True)
class Model:
    """A stored model.  ``totals`` has, for each table, its entries, the sum of
    their counts and the numbers of entries with count 1 to 4."""

    folder: str
    order: int
    buckets: int
    totals: dict[str, list[int]]

    def discounts(self, n: int) -> np.ndarray:
        """What order ``n`` takes off the counts 0, 1, 2 and 3 or more."""
        once, twice, three, four = self.totals.get(f"grams{n}", [0] * 6)[2:]
        if not (once and twice and three):
            return np.array([0, 0.5, 1, 1.5])
        y = once / (once + 2 * twice)
        usual = np.array([0, 1 - 2 * y * twice / once, 2 - 3 * y * three / twice, 3 - 4 * y * four / three])
        return np.clip(usual, [0, 0.01, 0.01, 0.01], [0, 1, 2, 3])


def _key(columns: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of hashes."""
    key = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        key = (key ^ (key >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25) + column
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(32))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys, so sorted keys have sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


# ----------------------------------------------------------------- counting

def _tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with begin and end marks, the places of the tokens to
    predict, and where the first of each text lies among these."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    filled = pc.greater(pc.binary_length(split.values), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy()]
    words = split.values.filter(pa.array(filled)).dictionary_encode()
    hashes = _hashes(words.dictionary.to_pylist())
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    stream = np.full(len(words) + order * len(texts), BEGIN)
    stream[np.arange(len(words)) + order * text + order - 1] = hashes[words.indices.to_numpy()]
    last = ends[1:] + order * np.arange(1, len(texts) + 1) - 1
    stream[last] = END
    lengths = np.diff(ends) + 1
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat((order - 1) * np.arange(1, len(texts) + 1), lengths)
    return stream, at, first


def _added(columns: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct rows by ascending key: keys, columns and summed ``counts`` (one row per number)."""
    keys = _key(columns)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = np.add.reduceat(counts[:, order], first, axis=1) if len(keys) else counts
    return keys[first], [c[order[first]] for c in columns], sums


def _packed(kind: str, keys: np.ndarray, columns: list[np.ndarray], counts: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket, with its part of the arrays as bytes.

    Equal first words lie together, which compresses well.
    """
    own = _bucket(keys, buckets)
    order = np.lexsort((columns[0], own))
    own, counts = own[order], counts[:, order]
    columns = [c[order].view(np.uint8).reshape(-1, 8)[:, :WORD] for c in columns]
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else []
    rows = [(start, stop) for start, stop in zip(starts, [*starts[1:], len(own)])]
    if rows:
        yield pa.RecordBatch.from_arrays([
            pa.array([kind] * len(rows)), pa.array([len(columns)] * len(rows)), pa.array([int(own[start]) for start, _ in rows]),
            pa.array([np.concatenate([c[start:stop] for c in columns]).tobytes() for start, stop in rows], pa.binary()),
            pa.array([counts[:, start:stop].tobytes() for start, stop in rows], pa.binary()),
        ], schema=_PACKED)


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > PIECE_BYTES:
            half = len(batch) // 2
            yield from _in_pieces(iter([batch[:half], batch[half:]]))
        elif len(batch):
            yield batch


def _count(batches: Iterator[pa.RecordBatch], order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for piece in _in_pieces(batches):
        stream, at, _ = _tokens(piece.column("text"), order)
        for kind, n in (("words", 1), (f"grams{order}", order)):
            grams = [stream[at - n + 1 + i] for i in range(n)]
            yield from _packed(kind, *_added(grams, np.ones((1, len(at)), np.int64)), buckets)


def _store(folder: str, kind: str, bucket: int, keys: np.ndarray, counts: np.ndarray) -> None:
    """Sorted keys with their counts; those with count 1 need no numbers.

    Files appear whole under their names, and a repeated task writes the same.
    """
    once = counts[0] == 1
    more = counts[:, ~once]
    for name, array in (("once", keys[once]), ("keys", keys[~once]), ("counts", more.astype(np.min_scalar_type(int(more.max(initial=0)))))):
        path = f"{folder}/{kind}-{bucket}-{name}.npy"
        started = f"{path}.{uuid.uuid4().hex}"
        os.makedirs(folder, exist_ok=True)
        with open(started, "xb") as file:
            np.save(file, array)
        os.replace(started, path)


def _merge(group: pa.Table, folder: str, buckets: int) -> pa.Table:
    """Store one bucket of a table, and pass on what it adds to other tables."""
    kind, bucket = group["kind"][0].as_py(), group["bucket"][0].as_py()
    if kind.startswith("total"):
        return group
    n = group["n"][0].as_py()
    parts = [np.frombuffer(w, np.uint8).reshape(n, -1, WORD) for w in group["words"].to_pylist()]
    numbers = [np.frombuffer(c, np.int64).reshape(-1, p.shape[1]) for c, p in zip(group["counts"].to_pylist(), parts)]
    words = np.pad(np.concatenate(parts, axis=1), ((0, 0), (0, 0), (0, 8 - WORD))).view(np.uint64)[:, :, 0]
    keys, columns, counts = _added(list(words), np.concatenate(numbers, axis=1))
    _store(folder, kind, bucket, keys, counts)
    if kind.startswith("contexts"):
        return _PACKED.empty_table()
    total = np.array([len(keys), counts.sum(), *(np.count_nonzero(counts == k) for k in (1, 2, 3, 4))], np.int64)
    out = [pa.RecordBatch.from_pylist([{"kind": f"total {kind}", "n": 0, "bucket": bucket, "words": b"", "counts": total.tobytes()}], _PACKED)]
    if kind.startswith("grams") and n > 1:
        seen = np.concatenate([counts, counts == 1, counts == 2, counts > 2]).astype(np.int64)
        out += _packed(f"contexts{n}", *_added(columns[:-1], seen), buckets)
        out += _packed(f"grams{n - 1}", *_added(columns[1:], np.ones((1, len(keys)), np.int64)), buckets)
    return pa.Table.from_batches(out)


def learn(docs: DataFrame, folder: str, order: int = 3) -> Model:
    """Count the n-grams of ``text`` up to ``order`` (2 or more) words.

    ``folder`` is a new folder on shared storage that all workers can open as
    files.  Words are separated by ASCII white space, and A to Z count as lower
    case.  A NULL text is an empty one: only its end is counted.  Repeated rows
    count each time.  From an empty table, all texts become equally likely.
    """
    folder = folder.removeprefix("file://").removeprefix("file:")
    if "://" in folder or order < 2:
        raise ValueError(f"needs a folder that can be mapped into memory and an order of at least 2, got {folder} and {order}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    rows = docs.select("text").mapInArrow(lambda batches: _count(batches, order, buckets), PACKED)
    for _ in range(order):
        rows = rows.groupBy("kind", "bucket").applyInArrow(lambda group: _merge(group, folder, buckets), PACKED)
    totals: dict[str, np.ndarray] = {}
    for row in rows.select("kind", "counts").toLocalIterator():
        name = row.kind.removeprefix("total ")
        totals[name] = totals.get(name, 0) + np.frombuffer(row.counts, np.int64)
    return Model(folder, order, buckets, {name: total.tolist() for name, total in totals.items()})


# ------------------------------------------------------------------ scoring

def _reader(model: Model) -> Callable[[str, np.ndarray], np.ndarray]:
    """A function that looks up keys in a table of the model."""
    mapped: dict[tuple, np.ndarray | None] = {}

    def array(*place) -> np.ndarray | None:
        if place not in mapped:
            path = f"{model.folder}/{'-'.join(map(str, place))}.npy"
            mapped[place] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return mapped[place]

    def counts(kind: str, keys: np.ndarray) -> np.ndarray:
        """One row of numbers per key; zeros where the table has none."""
        wanted, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(wanted), 4 if kind.startswith("contexts") else 1), np.int64)
        bounds = np.searchsorted(_bucket(wanted, model.buckets), np.arange(model.buckets + 1))
        for bucket in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[bucket], bounds[bucket + 1])
            for name in ("once", "keys"):
                known = array(kind, bucket, name)
                if known is None or not len(known):
                    continue
                place = np.minimum(np.searchsorted(known, wanted[own]), len(known) - 1)
                hit = np.flatnonzero(known[place] == wanted[own])
                if name == "once":  # one token, which is one kind seen once
                    found[own][hit, :2] = 1
                else:
                    found[own][hit] = array(kind, bucket, "counts")[:, place[hit]].T
        return found[back]

    return counts


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    counts = _reader(model)
    distinct, n_train = model.totals.get("words", [0, 0])[:2]
    for piece in _in_pieces(batches):
        stream, at, first = _tokens(piece.column("text"), model.order)
        seen = counts("words", _key([stream[at]]))[:, 0]
        unigram = np.log10((seen + 0.1) / (n_train + 0.1 * (distinct + 1)))
        likely = np.full(len(at), 1 / (distinct + 1))
        for n in range(1, model.order + 1):
            taken = model.discounts(n)
            grams = [stream[at - n + 1 + i] for i in range(n)]
            count = counts(f"grams{n}", _key(grams))[:, 0]
            if n == 1:
                totals = model.totals.get("grams1", [0] * 6)
                context = np.array([[totals[1], totals[2], totals[3], totals[0] - totals[2] - totals[3]]])
            else:
                context = counts(f"contexts{n}", _key(grams[:-1]))
            total = np.maximum(context[:, 0], 1)
            left = np.where(context[:, 0] > 0, context[:, 1:] @ taken[1:] / total, 1)
            likely = (count - taken[np.minimum(count, 3)]) / total + left * likely
        scores = [np.add.reduceat(x, first) for x in (np.ones(len(at), np.int64), (seen > 0).astype(np.int64), unigram, np.log10(likely))]
        yield pa.record_batch({
            "doc_id": piece.column("doc_id"),
            **dict(zip(("n_tokens", "n_known", "unigram_score", "score"), map(pa.array, scores))),
            "perplexity": pa.array(10 ** (-scores[3] / scores[0])),
        })


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of each text under ``model``, as ``score``.

    Also returned: ``doc_id``; ``n_tokens``, the words and one end; ``n_known``,
    those that the model has learned; ``unigram_score``, the log10 probability
    from smoothed frequencies of single words, to compare with; ``perplexity``
    per token.  A NULL text is an empty one, and has only its end.  Other columns
    are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _score(batches, model), f"doc_id {kind}, {SCORES}")
