"""Periodic runs of words: menus, slogans and loops that a text repeats at once.

A run is a stretch of words in which words ``period`` apart are equal, as long
as it can be and at least two periods long.  It is found by catching squares.
Words are appended to a stream, which is cut into blocks of 1, 2, 4, ... words.
Each complete block keeps a catcher for the periods of its size: with every
further word, the last words are compared with the blocks so far behind.  Where
they agree, the two places are followed in both directions, and the square found
grows into its run.  The comparisons of one size advance together for all words
of a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes whose words are searched together; a longer text is searched alone.
PIECE_BYTES = 8 << 20
#: Runs of fewer words are no repetition worth a mention.
MIN_LENGTH = 12

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread odd 64-bit digests, never zero."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) | np.uint64(1)


def _catchers(longest: int, min_length: int) -> list[tuple[int, int, int]]:
    """Block sizes with the smallest and largest period that each one catches.

    A run of ``length`` and ``period`` has ``length - period`` words that come
    again one period later, and 2 * size - 1 words always hold a whole block.
    """
    sizes: dict[int, tuple[int, int]] = {}
    period = 1
    while 2 * period <= longest:
        size = 1 << ((max(min_length - period, period) + 1) // 2).bit_length() - 1
        low, high = sizes.get(size, (period, period))
        if period >= min_length:  # from here on, a size has one unbroken range of periods
            period = min(4 * size - 2, longest // 2)
        sizes[size] = (min(low, period), max(high, period)) if size in sizes else (low, period)
        period += 1
    return [(size, *sizes[size]) for size in sorted(sizes)]


def _followed(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The stretch around ``at`` in which each word equals the one a period before."""
    end, step = at, 32
    while end < len(words):
        stop = min(len(words), end + step)
        differ = np.flatnonzero(words[end:stop] != words[end - period:stop - period])
        if len(differ):
            end += int(differ[0])
            break
        end, step = stop, step * 4
    start, step = at, 32
    while start > period:
        stop = max(period, start - step)
        differ = np.flatnonzero(words[stop:start] != words[stop - period:start - period])
        if len(differ):
            start = stop + int(differ[-1]) + 1
            break
        start, step = stop, step * 4
    return start, end


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, longest: int | None = None) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start, then period.

    ``words`` are numbers; equal numbers are equal words.  No run is longer
    than ``longest`` words, if given.
    """
    longest = min(len(words), longest or len(words))
    found: list[tuple[int, int, int]] = []
    # The known run that reaches furthest from each word, and its period.
    reach, steps = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    digests, size = _mixed(words.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 1
    for block, low, high in _catchers(longest, min_length):
        while size < block:
            digests = _mixed(digests[:-size] * np.uint64(0x94D049BB133111EB) + digests[size:])
            size *= 2
        # Row b: the last words at each period after block b began; zeros stand for words yet to come.
        ahead = np.concatenate([digests[low:], np.zeros(high + block, np.uint64)])
        blocks = digests[::block]
        seen = np.lib.stride_tricks.sliding_window_view(ahead, high - low + 1)[::block][:len(blocks)]
        row, column = np.nonzero(seen == blocks[:, None])
        begin, period = row * block, column + low
        while len(begin):
            # Squares inside a known run whose period divides theirs belong to it.
            new = (reach[begin] < begin + period + block) | (period % steps[begin] != 0)
            begin, period = begin[new], period[new]
            if not len(begin):
                break
            now = int(period.min())
            same = period == now
            squares, at = begin[same] + now, 0
            while at < len(squares):
                start, end = _followed(words, int(squares[at]), now)
                start -= now
                found.append((start, end, now))
                if end - start >= max(min_length, 2 * now):
                    better = (reach[start:end] < end) | ((reach[start:end] == end) & (steps[start:end] > now))
                    reach[start:end][better], steps[start:end][better] = end, now
                at = max(at + 1, int(np.searchsorted(squares, end - block, "right")))
            begin, period = begin[~same], period[~same]
    runs: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        if end - start >= max(min_length, 2 * period):
            runs[start, end] = min(period, runs.get((start, end), period))
    return np.array(sorted((start, end - start, period) for (start, end), period in runs.items()), np.int64).reshape(-1, 3)


def _search(ids: pa.Array, texts: pa.Array, min_length: int) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.greater(pc.binary_length(split.values), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy()]
    values = split.values.filter(pa.array(filled))
    n_words = np.diff(ends)
    document = np.repeat(np.arange(len(ids)), n_words)
    # One stream of all documents; each is followed by a word that occurs nowhere else.
    stream = np.empty(len(values) + len(ids), np.int64)
    places = np.arange(len(values)) + document
    stream[places] = values.dictionary_encode().indices.to_numpy()
    stream[ends[1:] + np.arange(len(ids))] = -1 - np.arange(len(ids))
    runs = find_runs(stream, min_length, int(n_words.max(initial=0)))

    first = ends[:-1] + np.arange(len(ids))
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    again = np.zeros(len(stream) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(again)[places] == 0
    kept_ends = np.concatenate([[0], np.cumsum(kept)])[ends]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), values.filter(pa.array(kept))), " ")

    rows = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
    run_ends = np.searchsorted(owner, np.arange(len(ids) + 1))
    return pa.record_batch({
        "doc_id": ids, "n_words": pa.array(n_words, pa.int64()),
        "runs": pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), rows), "collapsed": collapsed,
    })


def _pieces(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ids):
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + PIECE_BYTES, "right")))
            yield _search(ids[start:stop], texts[start:stop], min_length)
            start = stop


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The runs of each row of ``docs``, and its text without the repetitions.

    Returns ``doc_id``, ``n_words``, ``runs`` (by start, then period; words are
    numbered from 0) and ``collapsed``: the words, joined by single spaces, that
    no run holds after its first period.  Words are separated by ASCII white
    space.  A run has at least ``min_length`` words and two periods; ``period``
    is the smallest one.

    Each row is handled on its own: a NULL or blank text has no words, no runs
    and an empty ``collapsed``; repeated rows give repeated results, and an empty
    table an empty one.  Other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(lambda batches: _pieces(batches, min_length), f"doc_id {kind}, {FOUND}")
