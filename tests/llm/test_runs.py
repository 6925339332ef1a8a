"""Periodic runs against a search of every period; all texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventlab.llm import runs


def searched(words: list, min_length: int) -> list[tuple]:
    """All runs, by following every period through the whole text."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = period
        for at in range(period, len(words) + 1):
            if at == len(words) or words[at] != words[at - period]:
                if at - start + period >= max(min_length, 2 * period):
                    found.setdefault((start - period, at), period)
                start = at + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_search_of_every_period():
    draw = np.random.default_rng(1)
    for case in range(1500):
        words = draw.integers(0, draw.integers(1, 5), draw.integers(0, 130))
        if case % 3 == 0 and len(words) > 20:
            start, period = draw.integers(0, len(words) // 3), draw.integers(1, len(words) // 2)
            words = np.concatenate([words[:start], np.resize(words[start:start + period], len(words) - start)])
        for min_length in (2, 12):
            assert [tuple(r) for r in runs.find_runs(words, min_length).tolist()] == searched(words.tolist(), min_length)


def test_long_loops_are_one_run():
    assert runs.find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    assert runs.find_runs(np.tile(np.arange(3000), 40)).tolist() == [[0, 120_000, 3000]]


def test_texts_lose_their_repetitions(spark, monkeypatch):
    monkeypatch.setattr(runs, "PIECE_BYTES", 300)
    loop = "Home\tNews  Sport \n" * 6
    texts = [None, "", " \x0b ", "one two", "before " + loop + "after", loop, loop, "la " * 11, "la " * 12, "é x y " * 7]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("taken"))
    found = {r.doc_id: r for r in runs.periodic_runs(rows).collect()}
    assert len(found) == len(texts)
    assert all(found[i].n_words == 0 and found[i].runs == [] and found[i].collapsed == "" for i in (0, 1, 2))
    assert [tuple(r) for r in found[4].runs] == [(1, 18, 3)] and found[4].collapsed == "before Home News Sport after"
    assert found[5][1:] == found[6][1:] and found[5].collapsed == "Home News Sport"
    assert found[7].runs == [] and found[8].collapsed == "la" and found[9].collapsed == "é x y"
    assert runs.periodic_runs(rows.limit(0)).count() == 0
