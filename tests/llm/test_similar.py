"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from eventlab.llm import similar
from eventlab.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id long"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low = min(group[a], group[b])
                    changed |= group[a] != low or group[b] != low
                    group[a] = group[b] = low
    return {i: (len(s), group[i]) for i, s in sets.items()}


def made_texts():
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefgh", k=5))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n ", "one", "One", "one two three", "one two three\t", "x" * 30_000]
    for length in (4, 5, 9, 14, 30, 60, 120, 400, 2500):
        base = [word() for _ in range(length)]
        texts += [" ".join(base), " ".join(base).upper(), "\n".join(base), " ".join([*base, *passage])]
        for edits in (1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(max(1, edits * length // 250)):
                copy[r.randrange(length)] = word()
            texts.append(" ".join(copy))
            texts.append(" ".join(base[: length - length * edits // 50]))
    r.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_texts()
    rows = spark.createDataFrame([(i, t, 7) for i, t in texts], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(rows).collect()}
    assert found == brute_force(texts)
    kept = {r.doc_id for r in similar.without_near_copies(rows).collect()}
    assert kept == {i for i, (_, group) in found.items() if i == group}


def test_blocks_give_the_same_groups(spark, monkeypatch):
    texts = made_texts()
    rows = spark.createDataFrame([(i, t, 7) for i, t in texts], SCHEMA)
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 300)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(rows).collect()}
    assert found == brute_force(texts)


def test_repeated_and_missing_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    rows = spark.createDataFrame([(1, text, 0), (1, "other words than those of the first row", 0), (2, text, 0), (None, text, 0), (None, text, 0)], SCHEMA)
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in similar.similar_groups(rows).collect())
    assert found == [(-1, -1), (-1, -1), (1, 1), (1, 1), (2, 1)]
    assert similar.similar_groups(rows.limit(0)).count() == 0


@pytest.mark.parametrize("size", [6, 30, 80, 300, 900])
def test_barely_similar_sets_share_a_key_and_have_like_sketches(size):
    r = np.random.default_rng(size)
    own = 2 * size // 9 // 2
    for _ in range(300):
        values = r.integers(0, 2**64, size + own, dtype=np.uint64)
        (keys_a, sketch_a), (keys_b, sketch_b) = (similar.class_keys(np.sort(v)) for v in (values[:size], values[own:]))
        shared, a, b = np.intersect1d(keys_a, keys_b, return_indices=True)
        apart = np.bitwise_count(sketch_a[:, a] ^ sketch_b[:, b]).sum(axis=0)
        assert (apart <= np.where(shared & np.uint64(1), similar._most_apart(True, 80), similar._most_apart(False, 80))).any()


@pytest.mark.parametrize("size", [15, 60, 110])
def test_texts_that_share_one_passage_are_not_neighbours(size):
    """Made-up texts of which half the words are common to all."""
    r = random.Random(size)
    words = lambda n: ["".join(r.choices("abcdefgh", k=5)) for _ in range(n)]
    passage = words(size // 2 + 4)
    texts = [" ".join(passage + words(size - size // 2)) for _ in range(400)]
    dealt = pa.Table.from_batches(similar._deal(iter([pa.record_batch({"text": texts})]), 80)).sort_by([("class_key", "ascending"), ("set_key", "ascending")])
    pairs = pa.Table.from_batches(similar._meet(dealt.combine_chunks().to_batches(), 80))
    assert len({(a, b) for a, b in zip(*(c.to_pylist() for c in pairs.columns)) if a != b}) < 40


@pytest.mark.parametrize("size, percent", [(70_000, 80), (200_000, 80), (400_000, 90), (1_000_000, 80), (1_000_000, 95)])
def test_very_large_similar_sets_share_a_key(size, percent):
    r = np.random.default_rng(size)
    own = size * (100 - percent) // (100 + percent)
    for _ in range(3):
        values = r.integers(0, 2**64, size + own, dtype=np.uint64)
        (keys_a, _), (keys_b, _) = (similar.class_keys(np.sort(v)) for v in (values[:size], values[own:]))
        assert len(np.intersect1d(keys_a, keys_b))


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (-3, -3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, -3: -3}
