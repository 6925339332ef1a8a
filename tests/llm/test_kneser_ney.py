"""The language model against plain Kneser-Ney sums; all texts are made up."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlab.llm import kneser_ney
from eventlab.session import work_folder

DOCS = "doc_id long, text string"


def words_of(text: str | None, order: int) -> tuple:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return ("<",) * (order - 1) + tuple(lower.split()) + (">",)


def plain_model(texts: list, order: int):
    """A function (context, word) -> probability, straight from the definition."""
    grams = {n: Counter() for n in range(1, order + 1)}
    for text in texts:
        words = words_of(text, order)
        grams[order].update(words[i - order + 1:i + 1] for i in range(order - 1, len(words)))
    for n in range(order - 1, 0, -1):
        grams[n].update(g[1:] for g in grams[n + 1])
    discounts, contexts = {}, {n: defaultdict(list) for n in grams}
    for n, counts in grams.items():
        t = Counter(counts.values())
        y = t[1] / (t[1] + 2 * t[2]) if t[1] else 0
        d = [k - (k + 1) * y * t[k + 1] / t[k] for k in (1, 2, 3)] if t[1] and t[2] and t[3] else [0.5, 1, 1.5]
        discounts[n] = [0] + [min(max(x, 0.01), k) for k, x in enumerate(d, 1)]
        for gram, count in counts.items():
            contexts[n][gram[:-1]].append(count)
    vocabulary = len(grams[1])

    def probability(context: tuple, word: str) -> float:
        p = 1 / (vocabulary + 1)
        for n in range(1, order + 1):
            history = context[len(context) - n + 1:]
            if counts := contexts[n].get(history):
                own = grams[n][history + (word,)]
                p = (own - discounts[n][min(own, 3)] + sum(discounts[n][min(c, 3)] for c in counts) * p) / sum(counts)
        return p

    return probability, [g[0] for g in grams[1]]


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_plain_sums(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "PIECE_BYTES", 2000)
    monkeypatch.setattr(kneser_ney, "BUCKET_BYTES", 3000)
    draw = np.random.default_rng(order)
    texts = [" ".join(f"W{int(x)}" for x in draw.zipf(1.4, draw.integers(0, 60)) if x < 90) for _ in range(120)]
    texts += ["same old words again"] * 30 + [None, "", " \t\x0b", "Été à la mer"]
    learned = spark.createDataFrame(list(enumerate(texts)), DOCS)
    model = kneser_ney.learn(learned, work_folder(spark, "model"), order)
    probability, vocabulary = plain_model(texts, order)
    assert sum(probability(("<",) * (order - 1), w) for w in [*vocabulary, "unknown"]) == pytest.approx(1)

    asked = texts + ["never seen words", "w1 w2 never w1", "éTÉ"]
    rows = spark.createDataFrame(list(enumerate(asked)), DOCS).withColumn("score", F.lit("taken"))
    found = {r.doc_id: r for r in kneser_ney.score(rows, model).collect()}
    assert len(found) == len(asked)
    for i, text in enumerate(asked):
        words = words_of(text, order)
        places = range(order - 1, len(words))
        expected = sum(math.log10(probability(words[p - order + 1:p], words[p])) for p in places)
        assert found[i].score == pytest.approx(expected, rel=1e-9), text
        assert found[i].n_tokens == len(places) and found[i].n_known == sum(words[p] in vocabulary for p in places)
        assert found[i].perplexity == pytest.approx(10 ** (-expected / len(places)))


def test_odd_corpora(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], DOCS)
    model = kneser_ney.learn(docs.limit(0), work_folder(spark, "model"))
    assert [r.score for r in kneser_ney.score(docs, model).collect()] == [0, 0]
    assert kneser_ney.score(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        kneser_ney.learn(docs, "store://folder")
