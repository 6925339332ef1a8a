"""Document rates that bring a corpus to target shares of its domains.

Domains are soft: a classifier learned from a labelled table gives each
document a probability for each domain.  Least squares then finds rates, how
often each document is to be used, with which the expected tokens of each
domain match the targets.  Everything runs on column expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlab.llm.tables import free_name, written

#: Labelled documents that the classifier learns from, at most.
LABELLED = 5000
#: How far a word's counts must be from chance for the classifier to look for it: with
#: three domains, one of 100,000 words that tell nothing gets there.
TELLING = 23.0
#: Labelled documents that must hold such a word.
LEAST_SEEN = 5
#: How strongly the words' weights are drawn towards 0.
SHRINK = 1.0
#: Share of all tokens by which a domain may miss its target.
TOLERANCE = 0.002
#: Change of all domains' shares in a round that counts as none.
STILL = TOLERANCE / 20

_log = logging.getLogger(__name__)


def words() -> Column:
    """Lower-case words of the text; signs that follow a letter are a word too."""
    return F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+|(?<=\p{L})(?=[^\p{L}\s])")


def _regression(held: np.ndarray, own: np.ndarray, domains: int) -> np.ndarray:
    """Weights of a softmax regression: a row for the start, then one for each word.

    Words are weighed together, so many that tell little don't add up to a
    wrong verdict, and the probabilities match the domains' real shares.
    Each step goes to the minimum of a parabola above the loss, which always
    leads downwards.
    """
    x = np.column_stack((np.ones(len(held)), held))
    shrink = np.full((x.shape[1], 1), SHRINK)
    shrink[0] = 1e-3
    inverse = np.linalg.inv(x.T @ x / 2 + np.diag(shrink[:, 0]))
    weights, step = np.zeros((x.shape[1], domains)), np.ones(1)
    while np.abs(step).max() > 1e-4:
        sums = x @ weights
        parts = np.exp(sums - sums.max(axis=1, keepdims=True))
        parts /= parts.sum(axis=1, keepdims=True)
        step = inverse @ (x.T @ (parts - np.eye(domains)[own]) + shrink * weights)
        weights -= step
    return weights


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[list[float], dict[str, list[float]]]:
    """Score of each domain before any word, and what each telling word adds.

    ``labelled`` has ``doc_id`` and ``domain``.  Learns from at most
    ``LABELLED`` of its rows, drawn by a hash of the id.  A domain without
    rows counts as rare.
    """
    own = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    sample = own.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(LABELLED)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = written(texts.select("domain", F.array_distinct(words()).alias("words")), "labelled-texts")
    sizes = {r.domain: r["count"] for r in texts.groupBy("domain").count().collect()}
    n = [sizes.get(d, 0) + 1 for d in domains]
    held = [F.count(F.when(F.col("domain") == d, 1)) for d in domains]
    seen = texts.select("domain", F.explode("words").alias("word")).where("word <> ''").groupBy("word").agg(
        F.count("*").alias("all"), *(h.alias(f"n{k}") for k, h in enumerate(held))
    )
    # How far the word's counts are from those of a word that tells nothing.
    expected = [F.col("all") * size / sum(n) for size in n]
    surprise = sum((F.pow(F.col(f"n{k}") - e, 2) / (e + 1) for k, e in enumerate(expected)), F.lit(0.0))
    telling = seen.where((F.col("all") >= LEAST_SEEN) & (surprise >= TELLING)).orderBy("word").collect()
    places = {row.word: i for i, row in enumerate(telling)}
    found = F.array_sort(F.array_intersect("words", F.array(*map(F.lit, places)).cast("array<string>")))
    rows = sorted((domains.index(r.domain), r.words) for r in texts.select("domain", found.alias("words")).collect())
    rows += [(k, []) for k in range(len(domains))]  # so that no domain is impossible
    x = np.zeros((len(rows), len(places)))
    for i, (_, own_words) in enumerate(rows):
        x[i, [places[w] for w in own_words]] = 1
    start, *weights = _regression(x, np.array([k for k, _ in rows]), len(domains)).tolist()
    return start, dict(zip(places, weights))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which a row computes once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda s, x: s + x)


def domain_scores(start: list[float], weights: dict[str, list[float]]) -> Column:
    """Number of words (``n_tokens``) and probability of each domain
    (``posteriors``) of a row's text."""
    base = F.array(*map(F.lit, start))

    def logs(found: Column) -> Column:
        if not weights:
            return base
        table = F.create_map(*(c for word, w in weights.items() for c in (F.lit(word), F.array(*map(F.lit, w)))))
        telling = F.array_intersect(found, F.array(*map(F.lit, weights)))
        return F.aggregate(telling, base, lambda sums, word: F.zip_with(sums, table[word], lambda a, b: a + b))

    def posteriors(sums: Column) -> Column:
        raised = _let(F.array_max(sums), lambda top: F.transform(sums, lambda x: F.exp(x - top)))
        return _let(raised, lambda parts: _let(_total(parts), lambda all_: F.transform(parts, lambda x: x / all_)))

    return _let(words(), lambda found: F.struct(
        F.size(F.filter(found, lambda w: w != "")).cast("long").alias("n_tokens"),
        _let(logs(found), posteriors).alias("posteriors"),
    ))


def _rate(posteriors: Column, steps: list[list[float]]) -> Column:
    """The rate after ``steps``: from 1, each step moves it along the
    document's posteriors and back to 0 where it got negative."""
    if not steps:
        return F.lit(1.0)
    taken = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    return _let(posteriors, lambda own: F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - _total(F.zip_with(own, step, lambda p, s: p * s))
    )))


def _fit_steps(scored: DataFrame, targets: dict[str, float]) -> tuple[list[list[float]], float]:
    """Steps of the projected gradient that lead to the targets, and the
    greatest share of all tokens by which a domain still misses its own.

    Each round sums the expected tokens of each domain over all documents and
    keeps only these sums.  The squared misses are weighted by how much the
    domains overlap, so small and similar domains converge as fast as others.
    """
    own, domains = F.col("posteriors"), range(len(targets))
    goal = np.array(list(targets.values()))

    def shares(weights: list[Column]) -> np.ndarray:
        row = scored.agg(F.sum("n_tokens"), *(F.sum(w * F.col("n_tokens")) for w in weights)).first()
        return np.array([x or 0.0 for x in row[1:]]) / (row[0] or 1)

    def missed(steps: list[list[float]]) -> np.ndarray:
        rate = _rate(own, steps)
        return shares([rate * own[k] for k in domains]) - goal

    miss, steps = missed([]), []
    scale = 1 / np.sqrt(np.maximum(miss + goal, 1e-6))
    overlap = shares([own[j] * own[k] for j in domains for k in domains]).reshape(len(goal), len(goal))
    # Domains that no document tells apart are moved together.
    weights = 1.5 * np.linalg.pinv(overlap * np.outer(scale, scale), rcond=1e-3, hermitian=True) * np.outer(scale, scale)
    change = np.inf
    while np.abs(miss).max() > TOLERANCE and change > STILL:
        steps.append((weights @ miss).tolist())
        before, miss = miss, missed(steps)
        change = np.abs(miss - before).max()
    return steps, float(np.abs(miss).max())


def _scored(docs: DataFrame, start: list[float], weights: dict[str, list[float]]) -> DataFrame:
    return written(docs.select("doc_id", domain_scores(start, weights).alias("scores")).select("doc_id", "scores.*"), "domain-posteriors")


def fit_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``target_miss`` of each document.

    ``targets`` gives each domain its share of all tokens.  Rates start at 1
    and are never negative.  Rounds end when every domain is within
    ``TOLERANCE`` of its target, or when they change nothing any more, as with
    a domain that no document belongs to.  ``target_miss``, the same in all
    rows, is the share of all tokens by which the worst domain misses then.  A
    document without text has no tokens, and the rate of a text without telling words.
    """
    scored = _scored(docs, *learn_domains(docs, labelled, list(targets)))
    steps, miss = _fit_steps(scored, targets)
    return scored.withColumn("rate", _rate(F.col("posteriors"), steps)).withColumn("target_miss", F.lit(miss))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with each row as often as its rate says; see :func:`fit_rates`.

    The whole part of a rate gives that many copies.  A hash of the row
    decides on one more, with the chance that the rest gives.  A warning is
    logged if the documents can't meet the targets.
    """
    model = learn_domains(docs, labelled, list(targets))
    steps, miss = _fit_steps(_scored(docs, *model), targets)
    if miss > TOLERANCE:
        _log.warning("a domain misses its target by %.4f of all tokens", miss)
    name = free_name(docs, "mixing")
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    copies = F.floor(_rate(domain_scores(*model)["posteriors"], steps) + 1 - chance).cast("int")
    # array_repeat() gives an empty array for 0 copies, and explode() then no row.
    return docs.withColumn(name, F.explode(F.array_repeat(F.lit(1), copies))).select(docs.columns)
