"""Languages of a text as a mixture, estimated from its letter trigrams.

Each learned language is a distribution over hashed byte trigrams.  A text is
a mixture of languages; expectation-maximisation estimates their shares.  A
language stays in the mixture only if the likelihood it adds outweighs a
penalty, so a few foreign words don't make a text bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Trigram buckets of a language; the model has this many numbers for each.
BUCKETS = 1 << 14
#: Bytes of a text counted at a time.
BLOCK_BYTES = 1 << 20
#: Likelihood that a further language must add, as a share of a text's trigrams.
PENALTY = 0.02
UNDETERMINED = "und"

_bytes = np.arange(256)
#: Letters keep their byte; everything else in ASCII is a gap.
_FOLDED = np.where((_bytes >= 128) | ((_bytes >= 97) & (_bytes <= 122)), _bytes, 32).astype(np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's trigrams occur in the whole text."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data) - 2, BLOCK_BYTES):
        b = _FOLDED[data[start : start + BLOCK_BYTES + 2]]
        grams = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        # A trigram around a gap says nothing; one that begins or ends a word does.
        grams = grams[b[1:-1] != 32] * np.uint32(2654435761)
        counts += np.bincount(grams >> np.uint32(18), minlength=BUCKETS)
    return counts


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of each trigram bucket.

    Learns from all rows of ``labelled`` with a ``text`` and a ``lang``.  Only
    sums by language and bucket come to the driver, whatever the row count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang"))):
                sums[lang] = sums.get(lang, 0) + trigram_counts(text)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "bucket": pa.array(at), "n": pa.array(total[at])})

    rows = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(count, "lang string, bucket long, n long")
    sums = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums.column("lang").to_pylist()))
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, ([place[x] for x in sums.column("lang").to_pylist()], sums.column("bucket").to_numpy()), sums.column("n").to_numpy())
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)) if languages else counts


def _mixture(likelihood: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages in the columns, and the log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    total = n.sum()
    for _ in range(40):
        mixed = likelihood @ share
        new = share * ((n / mixed) @ likelihood) / total
        done = np.abs(new - share).max() < 1e-3
        share = new
        if done:
            break
    return share, float(n @ np.log(likelihood @ share))


def detect(text: str | None, languages: list[str], model: np.ndarray) -> tuple[str, float, list[str]]:
    """The main language of a text, its share, and all its languages.

    A text without letters, NULL, or a model without languages gives ``und``
    with share 0.  Equal shares go to the language first in the alphabet.
    """
    if not languages or not text or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, []
    counts = trigram_counts(text)
    at = np.flatnonzero(counts)
    n = counts[at].astype(float)
    logs = model[:, at].T
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True)) + 1e-12
    share, _ = _mixture(likelihood, n)
    ranked = np.argsort(-share, kind="stable")
    chosen, best = ranked[:1], float(n @ np.log(likelihood[:, ranked[0]]))
    shares = np.ones(1)
    for k in range(2, len(ranked) + 1):
        if share[ranked[k - 1]] < PENALTY:
            break
        more, value = _mixture(likelihood[:, ranked[:k]], n)
        if value - best <= np.log(n.sum() + 1) / 2 + PENALTY * n.sum():
            break
        chosen, best, shares = ranked[:k], value, more
    top = int(np.argmax(shares))
    return languages[chosen[top]], float(min(1.0, shares[top])), [languages[i] for i in chosen]


def detect_languages(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages``, from its texts.

    Columns of these names that ``docs`` already has are replaced.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    names = [*docs.columns, "lang_pred", "score", "languages"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [detect(t, languages, model) for t in batch.column("text").to_pylist()]
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names)

    added = StructType.fromDDL("lang_pred string, score double, languages array<string>")
    schema = StructType(docs.schema.fields + added.fields)
    return docs.mapInArrow(run, schema)


def with_known_language(docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose text has a language, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [detect(t, languages, model)[0] != UNDETERMINED for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
