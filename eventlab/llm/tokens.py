"""Token counts with a digest cache.

A count depends only on the text and on the tokenizer's file.  Counts are
stored under the digests of both, so each distinct text is encoded once,
however often and in however many runs it appears.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlab.llm.tables import written

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"
#: Counted pieces of text that a worker remembers, and their largest length:
#: where words have no spaces between them, a piece can be a whole text.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64
#: Between a character that is no white space and a space.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= )")


def _piecewise(config: dict) -> bool:
    """Whether the tokenizer always splits between a word and a space."""
    split = config.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return bool(plain) and not config.get("normalizer") and not config.get("truncation") and not config.get("padding")


def _json_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encoded(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    config = json.loads(model)
    if not _piecewise(config):
        return encoded
    special = [t["content"] for t in config.get("added_tokens") or []]
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        totals = []
        for text in texts:
            if any(s in text for s in special):
                totals += encoded([text])
                continue
            pieces = _BEFORE_WORD.split(text)
            long = [p for p in pieces if len(p) > REMEMBERED_LENGTH]
            if long:
                pieces = [p for p in pieces if len(p) <= REMEMBERED_LENGTH]
            if new := [p for p in set(pieces) if p not in known]:
                if len(known) > REMEMBERED:
                    known.clear()
                    new = list(set(pieces))
                known.update(zip(new, encoded(new)))
            totals.append(sum(map(known.__getitem__, pieces)) + sum(encoded(long)))
        return totals

    return count


def _model_counter(model: bytes) -> Callable[[list[str]], list[int]]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, kind: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    count = (_json_counter if kind == ".json" else _model_counter)(model)
    for batch in batches:
        n_tokens = count(batch.column("text").to_pylist())
        yield pa.record_batch({"content_digest": batch.column("content_digest"), "n_tokens": pa.array(n_tokens, pa.int64())})


def read_cache(spark, cache: str) -> DataFrame:
    """The stored counts; an empty table if there are none yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row of ``docs``.

    ``tokenizer`` is the path of a ``tokenizers`` (.json) or ``sentencepiece``
    (.model) file that the driver can read; ``cache`` a folder on shared
    storage.  A NULL text counts as an empty one.  No begin, end or other
    special tokens are added, and no text is cut.  A run that breaks off
    leaves the cache usable: repeated entries of a digest are equal.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        model = file.read()
    version, kind = hashlib.sha256(model).hexdigest(), os.path.splitext(tokenizer)[1]

    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content_digest"))
    measured = written(texts.select("doc_id", "content_digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")

    def stored() -> DataFrame:
        own = read_cache(spark, cache).where(F.col("tokenizer_digest") == version)
        return own.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for all rows with its text; only its text moves to be encoded.
    missing = measured.groupBy("content_digest").agg(F.min("doc_id").alias("doc_id")).join(stored(), "content_digest", "left_anti")
    missing = missing.withColumnRenamed("content_digest", "wanted").withColumnRenamed("doc_id", "holder").hint("shuffle_hash")
    chosen = texts.join(missing, (F.col("content_digest") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    counted = chosen.select("text", "content_digest").mapInArrow(lambda rows: _encode(rows, model, kind), "content_digest binary, n_tokens long")
    counted.select("content_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    # Written first, the counts leave Spark free to split the join of a text that many rows share.
    return measured.join(written(stored(), "counts"), "content_digest").select("doc_id", "n_bytes", "n_tokens")
