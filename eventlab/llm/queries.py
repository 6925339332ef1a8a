"""Ready-to-run corpus jobs over a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns a
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlab.llm import decontaminate, html_text, kneser_ney, language, metric_tree, mixing, sharding, similar, tokens
from eventlab.session import work_folder

SHARDS = 40
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 1024
#: Words of the longest n-grams that tell how likely a text is.
MODEL_ORDER = 2
#: Share of all tokens that each domain of a mixed corpus gets.
DOMAIN_TARGETS = {"good": 0.88, "poor": 0.1, "toxic": 0.02}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into shards with near-equal bytes, so that training
    workers finish together."""
    index = sharding.shard_index(_table(spark, data_dir, "documents"), SHARDS, f"{work_folder(spark, 'slot-map')}/store")
    return index.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are copies or near copies of each other."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def learned_languages(spark: SparkSession, data_dir: str) -> tuple:
    """A language model from two thirds of the labelled documents."""
    docs = _table(spark, data_dir, "documents")
    return language.learn_languages(docs.where(~held_out()))


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tell the language of every document from its text alone."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = language.detect_languages(docs, *learned_languages(spark, data_dir))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain items of the benchmark."""
    return decontaminate.find_test_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _table(spark, data_dir, "labels")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that the domains meet their targets."""
    return mixing.fit_rates(_table(spark, data_dir, "documents"), labelled_domains(spark, data_dir), DOMAIN_TARGETS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document, and flag those too long to be read at once."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = tokens.count_tokens(_table(spark, data_dir, "documents"), tokenizer, f"{work_folder(spark, 'token-cache')}/counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one."""
    table = _table(spark, data_dir, "embeddings")
    table = table.where(metric_tree.usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), metric_tree.scaled(F.col("embedding")).alias("vector"))
    return metric_tree.top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = kneser_ney.learn(docs.where(~held_out), work_folder(spark, "language-model"), MODEL_ORDER)
    train_tokens = model.totals.get("words", [0, 0])[1]
    return kneser_ney.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score", "perplexity",
    )
