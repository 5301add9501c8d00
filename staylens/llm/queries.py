"""The corpus operations with production parameters, over the tables of a folder.

Each function reads ``<folder>/<table>.parquet`` whole and returns every row of
its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    chat, hash_ring, packing, page_text, quality_classifier, quality_rules, shingle_join, source_mixing,
    token_shards, url_filter, vector_search,
)
from staylens.sources.workspace import fresh_folder

BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_store_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids as keyed shards, and list them from the files."""
    path = fresh_folder(spark, "token-shards")
    token_shards.write_token_shards(_table(spark, folder, "documents"), path, default_tokenizer(), end_id=2)
    return token_shards.read_token_digests(spark, path)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return source_mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", vector_search.whole_components(F.col("embedding"), 1024).alias("vector"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the packed documents lies, with a checksum of its ids."""
    return packing.piece_digests(packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer()))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, as training text."""
    return chat.format_conversations(_table(spark, folder, "conversations"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the entry that decides."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-drop verdicts of the quality rules for each document."""
    return quality_rules.judge_documents(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality classifier's score of each document."""
    return quality_classifier.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page, and its length in characters."""
    extracted = page_text.extract_main_text(_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 40 near equal in bytes, and the slot of each document."""
    placed = hash_ring.shard_documents(_table(spark, folder, "documents"), 40)
    return placed.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))
