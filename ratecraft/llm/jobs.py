"""The document operators applied to a folder of tables.

Every job is a function of (spark, data_dir), reads whole tables and returns one
row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import read_documents
from ratecraft.llm.language import identify_languages, learn_languages
from ratecraft.llm.line_dedup import remove_shared_lines
from ratecraft.llm.main_text import extract_main_text
from ratecraft.llm.mixing import mix_sources
from ratecraft.llm.quality import judge_quality
from ratecraft.llm.repeats import remove_repeats
from ratecraft.llm.sentence_pieces import encode_documents
from ratecraft.llm.shards import shard_documents
from ratecraft.llm.simhash import simhash_near_duplicates
from ratecraft.llm.token_counts import token_counts
from ratecraft.sources.tables import table_path


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed quarter of the documents, by id, that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses to earlier ones, and a checksum of the rest."""
    return remove_shared_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = read_documents(spark, data_dir)
    languages = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, languages).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as checksums."""
    encoded = encode_documents(read_documents(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mix_sources(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass quality rules fitted to the labels."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return judge_quality(read_documents(spark, data_dir), labels)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_near_duplicates(read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards."""
    return shard_documents(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document loses as repeated passages, and a checksum of the rest."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a byte-level BPE vocabulary."""
    return token_counts(read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
