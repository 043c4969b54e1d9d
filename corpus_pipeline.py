"""From raw documents to encoded training data, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a stage can be run anew alone and a lost executor costs only running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import DOCUMENT_COLUMNS, drop_repeated_rows, read_documents
from ratecraft.llm.jobs import tokenizer_path
from ratecraft.llm.language import keep_known_languages, learn_languages
from ratecraft.llm.line_dedup import remove_shared_lines
from ratecraft.llm.mixing import mixed_documents
from ratecraft.llm.sentence_pieces import encode_documents
from ratecraft.llm.simhash import drop_near_duplicates
from ratecraft.sources.storage import materialize


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts in none of the languages that the labels name."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return keep_known_languages(docs, learn_languages(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out blocks of lines that an earlier document has; ``n_chars`` follows the text."""
    docs = drop_repeated_rows(docs)
    rest = remove_shared_lines(docs).select("doc_id", "text")
    return (
        docs.select("doc_id", "lang", "source")
        .join(rest, "doc_id")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may occur twice."""
    return mixed_documents(drop_repeated_rows(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language identification", drop_unknown_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the result of the last."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
