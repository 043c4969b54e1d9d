"""Readers and small helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ratecraft.sources.tables import table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# ASCII white space separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of several equal rows.  Only if a ``doc_id`` repeats are whole rows compared."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    return docs.distinct()


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``max_bytes`` of text.

    The column is named ``text``.  A single longer text forms a slice alone.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).fill_null(0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
