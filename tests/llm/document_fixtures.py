"""Fixtures of the tests over documents; test modules import them."""

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def build(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "s0")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture
def by_id():
    """Rows of a DataFrame by doc_id."""
    return lambda df: {r.doc_id: r for r in df.collect()}
