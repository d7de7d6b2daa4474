"""Shared builder of small tables for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(
        [(i, t, "en", "s", len(t or "")) for i, t in rows], DOCUMENTS)
