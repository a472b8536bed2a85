"""Helpers of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
