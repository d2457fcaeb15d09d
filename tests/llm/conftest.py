"""Small document tables for the corpus tests; all texts and credentials are made up."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table, with extra columns whose names operators might use themselves."""
    def build(texts, sources=("a", "b")):
        rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), -1, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
