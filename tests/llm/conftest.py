"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest

from floodgauge.llm.queries import load_corpus_table


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tiny_texts(spark, tiny_dir) -> dict[int, str]:
    return dict(
        load_corpus_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
