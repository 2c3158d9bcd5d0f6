"""Fixtures for the sample corpus."""

from pathlib import Path

import pytest

from tests.support.compare import read_table


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir):
    return {row["doc_id"]: row["text"] for row in read_table(corpus_dir, "documents")}
