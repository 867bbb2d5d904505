"""Fixtures for the corpus operator tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_books) -> list[dict]:
    """Load the 1,000 documents in the sample dataset."""
    return pq.read_table(Path(sample_books) / "documents.parquet").to_pylist()
