"""Fixtures for small document DataFrames and the sample documents as Python values."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_ROWS, CONFLICTING_COLUMN_NAMES


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame from texts, with ``doc_id`` starting at 0."""
    return lambda texts: table("doc_id long, text string", list(enumerate(texts)))


@pytest.fixture
def awkward(table):
    """Return edge-case rows with extra columns whose names collide with the operators' own."""
    extra_columns = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)
    rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in EDGE_CASE_ROWS]
    return table(f"doc_id long, text string, lang string, {extra_columns}", rows)


@pytest.fixture
def no_documents(awkward):
    return awkward.limit(0)


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the sample documents keyed by ``doc_id``."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row | {"text": row["text"] or ""} for row in rows}
