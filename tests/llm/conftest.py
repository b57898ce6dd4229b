"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import frame, read_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Return edge-case documents.

    Covers nulls in every column, empty and very long texts, duplicates and column name conflicts.
    """
    return with_conflicting_columns(
        frame(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return frame(spark, [], DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def sample_documents(medium_dir):
    return read_rows(medium_dir, "documents")


@pytest.fixture(scope="session")
def sample_quality(medium_dir):
    return {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
