"""Shared DataFrame fixtures for the corpus operator tests."""

import pytest

from lendscope.llm.queries import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents with extra columns that collide with the operators' internal column names."""
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    """Return an empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture
def sample_docs(spark, sample_dir):
    """Return the sample corpus."""
    return read_corpus_table(spark, sample_dir)
