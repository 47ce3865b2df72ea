"""Fixtures for edge-case and empty document DataFrames."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture
def odd_docs(spark):
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_documents_df(spark, [])
