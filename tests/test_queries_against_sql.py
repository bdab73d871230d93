"""Tests that approximate queries return no rows for empty input tables."""

import re

import pytest

from tests.expected import APPROXIMATE_QUERIES, QUERIES


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_tables(spark, empty_extract, name):
    assert QUERIES[name](spark, empty_extract).collect() == []
