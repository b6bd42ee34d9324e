"""Test that queries match their SQL definitions on sample, edge-case and empty data."""

import re

import pytest

from lendscope.catalog import named_queries, sql_definitions
from tests.event_log import recorded_work
from tests.support import assert_matches_definition

DEFINED_QUERIES = list(sql_definitions())


def assert_query_matches_definition(spark, query_name, data_dir):
    assert_matches_definition(
        named_queries()[query_name](spark, data_dir), query_name, data_dir
    )


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_on_sample_tables_without_cross_joins_or_rowwise_udfs(
    spark, event_dir, sample_dir, name
):
    with recorded_work(spark, event_dir) as event_log:
        assert_query_matches_definition(spark, name, sample_dir)
    nodes = list(event_log.plan_nodes())
    assert nodes
    assert [
        node
        for node in nodes
        if re.match("Cartesian|BroadcastNestedLoop|BatchEvalPython", node)
    ] == []


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_on_edge_case_tables_without_broadcasts(
    spark, awkward_dir, as_if_large, name
):
    assert_query_matches_definition(spark, name, awkward_dir)


@pytest.mark.parametrize("name", named_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in DEFINED_QUERIES:
        assert_query_matches_definition(spark, name, empty_dir)
    else:
        assert named_queries()[name](spark, empty_dir).count() == 0
