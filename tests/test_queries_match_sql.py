"""Tests that each query with a reference SQL implementation returns the same result as that SQL."""

import pytest
from tests import awkward
from tests.building import Extract
from tests.comparing import assert_matches_sql
from tests.query_cases import QUERIES_WITH_SQL


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    return awkward.write_random_inputs(
        Extract(spark, str(tmp_path_factory.mktemp("awkward")))
    ).folder


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_folder, query):
    assert_matches_sql(
        query(spark, sample_folder), sample_folder, QUERIES_WITH_SQL[query]
    )
