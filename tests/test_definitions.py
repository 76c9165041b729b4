"""Check that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from finpanel import definitions
from finpanel.catalog import all_queries
from finpanel.operators.skew import MIN_HOT_ROWS_SETTING
from tests.support import (
    QueryResults,
    assert_same_rows,
    run_sql,
    settings,
    collect_tuples,
)

QUERIES_WITH_DEFINITIONS = sorted(definitions.names() & all_queries().keys())

# Force large-scale plans on the edge-case tables: split hot keys and disable auto-broadcast joins.
LARGE_DATA_CONF = {
    MIN_HOT_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def results(request, spark, any_dir, awkward_dir):
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with settings(spark, LARGE_DATA_CONF if any_dir == awkward_dir else {}):
        return QueryResults(spark, any_dir, query_names)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(results, name):
    actual = results[name]
    expected = run_sql(results.data_dir, definitions.sql(name))
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
