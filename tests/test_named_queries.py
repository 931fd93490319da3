"""Test every named query that has an exact result against reference SQL or a brute-force version."""

import duckdb
import pytest

from runledger.catalog import get_named_queries, get_reference_sql
from tests.brute_force import ExpectedResults
from tests.odd_tables import SCHEMAS
from tests.support import assert_same_rows

QUERIES = get_named_queries()
SQL_STATEMENTS = get_reference_sql()
BRUTE_FORCE_QUERIES = [name for name in QUERIES if hasattr(ExpectedResults, name)]

# These queries have no single correct result, so they are covered by dedicated tests.
PROPERTY_TESTED_QUERIES = {
    "approx_distinct_runs",
    "approx_duration_quantiles",
    "approx_heavy_runs",
    "cluster_workflow_profiles",
    "forecast_factory_load",
    "group_error_causes",
    "missed_schedule_firings",
    "predict_activity_duration",
    "predict_run_failure",
}


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def expected(data_dir):
    return ExpectedResults(data_dir)


def test_every_query_has_test_coverage():
    assert set(QUERIES) == {
        *SQL_STATEMENTS,
        *BRUTE_FORCE_QUERIES,
        *PROPERTY_TESTED_QUERIES,
    }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_reference_sql(spark, data_dir, duck, name):
    relation = duck.sql(SQL_STATEMENTS[name])
    column_names = relation.columns
    expected_rows = [dict(zip(column_names, row)) for row in relation.fetchall()]
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == column_names
    assert_same_rows(result_df, expected_rows)


@pytest.mark.parametrize("name", BRUTE_FORCE_QUERIES)
def test_matches_brute_force(spark, data_dir, expected, name):
    assert_same_rows(QUERIES[name](spark, data_dir), list(getattr(expected, name)()))
