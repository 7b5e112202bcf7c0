"""Tests that each query with a DuckDB reference implementation returns identical results."""

from importlib.resources import files

import pytest

from tests.builders import Inbox, generate_dense_payments
from tests.compare import assert_tables_equal, run_duckdb_query
from tillwatch.plans.catalog import discover_queries

QUERIES_WITH_SQL = sorted(
    name
    for name in discover_queries()
    if files("tillwatch.plans.sql").joinpath(f"{name}.sql").is_file()
)
DENSITY_SENSITIVE_QUERIES = (
    "country_metrics",
    "gold_metrics",
    "hourly_summary",
    "late_arrival_profile",
    "merchant_fraud_ranking",
    "merchant_metrics",
    "review_queue",
    "rule_effectiveness",
    "stream_user_sessions",
    "user_spending_profile",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_data, name):
    expected = run_duckdb_query(name, small_data)
    assert expected.num_rows > 0
    assert_tables_equal(discover_queries()[name](spark, small_data), expected)


@pytest.mark.parametrize("name", DENSITY_SENSITIVE_QUERIES)
def test_query_matches_reference_sql_on_dense_payments_with_nulls_and_ties(
    spark, tmp_path, name
):
    inbox = Inbox(spark, tmp_path).deliver(generate_dense_payments(500, seed=8))
    assert_tables_equal(
        discover_queries()[name](spark, inbox.data_dir),
        run_duckdb_query(name, inbox.data_dir),
    )
