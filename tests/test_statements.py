"""Check query results against their reference SQL statements, where one exists."""

from concurrent.futures import Future

import pytest

from isotick.catalog import QUERIES
from isotick.statements import has_statement
from tests.comparing import assert_matches_statement, run_queries_concurrently

QUERIES_WITH_STATEMENTS = [name for name in QUERIES if has_statement(name)]


def compare_all(request, spark, archive_path: str) -> dict[str, Future]:
    return run_queries_concurrently(
        request,
        lambda name: assert_matches_statement(
            QUERIES[name](spark, archive_path), name, archive_path
        ),
    )


@pytest.fixture(scope="module")
def compared_on_samples(request, spark, small_archive):
    return compare_all(request, spark, small_archive)


@pytest.fixture(scope="module")
def compared_on_odd_rows(request, spark, odd_archive):
    return compare_all(request, spark, odd_archive)


@pytest.fixture(scope="module")
def run_on_empty_tables(request, spark, empty_archive):
    return run_queries_concurrently(
        request, lambda name: QUERIES[name](spark, empty_archive).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_sql_on_sample_data(compared_on_samples, name):
    compared_on_samples[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENTS)
def test_query_matches_sql_on_edge_cases(compared_on_odd_rows, name):
    row_count = compared_on_odd_rows[name].result()
    assert row_count > 0, "the odd rows give this query nothing to do"


@pytest.mark.parametrize(
    "name",
    [
        "price_load",
        "price_load_audit",
        "price_export_external_ids",
        "observation_country_enrich",
        "max_temperature_stream",
        "late_mapping_stream",
    ],
)
@pytest.mark.usefixtures("without_broadcasts")
def test_query_matches_sql_without_broadcast_joins(spark, odd_archive, name):
    assert_matches_statement(QUERIES[name](spark, odd_archive), name, odd_archive)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(run_on_empty_tables, name):
    assert run_on_empty_tables[name].result() == []
