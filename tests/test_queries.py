"""Tests that catalog queries match their reference SQL on sample and edge-case tables, and handle empty tables."""

import pytest

from gustline.operators.timeline import MIN_SLICE_ROWS_SETTING
from gustline.plans.catalog import discover_queries
from tests.comparing import assert_same_rows, assert_same_table, run_sql
from tests.rows import write_tables
from tests.running import run_cases_concurrently

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    return run_cases_concurrently(
        request,
        spark,
        "name",
        lambda session, name: QUERIES[name].run(session, small_dir),
    )


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    def run_query(session, name):
        session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
        return QUERIES[name].run(session, awkward_dir)

    return run_cases_concurrently(request, spark, "name", run_query)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return run_cases_concurrently(
        request,
        spark,
        "name",
        lambda session, name: QUERIES[name].run(session, empty_dir),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_sample_tables(on_sample_tables, small_dir, name):
    assert_same_table(
        on_sample_tables[name].result(), run_sql(QUERIES[name].sql, small_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_tables_with_skewed_devices_split(
    on_awkward_tables, awkward_dir, name
):
    expected = run_sql(QUERIES[name].sql, awkward_dir)
    assert expected.num_rows
    assert_same_table(on_awkward_tables[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_no_rows(on_empty_tables, name):
    rows = [tuple(row.values()) for row in on_empty_tables[name].result().to_pylist()]
    assert rows == (
        [(0, 0, None, None, None, None, None)] if name == "train_rain_model" else []
    )


@pytest.mark.parametrize(
    "other",
    [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (1, None)], [(1, 0.5)] * 3],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5), (1, 0.5)], other)
