"""Tests that compare each query's result with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.plans import catalog, sql, streams, tables
from tests.support import assert_same_table, run_sql, fetch_sql_rows, values

QUERIES = catalog()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield result futures for the selected tests. The queries are small, so they run concurrently."""

    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params
        for item in selected_tests
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, datasets, name, dataset):
    assert_same_table(
        results[name, dataset].result(),
        run_sql(datasets[dataset], SQL_STATEMENTS[name]),
    )


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, dataset):
    assert results[name, dataset].result().num_rows == 0


def test_compaction_preserves_stats_and_writes_one_file_per_partition(spark, datasets):
    compacted = tables.compact_curated_days(spark, datasets["awkward"]).toArrow()
    expected = run_sql(datasets["awkward"], tables.COMPACT_CURATED_DAYS_FIGURES_SQL)
    assert_same_table(compacted.select(expected.column_names), expected)
    assert max(compacted["files_before"].to_pylist()) == 3
    assert set(compacted["files_after"].to_pylist()) == {1}


def test_streaming_ingest_keeps_one_valid_row_per_event(spark, datasets):
    ingested_rows = values(streams.stream_ingest_json(spark, datasets["awkward"]))
    valid_rows = fetch_sql_rows(
        datasets["awkward"], f"FROM {sql.PARSED_LINES} WHERE {sql.IS_VALID}"
    )
    assert [row[:2] for row in ingested_rows] == sorted({row[:2] for row in valid_rows})
    assert set(map(repr, ingested_rows)) <= set(map(repr, valid_rows))
