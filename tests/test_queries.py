"""Test the built-in queries against their reference SQL, using sample data, edge-case data and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from reelwright.operators.conform import SchemaViolation
from reelwright.queries import all_queries
from reelwright.queries.sql import has_statement, load_statement
from tests.awkward import generate_edge_case_tables, write_data_folder
from tests.support import LARGE_DATA_CONFIG, assert_same_table, run_sql, settings

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="class")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per query selected in the test class. Small queries mostly wait, so they run concurrently."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]
    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    session_settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, name, results, data_dir):
        assert_same_table(
            results[name].result(), run_sql(load_statement(name), data_dir)
        )


class TestOnEdgeCasesWithLargeDataConfig:
    session_settings = LARGE_DATA_CONFIG

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_data_folder(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        )

    @pytest.mark.parametrize("name", ["evolve_movie_schema"])
    def test_rejects_header_name_differing_only_in_case(self, name, results):
        with pytest.raises(SchemaViolation, match="Title"):
            results[name].result()


class TestOnEmptyTables:
    session_settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_data_folder(tmp_path_factory.mktemp("empty"), {})

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, name, results, data_dir):
        if has_statement(name):
            assert_same_table(
                results[name].result(), run_sql(load_statement(name), data_dir)
            )
        else:
            assert results[name].result().num_rows == 0
