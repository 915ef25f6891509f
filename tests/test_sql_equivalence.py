"""Check that every query with a SQL equivalent returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from lotwise.plans.catalog import get_equivalent_sql, discover_queries
from tests.awkward import write_edge_case_tables
from tests.comparing import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


def compare_all(request, test_func, spark, data_dir):
    """Compare each query selected for `test_func` with its SQL and return futures keyed by query name.

    Comparisons run concurrently because small queries leave most cores idle.
    """

    def assert_matches_sql(name):
        expected = run_sql(get_equivalent_sql(QUERIES_WITH_SQL[name]), data_dir)
        assert expected.num_rows
        assert_same_rows(QUERIES_WITH_SQL[name](spark, data_dir), expected)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(assert_matches_sql, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return compare_all(request, test_on_sample_tables, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, tmp_path_factory):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return compare_all(
        request, test_on_awkward_tables_without_broadcasts, session, data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_tables_without_broadcasts(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize(
    "other",
    [
        {"name": ["a", "b"], "value": [1.00001, None]},
        {"name": ["a", "b"], "value": [1.0, float("nan")]},
        {"name": ["a", None], "value": [1.0, None]},
        {"name": ["a", "b"], "value": [1, None]},
        {"name": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"name": ["a", "b"], "value": [1.0, None]}), pa.table(other)
        )
