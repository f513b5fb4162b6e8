"""Compare each query with its DuckDB reference SQL on the sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from spellclock.catalog import get_all_queries
from spellclock.plain_sql import has_statement, render_statement
from tests.builders import low_broadcast_session
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": f"{sample_dir}/sf0.001",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected cases. Planning dominates the runtime of small queries, so four run at a time.

    The edge-case tables have hot keys and use a low broadcast limit to exercise the joins for large inputs.
    """

    def run_query(name: str, tables: str):
        session = (
            low_broadcast_session(spark) if tables == "awkward" else spark.newSession()
        )
        return QUERIES[name](session, folders[tables]).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, tables, name):
    result = results[name, tables].result()
    assert_matches_sql(result, folders[tables], render_statement(name))
    assert result.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_sql_handles_empty_input(results, tables, name):
    rows = results[name, tables].result().to_pylist()
    if name == "learn_mistake_odds":
        assert [(row["odds_ratio"], row["num_cases"]) for row in rows] == [
            (None, 0)
        ] * 7
    else:
        assert rows == []
