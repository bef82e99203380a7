"""Compare every deterministic query with its DuckDB reference SQL.

Each query runs on the sample tables, and on a synthetic edge-case wiki with hot-key splitting and a session
time zone far from UTC. Spark planning dominates the runtime at this scale, so queries run concurrently.
"""

from __future__ import annotations

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkloom.queries import estimates, programs
from tests.compare import assert_same_table, connect_duckdb
from tests.conftest import LARGE_INPUT_CONF

AREAS = (
    "stages",
    "programs",
    "loading",
    "history",
    "rankings",
    "reports",
    "structure",
    "live",
)
SETTINGS = {
    "sample": {},
    "odd": {**LARGE_INPUT_CONF, "spark.sql.session.timeZone": "Australia/Lord_Howe"},
}


def load_reference_sql(module_name: str) -> dict:
    """Map each query in a module to the reference SQL statement of the same name."""
    query_module, sql_module = (
        importlib.import_module(f"linkloom.queries.{module_name}{suffix}")
        for suffix in ("", "_sql")
    )
    return {
        query: getattr(sql_module, name.upper())
        for name, query in inspect.getmembers(query_module, inspect.isfunction)
        if query.__module__ == query_module.__name__
        and hasattr(sql_module, name.upper())
    }


REFERENCE_SQL = {
    query: statement
    for area in AREAS
    for query, statement in load_reference_sql(area).items()
}
# Key columns of queries with no exact expected values. Their accuracy is tested in other modules.
NONDETERMINISTIC_QUERIES = {
    programs.write_ranks_sharded: ["title"],
    estimates.approx_betweenness: ["title"],
    estimates.approx_personalized_rank: ["title", "related"],
    estimates.minor_edit_classifier: ["rev_id"],
    estimates.link_suggestions: ["src", "place"],
    estimates.category_suggestions: ["title"],
    estimates.link_farm_detection: ["target", "title"],
    estimates.farm_page_classifier: ["title"],
}


@pytest.fixture(scope="module")
def wikis(data_root, odd_dir):
    return {"sample": f"{data_root}/sf0.001", "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, wikis):
    """Submit the selected test cases to a thread pool, each with its own Spark session."""

    def run_query(query, wiki):
        session = spark.newSession()
        for key, value in SETTINGS[wiki].items():
            session.conf.set(key, value)
        return query(session, wikis[wiki]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["wiki"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("wiki", SETTINGS)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, wikis, query, wiki):
    expected = connect_duckdb(wikis[wiki]).sql(REFERENCE_SQL[query]).to_arrow_table()
    assert wiki == "sample" or expected.num_rows > 0
    assert_same_table(results[query, wiki].result(), expected)


@pytest.mark.parametrize("wiki", ["odd"])
@pytest.mark.parametrize(
    "query", NONDETERMINISTIC_QUERIES, ids=lambda query: query.__name__
)
def test_nondeterministic_query_has_unique_non_null_keys(results, query, wiki):
    keys = [
        tuple(row.values())
        for row in results[query, wiki]
        .result()
        .select(NONDETERMINISTIC_QUERIES[query])
        .to_pylist()
    ]
    assert keys and len(set(keys)) == len(keys) and not any(None in key for key in keys)
