import pytest

from tarnmill.llm import duckdb_sql, queries
from tests.support import assert_matches_sql, executed_plans

REFERENCE_SQL = {
    queries.benchmark_leaks: duckdb_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_groups: duckdb_sql.NEAR_DUPLICATE_GROUPS_SQL,
}
BUILT_IN_ONLY_QUERIES = (
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.shuffled_shards,
)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sf_dir, query):
    assert_matches_sql(query(spark, sf_dir), REFERENCE_SQL[query], sf_dir)


@pytest.mark.parametrize(
    "query", BUILT_IN_ONLY_QUERIES, ids=lambda query: query.__name__
)
def test_plans_have_no_python_operators_or_cross_joins(spark, sf_dir, query):
    with executed_plans(spark) as plans:
        query(spark, sf_dir).collect()
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not any(operator in plan for plan in plans), operator
