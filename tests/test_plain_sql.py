"""Check that every query with a plain SQL equivalent returns exactly the same results."""

import pytest

from playmart.plain_sql import plain_sql
from playmart.queries import all_queries
from playmart.session import session_settings
from tests.compare import assert_matches_sql
from tests.settings import NO_BROADCAST_CONF

QUERIES_WITH_PLAIN_SQL = {
    name: query for name, query in all_queries().items() if plain_sql(query)
}


@pytest.mark.parametrize(
    "query", QUERIES_WITH_PLAIN_SQL.values(), ids=QUERIES_WITH_PLAIN_SQL
)
def test_query_matches_plain_sql(spark, snapshot_dir, query):
    assert_matches_sql(query(spark, snapshot_dir), snapshot_dir, plain_sql(query))


@pytest.mark.parametrize("name", ["stable_songplay_ids", "daily_fact_reconciliation"])
def test_query_matches_plain_sql_without_catalog_broadcast(spark, snapshot_dir, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        query = QUERIES_WITH_PLAIN_SQL[name]
        assert_matches_sql(query(spark, snapshot_dir), snapshot_dir, plain_sql(query))
