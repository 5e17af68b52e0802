"""Check that every named query has its documented schema and matches its SQL run in DuckDB."""

import re
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, collect_tuples, run_sql
from ticketlake.operators.skew import BROADCAST_KEYS_SETTING, HOT_KEY_SETTING
from ticketlake.queries.registry import QUERIES, get_equivalent_sql
from ticketlake.session import configured, run_concurrently

WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not get_equivalent_sql(name)]

QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", QUERY_DOCS, re.MULTILINE)
)

# Queries that switch execution strategy on hot keys or when the broadcast limit is exceeded.
ADAPTIVE_QUERIES = [
    "ticket_status_history",
    "time_in_status",
    "status_transitions",
    "sla_net_of_waiting",
    "feed_lateness",
    "repeat_repairs",
    "double_submissions",
    "customer_episodes",
    "upsert_tickets",
    "incremental_daily_mart",
    "curated_staleness",
    "customer_vehicle_groups",
    "repaired_tickets",
]
LARGE_SCALE_CONF = {
    HOT_KEY_SETTING: "12",
    BROADCAST_KEYS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Queries with ordered output, mapped to the columns whose order is deterministic.
SORT_KEYS_BY_QUERY = {
    "kpi_daily_volume": ["ticket_date"],
    "kpi_severity_share": ["severity"],
    "kpi_breach_by_severity": ["is_overall", "severity"],
    "kpi_resolution_by_severity": ["severity"],
    "kpi_market_volume": ["tickets"],
    "kpi_top_categories": ["category"],
    "kpi_open_age_buckets": ["age_bucket"],
    "kpi_market_severity": ["market", "severity"],
    "kpi_weekly_status": ["week_start", "status"],
    "kpi_open_p1_list": ["created_at"],
    "heatmap_wide": ["market"],
}


def run(spark, name, folder):
    result = QUERIES[name](spark, str(folder))
    assert ", ".join(map(" ".join, result.dtypes)) == DOCUMENTED_COLUMNS[name]
    return result


def check(spark, name, folder):
    assert_matches_sql(run(spark, name, folder), folder, get_equivalent_sql(name))


def test_docs_list_every_query():
    assert list(DOCUMENTED_COLUMNS) == list(QUERIES)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_dirty_and_empty_data(
    spark, sample_data, tangled_data, empty_data, name
):
    assert run_sql(tangled_data, get_equivalent_sql(name))[
        1
    ], "the data must give the query some work"
    folders = [sample_data / "sf0.01", tangled_data, empty_data]
    run_concurrently(
        spark, *(partial(check, spark, name, folder) for folder in folders)
    )


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_models_return_no_rows_for_empty_tables(spark, empty_data, name):
    assert collect_tuples(run(spark, name, empty_data)) == []


@pytest.mark.parametrize("name", ADAPTIVE_QUERIES)
def test_matches_sql_with_hot_keys_and_broadcast_disabled(spark, tangled_data, name):
    with configured(spark, LARGE_SCALE_CONF):
        check(spark, name, tangled_data)


@pytest.mark.parametrize("name", SORT_KEYS_BY_QUERY)
def test_sort_order_matches_sql(spark, tangled_data, name):
    column_names, expected = run_sql(tangled_data, get_equivalent_sql(name))
    sort_key = itemgetter(*map(column_names.index, SORT_KEYS_BY_QUERY[name]))
    actual = collect_tuples(run(spark, name, tangled_data))
    assert list(map(sort_key, actual)) == list(map(sort_key, expected))
