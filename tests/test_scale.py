"""Check that skew handling preserves results and that query plans are efficient."""

import random
import re
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_dicts,
    collect_tuples,
    make_ticket,
)
from ticketlake.operators import dealers, skew
from ticketlake.operators.components import connected_components
from ticketlake.operators.timeline import SlicedTimeline, Timeline, apply_per_key
from ticketlake.queries.registry import QUERIES
from ticketlake.session import configured
from ticketlake.sources.literal import create_literal_df
from ticketlake.streaming import contacts

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share one key and many values are null."""
    row_id = F.col("id")
    return spark.range(3000).select(
        F.when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 400).cast("string"))
        .alias("key"),
        (row_id * 7919 % 3001).alias("place"),
        F.when(row_id % 5 > 1, row_id % 17 - 8).alias("value"),
    )


@pytest.fixture
def plan(spark, sample_data):
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(sample_data / "sf0.001"))
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    "function", ["previous", "following", "running_sum", "running_max", "running_min"]
)
def test_sliced_timeline_matches_standard_window(spark, lopsided, function, descending):
    def compute_result(timeline_cls):
        add_column = getattr(timeline_cls(("key",), ("place",), descending), function)
        return collect_tuples(
            add_column(lopsided, "result", F.col("value")), "place", "result"
        )

    with configured(spark, NO_COALESCE_CONF):
        assert_same_rows(compute_result(SlicedTimeline), compute_result(Timeline))


def test_hot_key_is_split_across_partitions(spark, lopsided):
    def add_window_columns(df, timeline):
        summed_df = timeline.running_sum(df, "so_far", F.col("value"))
        lead_df = timeline.following(summed_df, "next", F.col("so_far"))
        return lead_df.withColumn("task", F.spark_partition_id())

    baseline_df = apply_per_key(lopsided, ["key"], ["place"], add_window_columns)
    with configured(spark, NO_COALESCE_CONF | {skew.HOT_KEY_SETTING: "100"}):
        actual = collect_dicts(
            apply_per_key(lopsided, ["key"], ["place"], add_window_columns)
        )
    assert {row["place"]: row["next"] for row in actual} == dict(
        collect_tuples(baseline_df, "place", "next")
    )
    partition_counts = Counter(row["task"] for row in actual if row["key"] == "hot")
    assert max(partition_counts.values()) < partition_counts.total() / 2


def test_partition_count_scales_with_row_count(spark, lopsided):
    def add_window_columns(df, timeline):
        summed_df = timeline.running_sum(df, "so_far", F.col("value"))
        return summed_df.withColumn("task", F.spark_partition_id())

    baseline_df = apply_per_key(lopsided, ["key"], ["place"], add_window_columns)
    with configured(spark, {skew.HOT_KEY_SETTING: "100", skew.TASK_ROWS_SETTING: "50"}):
        actual = collect_dicts(
            apply_per_key(lopsided, ["key"], ["place"], add_window_columns)
        )
    assert {row["place"]: row["so_far"] for row in actual} == dict(
        collect_tuples(baseline_df, "place", "so_far")
    )
    assert max(Counter(row["task"] for row in actual).values()) <= 300


def test_only_keys_above_threshold_are_hot(spark, lopsided):
    assert skew.build_hot_key_filter(lopsided, ["key"]) is None
    with configured(spark, {skew.HOT_KEY_SETTING: "100"}):
        is_hot = skew.build_hot_key_filter(lopsided, ["key"])
    assert set(collect_tuples(lopsided.filter(is_hot), "key")) == {("hot",)}


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(lopsided):
    right_df = lopsided.filter(F.col("place") % 40 == 0).select(
        "key", F.col("place").alias("other")
    )
    joined_df = skew.salted_join(lopsided, right_df, ["key"], spread_by="place")
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(lopsided.join(right_df, "key"))
    )
    partition_counts = dict(
        collect_tuples(joined_df.groupBy(F.spark_partition_id().alias("task")).count())
    )
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 5


def test_prefilter_applies_only_within_broadcast_limit(spark, lopsided):
    keys_df = create_literal_df(spark, [("1",), ("2",)], "key string")
    assert set(
        collect_tuples(skew.prefilter_by_keys(lopsided, keys_df, "key"), "key")
    ) == {("1",), ("2",)}
    with configured(spark, {skew.BROADCAST_KEYS_SETTING: "1"}):
        assert skew.prefilter_by_keys(lopsided, keys_df, "key") is lopsided


def test_identical_arrivals_trigger_adaptive_skew_join(spark):
    duplicates_df = create_df(spark, [make_ticket()]).join(spark.range(0, 20_000, 1, 8))
    arrivals_df = duplicates_df.withColumn(
        "ticket_id", F.md5(F.col("id").cast("string"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            dealers.queue_depth_at_arrival(arrivals_df)
        )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("hub", f"spoke{n}") for n in range(300)] + [("alone", "alone")]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(150)]
    components = {node: {node} for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    edges_df = create_literal_df(spark, edges, "a string, b string")
    labels = collect_tuples(connected_components(edges_df))
    assert sorted(labels) == sorted(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("kpi_daily_volume", {"created_at"}),
        ("kpi_severity_share", {"severity"}),
        ("kpi_resolution_by_severity", {"created_at", "resolved_at", "severity"}),
        ("kpi_market_volume", {"market", "sla_breached"}),
        ("kpi_open_age_buckets", {"created_at", "resolved_at", "status"}),
        ("kpi_weekly_status", {"created_at", "status"}),
    ],
)
def test_kpis_prune_unused_columns(plan, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan(name))
    assert {
        column.split(":")[0]
        for read_schema in schemas
        for column in read_schema.split(",")
    } == columns


def test_rankings_apply_limit_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("kpi_top_categories")
    for name in ("sla_at_risk_queue", "audit_sample"):
        assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_sla_targets_use_broadcast_join(plan):
    assert "BroadcastHashJoin" in (executed_plan := plan("sla_breach_flag"))
    assert "hashpartitioning" not in executed_plan


def test_totals_and_counts_share_one_scan(plan):
    assert plan("kpi_breach_by_severity").count("FileScan") == 1


def test_cube_does_not_partition_by_customer_id_alone(plan):
    assert "Window" not in (executed_plan := plan("dashboard_cube"))
    assert not re.search(r"hashpartitioning\(customer_id#\d+, \d+\)", executed_plan)


def test_tickets_with_same_timestamp_are_not_compared(spark):
    # Comparing these tickets pairwise would take ten billion comparisons.
    offset = F.make_dt_interval(secs=(F.col("id") == 0).cast("int"))
    contacts_df = spark.range(100_001).select(
        F.lit("012340").alias("vin_last6"),
        F.col("id").cast("string").alias("ticket_id"),
        (F.lit("2026-03-10").cast("timestamp_ntz") + offset).alias("created_at"),
        F.lit(True).alias("is_new"),
    )
    assert (
        contacts.find_new_contact_pairs(contacts_df, timedelta(days=7)).count()
        == 100_000
    )


@pytest.mark.parametrize("name", ["double_submissions", "customer_episodes"])
def test_unskewed_keys_use_single_shuffle(plan, name):
    assert plan(name).count("Exchange hashpartitioning") == 1
