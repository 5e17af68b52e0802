"""Customer analytics: contact patterns, distinct counts and shared-vehicle groups."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import week_start, whole_seconds
from ticketlake.functions.numbers import count_where
from ticketlake.operators import skew
from ticketlake.operators.components import connected_components
from ticketlake.operators.grouping import explode_cases, with_group_totals
from ticketlake.operators.timeline import Timeline, apply_per_key
from ticketlake.session import materialise

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_SKETCH_PRECISION = 14


def double_submissions(
    tickets: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find tickets within ``max_gap`` of the previous one for the same customer, vehicle and category."""
    issue_keys = ["customer_id", "vin_last6", "category"]

    def with_previous_ticket(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = df.groupBy(*issue_keys, "ticket_id").agg(
            F.min("created_at").alias("created_at")
        )
        return timeline.previous(
            deduplicated, "previous", F.struct("ticket_id", "created_at")
        )

    fields = [*issue_keys, "ticket_id", "created_at"]
    submissions = tickets.filter(lifecycle.all_not_null(*fields)).select(*fields)
    return (
        apply_per_key(
            submissions, issue_keys, ["created_at", "ticket_id"], with_previous_ticket
        )
        .filter(F.col("created_at") - F.col("previous.created_at") <= F.lit(max_gap))
        .select(
            *issue_keys,
            "ticket_id",
            F.col("previous.ticket_id").alias("previous_ticket_id"),
            whole_seconds("previous.created_at", "created_at").alias("gap_seconds"),
        )
    )


def sessionise_tickets(
    tickets: DataFrame, max_gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Group each customer's tickets into sessions, splitting at gaps longer than ``max_gap``.

    Distinct values are counted by grouping rather than collected into a set, so very large
    sessions, such as a fleet customer's, need not fit in memory.
    """
    distinct_cols = {
        "tickets": "ticket_id",
        "channels": "channel",
        "vehicles": "vin_last6",
    }
    order_cols = ["created_at", *distinct_cols.values(), "sla_breached"]
    session_keys = ["customer_id", "started_at"]

    def aggregate_sessions(df: DataFrame, timeline: Timeline) -> DataFrame:
        created_at = F.col("created_at")
        df = timeline.previous(df.distinct(), "before", created_at)
        is_session_start = F.col("before").isNull() | (
            created_at - F.col("before") > F.lit(max_gap)
        )
        df = timeline.running_max(
            df, "started_at", F.when(is_session_start, created_at)
        )
        cases = [
            {"kind": F.lit(metric), "value": F.col(name)}
            for metric, name in distinct_cols.items()
        ]
        return (
            df.select(*session_keys, "created_at", "sla_breached", explode_cases(cases))
            .groupBy(*session_keys, "kind", "value")
            .agg(
                F.max(created_at).alias("last_seen"),
                F.max("sla_breached").alias("sla_breached"),
            )
            .groupBy(*session_keys)
            .agg(
                F.max("last_seen").alias("ended_at"),
                *(
                    F.count(F.when(F.col("kind") == k, F.col("value"))).alias(k)
                    for k in distinct_cols
                ),
                (count_where("sla_breached") > 0).alias("any_breach"),
            )
        )

    contacts = tickets.filter(lifecycle.all_not_null("customer_id", "created_at"))
    return apply_per_key(
        contacts.select("customer_id", *order_cols),
        ["customer_id"],
        order_cols,
        aggregate_sessions,
    )


def estimate_distinct_reach(tickets: DataFrame) -> DataFrame:
    """Estimate distinct customers and vehicles per market and week, with subtotals and a grand total.

    One scan builds a HyperLogLog sketch per market and week; the totals merge those sketches.
    """
    distinct_cols = {"customers": "customer_id", "vehicles": "vin_last6"}
    sketches = [
        _hll_sketch(name).alias(metric) for metric, name in distinct_cols.items()
    ]
    return (
        tickets.filter(F.col("created_at").isNotNull())
        .groupBy("market", week_start("created_at").alias("week_start"))
        .agg(F.count("*").alias("tickets"), *sketches)
        .cube("market", "week_start")
        .agg(
            F.sum("tickets").alias("tickets"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
                for metric in distinct_cols
            ),
        )
    )


def find_heavy_hitters(tickets: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Return customers with at least ``1 / share_denominator`` of the tickets, and their counts.

    The first scan counts rows per hash bucket, an upper bound for each customer in it. The second
    computes exact counts for the few customers in heavy buckets, so the long tail is never shuffled.
    """
    customers = tickets.filter(F.col("customer_id").isNotNull()).select("customer_id")
    heavy_buckets, total = skew.find_heavy_buckets(
        customers, ["customer_id"], share_denominator
    )
    return (
        customers.filter(skew.hash_bucket(["customer_id"]).isin(heavy_buckets))
        .groupBy("customer_id")
        .agg(F.count("*").alias("estimated_tickets"))
        .filter(F.col("estimated_tickets") * share_denominator >= total)
        .withColumn("total_tickets", F.lit(total).cast("long"))
    )


def group_customers_by_shared_vehicles(tickets: DataFrame) -> DataFrame:
    """Group customers into connected components linked by shared vehicles.

    Each vehicle is assigned to its primary customer, the one with the lowest ID, who is then linked
    to its other customers. This gives a much smaller graph of only the customers who share vehicles.
    """
    customer = F.col("customer_id")
    primary_customer = F.col("keeper")
    links = (
        tickets.filter(customer.isNotNull()).select(customer, "vin_last6").distinct()
    )
    links_with_primary = with_group_totals(
        materialise(links), "vin_last6", F.min(customer).alias("keeper")
    )
    components = connected_components(
        links_with_primary.select(customer.alias("a"), primary_customer.alias("b"))
    )
    members = materialise(
        links_with_primary.groupBy(customer)
        .agg(count_where(customer == primary_customer).alias("vehicles"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .withColumn("component", F.coalesce("component", customer))
    )
    return with_group_totals(
        members,
        "component",
        F.min(customer).alias("group_id"),
        F.count("*").alias("group_customers"),
        F.sum("vehicles").alias("group_vehicles"),
    ).drop("component", "vehicles")


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first because HLL sketches ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _SKETCH_PRECISION
    )
