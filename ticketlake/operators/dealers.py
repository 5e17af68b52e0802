"""Dealer performance and workload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import hour_start
from ticketlake.functions.numbers import count_where
from ticketlake.operators.grouping import explode_cases

MIN_TICKETS_TO_COMPARE = 20


def build_scorecard(
    tickets: DataFrame, min_tickets: int = MIN_TICKETS_TO_COMPARE
) -> DataFrame:
    """Compute each dealer's volume, breach rate, resolution time and breach-rate rank in its market.

    Dealers with fewer than ``min_tickets`` are listed but not ranked.
    """
    market_window = Window.partitionBy("market")
    is_ranked = (F.col("tickets") >= min_tickets) & F.col("dealer_id").isNotNull()
    breach_rate = F.col("breached") / F.col("tickets")
    market_rate = F.sum("breached").over(market_window) / F.sum("tickets").over(
        market_window
    )
    rank = F.rank().over(
        Window.partitionBy("market", is_ranked).orderBy(breach_rate.desc())
    )
    return (
        tickets.groupBy("market", "dealer_id")
        .agg(
            F.count("*").alias("tickets"),
            count_where(lifecycle.is_open()).alias("open_tickets"),
            count_where("sla_breached").alias("breached"),
            F.avg(lifecycle.resolution_hours()).alias("avg_res_hrs"),
        )
        .select(
            "market",
            "dealer_id",
            "tickets",
            "open_tickets",
            breach_rate.alias("breach_rate"),
            market_rate.alias("market_breach_rate"),
            "avg_res_hrs",
            F.when(is_ranked, rank).alias("breach_rank"),
        )
        .filter(F.col("dealer_id").isNotNull())
    )


def queue_depth_at_arrival(tickets: DataFrame) -> DataFrame:
    """For each ticket, count the earlier tickets still unresolved at its dealer when it arrived.

    A running sum of arrivals and resolutions per timestamp avoids a self-join. There are few
    dealers with many rows each, so the window is partitioned by dealer and hour for parallelism,
    and offset by the queue depth carried over from earlier hours.
    """
    arrivals = tickets.filter(lifecycle.all_not_null("dealer_id", "created_at"))
    created_at = F.col("created_at")
    resolved_at = F.col("resolved_at")
    enqueued = (resolved_at.isNull() | (resolved_at > created_at)).cast("int")
    arrival_event = {"moment": created_at, "joined": enqueued, "change": enqueued}
    resolution_event = {
        "moment": resolved_at,
        "joined": F.lit(None).cast("int"),
        "change": -enqueued,
    }
    events = arrivals.select(
        "dealer_id", explode_cases([arrival_event, resolution_event])
    )
    events = events.filter(F.col("moment").isNotNull())

    # Put the timestamp first in every key: Spark sorts by key prefix, and dealer IDs share a prefix.
    partition_keys = ["hour", "dealer_id"]
    net_change = F.sum("change")
    depth_at_hour_end = net_change.over(Window.partitionBy("dealer_id").orderBy("hour"))
    hourly_offsets = (
        events.groupBy(hour_start("moment").alias("hour"), "dealer_id")
        .agg(net_change.alias("change"))
        .select(*partition_keys, (depth_at_hour_end - F.col("change")).alias("carried"))
    )
    change_within_hour = net_change.over(
        Window.partitionBy(*partition_keys).orderBy("moment")
    )
    queue_depths = (
        events.groupBy("moment", "dealer_id")
        .agg(F.sum("joined").alias("joined"), net_change.alias("change"))
        .withColumn("hour", hour_start("moment"))
        .join(hourly_offsets, partition_keys)
        .withColumn(
            "queue_length", F.col("carried") + change_within_hour - F.col("joined")
        )
        .filter(F.col("joined").isNotNull())
        .select(F.col("moment").alias("created_at"), "dealer_id", "queue_length")
    )
    return arrivals.join(queue_depths, ["created_at", "dealer_id"]).select(
        "ticket_id", "dealer_id", "created_at", "queue_length"
    )
