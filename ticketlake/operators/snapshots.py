"""Point-in-time ticket snapshots at regular intervals, reconstructed from the change feed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import timestamp_literal, micros_between, to_naive_utc
from ticketlake.functions.numbers import integer_divide
from ticketlake.operators.grouping import max_row_per_key
from ticketlake.operators.versions import VERSION_ORDER
from ticketlake.schema import ACTIVE_STATUSES
from ticketlake.sources.literal import create_literal_df

STATES = (*ACTIVE_STATUSES, "Done", "Other")


def status_snapshots(
    change_feed: DataFrame,
    start_time: datetime,
    num_snapshots: int,
    every: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Count tickets per market and status as of each snapshot time."""
    version_ranges = _version_snapshot_ranges(
        change_feed, ["market", "status"], start_time, num_snapshots, every
    )
    snapshot_ts = timestamp_literal(start_time) + F.lit(every) * F.col("snapshot")
    return (
        version_ranges.groupBy("market", "status", "since", "until")
        .count()
        .withColumn("snapshot", F.explode(F.sequence("since", "until")))
        .groupBy(snapshot_ts.alias("snapshot_at"), "market", "status")
        .agg(F.sum("count").alias("tickets"))
    )


def project_backlog(
    change_feed: DataFrame,
    now: datetime | None = None,
    lookback_days: int = 30,
    days_ahead: int = 14,
) -> DataFrame:
    """Project the state distribution of current tickets using recent daily transition rates.

    Spark counts state transitions between consecutive days. The projection is a five-state Markov
    chain, so only the 5x5 transition table is collected to the driver.
    """
    state = (
        F.when(lifecycle.is_working(), F.col("status"))
        .when(lifecycle.is_finished(), "Done")
        .otherwise("Other")
    )
    start_time = to_naive_utc(now) - timedelta(days=lookback_days)
    ticket_states = change_feed.withColumn("state", state)
    version_ranges = _version_snapshot_ranges(
        ticket_states, ["state"], start_time, lookback_days + 1, timedelta(days=1)
    )
    transition_stats = version_ranges.groupBy("state", "next.state").agg(
        F.count("*"), F.sum(F.col("until") - F.col("since"))
    )

    state_counts, transition_counts = np.zeros(len(STATES)), np.zeros(
        (len(STATES), len(STATES))
    )
    for (
        from_state,
        to_state,
        num_versions,
        self_transitions,
    ) in transition_stats.collect():
        from_index = STATES.index(from_state)
        transition_counts[from_index, from_index] += self_transitions
        if to_state is None:
            state_counts[from_index] = num_versions
        else:
            transition_counts[from_index, STATES.index(to_state)] += num_versions
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projection = []
    for day in range(days_ahead + 1):
        projection += [
            (day, name, count) for name, count in zip(STATES, state_counts.tolist())
        ]
        state_counts = state_counts @ transition_matrix
    schema = "days_ahead int, ticket_state string, expected_tickets double"
    return create_literal_df(change_feed.sparkSession, projection, schema)


def _version_snapshot_ranges(
    change_feed: DataFrame,
    columns: Sequence[str],
    start_time: datetime,
    num_snapshots: int,
    every: timedelta,
) -> DataFrame:
    """Return each visible version with its inclusive snapshot index range, ``since`` to ``until``.

    Versions are first deduplicated to one per ticket and snapshot, so each window partition has
    at most ``num_snapshots`` rows. ``next`` holds the ``columns`` of the next visible version.
    """
    interval_micros = every // timedelta(microseconds=1)
    elapsed_micros = F.greatest(
        micros_between(timestamp_literal(start_time), "updated_at"), F.lit(0)
    )
    first_snapshot = integer_divide(
        elapsed_micros + (interval_micros - 1), F.lit(interval_micros)
    ).alias("since")
    versions = change_feed.filter(
        F.col("updated_at")
        <= timestamp_literal(start_time + every * (num_snapshots - 1))
    ).select("ticket_id", first_snapshot, *VERSION_ORDER, *columns)
    ticket_window = Window.partitionBy("ticket_id").orderBy("since")
    return max_row_per_key(versions, ["ticket_id", "since"], VERSION_ORDER).select(
        *columns,
        "since",
        (F.lead("since", default=num_snapshots).over(ticket_window) - 1).alias("until"),
        F.lead(F.struct(*columns)).over(ticket_window).alias("next"),
    )
