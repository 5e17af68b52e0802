"""Repeat contact detection: tickets created shortly after another ticket for the same vehicle."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import (
    hour_start,
    hours_between,
    timestamp_literal,
    week_start,
    whole_hours,
)
from ticketlake.functions.numbers import integer_divide
from ticketlake.operators.skew import prefilter_by_keys, salted_join
from ticketlake.schema import DATE, DOUBLE, TEXT, TIMESTAMP, columns
from ticketlake.sources.store import Change, Store, Table, partition_filter
from ticketlake.streaming.runner import deduplicate_stream, run_stream, settled

REPEAT_CONTACTS = Table(
    "repeat_contacts",
    columns(
        vin_last6=TEXT,
        earlier_ticket_id=TEXT,
        earlier_created_at=TIMESTAMP,
        later_ticket_id=TEXT,
        later_created_at=TIMESTAMP,
        gap_hours=DOUBLE,
    ),
)

CONTACTS = Table(
    "contacts",
    columns(vin_last6=TEXT, ticket_id=TEXT, created_at=TIMESTAMP, week=DATE),
    partition="week",
)


def keep_repeat_contacts(
    feed: DataFrame,
    store: Store,
    every: timedelta | None = None,
    within: timedelta = timedelta(days=7),
) -> None:
    """Append each pair of tickets for the same vehicle created at most ``within`` apart.

    A pair is written once both tickets have arrived, in either order. Contact history is
    partitioned by week, and a batch reads only the partitions that could contain a match.
    """

    def append_pairs(batch: DataFrame, change: Change) -> None:
        with settled(batch, store) as new_contacts:
            contacts = new_contacts.withColumn("is_new", F.lit(True))
            if store.has(CONTACTS):
                week_filter = partition_filter(
                    CONTACTS, _get_weeks_in_range(new_contacts, within)
                )
                history = prefilter_by_keys(
                    store.read(CONTACTS).filter(week_filter), new_contacts, "vin_last6"
                )
                contacts = contacts.union(
                    history.select(*new_contacts.columns, F.lit(False))
                )
            change.append(REPEAT_CONTACTS, find_new_contact_pairs(contacts, within))
            change.append(
                CONTACTS, new_contacts.withColumn("week", week_start("created_at"))
            )

    required_cols = ["vin_last6", "ticket_id", "created_at"]
    contacts = deduplicate_stream(
        feed.filter(lifecycle.all_not_null(*required_cols)).select(*required_cols)
    )
    run_stream(contacts, store, "repeat_contacts", append_pairs, every)


def find_new_contact_pairs(contacts: DataFrame, within: timedelta) -> DataFrame:
    """Return same-vehicle contact pairs at most ``within`` apart where at least one ``is_new``.

    The cost scales with the number of pairs. The join is on timestamps rather than tickets, so
    tickets with the same timestamp are never compared. A reused ticket ID can have any number of
    timestamps, so these are grouped by hour to avoid comparing them all pairwise.
    """
    sole_ticket_id = F.when(
        F.min("ticket_id") == F.max("ticket_id"), F.min("ticket_id")
    )
    hourly_groups = (
        contacts.groupBy("vin_last6", "created_at", "is_new")
        .agg(sole_ticket_id.alias("owner"))
        .groupBy("vin_last6", "owner", "is_new", hour_start("created_at").alias("hour"))
        .agg(F.collect_list("created_at").alias("times"))
    )
    pairs = _join_nearby_timestamps(hourly_groups, within)
    for side in ("earlier", "later"):
        rename_map = {
            name: f"{side}_{name}" for name in ("ticket_id", "created_at", "is_new")
        }
        join_keys = ["vin_last6", f"{side}_created_at", f"{side}_is_new"]
        pairs = salted_join(
            contacts.withColumnsRenamed(rename_map),
            pairs,
            join_keys,
            f"{side}_ticket_id",
        )
    gap_hours = hours_between("earlier_created_at", "later_created_at")
    ids_differ = F.col("earlier_ticket_id") != F.col("later_ticket_id")
    return (
        pairs.filter(ids_differ)
        .withColumn("gap_hours", gap_hours)
        .select(*REPEAT_CONTACTS.schema.names)
    )


def _join_nearby_timestamps(hourly_groups: DataFrame, within: timedelta) -> DataFrame:
    """Range-join timestamps in the same or adjacent time buckets, salting skewed vehicle keys."""
    bucket_hours = math.ceil(within / timedelta(hours=1))
    bucket = integer_divide(
        whole_hours(timestamp_literal(datetime.min), "hour"), F.lit(bucket_hours)
    )
    candidate_buckets = F.explode(F.array(bucket - 1, bucket))
    group_struct = F.struct("owner", "is_new", "times")
    candidates = salted_join(
        hourly_groups.select(
            "vin_last6", bucket.alias("stretch"), group_struct.alias("earlier")
        ),
        hourly_groups.select(
            "vin_last6", candidate_buckets.alias("stretch"), group_struct.alias("later")
        ),
        ["vin_last6", "stretch"],
        spread_by="earlier",
    )
    earlier, later = F.col("earlier"), F.col("later")
    is_same_ticket = (earlier.owner == later.owner).eqNullSafe(True)
    gap = F.col("later_created_at") - F.col("earlier_created_at")
    return (
        candidates.filter(~is_same_ticket & (earlier.is_new | later.is_new))
        .withColumns({"earlier_is_new": earlier.is_new, "later_is_new": later.is_new})
        .withColumn("earlier_created_at", F.explode(earlier.times))
        .withColumn("later_created_at", F.explode(later.times))
        .filter((gap > F.lit(timedelta(0))) & (gap <= F.lit(within)))
        .drop("stretch", "earlier", "later")
    )


def _get_weeks_in_range(contacts: DataFrame, within: timedelta) -> list[date]:
    since = F.col("created_at") - F.lit(within)
    until = F.col("created_at") + F.lit(within)
    time_ranges = contacts.select(since.alias("since"), until.alias("until"))
    weeks = F.sequence(
        week_start("since"), week_start("until"), F.expr("INTERVAL 7 DAYS")
    )
    return [
        week for (week,) in time_ranges.select(F.explode(weeks)).distinct().collect()
    ]
