"""Ticket status history and lifecycle metrics derived from the change feed."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import (
    MICROS_PER_HOUR,
    to_centihours,
    hours_between,
    timestamp_literal,
    micros_between,
    utc_date,
    whole_seconds,
)
from ticketlake.functions.numbers import count_where, sum_where
from ticketlake.operators.sla import with_target
from ticketlake.operators.timeline import Timeline, apply_per_key
from ticketlake.operators.versions import VERSION_ORDER, deduplicate_versions
from ticketlake.schema import FINISHED_STATUSES, IN_PROGRESS, SEVERITIES, WAITING


def status_history(deliveries: DataFrame) -> DataFrame:
    """Build a gap-free SCD Type 2 history of each ticket's status, severity and dealer."""
    tracked_cols = ["status", "severity", "dealer_id"]

    def build_periods(versions: DataFrame, timeline: Timeline) -> DataFrame:
        periods = _filter_changed_versions(versions, timeline, tracked_cols)
        periods = timeline.following(periods, "valid_to", F.col("updated_at"))
        return timeline.running_sum(periods, "period_no", F.lit(1))

    return _apply_per_ticket(deliveries, tracked_cols, build_periods).select(
        "ticket_id",
        F.col("period_no").cast("int"),
        *tracked_cols,
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def time_in_status(deliveries: DataFrame, now: datetime | None = None) -> DataFrame:
    """Compute the hours tickets spent in each working status up to ``now``, per severity."""
    as_of = timestamp_literal(now)

    def sum_hours_per_ticket(versions: DataFrame, timeline: Timeline) -> DataFrame:
        hours = hours_between(F.least("updated_at", as_of), F.least("until", as_of))
        return (
            timeline.following(versions, "until", F.col("updated_at"))
            .filter(lifecycle.is_working())
            .groupBy("ticket_id", "severity", "status")
            .agg(F.sum(hours).alias("hours"))
        )

    return (
        _apply_per_ticket(deliveries, ["severity", "status"], sum_hours_per_ticket)
        .groupBy("severity", "status")
        .agg(
            F.count("*").alias("tickets"),
            F.sum("hours").alias("total_hours"),
            F.avg("hours").alias("avg_hours"),
        )
    )


def count_transitions(deliveries: DataFrame, field: str) -> DataFrame:
    """Count transitions between values of ``field``, with the average hours before each.

    ``share`` is the fraction of all transitions from the same source value. Nulls are ignored.
    """
    from_col, to_col = f"from_{field}", f"to_{field}"

    def find_transitions(versions: DataFrame, timeline: Timeline) -> DataFrame:
        changes = _filter_changed_versions(
            versions.filter(F.col(field).isNotNull()), timeline, [field]
        )
        return timeline.following(changes, "next", F.struct(field, "updated_at"))

    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy(from_col)
    )
    return (
        _apply_per_ticket(deliveries, [field], find_transitions)
        .filter(F.col("next").isNotNull())
        .groupBy(F.col(field).alias(from_col), F.col("next")[field].alias(to_col))
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours_between("updated_at", "next.updated_at")).alias("avg_hours"),
        )
        .select(from_col, to_col, "transitions", share.alias("share"), "avg_hours")
    )


def count_escalations(deliveries: DataFrame) -> DataFrame:
    """Count escalated and downgraded tickets by initial category and severity.

    A high escalation rate suggests that severity is underestimated at triage. Unknown severities
    are ignored, and a ticket can count as both escalated and downgraded.
    """
    first_version = F.min(F.struct(*VERSION_ORDER, "category", "severity"))
    first_rated_at = [
        F.min(F.when(F.col("severity") == s, F.col("updated_at"))) for s in SEVERITIES
    ]
    severity_rank = F.array_position(F.lit(list(SEVERITIES)), F.col("severity")).cast(
        "int"
    )
    escalated_at = F.array_min(F.slice("rated_at", 1, severity_rank - 1))
    downgraded_at = F.array_min(F.slice("rated_at", severity_rank + 1, len(SEVERITIES)))
    return (
        deliveries.filter(F.col("severity").isin(*SEVERITIES))
        .groupBy("ticket_id")
        .agg(first_version.alias("first"), F.array(*first_rated_at).alias("rated_at"))
        .select("first.*", "rated_at")
        .groupBy("category", "severity")
        .agg(
            F.count("*").alias("tickets"),
            F.count(escalated_at).alias("escalated"),
            F.count(downgraded_at).alias("downgraded"),
            (F.count(escalated_at) / F.count("*")).alias("escalation_rate"),
            F.avg(hours_between("updated_at", escalated_at)).alias(
                "avg_hours_to_escalation"
            ),
        )
    )


def reopen_rates(deliveries: DataFrame) -> DataFrame:
    """Compute the share of each dealer's finished tickets that were later reopened."""
    versions = deliveries.select("ticket_id", *VERSION_ORDER, "status", "dealer_id")
    first_finish = F.min(
        F.when(lifecycle.is_finished(), F.struct("updated_at", "dealer_id"))
    )
    last_worked_at = F.max(F.when(lifecycle.is_working(), F.col("updated_at")))
    finished = F.count("*")
    reopened = count_where(F.col("last_work") > F.col("finish.updated_at"))
    return (
        deduplicate_versions(versions)
        .groupBy("ticket_id")
        .agg(first_finish.alias("finish"), last_worked_at.alias("last_work"))
        .filter(F.col("finish").isNotNull())
        .groupBy(F.col("finish.dealer_id").alias("dealer_id"))
        .agg(
            finished.alias("finished"),
            reopened.alias("reopened"),
            (reopened / finished).alias("reopen_rate"),
        )
    )


def first_response_times(deliveries: DataFrame) -> DataFrame:
    """Compute time to first response by initial channel and severity."""
    first_version = F.min(F.struct(*VERSION_ORDER, "created_at", "channel", "severity"))
    is_response = F.col("status").isin(IN_PROGRESS, WAITING, *FINISHED_STATUSES)
    first_response_at = F.min(F.when(is_response, F.col("updated_at")))
    response_hours = hours_between("created_at", "response")
    return (
        deliveries.groupBy("ticket_id")
        .agg(first_version.alias("first"), first_response_at.alias("response"))
        .select("first.*", "response")
        .filter(F.col("created_at").isNotNull())
        .withColumn("hours", F.when(response_hours < 0, 0.0).otherwise(response_hours))
        .groupBy("channel", "severity")
        .agg(
            F.count("*").alias("tickets"),
            F.count("hours").alias("responded"),
            count_where(F.col("hours") <= 1).alias("within_hour"),
            F.avg("hours").alias("avg_response_hours"),
        )
    )


def sla_net_of_waiting(deliveries: DataFrame, targets: DataFrame) -> DataFrame:
    """Check resolved tickets against their SLA, excluding time spent waiting for the customer."""
    outcome_cols = ["severity", "created_at", "resolved_at"]

    def sum_waiting_time(versions: DataFrame, timeline: Timeline) -> DataFrame:
        periods = timeline.following(versions, "until", F.col("updated_at"))
        periods = timeline.backwards().running_max(
            periods, "last", F.struct("updated_at", *outcome_cols)
        )
        overlap_micros = micros_between(
            F.greatest("updated_at", "last.created_at"),
            F.least("until", "last.resolved_at"),
        )
        is_waiting = (
            (F.col("status") == WAITING)
            & F.col("until").isNotNull()
            & (overlap_micros > 0)
        )
        latest_cols = [F.col("last")[name].alias(name) for name in outcome_cols]
        return periods.groupBy("ticket_id", *latest_cols).agg(
            sum_where(is_waiting, overlap_micros).alias("waiting")
        )

    resolved = _apply_per_ticket(
        deliveries, ["status", *outcome_cols], sum_waiting_time
    ).filter(F.col("resolved_at") >= F.col("created_at"))
    gross_micros = micros_between("created_at", "resolved_at")
    net_micros = gross_micros - F.col("waiting")
    return with_target(resolved, targets, "inner").select(
        "ticket_id",
        "severity",
        (gross_micros / MICROS_PER_HOUR).alias("gross_hours"),
        (F.col("waiting") / MICROS_PER_HOUR).alias("waiting_hours"),
        (net_micros / MICROS_PER_HOUR).alias("net_hours"),
        lifecycle.exceeds_target(to_centihours(net_micros)).alias("breached_net"),
    )


def feed_lateness(
    deliveries: DataFrame, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count late, out-of-order and duplicate deliveries per day and market."""
    arrival_order = ["received_at", "delivery_id"]

    def with_prior_deliveries(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.running_max(df, "newest_seen", F.col("updated_at"))
        return timeline.within("updated_at").previous(
            df, "original", F.col("delivery_id")
        )

    arrivals = deliveries.select("ticket_id", *arrival_order, "updated_at", "market")
    return (
        apply_per_key(arrivals, ["ticket_id"], arrival_order, with_prior_deliveries)
        .withColumn("lag", whole_seconds("updated_at", "received_at"))
        .groupBy(utc_date("received_at").alias("received_date"), "market")
        .agg(
            F.count("*").alias("deliveries"),
            count_where(F.col("lag") > late_after.total_seconds()).alias("late"),
            count_where(F.col("newest_seen") > F.col("updated_at")).alias(
                "out_of_order"
            ),
            F.count("original").alias("resent"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def _apply_per_ticket(
    deliveries: DataFrame,
    fields: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each ticket's deduplicated versions, ordered by update time."""
    return apply_per_key(
        deliveries.select("ticket_id", *VERSION_ORDER, *fields),
        ["ticket_id"],
        ["updated_at"],
        lambda df, timeline: transform(deduplicate_versions(df), timeline),
    )


def _filter_changed_versions(
    versions: DataFrame, timeline: Timeline, fields: Sequence[str]
) -> DataFrame:
    """Keep each ticket's first version and every version that changes any of ``fields``."""
    state = F.struct(*fields)
    with_previous = timeline.previous(versions, "before", state)
    return with_previous.filter(~state.eqNullSafe(F.col("before"))).drop("before")
