"""Column expressions for ticket status, age and SLA checks. Labels are always matched exactly."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.functions.clock import (
    to_centihours,
    timestamp_literal,
    micros_between,
    add_hours,
    whole_days,
    whole_hours,
)
from ticketlake.schema import CRITICAL, FINISHED_STATUSES, ACTIVE_STATUSES


def is_finished() -> Column:
    """Return whether the ticket has a finished status."""
    return F.col("status").isin(*FINISHED_STATUSES)


def is_open() -> Column:
    """Return true for any non-null, unfinished status, including unknown labels."""
    return ~is_finished()


def is_working() -> Column:
    """Return whether the ticket has a known active status, during which the SLA clock runs."""
    return F.col("status").isin(*ACTIVE_STATUSES)


def is_open_critical() -> Column:
    """Return whether the ticket is open and critical, which puts it on the action list."""
    return (F.col("severity") == CRITICAL) & is_open()


def all_not_null(*column_names: str) -> Column:
    """Return whether all given columns are non-null. Supports Parquet predicate pushdown."""
    condition = F.lit(True)
    for column_name in column_names:
        condition &= F.col(column_name).isNotNull()
    return condition


def has_resolution_time() -> Column:
    """Return whether both ``created_at`` and ``resolved_at`` are set."""
    return all_not_null("created_at", "resolved_at")


def resolution_hours() -> Column:
    """Return whole hours from creation to resolution, negative if the source has them reversed."""
    return whole_hours("created_at", "resolved_at")


def resolution_centihours() -> Column:
    """Return the resolution time in hundredths of an hour, the precision used for SLAs."""
    return to_centihours(micros_between("created_at", "resolved_at"))


def hours_since_created(now: datetime | None) -> Column:
    """Return whole hours from creation to resolution, or to ``now`` if unresolved."""
    return whole_hours("created_at", F.coalesce("resolved_at", timestamp_literal(now)))


def days_open(now: datetime | None) -> Column:
    """Return whole days from creation to ``now``, or null if ``resolved_at`` is set."""
    return F.when(
        F.col("resolved_at").isNull(), whole_days("created_at", timestamp_literal(now))
    )


def due_at() -> Column:
    """Return the ticket's SLA deadline. Requires a ``target_hours`` column."""
    return add_hours("created_at", "target_hours")


def exceeds_target(duration_centihours: Column) -> Column:
    """Return whether the duration exceeds the row's ``target_hours``."""
    return duration_centihours > F.col("target_hours").cast("long") * 100


def breaches_sla(now: datetime | None) -> Column:
    """Return whether the SLA is breached, or null if ``created_at`` or ``target_hours`` is null.

    A resolved ticket is measured to a hundredth of an hour, regardless of status. An unresolved
    ticket is in breach if it has an active status and its deadline has passed.
    """
    return F.when(
        all_not_null("created_at", "target_hours"),
        F.when(
            F.col("resolved_at").isNotNull(), exceeds_target(resolution_centihours())
        )
        .when(is_working(), due_at() < timestamp_literal(now))
        .otherwise(False),
    )
