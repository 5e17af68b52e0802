"""Erase the customer and vehicle ids of customers inactive beyond the retention period."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import timestamp_literal, to_naive_utc
from ticketlake.session import materialise
from ticketlake.sources.curated import TICKETS, rows_per_market
from ticketlake.sources.store import Store, partition_filter

RETENTION_DAYS = 30

_PERSONAL_FIELDS = ("customer_id", "vin_last6")


@dataclass(frozen=True)
class ErasureReport:
    """Erased row counts per market and the paths of ticket backups left by earlier jobs.

    These ``older_copies`` are not part of the table, but may contain the ids until they are deleted.
    """

    rows_erased: dict[str, int]
    older_copies: list[str]


def erase_inactive_customer_ids(
    store: Store, now: datetime | None = None, retention_days: int = RETENTION_DAYS
) -> ErasureReport:
    """Null out the customer and vehicle ids of customers with no active row in any market.

    A row is active if it is open, or was created, updated or resolved in the last
    ``retention_days``. Rows without a customer id are evaluated individually. Only affected market
    partitions are rewritten, and their files are overwritten without a backup.
    """
    store.finish_change()
    flagged = _with_erasure_flag(
        store.read(TICKETS),
        _is_active(to_naive_utc(now) - timedelta(days=retention_days)),
    )
    if erasure_counts := rows_per_market(flagged.filter("due")):
        redacted_cols = {
            name: F.when(~F.col("due"), F.col(name)) for name in _PERSONAL_FIELDS
        }
        affected = flagged.filter(partition_filter(TICKETS, erasure_counts))
        store.rewrite_partitions(TICKETS, affected.withColumns(redacted_cols))
    return ErasureReport(
        dict(sorted(erasure_counts.items())), store.replaced_copies(TICKETS)
    )


def _is_active(cutoff: datetime) -> Column:
    is_recent = F.greatest(
        "created_at", "updated_at", "resolved_at"
    ) > timestamp_literal(cutoff)
    return (lifecycle.is_open() | is_recent).eqNullSafe(True)


def _with_erasure_flag(tickets: DataFrame, is_active: Column) -> DataFrame:
    """Add a ``due`` column flagging rows that still contain an id to erase."""
    active_customers = (
        tickets.filter(is_active)
        .select("customer_id", F.lit(True).alias("active"))
        .distinct()
    )
    needs_erasure = (
        F.col("active").isNull()
        & ~is_active
        & F.coalesce(*_PERSONAL_FIELDS).isNotNull()
    )
    return tickets.join(
        materialise(active_customers), "customer_id", "left"
    ).withColumn("due", needs_erasure)
