"""Deduplication and version selection for tickets with multiple rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators.grouping import max_row_per_key

# These columns order a ticket's deliveries, regardless of arrival order.
VERSION_ORDER = ("updated_at", "delivery_id")


def get_latest_tickets(tickets: DataFrame) -> DataFrame:
    """Return the most recently updated row per ticket, keeping all rows with a null id.

    Ties are broken by the greatest values in the remaining columns, so the result does not depend
    on row order.
    """
    has_id = F.col("ticket_id").isNotNull()
    latest = max_row_per_key(tickets.filter(has_id), ["ticket_id"], ["updated_at"])
    return latest.unionByName(tickets.filter(~has_id))


def get_current_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each ticket. Also supports streaming DataFrames."""
    return max_row_per_key(deliveries, ["ticket_id"], VERSION_ORDER)


def deduplicate_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ticket and update time, keeping the row with the highest ``delivery_id``."""
    return max_row_per_key(deliveries, ["ticket_id", "updated_at"], ["delivery_id"])
