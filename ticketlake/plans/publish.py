"""Publish tables derived from the curated tickets or the change feed for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.operators import history, quality, resolution
from ticketlake.schema import CURATED_SCHEMA, TEXT, columns
from ticketlake.session import run_concurrently
from ticketlake.sources.curated import TicketTable
from ticketlake.sources.store import Store, Table

PUBLISHED = TicketTable("published", CURATED_SCHEMA, partition="market")
QUARANTINED = Table("quarantined", columns(*CURATED_SCHEMA, reasons=TEXT))


def publish_validated(
    tickets: DataFrame, field_values: DataFrame, store: Store, rebalance: bool = True
) -> None:
    """Split tickets into published and quarantine tables, replacing both in a single commit.

    Input already partitioned by market does not need ``rebalance``; disabling it avoids a shuffle.
    """
    validated = quality.with_failed_checks(tickets, field_values)
    is_valid = F.col("reasons").isNull()
    with store.change() as change:
        run_concurrently(
            store.spark,
            lambda: change.replace(PUBLISHED, validated.filter(is_valid), rebalance),
            lambda: change.replace(QUARANTINED, validated.filter(~is_valid)),
        )


def validation_results(store: Store) -> DataFrame:
    """Return the validation outcome and failure reasons for all published and quarantined rows."""
    all_tickets = store.read(PUBLISHED).unionByName(
        store.read(QUARANTINED), allowMissingColumns=True
    )
    is_published = F.col("reasons").isNull().alias("published")
    return all_tickets.select(
        "ticket_id", "updated_at", "market", is_published, "reasons"
    )


def publish_status_history(deliveries: DataFrame, store: Store) -> DataFrame:
    """Write each ticket's status, severity and dealer history, and return the table."""
    return _publish(store, "status_history", history.status_history(deliveries))


def publish_resolution_summaries(tickets: DataFrame, store: Store) -> DataFrame:
    """Write the daily histograms of resolution hours, and return the table."""
    return _publish(
        store, "resolution_summaries", resolution.build_daily_histograms(tickets)
    )


def _publish(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    table = Table(table_name, df.schema)
    with store.change() as change:
        change.replace(table, df)
    return store.read(table)
