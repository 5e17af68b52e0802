"""Incremental refresh of the daily KPI table from new deliveries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import timestamp_literal, utc_date
from ticketlake.operators.grouping import explode_cases
from ticketlake.operators.incremental import PerTicketTable, apply_count_deltas
from ticketlake.operators.versions import VERSION_ORDER, get_current_versions
from ticketlake.schema import DATE, LONG, TEXT, columns, build_ticket_schema
from ticketlake.session import materialise
from ticketlake.sources.store import Store, Table

OVERLAP = timedelta(days=1)

_MEASURES = ("tickets", "open_tickets", "breached")
_COUNTS_SCHEMA = columns(
    ticket_date=DATE, market=TEXT, tickets=LONG, open_tickets=LONG, breached=LONG
)

DAILY_KPIS = Table("daily_kpis", _COUNTS_SCHEMA, partition="ticket_date")
_COUNTED_VERSIONS = PerTicketTable(
    "counted_versions",
    columns(
        *build_ticket_schema("ticket_id", "updated_at", delivery_id=LONG),
        *_COUNTS_SCHEMA,
    ),
)


def refresh(
    deliveries: DataFrame,
    store: Store,
    received_before: datetime | None = None,
    overlap: timedelta = OVERLAP,
) -> None:
    """Apply the deliveries received since the last refresh and before ``received_before``.

    The store tracks each ticket's contribution to the counts. A newer version retracts the previous
    contribution and adds its own, so earlier days are corrected and only date partitions whose
    counts change are rewritten. The counts, contributions and feed watermark are committed together.

    Deliveries can arrive out of order, so the ``overlap`` window before the watermark is read
    again. Reprocessing a delivery that was already counted is a no-op.
    """
    with store.change() as change:
        batch = deliveries
        if received_before:
            batch = batch.filter(
                F.col("received_at") < timestamp_literal(received_before)
            )
        if watermark := change.progress.get("feed_read_until"):
            lookback_start = datetime.fromisoformat(watermark) - overlap
            batch = batch.filter(
                F.col("received_at") >= timestamp_literal(lookback_start)
            )
        max_received_at = batch.agg(F.max("received_at")).first()[0]
        if max_received_at is None:
            return

        counted = _COUNTED_VERSIONS.read(store, among=batch)
        previous_versions = counted.select(
            "ticket_id", F.struct(*counted.columns).alias("before")
        )
        previous = F.col("before")
        is_newer = F.struct(*VERSION_ORDER) > F.struct(
            *(previous[c].alias(c) for c in VERSION_ORDER)
        )
        changed = materialise(
            get_current_versions(_contributions(batch))
            .join(previous_versions, "ticket_id", "left")
            .filter(previous.isNull() | is_newer)
        )
        additions = {name: F.col(name) for name in DAILY_KPIS.schema.names}
        retractions = {
            name: -previous[name] if name in _MEASURES else previous[name]
            for name in additions
        }
        deltas = changed.select(explode_cases([additions, retractions]))
        apply_count_deltas(
            change, DAILY_KPIS, deltas.filter(F.col("tickets").isNotNull()), _MEASURES
        )
        _COUNTED_VERSIONS.put(change, changed)
        change.progress["feed_read_until"] = max(
            max_received_at.isoformat(), watermark or ""
        )


def _contributions(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "ticket_id",
        *VERSION_ORDER,
        utc_date("created_at").alias("ticket_date"),
        "market",
        F.lit(1).cast("long").alias("tickets"),
        lifecycle.is_open().eqNullSafe(True).cast("long").alias("open_tickets"),
        F.col("sla_breached").eqNullSafe(True).cast("long").alias("breached"),
    )
