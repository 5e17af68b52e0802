"""Materialised dashboard datasets, refreshed together from one snapshot."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.clock import to_naive_utc, utc_date, week_start
from ticketlake.functions.numbers import count_where
from ticketlake.operators import kpi
from ticketlake.schema import (
    CURATED_SCHEMA,
    DATE,
    DOUBLE,
    LONG,
    TEXT,
    columns,
    build_ticket_schema,
)
from ticketlake.session import materialise, run_concurrently
from ticketlake.sources.store import Change, Store, Table

SNAPSHOT = Table(
    "snapshot",
    columns(
        *CURATED_SCHEMA, hours_since_created=LONG, resolution_hours=LONG, days_open=LONG
    ),
)

# Each schema lists the visual's dimensions, then its metric. The action list holds ticket rows.
VISUAL_SCHEMAS = {
    "daily": columns(ticket_date=DATE, tickets=LONG),
    "severity": columns(severity=TEXT, tickets=LONG),
    "breach_rate": columns(breach_pct=DOUBLE),
    "avg_resolution": columns(avg_resolution_hours=DOUBLE),
    "market": columns(market=TEXT, tickets=LONG),
    "top_categories": columns(category=TEXT, tickets=LONG),
    "weekly": columns(week_start=DATE, status=TEXT, tickets=LONG),
    "p1_open": build_ticket_schema(*kpi.ACTION_LIST_FIELDS, days_open=LONG),
    "resolution_by_severity": columns(severity=TEXT, avg_resolution_hours=DOUBLE),
    "heatmap": columns(market=TEXT, severity=TEXT, tickets=LONG),
}


def refresh(tickets: DataFrame, store: Store, now: datetime | None = None) -> None:
    """Snapshot the enriched tickets and rebuild every visual's dataset from that snapshot.

    The snapshot is as large as the source table, so it is overwritten in place to avoid a second
    copy. Readers of the visuals see the previous refresh until all new datasets are written.
    """
    now = to_naive_utc(now)
    store.overwrite(SNAPSHOT, kpi.enrich(tickets, now))
    with store.change() as change:
        replace_tables(change, build_visual_datasets(store.read(SNAPSHOT), now))
        change.progress["as_of"] = now.isoformat()


def build_visual_datasets(
    enriched: DataFrame, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the dataset for each of the ten visuals. Rounding is left to the presentation layer.

    Eight of them roll up from one small pre-aggregate, so they share a single scan of the tickets.
    """
    ticket_date = utc_date("created_at").alias("ticket_date")
    preaggregated = materialise(
        enriched.groupBy(ticket_date, "market", "severity", "status").agg(
            F.count("*").alias("tickets"),
            count_where("sla_breached").alias("breached"),
            F.count("resolution_hours").alias("resolved"),
            F.sum("resolution_hours").alias("hours"),
        )
    )
    ticket_count = F.sum("tickets").alias("tickets")
    breach_pct = F.try_divide(F.sum("breached") * 100, F.sum("tickets")).alias(
        "breach_pct"
    )
    mean_hours = F.try_divide(F.sum("hours"), F.sum("resolved")).alias(
        "avg_resolution_hours"
    )
    week = week_start("ticket_date").alias("week_start")
    return {
        "daily": preaggregated.groupBy("ticket_date").agg(ticket_count),
        "severity": preaggregated.groupBy("severity").agg(ticket_count),
        "breach_rate": preaggregated.agg(breach_pct),
        "avg_resolution": preaggregated.agg(mean_hours),
        "market": preaggregated.groupBy("market").agg(ticket_count),
        "top_categories": kpi.top_categories(enriched).withColumnRenamed(
            "cnt", "tickets"
        ),
        "weekly": preaggregated.groupBy(week, "status").agg(ticket_count),
        "p1_open": kpi.open_critical_list(enriched, now),
        "resolution_by_severity": preaggregated.filter("resolved > 0")
        .groupBy("severity")
        .agg(mean_hours),
        "heatmap": preaggregated.groupBy("market", "severity").agg(ticket_count),
    }


def build_kpi_datasets(
    tickets: DataFrame, now: datetime | None = None
) -> dict[str, DataFrame]:
    """Build the ten standard KPI reports, keyed by table name, from five column-pruned scans."""
    now = to_naive_utc(now)
    preaggregated = materialise(kpi.preaggregate_tickets(tickets, now))
    return {
        "kpi_daily_volume": kpi.daily_volume(preaggregated, now),
        "kpi_severity_share": kpi.severity_share(preaggregated),
        "kpi_breach_by_severity": kpi.breach_by_severity(preaggregated),
        "kpi_resolution_by_severity": kpi.resolution_by_severity(tickets),
        "kpi_market_volume": kpi.market_volume(preaggregated),
        "kpi_top_categories": kpi.top_categories(tickets),
        "kpi_open_age_buckets": kpi.open_age_buckets(tickets, now),
        "kpi_market_severity": kpi.market_severity(preaggregated),
        "kpi_weekly_status": kpi.weekly_status(preaggregated),
        "kpi_open_p1_list": kpi.open_critical_list(tickets, now),
    }


def replace_tables(change: Change, datasets: Mapping[str, DataFrame]) -> None:
    """Stage the datasets concurrently, each replacing the table of the same name."""
    writes = [
        partial(change.replace, Table(name, df.schema), df)
        for name, df in datasets.items()
    ]
    run_concurrently(change.store.spark, *writes)


def read_metrics(store: Store) -> DataFrame:
    """Read all stored dashboard metrics in long format: ``visual, label, sublabel, figure``."""
    return reduce(
        DataFrame.union,
        (_read_visual_metrics(store, visual) for visual in VISUAL_SCHEMAS),
    )


def _read_visual_metrics(store: Store, visual: str) -> DataFrame:
    dataset = store.read(Table(visual, VISUAL_SCHEMAS[visual]))
    if visual == "p1_open":
        dataset = dataset.groupBy().count()
    *dimension_cols, metric_col = dataset.columns
    label, sublabel, *_ = [*map(F.col, dimension_cols), F.lit(None), F.lit(None)]
    return dataset.select(
        F.lit(visual).alias("visual"),
        label.cast("string").alias("label"),
        sublabel.cast("string").alias("sublabel"),
        F.col(metric_col).cast("double").alias("figure"),
    )
